"""Test token budgets against hand-computed values and sampling against a per-leaf sort."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from playtrail.llm.mixing import (
    MixLevel,
    MixRecipe,
    compute_leaf_budgets,
    mix_documents,
)
from playtrail.llm.queries import training_mix
from playtrail.llm.recipe import STANDARD_MIX
from playtrail.session import configured
from tests.llm.support import (
    LARGE_SCALE_CONF,
    EDGE_CASE_DOCUMENTS,
    documents,
    make_edge_case_documents,
    random_text,
)
from tests.support import assert_same_rows, create_df, rows

MIXTURE_LEVELS = (
    MixLevel("domain", {"web": 3, "books": 1}),
    MixLevel("lang"),
    MixLevel("source", {"spam": 0}),
)
AVAILABLE_TOKENS = [
    ("web", "en", "crawl", 1000),
    ("web", "en", "forum", 20),
    ("web", "en", "spam", 500),
    ("web", "de", "crawl", 200),
    ("books", "en", "novels", 900),
]
LANGUAGE_LEVELS = (
    MixLevel("lang", {"en": 2, "de": 1}, default=0.5),
    MixLevel("source"),
)


@pytest.mark.parametrize(
    ("budget", "epochs", "crawl", "forum", "german", "novels"),
    [
        pytest.param(80, 1, 15, 15, 30, 20, id="no shortage"),
        pytest.param(400, 1, 130, 20, 150, 100, id="a sibling source makes up"),
        pytest.param(400, 2, 110, 40, 150, 100, id="a second epoch"),
        pytest.param(800, 1, 380, 20, 200, 200, id="a sibling language makes up"),
        pytest.param(2000, 1, 1000, 20, 200, 780, id="the other domain makes up"),
        pytest.param(9000, 1, 1000, 20, 200, 900, id="all run dry"),
    ],
)
def test_redistributes_unused_budget_to_siblings_first(
    spark, budget, epochs, crawl, forum, german, novels
):
    token_counts = create_df(
        spark, "domain string, lang string, source string, size long", AVAILABLE_TOKENS
    )
    docs = token_counts.selectExpr("*", "size AS doc_id", "'' AS text")
    actual = rows(
        compute_leaf_budgets(
            docs, MixRecipe(MIXTURE_LEVELS, budget, max_epochs=epochs), col("size")
        )
    )
    expected = {1000: crawl, 20: forum, 200: german, 900: novels}
    assert {row.tokens: row.budget for row in actual} == expected


@pytest.mark.parametrize("chosen", [{}, LARGE_SCALE_CONF])
def test_each_leaf_selects_sorted_prefix_closest_to_budget(spark, chosen):
    languages = ["en"] * 8 + ["de", None]
    records = [
        (n, random_text(n % 23, n), languages[n % 10], "aab"[n % 3]) for n in range(600)
    ]
    docs = documents(spark, records)
    recipe = MixRecipe(LANGUAGE_LEVELS, budget=5003, max_epochs=3)
    remaining_budget = {
        (row.lang, row.source): row.budget
        for row in rows(compute_leaf_budgets(docs, recipe))
    }
    assert sum(remaining_budget.values()) == 5003

    candidates = rows(mix_documents(docs, replace(recipe, budget=10**9)))
    assert len(candidates) == len({row.draw for row in candidates}) == 3 * len(records)
    expected = []
    for row in sorted(candidates, key=lambda row: (row.epoch, row.draw)):
        n_tokens = len(row.text.split()) + 1
        expected += [row] * (n_tokens / 2 <= remaining_budget[row.lang, row.source])
        remaining_budget[row.lang, row.source] -= n_tokens
    assert {row.epoch for row in expected} >= {0, 1}
    with configured(spark, chosen):
        assert_same_rows(rows(mix_documents(docs.repartition(3), recipe)), expected)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    upsampled = mix_documents(
        docs.withColumn("Epoch", lit("x")),
        MixRecipe(LANGUAGE_LEVELS, scale=2, max_epochs=2),
    )
    assert upsampled.dtypes == [*docs.dtypes, ("epoch", "int"), ("draw", "bigint")]
    assert Counter(row[:4] for row in rows(upsampled)) == Counter(
        EDGE_CASE_DOCUMENTS * 2
    )
    assert rows(mix_documents(docs, MixRecipe(LANGUAGE_LEVELS, budget=0))) == []


def test_handles_empty_input(spark):
    assert rows(mix_documents(documents(spark, []), MixRecipe(LANGUAGE_LEVELS))) == []


def test_standard_mix_matches_weights_without_python_udfs_or_text_shuffle(
    spark, large_dir
):
    mixed = training_mix(spark, large_dir)
    tokens_by_domain = defaultdict(int)
    for row in rows(mixed):
        tokens_by_domain[row.domain] += row.n_tokens
    shares = {
        domain: count / sum(tokens_by_domain.values())
        for domain, count in tokens_by_domain.items()
    }
    assert shares == pytest.approx(STANDARD_MIX.levels[0].weights, abs=0.005)
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "hashpartitioning" not in plan
