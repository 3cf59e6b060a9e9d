"""URL filtering with explicit allow/block rules, falling back to a trained classifier."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from playtrail.llm.frames import ascii_lower, wrap_rows, text_or_empty, unwrap_rows
from playtrail.storage.scratch import materialize, release

NGRAM_LENGTHS = (3, 4, 5)


@dataclass(frozen=True)
class UrlRule:
    """An allow/block rule for a ``path`` prefix on a lowercase ``host`` and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError("a rule's verdict is allow or block")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


def fit_url_model(
    labelled_urls: DataFrame, num_features: int = 1 << 16, regularization: float = 1e-3
) -> PipelineModel:
    """Fit a logistic regression on hashed character n-grams of the host and path of each ``url``.

    ``blocked`` is the label column. Rows with a null label are ignored, and duplicate rows add
    weight. Raises ``ValueError`` unless both classes are present, since training needs both.
    """
    label = col("blocked").cast("boolean").cast("double").alias("label")
    examples = labelled_urls.select(*_extract_host_and_path(), label).dropna(
        subset="label"
    )
    examples = materialize(
        examples.select("label", _extract_url_ngrams()).hint("rebalance")
    )
    if examples.select("label").distinct().count() < 2:
        raise ValueError("the labelled URLs must include blocked and allowed ones")
    hashing_tf = HashingTF(
        inputCol="ngrams", outputCol="features", numFeatures=num_features, binary=True
    )
    classifier = LogisticRegression(regParam=regularization, standardization=False)
    model = Pipeline(stages=[hashing_tf, classifier]).fit(examples)
    release(examples)
    return model


def classify_urls(
    df: DataFrame,
    model: PipelineModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased;
    the path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    The longest matching rule applies, with ties broken by longer host, then block over allow. If no
    rule matches, ``rule`` is null and the URL is blocked when its score is at least ``threshold``.

    Rows are classified independently on the full URL with no shuffle, so hot hosts cause no skew.
    """
    matched_rule = lit(None).cast("struct<name: string, verdict: string>")
    if rules:
        rules_by_precedence = sorted(
            rules,
            key=lambda rule: (len(rule.name), len(rule.host), rule.verdict),
            reverse=True,
        )
        matched_rule = coalesce(*map(_apply_rule, rules_by_precedence))

    scored = model.transform(
        wrap_rows(df, *_extract_host_and_path()).select("*", _extract_url_ngrams())
    )
    prediction = when(col("block_score") >= threshold, "block").otherwise("allow")
    classified = scored.withColumn(
        "block_score", vector_to_array("probability")[1]
    ).withColumns(
        {
            "rule": matched_rule["name"],
            "verdict": coalesce(matched_rule["verdict"], prediction),
        }
    )
    return unwrap_rows(classified, "host", "path", "rule", "verdict", "block_score")


def _apply_rule(rule: UrlRule) -> Column:
    result = struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict"))
    return when(rule.fits(col("host"), col("path")), result)


def _extract_host_and_path() -> tuple[Column, Column]:
    host, path = (
        regexp_extract(text_or_empty("url"), "://([^/?#]*)([^?#]*)", n) for n in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def _extract_url_ngrams() -> Column:
    """Extract host and path n-grams with boundary markers, each prefixed with its part's name."""

    def extract_ngrams(part: str, n: int) -> Column:
        padded = concat(lit("^"), lower(part), lit("$"))
        ngrams = regexp_extract_all(padded, lit(f"(?s)(?=(.{{{n}}}))"))
        return transform(ngrams, lambda ngram: concat(lit(f"{part}:"), ngram))

    ngram_arrays = (
        extract_ngrams(part, n) for part in ("host", "path") for n in NGRAM_LENGTHS
    )
    return concat(*ngram_arrays).alias("ngrams")
