"""Tests for URL parsing, rule matching, and held-out classification. All URLs are synthetic."""

import pytest

from playtrail.llm.url_filter import UrlRule, fit_url_model, classify_urls
from tests.llm.support import with_conflicting_columns, random_words
from tests.support import create_df, rows

LABELLED_URL_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("allow", "tie.test", "/a"),
    UrlRule("block", "tie.test", "/a"),
]


def make_labelled_urls(seed):
    """Yield (url, blocked) pairs where a keyword signals blocking in the host or path, but not both."""
    for name, page in zip(random_words(40, seed), random_words(40, seed + 1)):
        yield f"https://{name}-casino.test/{page}", True
        yield f"https://{name}.test/pills/{page}", True
        yield f"https://{name}.test/casino/{page}", False
        yield f"https://{name}-library.test/{page}", False


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, False), ("https://unlabelled.test", None)]
    return fit_url_model(
        with_conflicting_columns(
            create_df(spark, LABELLED_URL_SCHEMA, [*make_labelled_urls(0), *edge_cases])
        )
    )


def collect_url_verdicts(spark, model, urls, rules=RULES):
    urls_df = with_conflicting_columns(
        create_df(spark, "url string", [(url,) for url in urls])
    )
    return rows(classify_urls(urls_df, model, rules))


def test_held_out_urls_are_classified_correctly(spark, model):
    actual = rows(
        classify_urls(
            create_df(spark, LABELLED_URL_SCHEMA, make_labelled_urls(5)), model
        )
    )
    assert all(
        (row.verdict == "block") == row.blocked and row.rule is None for row in actual
    )


def test_parses_host_and_path(spark, model):
    expected = {
        None: ("", ""),
        "": ("", ""),
        "example.org/es/": ("", ""),
        "HTTP://WWW.École.ORG": ("www.École.org", ""),
        "https://me@a.test:80/Up/Down?next=http://b.test/#top": (
            "me@a.test:80",
            "/Up/Down",
        ),
        "https://a.test#part/of?it": ("a.test", ""),
        "https://a.test/" + "x\n" * 50_000: ("a.test", "/" + "x\n" * 50_000),
    }
    actual = collect_url_verdicts(spark, model, [*expected, None])
    assert len(actual) == len(expected) + 1
    assert {row.url: (row.host, row.path) for row in actual} == expected
    assert all(
        row.verdict in ("allow", "block") and 0 <= row.block_score <= 1
        for row in actual
    )


def test_longest_matching_rule_overrides_model(spark, model):
    expected = {
        "https://example.org/es/1": ("example.org/es/", "block"),
        "https://M.Example.org/es/": ("example.org/es/", "block"),
        "https://example.org/es": ("org/", "allow"),
        "https://anexample.org/es/1": ("org/", "allow"),
        "https://big-casino.org/pills/": ("org/", "allow"),
        "https://big-casino.test/pills/": (None, "block"),
        "https://a-library.org": (None, "allow"),
        "https://tie.test/a": ("tie.test/a", "block"),
    }
    assert {
        row.url: (row.rule, row.verdict)
        for row in collect_url_verdicts(spark, model, expected)
    } == expected


def test_empty_input_returns_no_rows(spark, model):
    assert collect_url_verdicts(spark, model, []) == []


def test_fit_rejects_single_class_labels(spark):
    with pytest.raises(ValueError, match="blocked and allowed"):
        fit_url_model(
            create_df(spark, LABELLED_URL_SCHEMA, [("https://a.test", False)])
        )
