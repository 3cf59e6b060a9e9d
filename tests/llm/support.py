"""Helpers and small synthetic corpora for testing the corpus operators."""

import random
from pathlib import Path

import duckdb

from playtrail.llm.definitions import load_corpus_query_sql
from playtrail.operators.joins import HOT_KEY_ROWS_SETTING
from tests.support import NO_BROADCAST_CONF, assert_same_rows, create_df, rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# These settings force a small table to be partitioned and batched like a large one.
LARGE_SCALE_CONF = {
    **NO_BROADCAST_CONF,
    HOT_KEY_ROWS_SETTING: "20",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}

# Names of the intermediate columns that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row row_key content digest shard size shared label level_0 identity tokens salt host match "
    "features probability length bucket number place domain"
).split()


def random_words(count, seed):
    """Generate ``count`` random words, nearly all of them distinct."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghiklmnop", k=5)) for _ in range(count)]


def random_text(count, seed):
    return " ".join(random_words(count, seed))


LONG_TEXT = random_text(120_000, "long")

EDGE_CASE_DOCUMENTS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n ", "en", None),
    (4, LONG_TEXT, None, "a"),
    (5, "Été à Zürich 🎵 東京\x00x", "fr", "b"),
    (6, "a repeated row of a few words", "en", "a"),
    (6, "a repeated row of a few words", "en", "a"),
    (7, "one text of an id", "en", "b"),
    (7, "and another of the same id", "en", "b"),
    (None, "a text without an id", "en", "a"),
    (None, None, None, None),
]


def documents(spark, records):
    """Create a documents DataFrame from (ID, text) or (ID, text, language, source) tuples."""
    return create_df(
        spark, DOCUMENT_SCHEMA, [(*record, "en", "a")[:4] for record in records]
    )


def make_numbered_documents(spark, texts):
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df):
    """Add columns whose names collide with internal ones or need quoting, plus a map column."""
    conflicting_exprs = [
        f"'{name}' AS `{name}`" for name in (*CONFLICTING_COLUMN_NAMES, "dotted.name")
    ]
    return df.selectExpr("*", *conflicting_exprs, "map(1, 2) AS extra")


def make_edge_case_documents(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))


def select(data_dir, query):
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in ("documents", "labels", "pages", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{Path(data_dir) / name}.parquet'"
        )
    return connection.sql(query).fetchall()


def assert_matches_reference(query, spark, data_dir):
    expected = select(data_dir, load_corpus_query_sql(query.__name__))
    assert_same_rows(rows(query(spark, data_dir)), expected)
