"""Tests for skewed inputs where a single row or id dominates the table."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from playtrail.llm import exact_dedup, repeats, search, shingles
from playtrail.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from playtrail.llm.token_store import write_token_store
from playtrail.session import configured
from tests.llm.support import LARGE_SCALE_CONF, documents, random_text
from tests.support import assert_same_rows, create_df, rows

DUPLICATE_COUNT = 2_400
TEXT = random_text(40, "flood")
OTHER_DOCUMENTS = [
    (3, f"{TEXT} more"),
    (9, TEXT.upper()),
    (11, random_text(40, "apart")),
]


def make_documents_with_duplicates(spark, doc_id=7, text=TEXT):
    """Return a few distinct documents plus many duplicates of one row across eight partitions."""
    duplicates_df = spark.range(DUPLICATE_COUNT, numPartitions=8).select(
        lit(doc_id), lit(text)
    )
    return (
        documents(spark, OTHER_DOCUMENTS).select("doc_id", "text").union(duplicates_df)
    )


def test_content_sort_spreads_duplicates_across_partitions(spark, monkeypatch):
    mark_runs = exact_dedup._mark_runs
    max_rows = DUPLICATE_COUNT // 2

    def mark_runs_with_size_check(batches):
        buffered_batches = list(batches)
        if sum(map(len, buffered_batches)) > max_rows:
            raise MemoryError("one range has most of the rows")
        return mark_runs(iter(buffered_batches))

    monkeypatch.setattr(exact_dedup, "_mark_runs", mark_runs_with_size_check)
    with configured(spark, LARGE_SCALE_CONF):
        actual = rows(
            exact_dedup.find_exact_duplicates(
                make_documents_with_duplicates(spark)
            ).where("keep_id = 7")
        )
    assert [row.group_size for row in actual] == [DUPLICATE_COUNT + 1] * (
        DUPLICATE_COUNT + 1
    )
    assert [row.doc_id for row in actual if row.kept] == [7]


def test_token_store_spreads_duplicates_across_partitions(spark, tmp_path, vocabulary):
    path = f"{tmp_path}/store"
    with configured(spark, LARGE_SCALE_CONF):
        store = write_token_store(
            make_documents_with_duplicates(spark, None, None), path, vocabulary
        )
    range_sizes_df = (
        spark.read.parquet(path).groupBy("range_no").agg(F.sum(F.size("doc_ids")))
    )
    assert max(size for _, size in rows(range_sizes_df)) <= DUPLICATE_COUNT // 2
    starts = sorted(row.start for row in rows(store.documents()) if row.doc_id is None)
    assert starts == list(range(store.token_count - DUPLICATE_COUNT, store.token_count))


@pytest.fixture
def small_shards(spark, monkeypatch):
    """Configure small Jaccard join shards and fail if any shard still receives too many rows."""
    count_shard = shingles._count_shard

    def count_shard_with_size_check(shard, *args):
        if len(shard) > 100:
            raise MemoryError("a shard outgrew its size")
        return count_shard(shard, *args)

    monkeypatch.setattr(shingles, "_count_shard", count_shard_with_size_check)
    with configured(spark, {shingles.SHARD_BYTES_SETTING: "4096"}):
        yield


def test_jaccard_join_processes_duplicate_rows_once(spark, small_shards, monkeypatch):
    monkeypatch.setattr(repeats, "STRIPE_COPIES", 700)
    with configured(spark, LARGE_SCALE_CONF):
        actual = rows(cluster_near_duplicates(make_documents_with_duplicates(spark)))
    assert_same_rows(
        actual, [(3, 37, 3), (9, 36, 3), (11, 36, 11)] + [(7, 36, 3)] * DUPLICATE_COUNT
    )


def test_group_members_include_every_duplicate_row(spark, small_shards):
    pairs_df, members_df = find_similar_pairs(make_documents_with_duplicates(spark))
    assert rows(pairs_df) == [(3, 7, 36 / 37)]
    assert_same_rows(
        rows(members_df), [(3, 3), (9, 7), (11, 11)] + [(7, 7)] * DUPLICATE_COUNT
    )


def test_null_rows_are_deduplicated(spark, small_shards):
    deduplicated_df = drop_near_duplicates(
        make_documents_with_duplicates(spark, None, None)
    )
    assert_same_rows(
        rows(deduplicated_df), [OTHER_DOCUMENTS[0], OTHER_DOCUMENTS[2], (None, None)]
    )


def test_search_spreads_hot_key_across_shards(spark, monkeypatch):
    search_tile = search._search_tile
    max_rows = DUPLICATE_COUNT // 4

    def search_tile_with_size_check(block, shard, *args):
        if len(shard) > max_rows:
            raise MemoryError("a shard outgrew its size")
        return search_tile(block, shard, *args)

    monkeypatch.setattr(search, "_search_tile", search_tile_with_size_check)
    schema = "vec_id long, terms array<long>, weights array<long>"
    same_id_rows = [(1, [0], [weight]) for weight in range(DUPLICATE_COUNT)]
    duplicate_rows = [(2, [0], [DUPLICATE_COUNT - 2])] * DUPLICATE_COUNT
    query_df = create_df(spark, schema, [(0, [0], [1])])
    candidates_df = create_df(spark, schema, same_id_rows + duplicate_rows)
    actual = sorted(
        rows(search.find_top_k_matches(query_df, candidates_df, k=5, shard_entries=400))
    )
    assert [row[2:] for row in actual] == [
        (1, DUPLICATE_COUNT - 1),
        (1, DUPLICATE_COUNT - 2),
    ] + [(2, DUPLICATE_COUNT - 2)] * 3
