"""Tests for top-k search against a brute-force reference that scores every pair."""

import math
import random

from playtrail.llm.queries import nearest_embeddings
from playtrail.llm.search import quantize, find_top_k_matches
from tests.llm.support import assert_matches_reference, with_conflicting_columns
from tests.support import assert_same_rows, create_df, rows

SPARSE_SCHEMA = "vec_id long, terms array<long>, weights array<long>"
DENSE_SCHEMA = "vec_id long, embedding array<float>"


def reference_top_k_matches(queries, candidates, k):
    for query_id, query in queries.items():
        scores = {
            vec_id: sum(weight * vector.get(term, 0) for term, weight in query.items())
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda n: (-scores[n], n))[:k], 1
        ):
            yield query_id, rank, vec_id, scores[vec_id]


def test_multi_tile_search_handles_tied_zero_and_negative_scores(spark):
    rng = random.Random(0)
    vectors = {
        n: {term: rng.randint(-2, 2) for term in rng.sample(range(12), n % 5)}
        for n in range(-20, 180)
    }
    vectors_df = create_df(
        spark,
        SPARSE_SCHEMA,
        [(n, [*vector], [*vector.values()]) for n, vector in vectors.items()],
    )
    matches_df = find_top_k_matches(
        vectors_df.where("vec_id % 7 = 0"),
        vectors_df,
        8,
        shard_entries=90,
        block_entries=30,
    )
    queries = {n: vector for n, vector in vectors.items() if n % 7 == 0}
    assert_same_rows(rows(matches_df), reference_top_k_matches(queries, vectors, 8))


def test_handles_edge_case_vectors(spark):
    valid = [(0, [0.5, -0.26]), (0, [0.5, -0.26]), (1, [1.0]), (1, [1.0]), (2, [])]
    invalid = [
        (3, None),
        (4, [None, 1.0]),
        (5, [math.nan]),
        (6, [-math.inf]),
        (None, [9.0]),
    ]
    extreme = [(7, [1e30, 0.0]), (8, [0.0, 1.0] + [0.5] * 50_000)]
    vectors_df = quantize(
        with_conflicting_columns(
            create_df(spark, DENSE_SCHEMA, valid + invalid + extreme)
        ),
        4,
    )
    matches_df = find_top_k_matches(
        vectors_df.where("vec_id IN (0, 3, 5)"), with_conflicting_columns(vectors_df)
    )
    assert sorted(rows(matches_df)) == [
        (0, 1, 7, 2**63 - 1),
        (0, 2, 1, 8),
        (0, 3, 1, 8),
        (0, 4, 2, 0),
        (0, 5, 8, -8),
    ]


def test_skip_same_id_controls_self_matches(spark):
    single_vector_df = create_df(spark, SPARSE_SCHEMA, [(1, [4], [3])])
    assert rows(find_top_k_matches(single_vector_df, single_vector_df)) == []
    assert rows(
        find_top_k_matches(single_vector_df, single_vector_df, skip_same_id=False)
    ) == [(1, 1, 1, 9)]


def test_empty_queries_or_candidates_return_no_matches(spark):
    empty_df = create_df(spark, SPARSE_SCHEMA, [])
    vectors_df = create_df(spark, SPARSE_SCHEMA, [(1, [4], [3])])
    assert (
        rows(find_top_k_matches(empty_df, vectors_df))
        == rows(find_top_k_matches(vectors_df, empty_df))
        == []
    )


def test_nearest_embeddings_match_reference_on_sample_data(spark, large_dir):
    assert_matches_reference(nearest_embeddings, spark, large_dir)
