"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtrail.llm import jaccard_join
from playtrail.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from playtrail.llm.queries import near_duplicates
from playtrail.llm.shingles import compute_shingle_sets
from playtrail.operators.joins import tiled_join
from playtrail.session import configured
from tests.llm.support import (
    LARGE_SCALE_CONF,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_matches_reference,
    documents,
    make_numbered_documents,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_same_rows, rows


def reference_shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def reference_similar_pairs(shingle_sets, threshold_percent):
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            yield left_id, right_id, len(left & right) / len(left | right)


def reference_classes(texts, similarity):
    shingle_sets = [
        reference_shingles(text, similarity.shingle_words) for text in texts
    ]
    labels = list(range(len(shingle_sets)))
    for left_id, right_id, _ in reference_similar_pairs(
        shingle_sets, similarity.percent
    ):
        low, high = sorted((labels[left_id], labels[right_id]))
        labels = [low if label == high else label for label in labels]
    return [(n, len(shingle_sets[n]), labels[n]) for n in range(len(shingle_sets))]


def make_near_duplicate_texts(seed):
    """Repeatedly mutate a few small-vocabulary texts, leaving many pairs near the threshold."""
    rng = random.Random(seed)
    vocabulary = random_words(12, seed)
    texts = [rng.choices(vocabulary, k=length) for length in (3, 8, 30, 60, 60, 120)]
    while len(texts) < 220:
        edited = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(edited) + 1)
            replacement = rng.choices(vocabulary, k=rng.randrange(3))
            edited[position : position + rng.randrange(3)] = replacement
        texts.append(edited)
    return [" ".join(text) for text in rng.sample(texts, len(texts))]


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉé\x00\xa0 \t\n\x0b", max_size=30), min_size=1),
    st.integers(1, 5),
)
def test_hashing_preserves_shingle_overlap(texts, width):
    hashed_sets = [
        set(row.tolist()) for row in compute_shingle_sets(pa.array(texts), width).rows()
    ]
    reference_sets = [reference_shingles(text, width) for text in texts]
    overlaps = [
        len(left & right) for left in reference_sets for right in reference_sets
    ]
    assert [
        len(left & right) for left in hashed_sets for right in hashed_sets
    ] == overlaps


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    first = random_words(129, 1)
    second = random_words(104, 2)
    texts = [
        first[:84],
        first[:104],
        first,
        second[:83],
        second,
        ["Few", "words"],
        ["few words"],
    ]
    actual = sorted(
        rows(
            cluster_near_duplicates(
                make_numbered_documents(spark, map(" ".join, texts))
            )
        )
    )
    assert [row.n_shingles for row in actual] == [80, 100, 125, 79, 100, 1, 1]
    assert [row.component_id for row in actual] == [0, 0, 0, 3, 4, 5, 5]


@pytest.mark.parametrize(
    ("similarity", "chosen"),
    [
        (SimilarityConfig(), {}),
        (SimilarityConfig(3, 80), LARGE_SCALE_CONF),
        (SimilarityConfig(4, 55), {}),
    ],
)
def test_clusters_match_brute_force(spark, monkeypatch, similarity, chosen):
    monkeypatch.setattr(jaccard_join, "BUNDLE_SHINGLES", 200)
    texts = make_near_duplicate_texts(similarity.shingle_words)
    with configured(spark, chosen):
        actual = rows(
            cluster_near_duplicates(make_numbered_documents(spark, texts), similarity)
        )
    assert_same_rows(actual, reference_classes(texts, similarity))


def test_pairs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BUNDLE_SHINGLES", 200)
    texts = make_near_duplicate_texts(7)
    shingle_sets = [reference_shingles(text, 5) for text in texts]
    representatives = [
        shingle_sets.index(shingles) if shingles else n
        for n, shingles in enumerate(shingle_sets)
    ]
    pairs, members = find_similar_pairs(make_numbered_documents(spark, texts))
    assert_same_rows(rows(members), enumerate(representatives))
    expected_pairs = [
        pair
        for pair in reference_similar_pairs(shingle_sets, 80)
        if {*pair[:2]} <= {*representatives}
    ]
    assert_same_rows(rows(pairs), expected_pairs)


def test_large_near_duplicate_cluster_avoids_quadratic_pair_count(spark, monkeypatch):
    pair_counts = []
    original_with_members = jaccard_join._with_members

    def spy_with_members(pairs, *tables):
        pair_counts.append(pairs.count())
        return original_with_members(pairs, *tables)

    monkeypatch.setattr(jaccard_join, "_with_members", spy_with_members)
    base = random_words(200, "family")
    texts = [
        " ".join([*base[: n % 200], f"edit{n}", *base[n % 200 + 1 :]])
        for n in range(2000)
    ]
    actual = rows(cluster_near_duplicates(make_numbered_documents(spark, texts)))
    assert {row.component_id for row in actual} == {0}
    assert sum(pair_counts) < len(texts)


def test_texts_sharing_only_a_long_passage_are_not_compared(spark, monkeypatch):
    def checked_tiled_join(left_df, right_df, *args, **kwargs):
        assert left_df.isEmpty() and right_df.isEmpty()
        return tiled_join(left_df, right_df, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "tiled_join", checked_tiled_join)
    texts = [
        " ".join(random_words(89, "passage") + random_words(15, n)) for n in range(300)
    ]
    actual = rows(cluster_near_duplicates(make_numbered_documents(spark, texts)))
    assert all(row.component_id == row.doc_id for row in actual)


def test_handles_edge_case_rows(spark):
    near_duplicate_records = [
        (8, LONG_TEXT[6:], "en", "a"),
        (9, "A text without an ID", "en", "a"),
    ]
    records = EDGE_CASE_DOCUMENTS + near_duplicate_records
    docs = with_conflicting_columns(documents(spark, records))
    assert_same_rows(
        rows(cluster_near_duplicates(docs)),
        [
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 119_996, 4),
            (5, 1, 5),
            (6, 3, 6),
            (6, 3, 6),
        ]
        + [
            (7, 1, 7),
            (7, 2, 7),
            (None, 1, 9),
            (None, 0, None),
            (8, 119_995, 4),
            (9, 1, 9),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_same_rows(
        (row[:4] for row in rows(deduplicated)),
        set(records) - {records[9], records[11]},
    )


def test_handles_empty_input(spark):
    assert rows(cluster_near_duplicates(documents(spark, []))) == []


def test_matches_reference_on_sample_data(spark, sample_dir):
    assert_matches_reference(near_duplicates, spark, sample_dir)
