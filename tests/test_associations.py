"""Tests for frequent pairs, frequent itemsets and set similarity against brute-force references."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import patch

import pytest

from playtrail.operators import similarity
from playtrail.operators.pairs import find_frequent_pairs
from playtrail.operators.similarity import find_similar_sets
from playtrail.plans.estimates import approx_similar_listeners
from playtrail.plans.flow import frequent_artist_sets
from playtrail.session import configured
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    create_df,
    plain_sessions,
    rows,
    count_rows_shuffled,
    select,
)


def assert_finds_similar_sets(actual, sets, min_jaccard, min_size):
    """Assert that ``actual`` holds exactly the qualifying pairs, with exact overlaps and Jaccard scores."""
    eligible_sets = sorted(
        (name, items) for name, items in sets.items() if len(items) >= min_size
    )
    expected = {
        (name_a, name_b, len(a & b), len(a & b) / len(a | b))
        for (name_a, a), (name_b, b) in combinations(eligible_sets, 2)
        if len(a & b) / len(a | b) >= min_jaccard
    }
    assert expected
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("min_together", "limits"),
    [(1, {}), (5, {"shard_work": 80, "array_size": 7})],
    ids=["plain", "popular items and split baskets"],
)
def test_pair_counts_are_exact_with_large_baskets(spark, min_together, limits):
    rng = random.Random(min_together)
    sizes = [60, 60, 55, 40, 30, *(rng.randint(1, 8) for _ in range(150))]
    baskets = [sorted(rng.sample(range(60), size)) for size in sizes]
    baskets += baskets[3:40] * 2
    members = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    support = Counter(item for _, item in members)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )

    pairs_df = find_frequent_pairs(
        create_df(spark, "basket int, item int", members), min_together, **limits
    )
    expected = [
        (a, b, count, support[a], support[b]) for (a, b), count in pair_counts.items()
    ]
    assert_same_rows(
        rows(pairs_df), [pair for pair in expected if pair[2] >= min_together]
    )


@pytest.mark.parametrize(("min_sessions", "one_session_in"), [(15, 500), (1, 10)])
def test_frequent_artist_sets_match_brute_force(
    spark, odd_dir, min_sessions, one_session_in
):
    sessions = plain_sessions(odd_dir).values()
    itemset_counts = Counter()
    for listens in sessions:
        artists = sorted({listen.artist for listen in listens} - {None})
        for size in range(1, len(artists) + 1):
            itemset_counts.update(combinations(artists, size))
    min_support = max(min_sessions, len(sessions) / one_session_in)
    expected = [
        (",".join(artists), len(artists), count, count / len(sessions))
        for artists, count in itemset_counts.items()
        if count >= min_support
    ]
    thresholds = {"min_sessions": min_sessions, "one_session_in": one_session_in}
    assert max(size for _, size, _, _ in expected) > 1
    assert_same_rows(rows(frequent_artist_sets(spark, odd_dir, **thresholds)), expected)


def test_includes_pairs_at_jaccard_threshold_and_excludes_pairs_below(spark):
    sets = {}
    for group_id in range(60):
        for name, offset in (("base", 0), ("half", 10), ("below", -11)):
            sets[f"{group_id} {name}"] = {
                100 * group_id + offset + item for item in range(30)
            }
    sets |= {"small": {1, 2}, "small twin": {1, 2}, "0 twin": sets["0 base"]}
    members = [(name, item) for name, items in sets.items() for item in items]
    pairs_df = find_similar_sets(
        create_df(spark, "set_id string, item int", members), 0.5, 20
    )
    assert_finds_similar_sets(rows(pairs_df), sets, 0.5, 20)


@pytest.mark.parametrize("min_jaccard", [0.3, 0.7])
def test_finds_all_similar_pairs_with_low_item_cardinality(spark, min_jaccard):
    rng = random.Random(min_jaccard)
    sets = {f"s{n}": set(rng.sample(range(11), rng.randint(1, 10))) for n in range(120)}
    members = [(name, item) for name, items in sets.items() for item in items]
    pairs_df = find_similar_sets(
        create_df(spark, "set_id string, item int", members), min_jaccard, 2
    )
    assert_finds_similar_sets(rows(pairs_df), sets, min_jaccard, 2)


def test_prunes_low_overlap_candidates_before_exact_comparison(spark):
    rng = random.Random(0)
    sets = {f"s{n}": set(rng.sample(range(2_000), 100)) for n in range(200)}
    sets["mirror"] = set(sorted(sets["s0"])[:70])
    members = [(name, item) for name, items in sets.items() for item in items]
    members_df = create_df(spark, "set_id string, item int", members)
    actual = []
    with configured(spark, NO_BROADCAST_CONF):
        rows_shuffled = count_rows_shuffled(
            spark, lambda: actual.extend(rows(find_similar_sets(members_df, 0.5, 20)))
        )
    assert_finds_similar_sets(actual, sets, 0.5, 20)
    assert rows_shuffled < 20 * len(members)


def test_multi_pass_join_finds_all_pairs_in_dense_sets_with_duplicate_rows(
    spark, monkeypatch
):
    rng = random.Random(0)
    sets = {
        f"s{n}": set(rng.sample(range(60), rng.randint(12, 20))) for n in range(110)
    }
    sets |= {f"near {n}": sets["s0"] | {100 + n} for n in range(12)}
    members = [(name, item) for name, items in sets.items() for item in items]
    monkeypatch.setattr(similarity, "MIN_PASS_ROWS", 1)
    with patch.object(
        similarity, "_in_passes", wraps=similarity._in_passes
    ) as in_passes_spy:
        pairs_df = find_similar_sets(
            create_df(spark, "set_id string, item int", members * 2), 0.5, 2
        )
    assert_finds_similar_sets(rows(pairs_df), sets, 0.5, 2)
    assert [call.args[-1] > 1 for call in in_passes_spy.call_args_list] == [True, True]


def test_finds_accounts_with_similar_listening_histories(spark, sample_dir):
    tracks_by_user = defaultdict(set)
    for user, track in select(sample_dir, "SELECT user_id, track_id FROM history"):
        if user and track:
            tracks_by_user[user].add(track)
    assert_finds_similar_sets(
        rows(approx_similar_listeners(spark, sample_dir)), tracks_by_user, 0.5, 20
    )
