"""Tests for graph algorithms against pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from unittest.mock import patch

import pytest

from playtrail.models.scenes import artist_communities
from playtrail.operators import communities, graphs
from playtrail.operators.graphs import symmetrize_edges, connected_components, pagerank
from playtrail.operators.joins import HOT_KEY_ROWS_SETTING, salted_lookup
from playtrail.plans.flow import track_pagerank
from playtrail.session import configured
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    create_df,
    get_largest_partition_share,
    plain_sessions,
    raw_listen,
    rows,
    write_tables,
)


def reference_pagerank(nodes, weights, damping, iterations):
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        contribs = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in weights.items():
            contribs[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: (1 - damping) / len(nodes) + damping * contribs[node]
            for node in nodes
        }
    return scores


def test_long_chains_stars_and_cycles_each_form_one_component(spark):
    chain = random.Random(1).sample(range(40), 40)
    star = [(150, leaf) for leaf in range(100, 200)]
    edges = [
        *pairwise(chain),
        *star,
        (300, 301),
        (301, 302),
        (302, 300),
        (302, 300),
        (400, 400),
    ]
    roots_df = connected_components(create_df(spark, "source int, target int", edges))
    components = [range(40), range(100, 200), range(300, 303)]
    assert_same_rows(
        rows(roots_df), [(node, nodes[0]) for nodes in components for node in nodes[1:]]
    )


def test_connected_components_spreads_hub_edges_across_partitions(spark, monkeypatch):
    partition_shares = []

    def salted_lookup_spy(*args):
        joined_df = salted_lookup(*args)
        partition_shares.append(get_largest_partition_share(joined_df))
        return joined_df

    monkeypatch.setattr(graphs, "salted_lookup", salted_lookup_spy)
    star_df = spark.range(2000).selectExpr("1000L AS source", "id AS target")
    no_aqe_conf = {"spark.sql.adaptive.enabled": "false", HOT_KEY_ROWS_SETTING: "20"}
    with configured(spark, NO_BROADCAST_CONF | no_aqe_conf):
        roots = rows(connected_components(star_df))
    assert_same_rows(roots, [(node, 0) for node in range(1, 2000)])
    assert max(partition_shares) < 0.3


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_pagerank_redistributes_dangling_and_isolated_node_scores_evenly(
    spark, iterations
):
    nodes = ["source", "a", "b", "dead end", "lone"]
    weights = {("source", "a"): 1, ("a", "b"): 3, ("a", "dead end"): 1, ("b", "a"): 2}
    nodes_df = create_df(spark, "node string", [(node,) for node in nodes])
    edges = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = create_df(spark, "source string, target string, weight long", edges)
    expected = reference_pagerank(nodes, weights, 0.7, iterations)
    assert_same_rows(
        rows(pagerank(nodes_df, edges_df, 0.7, iterations)), expected.items()
    )


def test_track_pagerank_matches_reference_power_iteration(spark, sample_dir):
    sessions = [
        [listen.track for listen in listens]
        for listens in plain_sessions(sample_dir).values()
    ]
    transitions = Counter(
        pair for tracks in sessions for pair in pairwise(tracks) if pair[0] != pair[1]
    )
    expected = reference_pagerank(set().union(*sessions), transitions, 0.85, 20)
    assert_same_rows(rows(track_pagerank(spark, sample_dir)), expected.items())


def test_detects_planted_communities_despite_account_looping_between_them(
    spark, tmp_path
):
    planted = [{f"{genre}{i}" for i in range(5)} for genre in ("folk", "jazz", "punk")]
    sessions = [
        (f"fan{fan}", pair)
        for members in planted
        for pair in combinations(members, 2)
        for fan in (1, 2)
    ]
    sessions += [("looper", ("folk0", "jazz0") * 40), ("hermit", ("alone", None))]
    listens = [
        raw_listen(
            user, 5000 * session_idx + offset, f"track of {artist}", artist=artist
        )
        for session_idx, (user, artists) in enumerate(sessions)
        for offset, artist in enumerate(artists)
    ]
    artists = rows(artist_communities(spark, write_tables(tmp_path, listens=listens)))

    actual = defaultdict(set)
    for artist in artists:
        actual[artist.community_id].add(artist.artist_id)
    assert actual == {
        "folk0": planted[0],
        "jazz0": planted[1],
        "punk0": planted[2],
        "alone": {"alone"},
    }
    shares = {artist.artist_id: artist.inside_share for artist in artists}
    assert (shares["folk0"], shares["punk0"], shares["alone"]) == (
        pytest.approx(8 / 9),
        1,
        None,
    )


def test_node_moves_converge_to_local_modularity_optimum(spark):
    rng = random.Random(3)
    pairs = combinations(range(90), 2)
    edges = [
        (a, b, 1) for a, b in pairs if rng.random() < (0.4 if a % 3 == b % 3 else 0.06)
    ]
    edges_df = symmetrize_edges(
        create_df(spark, "source long, target long, weight long", edges)
    )
    penalty = 1 / (2 * len(edges))
    with patch.object(communities, "_assess", wraps=communities._assess) as assess_spy:
        assignments_df = communities._move_nodes(
            edges_df, penalty, least_gain=1e-6, seed=0
        )
    assert assess_spy.call_count > 7

    assignments = rows(assignments_df)
    community_by_node = {row.node: row.community for row in assignments}
    volumes = Counter()
    edge_counts = Counter()
    for source, target, _ in rows(edges_df):
        volumes[community_by_node[source]] += 1
        edge_counts[source, community_by_node[target]] += 1
    for row in assignments:
        volumes_without_node = volumes - Counter({row.community: row.degree})
        gains = {
            c: edge_counts[row.node, c] - penalty * row.degree * volumes_without_node[c]
            for c in volumes
        }
        assert gains[row.community] >= max(0, *gains.values()) - 1e-6
