"""Tests for model output shape on edge-case data and accuracy on held-out listens."""

import math
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from itertools import islice, pairwise

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from playtrail import queries
from playtrail.settings import TRAINING_CUTOFF
from tests.support import (
    assert_same_rows,
    complete_listens,
    get_reference_countries,
    plain_sessions,
    raw_listen,
    rows,
    write_tables,
)

CUTOFF = datetime.combine(TRAINING_CUTOFF, time())
PREDICTION_QUERIES = [
    "forecast_daily_sessions",
    "predict_listener_churn",
    "predict_next_track",
    "recommend_artists",
]


def collect_ranked_lists(df):
    """Check the ranking of (key, rank, item, score) rows and return the item set for each key."""
    entries_by_key = defaultdict(list)
    for key, *entry in sorted(rows(df)):
        entries_by_key[key].append(entry)
    for ranks, items, scores in (zip(*entries) for entries in entries_by_key.values()):
        assert ranks == tuple(range(1, len(set(items)) + 1))
        assert all(map(math.isfinite, scores)) and list(scores) == sorted(
            scores, reverse=True
        )
    return {
        key: {item for _, item, _ in entries} for key, entries in entries_by_key.items()
    }


class TestGapMixture:
    @staticmethod
    def plain_fit(data_dir):
        listen_pairs = pairwise(complete_listens(data_dir))
        gaps = [
            (b.time - a.time).total_seconds()
            for a, b in listen_pairs
            if a.user == b.user
        ]
        log_gaps = np.log([[gap] for gap in gaps if gap > 0])
        weights = np.full(2, 0.5)
        means = np.log([240, 86_400])
        variances = np.ones(2)
        for _ in range(20):
            log_density = np.log(weights / np.sqrt(variances)) - (
                log_gaps - means
            ) ** 2 / (2 * variances)
            posteriors = np.exp(
                log_density - np.logaddexp.reduce(log_density, axis=1, keepdims=True)
            )
            soft_counts = posteriors.sum(axis=0)
            weights = soft_counts / len(log_gaps)
            means = (posteriors * log_gaps).sum(axis=0) / soft_counts
            variances = np.maximum(
                (posteriors * (log_gaps - means) ** 2).sum(axis=0) / soft_counts, 0.0001
            )
        return zip(
            ["within", "between"],
            weights,
            means,
            np.sqrt(variances),
            [len(log_gaps)] * 2,
        )

    def test_matches_reference_fit(self, spark, odd_dir):
        components = rows(queries.fit_session_gap_mixture(spark, odd_dir))
        assert_same_rows(components, self.plain_fit(odd_dir))

    def test_variance_is_floored_for_identical_gaps(self, spark, tmp_path):
        data_dir = write_tables(
            tmp_path, listens=[raw_listen("u", 200 * n, "t") for n in range(9)]
        )
        components = rows(queries.fit_session_gap_mixture(spark, data_dir))
        assert_same_rows(components, self.plain_fit(data_dir))
        assert [component.log_stddev for component in components] == [0.01, 0.01]


class TestNextTrack:
    @staticmethod
    def guesses(spark, data_dir):
        known_tracks = {
            listen.track
            for listen in complete_listens(data_dir)
            if listen.time < CUTOFF
        }
        predictions = collect_ranked_lists(queries.predict_next_track(spark, data_dir))
        assert predictions.keys() == known_tracks
        assert all(
            len(tracks) == min(5, len(known_tracks)) and tracks <= known_tracks
            for tracks in predictions.values()
        )
        return predictions

    def test_predicts_five_known_tracks_for_each_known_track(self, spark, odd_dir):
        assert self.guesses(spark, odd_dir)

    def test_top_five_hit_rate_meets_threshold(self, spark, large_dir):
        predictions = self.guesses(spark, large_dir)
        hits = [
            next_listen.track in predictions[listen.track]
            for listens in plain_sessions(large_dir).values()
            for listen, next_listen in pairwise(listens)
            if listen.track in predictions and next_listen.time >= CUTOFF
        ]
        assert len(hits) >= 1000 and np.mean(hits) >= 0.3


class TestRecommendations:
    @staticmethod
    def artists_by_user(data_dir, is_training):
        user_artists = defaultdict(set)
        for listen in complete_listens(data_dir):
            if listen.artist and (listen.time < CUTOFF) == is_training:
                user_artists[listen.user].add(listen.artist)
        return user_artists

    def advice(self, spark, data_dir):
        training_artists = self.artists_by_user(data_dir, is_training=True)
        known_artists = set().union(*training_artists.values())
        recommendations = collect_ranked_lists(
            queries.recommend_artists(spark, data_dir)
        )
        assert recommendations.keys() == {
            user for user in training_artists if training_artists[user] != known_artists
        }
        for user, artists in recommendations.items():
            assert artists <= known_artists and artists.isdisjoint(
                training_artists[user]
            )
            assert len(artists) == min(
                10, len(known_artists) - len(training_artists[user])
            )
        return recommendations

    def test_recommends_all_unplayed_artists_in_small_catalog(self, spark, tmp_path):
        user_artists = {f"u{number}": ["a", f"a{number % 4}"] for number in range(20)}
        user_artists |= {"all": ["a", "a0", "a1", "a2", "a3"], "none": [None]}
        listens = [
            raw_listen(u, 0, "t", artist=artist)
            for u in user_artists
            for artist in user_artists[u]
        ]
        assert len(self.advice(spark, write_tables(tmp_path, listens=listens))) == 20

    def test_personalizes_recommendations_with_few_users(self, spark, tmp_path):
        user_artists = {
            "ann": "abc",
            "bo": "ab",
            "cy": "xyz",
            "dee": "xy",
            "ed": "xyz",
            "flo": "ax",
        }
        listens = [
            raw_listen(u, 0, "t", artist=artist)
            for u in user_artists
            for artist in user_artists[u]
        ]
        recommendations = rows(
            queries.recommend_artists(spark, write_tables(tmp_path, listens=listens))
        )
        top_artist_by_user = {
            row.user_id: row.artist_id for row in recommendations if row.rec_rank == 1
        }
        assert (top_artist_by_user["bo"], top_artist_by_user["dee"]) == ("c", "z")

    def test_outperforms_popularity_baseline(self, spark, large_dir):
        recommendations = self.advice(spark, large_dir)
        training_artists, holdout_artists = (
            self.artists_by_user(large_dir, is_training)
            for is_training in (True, False)
        )
        listener_counts = Counter(
            artist for artists in training_artists.values() for artist in artists
        )
        ranked_artists = sorted(
            listener_counts, key=lambda artist: (-listener_counts[artist], artist)
        )
        hits = baseline_hits = 0
        for user in training_artists:
            baseline_artists = islice(
                (
                    artist
                    for artist in ranked_artists
                    if artist not in training_artists[user]
                ),
                10,
            )
            hits += not holdout_artists[user].isdisjoint(recommendations[user])
            baseline_hits += not holdout_artists[user].isdisjoint(baseline_artists)
        assert hits >= 1.2 * baseline_hits > 0


class TestEmbeddings:
    @staticmethod
    def vectors(spark, data_dir):
        play_counts = Counter(listen.track for listen in complete_listens(data_dir))
        embedding_rows = rows(queries.learn_track_embeddings(spark, data_dir))
        assert_same_rows(
            [row[:2] for row in embedding_rows],
            [row for row in play_counts.items() if row[1] >= 20],
        )
        vectors = np.array([row.embedding for row in embedding_rows])
        assert vectors.shape[1] == 32 and np.allclose(
            np.linalg.norm(vectors, axis=1), 1
        )
        return [row.track_id for row in embedding_rows], vectors

    def test_tracks_with_at_least_twenty_listens_get_unit_vectors(self, spark, odd_dir):
        assert self.vectors(spark, odd_dir)

    def test_nearest_neighbor_often_has_same_artist(self, spark, large_dir):
        tracks, vectors = self.vectors(spark, large_dir)
        track_artist_pairs = {
            (row.track, row.artist) for row in complete_listens(large_dir) if row.artist
        }
        artist_by_track = dict(sorted(track_artist_pairs, reverse=True))
        artists = np.array([artist_by_track.get(track, track) for track in tracks])
        similarity = vectors @ vectors.T
        np.fill_diagonal(similarity, -np.inf)
        assert (
            len(tracks) >= 1000
            and np.mean(artists == artists[similarity.argmax(1)]) >= 0.25
        )


class TestSegments:
    @staticmethod
    def users(spark, data_dir):
        sessions_by_user = defaultdict(list)
        for listens in plain_sessions(data_dir).values():
            sessions_by_user[listens[0].user].append(
                [listen.track for listen in listens]
            )
        expected_stats = [
            (user, len(sessions), sum(map(len, sessions)), len(set().union(*sessions)))
            for user, sessions in sessions_by_user.items()
        ]
        users = rows(queries.listener_segments(spark, data_dir))
        assert_same_rows([user[:4] for user in users], expected_stats)
        return users

    def test_users_with_identical_features_share_a_segment(self, spark, tmp_path):
        data_dir = write_tables(
            tmp_path, listens=[raw_listen(user, 0, "t") for user in "abc"]
        )
        assert len({user.segment for user in self.users(spark, data_dir)}) == 1

    def test_produces_five_compact_clusters(self, spark, large_dir):
        _, sessions, plays, tracks, segments = map(
            np.array, zip(*self.users(spark, large_dir))
        )
        features = np.column_stack(
            [np.log(sessions), np.log(plays / sessions), tracks / plays]
        )
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        assert set(segments) == set(range(5))
        centroids = np.array(
            [features[segments == segment].mean(axis=0) for segment in range(5)]
        )
        nearest_segments = (
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        assert np.mean(nearest_segments == segments) >= 0.95
        assert ((features - centroids[segments]) ** 2).sum() <= 0.45 * (
            features**2
        ).sum()


class TestChurn:
    @staticmethod
    def predictions(spark, data_dir):
        active_days = defaultdict(set)
        for listen in complete_listens(data_dir):
            if CUTOFF - timedelta(days=56) <= listen.time < CUTOFF:
                active_days[listen.user].add(listen.time.date())
        predictions = rows(queries.predict_listener_churn(spark, data_dir))
        assert_same_rows(
            [row[:2] for row in predictions],
            [(user, len(active_days[user])) for user in active_days],
        )
        assert all(0 <= row.churn_probability <= 1 for row in predictions)
        return predictions

    def test_each_recent_user_gets_a_probability(self, spark, odd_dir):
        assert self.predictions(spark, odd_dir)

    def test_meets_auc_and_calibration_thresholds(self, spark, large_dir):
        predictions = self.predictions(spark, large_dir)
        horizon = CUTOFF + timedelta(days=28)
        retained_users = {
            row.user
            for row in complete_listens(large_dir)
            if CUTOFF <= row.time < horizon
        }
        churned = np.array([row.user_id not in retained_users for row in predictions])
        probabilities = np.array([row.churn_probability for row in predictions])
        roc_auc = (
            np.sign(probabilities[churned, None] - probabilities[~churned]).mean() + 1
        ) / 2
        assert roc_auc >= 0.7
        assert abs(probabilities.mean() - churned.mean()) <= 0.1


class TestForecast:
    @staticmethod
    def forecast(spark, data_dir):
        countries = get_reference_countries(data_dir)
        training_countries = {
            countries.get(row.user)
            for row in complete_listens(data_dir)
            if row.time < CUTOFF
        }
        dates = [TRAINING_CUTOFF + timedelta(days=offset) for offset in range(14)]
        predictions = rows(queries.forecast_daily_sessions(spark, data_dir))
        assert_same_rows(
            [row[:2] for row in predictions],
            [(c, day) for c in training_countries for day in dates],
        )
        assert all(0 <= row.predicted_sessions < math.inf for row in predictions)
        return predictions

    def test_forecasts_two_weeks_per_country(self, spark, odd_dir):
        assert self.forecast(spark, odd_dir)

    def test_outperforms_seasonal_naive_baseline(self, spark, large_dir):
        countries = get_reference_countries(large_dir)
        first_listens = (listens[0] for listens in plain_sessions(large_dir).values())
        actual_counts = Counter(
            (countries.get(listen.user), listen.time.date()) for listen in first_listens
        )
        error = baseline_error = 0
        for country, day, predicted in self.forecast(spark, large_dir):
            same_weekday = TRAINING_CUTOFF + timedelta(
                days=(day - TRAINING_CUTOFF).days % 7 - 7
            )
            error += abs(predicted - actual_counts[country, day])
            baseline_error += abs(
                actual_counts[country, same_weekday] - actual_counts[country, day]
            )
        assert error <= 0.95 * baseline_error


class TestCountry:
    @staticmethod
    def predictions(spark, data_dir):
        countries = get_reference_countries(data_dir)
        users = {listen.user for listen in complete_listens(data_dir)}
        training_users = {
            user for user in users if countries.get(user) and user[-1] not in "05"
        }
        predictions = rows(queries.infer_missing_country(spark, data_dir))
        expected = [
            (user, bool(countries.get(user))) for user in users - training_users
        ]
        assert_same_rows([row[:2] for row in predictions], expected)
        training_countries = Counter(countries[user] for user in training_users)
        assert all(row.predicted_country in training_countries for row in predictions)
        return predictions, training_countries

    def test_predicts_only_countries_in_training_set(self, spark, odd_dir):
        assert self.predictions(spark, odd_dir)

    def test_predicts_null_when_training_set_is_empty(self, spark, tmp_path):
        data_dir = write_tables(tmp_path, listens=[raw_listen("u1", 0, "t")])
        assert rows(queries.infer_missing_country(spark, data_dir)) == [
            ("u1", False, None)
        ]

    def test_outperforms_majority_class_baseline(self, spark, large_dir):
        predictions, training_countries = self.predictions(spark, large_dir)
        countries = get_reference_countries(large_dir)
        holdout_rows = [row for row in predictions if row.is_holdout]
        labels = np.array([countries[row.user_id] for row in holdout_rows])
        accuracy = np.mean(labels == [row.predicted_country for row in holdout_rows])
        majority_class = max(training_countries, key=training_countries.get)
        assert (
            len(holdout_rows) >= 300
            and accuracy >= np.mean(labels == majority_class) + 0.05
        )


@pytest.mark.parametrize("name", PREDICTION_QUERIES)
def test_listens_after_cutoff_do_not_leak_into_predictions(
    spark, odd_dir, tmp_path, name
):
    listens = pq.read_table(f"{odd_dir}/listens.parquet")
    training_listens = listens.filter(pc.field("timestamp") < str(TRAINING_CUTOFF))
    profiles = pq.read_table(f"{odd_dir}/user_profiles.parquet")
    pq.write_table(training_listens, tmp_path / "listens.parquet")
    pq.write_table(profiles, tmp_path / "user_profiles.parquet")
    model = getattr(queries, name)
    assert_same_rows(rows(model(spark, str(tmp_path))), rows(model(spark, odd_dir)))
