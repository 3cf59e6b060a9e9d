"""Data quality reports for the intermediate and output tables of a chart run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from playtrail.operators.copies import count_copies
from playtrail.operators.ranking import top_n_rows
from playtrail.operators.songs import chart_order, aggregate_song_audience
from playtrail.plans.longest import top_session_listens
from playtrail.quality import suites
from playtrail.quality.checks import enforce_suites, build_combined_report
from playtrail.schemas import LISTENS, SONG_KEY
from playtrail.settings import DEFAULT_CHART_CONFIG, TOP_SONGS, ChartRules
from playtrail.sources.listens import read_listens, typed_listens
from playtrail.sources.profiles import read_profiles
from playtrail.sources.tables import read_table
from playtrail.storage.scratch import materialize


def top_session_quality_report(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: ChartRules = DEFAULT_CHART_CONFIG,
    strict: bool = False,
) -> DataFrame:
    """Validate the listens in the longest sessions. Strict mode raises on error-level failures."""
    listens = top_session_listens(read_table(spark, data_dir, LISTENS), rules)
    suite = suites.build_top_sessions_suite(listens, rules.top_sessions)
    return enforce_suites(suite, strict=strict).drop("suite")


def chart_input_quality_report(
    spark: SparkSession, data_dir: str, *, rules: ChartRules = DEFAULT_CHART_CONFIG
) -> DataFrame:
    """Report the checks that the publish stage runs on its two inputs before ranking songs."""
    listens = top_session_listens(read_table(spark, data_dir, LISTENS), rules)
    input_suites = suites.build_chart_input_suites(
        listens, read_profiles(spark, data_dir)
    )
    return build_combined_report(input_suites).drop("severity")


def results_quality_report(
    spark: SparkSession, data_dir: str, *, top_songs: int = TOP_SONGS
) -> DataFrame:
    """Validate the full all-time chart (scope ``all``) and its top songs (scope ``top``)."""
    listens = read_listens(spark, data_dir, ("user_id", *SONG_KEY))
    songs = materialize(
        listens.groupBy(*SONG_KEY).agg(
            count("*").alias("plays"), count_distinct("user_id").alias("distinct_users")
        )
    )
    full_suite = suites.build_chart_suite(songs, None, "all")
    top_suite = suites.build_chart_suite(
        top_n_rows(songs, chart_order(), top_songs), top_songs, "top"
    )
    return (
        build_combined_report([full_suite, top_suite])
        .withColumnRenamed("suite", "scope")
        .drop("severity")
    )


def chart_play_accounting(
    spark: SparkSession, data_dir: str, *, rules: ChartRules = DEFAULT_CHART_CONFIG
) -> DataFrame:
    """Return the play count after each step from export to chart, for reconciliation.

    Only the profile join can increase the count, which happens when a user has multiple profiles.
    """
    raw = read_table(spark, data_dir, LISTENS)
    play_counts = materialize(
        count_copies(top_session_listens(raw, rules).select("user_id", *SONG_KEY))
    )
    songs = materialize(
        aggregate_song_audience(play_counts, read_profiles(spark, data_dir))
    )
    totals = {
        "exported": raw.agg(count("*")),
        "with_track_id": typed_listens(raw, ["track_id"]).agg(count("track_id")),
        "in_top_sessions": play_counts.agg(F.sum("copies")),
        "with_profiles": songs.agg(F.sum("plays")),
        "on_chart": top_n_rows(songs, chart_order(), rules.top_songs).agg(
            F.sum("plays")
        ),
    }
    steps = (
        total.select(lit(step_no), lit(step), "*").toDF("step_no", "step", "plays")
        for step_no, (step, total) in enumerate(totals.items(), start=1)
    )
    return reduce(DataFrame.unionByName, steps).fillna({"plays": 0})
