"""Jobs that clean the raw listening history for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from playtrail.operators.copies import collapse_duplicates
from playtrail.operators.longest import select_top_session_listens
from playtrail.operators.songs import chart_order, top_songs
from playtrail.operators.spans import find_sessions
from playtrail.quality import suites
from playtrail.quality.checks import enforce_suites
from playtrail.quality.quarantine import get_valid_listens, get_rejected_listens
from playtrail.schemas import LISTENS
from playtrail.settings import DEFAULT_CHART_CONFIG, ChartRules
from playtrail.sources.listens import read_complete_listens, read_listens
from playtrail.sources.profiles import read_user_countries
from playtrail.sources.tables import read_table, write_table
from playtrail.storage import folders, tsv
from playtrail.storage.scratch import materialize, create_scratch_folder

_EXPORTED_COLUMNS = ("user_id", "start_time", "artist_name", "track_id", "track_name")


def normalize_listens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a typed table of the listens that have a track id."""
    output_dir = output_dir or create_scratch_folder(spark, "normalize")
    return write_table(
        read_listens(spark, data_dir), folders.join_path(output_dir, "typed_listens")
    )


def export_and_reload_listens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all listens as TSV and read them back as a downstream job would."""
    export_dir = folders.join_path(
        output_dir or create_scratch_folder(spark, "export"), "exported_listens"
    )
    listens = read_listens(spark, data_dir, _EXPORTED_COLUMNS, having=())
    tsv.write_tsv(listens, export_dir)
    return tsv.read_tsv(spark, export_dir, listens.schema)


def deduplicate_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listens and count how many times each was logged."""
    listens = read_complete_listens(spark, data_dir, "track_name")
    return collapse_duplicates(listens, count("*").alias("copies"))


def top_songs_after_cleaning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: ChartRules = DEFAULT_CHART_CONFIG,
) -> DataFrame:
    """Build the main chart from valid, deduplicated listens, with one country per user.

    Writes the ``quarantine`` and ``top_songs`` directories.
    """
    output_dir = output_dir or create_scratch_folder(spark, "clean-chart")
    raw_listens = read_table(spark, data_dir, LISTENS)
    write_table(
        get_rejected_listens(raw_listens), folders.join_path(output_dir, "quarantine")
    )
    valid_listens = get_valid_listens(raw_listens)
    enforce_suites(suites.build_listens_suite(valid_listens), strict=True)

    # Duplicates affect neither sessions nor their distinct tracks, so only deduplicate top sessions.
    sessions = find_sessions(valid_listens, rules.gap_seconds)
    listens = collapse_duplicates(
        select_top_session_listens(valid_listens, sessions, rules.top_sessions)
    )

    chart = materialize(
        top_songs(listens, read_user_countries(spark, data_dir), rules.top_songs)
    )
    tsv.write_report(chart, folders.join_path(output_dir, "top_songs"), chart_order())
    return chart.orderBy(*chart_order())
