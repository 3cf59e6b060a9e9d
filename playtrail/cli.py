"""Command-line interface for the chart pipeline and its stages, streaming jobs and queries."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields

from pyspark.sql import DataFrame, SparkSession

from playtrail import queries
from playtrail.jobs import chart_run, stages
from playtrail.jobs.stages import Inputs, Outputs
from playtrail.operators.songs import summarize_chart, select_headline_songs
from playtrail.quality.checks import QualityError
from playtrail.session import build_session
from playtrail.settings import DEFAULT_CHART_CONFIG, ChartRules
from playtrail.sources.profiles import read_user_countries
from playtrail.sources.tables import write_table
from playtrail.storage import folders
from playtrail.storage.tsv import ExportFormat
from playtrail.streaming.feed import catch_up, run_streaming_job, read_deliveries
from playtrail.streaming.ingest import ListenIngest, QualityMonitor
from playtrail.streaming.sessions import LiveSessions, LiveTopSongs
from playtrail.streaming.windows import HourlyCountryPlays, TrendingTracks

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], None]

_STREAM_JOBS = {
    "ingest": ListenIngest,
    "quality": QualityMonitor,
    "sessions": LiveSessions,
    "top-songs": LiveTopSongs,
    "hourly-plays": HourlyCountryPlays,
    "trending": TrendingTracks,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("playtrail").setLevel(logging.INFO)
    try:
        options.execute(spark or build_session(f"playtrail {options.command}"), options)
    except (QualityError, FileNotFoundError, ValueError) as error:
        logger.error("%s", error)
        return 1
    return 0


def run(spark: SparkSession, options: Namespace) -> None:
    """Validate, compute and publish. Resumes a stopped run."""
    inputs = _build_inputs(spark, options)
    outputs = _build_outputs(options)
    _show_top_songs(
        chart_run.run(
            inputs, outputs, rules=_build_chart_rules(options), strict=options.strict
        )
    )


def validate(spark: SparkSession, options: Namespace) -> None:
    """Check the raw listens and profiles."""
    stages.validate(_build_inputs(spark, options), strict=options.strict).show(
        truncate=False
    )


def compute(spark: SparkSession, options: Namespace) -> None:
    """Write the listens of the longest sessions, and the profiles."""
    inputs = _build_inputs(spark, options)
    outputs = _build_outputs(options)
    stages.compute(
        inputs, outputs, rules=_build_chart_rules(options), strict=options.strict
    )


def publish(spark: SparkSession, options: Namespace) -> None:
    """Rank and publish the songs from what compute wrote."""
    outputs = _build_outputs(options)
    _show_top_songs(
        stages.publish(
            spark, outputs, rules=_build_chart_rules(options), strict=options.strict
        )
    )


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a query by name and show the head of its result."""
    query_fn = getattr(queries, options.name)
    args = [spark, options.data_dir]
    if "output_dir" in inspect.signature(query_fn).parameters:
        args.append(options.output_dir)
    result = query_fn(*args)
    if options.output_dir:
        result = write_table(
            result, folders.join_path(options.output_dir, f"{options.name}.parquet")
        )
    result.show(truncate=60)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the deliveries that land in a folder."""
    job_cls = _STREAM_JOBS[options.job]
    args = [spark, options.output_dir]
    if job_cls is HourlyCountryPlays:
        args.append(read_user_countries(spark, options.data_dir))
    job = job_cls(*args)
    deliveries = read_deliveries(spark, options.inbox)
    if options.every_seconds:
        run_streaming_job(
            job, deliveries, options.every_seconds, options.state_partitions
        )
    else:
        catch_up(job, deliveries, options.state_partitions)


def _show_top_songs(chart: DataFrame) -> None:
    summarize_chart(chart).drop("top_five").show()
    select_headline_songs(chart).show(truncate=False)


def _build_inputs(spark: SparkSession, options: Namespace) -> Inputs:
    export_format = ExportFormat(
        header=not options.no_header, quoting=not options.no_quoting
    )
    return Inputs(
        spark, options.data_dir, options.listens, options.profiles, export_format
    )


def _build_outputs(options: Namespace) -> Outputs:
    defaults = asdict(Outputs.under(options.output_dir)) if options.output_dir else {}
    names = (field.name for field in fields(Outputs))
    return Outputs(*(getattr(options, name) or defaults.get(name) for name in names))


def _build_chart_rules(options: Namespace) -> ChartRules:
    return ChartRules(options.gap_seconds, options.top_sessions, options.top_songs)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="playtrail", description="Listening-session analytics")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(command: Command) -> ArgumentParser:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__, help=help_text, description=help_text
        )
        subparser.set_defaults(execute=command)
        return subparser

    for stage in (run, validate, compute, publish):
        add = add_command(stage).add_argument
        add("--strict", action="store_true", help="stop when a check fails")
        if stage is not publish:
            add(
                "--data-dir",
                help="folder that holds the tables listens and user_profiles",
            )
            add("--listens", help="path of the listens, if they are elsewhere")
            add("--profiles", help="path of the profiles, if they are elsewhere")
            add(
                "--no-header",
                action="store_true",
                help="text files start with their first row",
            )
            add(
                "--no-quoting",
                action="store_true",
                help="read quotes as ordinary characters",
            )
        if stage is not validate:
            add(
                "--output-dir",
                help="parent of the three folders below, where they are not named",
            )
            add(
                "--top-sessions-dir",
                help="folder for the listens of the longest sessions",
            )
            add("--profiles-dir", help="folder for the users' countries")
            add("--result-dir", help="folder for the chart")
            add("--gap-seconds", type=int, default=DEFAULT_CHART_CONFIG.gap_seconds)
            add("--top-sessions", type=int, default=DEFAULT_CHART_CONFIG.top_sessions)
            add("--top-songs", type=int, default=DEFAULT_CHART_CONFIG.top_songs)

    add = add_command(query).add_argument
    add("name", choices=queries.__all__, metavar="NAME", help="one of: %(choices)s")
    add("--data-dir", required=True, help="folder that holds the input tables")
    add(
        "--output-dir",
        help="folder for the result and for any tables that the query keeps",
    )

    add = add_command(stream).add_argument
    add("job", choices=_STREAM_JOBS)
    add(
        "--inbox",
        required=True,
        help="folder in which deliveries land as Parquet files",
    )
    add(
        "--output-dir",
        required=True,
        help="folder for the job's tables and checkpoints",
    )
    add(
        "--data-dir", help="folder that holds the table user_profiles, for hourly-plays"
    )
    add(
        "--every-seconds",
        type=int,
        help="keep running; by default the job stops when caught up",
    )
    add(
        "--state-partitions",
        type=int,
        help="partitions of the job's state, fixed at first start",
    )
    return parser
