"""The three stages of the chart pipeline: validate, compute and publish.

Stages exchange data only through the filesystem, so a scheduler can run each in a separate
process. In strict mode a failed check aborts the stage before it writes; otherwise it is only logged.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from playtrail.operators.songs import chart_order, top_songs
from playtrail.operators.spans import prefilter_by_users
from playtrail.plans.longest import top_session_listens
from playtrail.quality import suites
from playtrail.quality.checks import enforce_suites
from playtrail.schemas import LISTENS, USER_PROFILES, Table
from playtrail.settings import DEFAULT_CHART_CONFIG, ChartRules
from playtrail.sources.listens import typed_listens
from playtrail.sources.profiles import parse_profiles
from playtrail.sources.tables import is_parquet, locate, read_path
from playtrail.storage import folders, tsv
from playtrail.storage.scratch import materialize, create_scratch_folder

logger = logging.getLogger(__name__)

TOP_SESSIONS_SCHEMA = (
    "session_id string, user_id string, start_time timestamp, track_id string, "
    "track_name string, tracks_count bigint"
)
PROFILES_SCHEMA = "user_id string, country string"

# Appended to the result directory's name to form the path of its copy.
RESULT_COPY_SUFFIX = ".tsv.dir"


@dataclass(frozen=True)
class Inputs:
    """The raw listens and profiles of a run, read from ``data_dir`` unless a path is overridden.

    Each is loaded lazily, once, by the first stage that needs it.
    """

    spark: SparkSession = field(repr=False)
    data_dir: str | None = None
    listens_path: str | None = None
    profiles_path: str | None = None
    form: tsv.ExportFormat = tsv.DEFAULT_EXPORT_FORMAT

    @cached_property
    def listens(self) -> DataFrame:
        return read_path(self.spark, self.path(LISTENS), LISTENS, self.form)

    @cached_property
    def profiles(self) -> DataFrame:
        return read_path(self.spark, self.path(USER_PROFILES), USER_PROFILES, self.form)

    def path(self, table: Table) -> str:
        """Resolve the path of the listens or profiles table, raising if it does not exist."""
        override_path = self.listens_path if table is LISTENS else self.profiles_path
        if override_path and not folders.exists(self.spark, override_path):
            raise FileNotFoundError(f"{override_path} does not exist")
        return override_path or locate(self.spark, self.data_dir, table)

    def for_several_scans(self) -> Inputs:
        """Return the inputs with text listens staged as Parquet, so they are parsed only once."""
        if is_parquet(self.spark, self.path(LISTENS)):
            return self
        path = folders.join_path(
            create_scratch_folder(self.spark, "listens"), "listens.parquet"
        )
        self.listens.select(*LISTENS.required).write.parquet(path)
        return replace(self, listens_path=path)


@dataclass(frozen=True)
class Outputs:
    """The output directories of the pipeline stages."""

    top_sessions_dir: str
    profiles_dir: str
    result_dir: str

    def __post_init__(self) -> None:
        for name, path in vars(self).items():
            if not path:
                raise ValueError(f"{name} must be given")

    @classmethod
    def under(cls, output_dir: str) -> Outputs:
        """Return the three directories with their default names under ``output_dir``."""
        names = ("top_sessions", "profiles", "top_songs")
        return cls(*(folders.join_path(output_dir, name) for name in names))


def validate(inputs: Inputs, *, strict: bool = False) -> DataFrame:
    """Run data quality checks on all raw listens and profiles and return the report."""
    listens_suite = suites.build_listens_suite(typed_listens(inputs.listens))
    return enforce_suites(
        listens_suite,
        suites.build_profiles_suite(parse_profiles(inputs.profiles)),
        strict=strict,
    )


def compute(
    inputs: Inputs,
    outputs: Outputs,
    *,
    rules: ChartRules = DEFAULT_CHART_CONFIG,
    strict: bool = False,
    check_input: bool = True,
) -> None:
    """Validate both inputs, then write the two intermediate datasets that :func:`publish` reads.

    Disable ``check_input`` to save a scan when :func:`validate` has just run.
    """
    inputs = inputs.for_several_scans()
    if check_input:
        validate(inputs, strict=strict)
    sessions_dir = outputs.top_sessions_dir
    compute_top_sessions(
        inputs, sessions_dir, rules=rules, strict=strict, check_input=False
    )
    prepare_profiles(inputs, outputs.profiles_dir, check_input=False)


def compute_top_sessions(
    inputs: Inputs,
    output_dir: str,
    *,
    rules: ChartRules = DEFAULT_CHART_CONFIG,
    strict: bool = False,
    check_input: bool = True,
) -> None:
    """Write the listens of the longest sessions as TSV, overwriting ``output_dir``."""
    inputs = inputs.for_several_scans()
    if check_input:
        enforce_suites(
            suites.build_listens_suite(typed_listens(inputs.listens)), strict=strict
        )
    listens = materialize(top_session_listens(inputs.listens, rules))
    enforce_suites(
        suites.build_top_sessions_suite(listens, rules.top_sessions), strict=strict
    )
    tsv.write_tsv(listens, output_dir)
    logger.info("Wrote the listens of the longest sessions to %s", output_dir)


def prepare_profiles(
    inputs: Inputs, output_dir: str, *, strict: bool = False, check_input: bool = True
) -> None:
    """Write the user and country of every profile row as TSV, overwriting ``output_dir``."""
    profiles = parse_profiles(inputs.profiles)
    if check_input:
        enforce_suites(suites.build_profiles_suite(profiles), strict=strict)
    tsv.write_tsv(profiles, output_dir)
    logger.info("Wrote the profiles to %s", output_dir)


def publish(
    spark: SparkSession,
    outputs: Outputs,
    *,
    rules: ChartRules = DEFAULT_CHART_CONFIG,
    strict: bool = False,
) -> DataFrame:
    """Rank songs from the compute stage's output, write the chart and its copy, and return it."""
    for path in (outputs.top_sessions_dir, outputs.profiles_dir):
        if not folders.exists(spark, path):
            raise FileNotFoundError(
                f"{path} does not exist; run the compute stage first"
            )
    listens = tsv.read_tsv(spark, outputs.top_sessions_dir, TOP_SESSIONS_SCHEMA)
    profiles = tsv.read_tsv(spark, outputs.profiles_dir, PROFILES_SCHEMA)
    enforce_suites(*suites.build_chart_input_suites(listens, profiles), strict=strict)

    listener_profiles = prefilter_by_users(profiles, listens)
    # The materialized chart is small, so use one partition to validate and sort without a shuffle.
    chart = materialize(
        top_songs(listens, listener_profiles, rules.top_songs)
    ).coalesce(1)
    enforce_suites(suites.build_chart_suite(chart, rules.top_songs), strict=strict)
    for path in (
        outputs.result_dir,
        folders.sibling_path(outputs.result_dir, RESULT_COPY_SUFFIX),
    ):
        tsv.write_report(chart, path, chart_order())
    logger.info("Published the chart in %s", outputs.result_dir)
    return chart.orderBy(*chart_order())
