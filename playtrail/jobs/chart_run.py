"""The restartable chart pipeline, plus a standalone job for each stage over a data directory.

Jobs write to a scratch directory when no ``output_dir`` is given.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from playtrail.jobs import stages
from playtrail.jobs.stages import PROFILES_SCHEMA, TOP_SESSIONS_SCHEMA, Inputs, Outputs
from playtrail.operators.songs import summarize_chart
from playtrail.schemas import LISTEN_LINES, LISTENS, PROFILE_LINES, USER_PROFILES
from playtrail.settings import DEFAULT_CHART_CONFIG, ChartRules
from playtrail.sources.line_archive import restore_to_scratch_folder
from playtrail.storage import folders, tsv
from playtrail.storage.scratch import create_scratch_folder

logger = logging.getLogger(__name__)


def run(
    inputs: Inputs,
    outputs: Outputs,
    *,
    rules: ChartRules = DEFAULT_CHART_CONFIG,
    strict: bool = False,
) -> DataFrame:
    """Run the validate, compute and publish stages and return the chart.

    A checkpoint file next to the result directory records completed stages. An interrupted run
    resumes from it if the inputs and settings are unchanged. The compute stage reruns if either
    intermediate directory has since been modified or deleted. A successful run clears the
    checkpoint, so the next run starts from the beginning.
    """
    checkpoint = _RunCheckpoint(inputs, outputs, rules, strict)
    if "compute" not in checkpoint.finished:
        inputs = inputs.for_several_scans()
        if "validate" not in checkpoint.finished:
            stages.validate(inputs, strict=strict)
            checkpoint.finish("validate")
        stages.compute(inputs, outputs, rules=rules, strict=strict, check_input=False)
        checkpoint.finish("compute")
    chart = stages.publish(inputs.spark, outputs, rules=rules, strict=strict)
    checkpoint.clear()
    return chart


def top_songs_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: ChartRules = DEFAULT_CHART_CONFIG,
    strict: bool = False,
) -> DataFrame:
    """Publish and return the most played songs in the longest sessions."""
    outputs = Outputs.under(output_dir or create_scratch_folder(spark, "chart"))
    return run(Inputs(spark, data_dir), outputs, rules=rules, strict=strict)


def top_songs_from_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: ChartRules = DEFAULT_CHART_CONFIG,
) -> DataFrame:
    """Run the pipeline on the archived export files, including stray quotes and malformed lines."""
    inputs = Inputs(
        spark,
        listens_path=restore_to_scratch_folder(spark, data_dir, LISTEN_LINES, LISTENS),
        profiles_path=restore_to_scratch_folder(
            spark, data_dir, PROFILE_LINES, USER_PROFILES
        ),
    )
    outputs = Outputs.under(output_dir or create_scratch_folder(spark, "chart"))
    return run(inputs, outputs, rules=rules)


def validate_inputs_job(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Validate the raw listens and profiles and return one row per check."""
    return stages.validate(Inputs(spark, data_dir), strict=strict).drop("severity")


def compute_top_sessions_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: ChartRules = DEFAULT_CHART_CONFIG,
    strict: bool = False,
) -> DataFrame:
    """Write the listens of the longest sessions and return the written rows."""
    path = Outputs.under(
        output_dir or create_scratch_folder(spark, "chart")
    ).top_sessions_dir
    stages.compute_top_sessions(
        Inputs(spark, data_dir), path, rules=rules, strict=strict
    )
    return tsv.read_tsv(spark, path, TOP_SESSIONS_SCHEMA)


def prepare_profiles_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write the user and country of every profile row and return the written rows."""
    path = Outputs.under(
        output_dir or create_scratch_folder(spark, "chart")
    ).profiles_dir
    stages.prepare_profiles(Inputs(spark, data_dir), path, strict=strict)
    return tsv.read_tsv(spark, path, PROFILES_SCHEMA)


def publish_results_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: ChartRules = DEFAULT_CHART_CONFIG,
    strict: bool = False,
) -> DataFrame:
    """Run the compute and publish stages and return a one-row summary of the chart."""
    outputs = Outputs.under(output_dir or create_scratch_folder(spark, "chart"))
    stages.compute(Inputs(spark, data_dir), outputs, rules=rules, check_input=False)
    return summarize_chart(stages.publish(spark, outputs, rules=rules, strict=strict))


class _RunCheckpoint:
    """A checkpoint file: a header with the inputs and settings, then one line per completed stage.

    Each stage's line fingerprints its output directories and is valid only while they still match.
    """

    def __init__(
        self, inputs: Inputs, outputs: Outputs, rules: ChartRules, strict: bool
    ) -> None:
        self.spark = inputs.spark
        self.path = folders.sibling_path(outputs.result_dir, ".progress")
        self.written = {
            "validate": [],
            "compute": [outputs.top_sessions_dir, outputs.profiles_dir],
        }
        input_paths = [inputs.path(table) for table in (LISTENS, USER_PROFILES)]
        self.lines = [
            repr((inputs, self._versions(input_paths), outputs, rules, strict))
        ]
        self.finished = []

        header, *stage_lines = (
            folders.read_text_file(self.spark, self.path) or ""
        ).split("\n")
        if [header] == self.lines:
            self.finished = [
                stage for stage in self.written if self._line(stage) in stage_lines
            ]
            self.lines += map(self._line, self.finished)
            logger.info(
                "Resuming a run that had finished: %s", ", ".join(self.finished)
            )

    def finish(self, stage: str) -> None:
        self.lines.append(self._line(stage))
        folders.write_text_file(self.spark, self.path, "\n".join(self.lines))

    def clear(self) -> None:
        folders.write_text_file(self.spark, self.path)

    def _line(self, stage: str) -> str:
        return repr((stage, self._versions(self.written[stage])))

    def _versions(self, paths: list[str]) -> list[str]:
        return [folders.fingerprint(self.spark, path) for path in paths]
