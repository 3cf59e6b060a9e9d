"""Split a table of changes into batches and track which ones have completed."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from playtrail.functions.aggregates import content_digest
from playtrail.storage import folders
from playtrail.storage.partitioned import PartitionedTable, Partitioning
from playtrail.storage.scratch import create_scratch_folder, scratch_scope

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Progress:
    """Track a job's completed steps with one empty marker file per step in ``folder``."""

    spark: SparkSession
    folder: str

    def run_once(
        self, step: str, apply_fn: Callable[[DataFrame], None], df: DataFrame
    ) -> None:
        """Call ``apply_fn`` on ``df`` unless a previous run completed this step."""
        if folders.exists(self.spark, folders.join_path(self.folder, step)):
            logger.info("Skipping %s, which is done", step)
            return
        with scratch_scope():
            apply_fn(df)
        self._note_finished(step)

    def run_batches(
        self,
        apply_fn: Callable[[DataFrame], None],
        changes: DataFrame,
        batch_key: Column,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Call ``apply_fn`` on each pending batch of ``changes``, ordered by batch name.

        A batch is identified by its name and content digest, so it is reprocessed if its rows
        change. Pending batches are staged in a single pass to avoid scanning ``changes`` once per
        batch. ``prefilter`` can drop no-op rows before they are staged.
        """
        batch_name = batch_key.cast("string")
        staging_table = PartitionedTable(
            self.spark,
            folders.join_path(create_scratch_folder(self.spark, "batches"), "rows"),
            changes.schema.toDDL(),
            Partitioning("batch_name", batch_name),
        )
        completed_steps = set(folders.list_names(self.spark, self.folder))
        digests = (
            changes.groupBy(batch_name).agg(content_digest(changes.columns)).collect()
        )
        pending_steps = {
            batch: step
            for batch, digest in sorted(digests)
            if (step := f"batch-{batch}-of-{digest}") not in completed_steps
        }
        if pending_steps:
            staging_table.create(
                prefilter(changes.where(batch_name.isin(*pending_steps)))
            )
        for batch, step in pending_steps.items():
            self.run_once(step, apply_fn, staging_table.read([batch]))

    def _note_finished(self, step: str) -> None:
        folders.write_text_file(self.spark, folders.join_path(self.folder, step))
