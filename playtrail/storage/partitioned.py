"""Partitioned Parquet tables that are updated incrementally by a single writer.

Tables are plain folders readable with ``spark.read.parquet``. A write touches only the affected
partitions, and no data is lost if the job fails mid-write.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, pmod, trunc, when, xxhash64
from pyspark.sql.types import StructType

from playtrail.functions.times import utc_date
from playtrail.settings import EARLIEST_LISTEN, LATEST_LISTEN
from playtrail.storage import folders

_APPEND, _REPLACE = "append", "replace"


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column name and the expression that computes its value."""

    name: str
    value: Column


def by_day(time: str) -> Partitioning:
    """Partition by the UTC date of a column. Partition values sort chronologically."""
    return Partitioning("day", _clamp_date(time).cast("string"))


def by_month(time: str) -> Partitioning:
    """Partition by the UTC month of a column. Partition values sort chronologically."""
    return Partitioning("month", trunc(_clamp_date(time), "month").cast("string"))


def hash_partitioning(key_col: str, num_shards: int) -> Partitioning:
    """Hash-partition on ``key_col`` to spread keys evenly across a fixed number of shards."""
    return Partitioning("shard", pmod(xxhash64(key_col), num_shards).cast("string"))


def _clamp_date(time: str) -> Column:
    """Clamp dates to the valid range so bad timestamps cannot create thousands of partitions."""
    day = utc_date(time)
    min_date = lit(EARLIEST_LISTEN)
    max_date = lit(LATEST_LISTEN)
    return when(day < min_date, min_date).when(day > max_date, max_date).otherwise(day)


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned Parquet table. ``schema`` excludes the partition column."""

    spark: SparkSession
    path: str
    schema: str
    partitioning: Partitioning

    def partitions(self) -> list[str]:
        """List the table's existing partition values."""
        return self._partitions_in(self.path)

    def partition_sizes(self, df: DataFrame) -> dict[str, int]:
        """Return the row count for each partition value in ``df``."""
        return dict(df.groupBy(self.partitioning.value).count().collect())

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table or only ``partitions``, skipping file listing for the others."""
        existing = set(self.partitions())
        selected = existing if partitions is None else existing.intersection(partitions)
        if not selected:
            return self._no_rows()
        reader = self.spark.read.schema(self._full_schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder_of, sorted(selected))).drop(
            self.partitioning.name
        )

    def create(self, df: DataFrame) -> None:
        """Write the table's initial data."""
        self._writer(df).option("partitionOverwriteMode", "static").parquet(self.path)

    def append(self, df: DataFrame) -> None:
        """Append rows as new files. Not atomic: an interrupted write may leave partial data."""
        self._writer(df).mode("append").parquet(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``. Retry the write if it is interrupted."""
        self._writer(df).option("partitionOverwriteMode", "dynamic").parquet(self.path)

    @property
    def _full_schema(self) -> str:
        return f"{self.schema}, {self.partitioning.name} string"

    def _folder_of(self, partition: str) -> str:
        return folders.join_path(self.path, f"{self.partitioning.name}={partition}")

    def _partitions_in(self, path: str) -> list[str]:
        prefix = f"{self.partitioning.name}="
        names = folders.list_names(self.spark, path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _no_rows(self) -> DataFrame:
        return self.spark.range(1).limit(0).to(StructType.fromDDL(self.schema))

    def _writer(self, df: DataFrame, *subpartition_cols: str) -> DataFrameWriter:
        """Build a rebalanced writer: one file per small partition, many tasks per large one."""
        partition_col = self.partitioning.name
        rebalanced_df = df.withColumn(partition_col, self.partitioning.value).hint(
            "rebalance", partition_col
        )
        return rebalanced_df.write.partitionBy(partition_col, *subpartition_cols).mode(
            "overwrite"
        )


class BatchLog(PartitionedTable):
    """A table appended to in named batches. Its schema must end with ``batch string``."""

    def add(self, df: DataFrame, batch_id: str) -> None:
        """Write a batch to its own subpartitions. A retry overwrites the previous attempt."""
        writer = self._writer(df.withColumn("batch", lit(batch_id)), "batch")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)


class StagedTable(PartitionedTable):
    """A table for read-modify-write updates, which must never be left partially applied.

    New data is fully written to a sibling staging folder first. If publishing is interrupted, it
    resumes from staging on the next access. Use :meth:`append` to add batches to large tables;
    :meth:`replace` writes the data twice and is best suited to small tables and compaction.
    """

    def partitions(self) -> list[str]:
        self._publish_pending()
        return super().partitions()

    def replace(self, partitions: Iterable[str], df: DataFrame) -> None:
        """Replace the entire contents of ``partitions`` with ``df``."""
        self._commit(df, " ".join([_REPLACE, *partitions]))

    def append(self, df: DataFrame) -> None:
        """Append rows as new files in an all-or-nothing commit. The data is written only once."""
        self._commit(df, _APPEND)

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> list[str]:
        """Upsert ``df`` on ``key_cols`` and return the affected partitions.

        The key columns must be non-null and must determine the partition.
        """
        affected_partitions = list(self.partition_sizes(df))
        if affected_partitions:
            unchanged_df = self.read(affected_partitions).join(
                df, list(key_cols), "left_anti"
            )
            self.replace(affected_partitions, df.unionByName(unchanged_df))
        return affected_partitions

    @property
    def _pending_rows(self) -> str:
        return folders.join_path(folders.sibling_path(self.path, ".pending"), "rows")

    @property
    def _pending_note(self) -> str:
        return folders.join_path(
            folders.sibling_path(self.path, ".pending"), "partitions"
        )

    def _commit(self, df: DataFrame, manifest: str) -> None:
        self._publish_pending()
        self._writer(df).option("partitionOverwriteMode", "static").parquet(
            self._pending_rows
        )
        folders.write_text_file(self.spark, self._pending_note, manifest + "\n")
        self._publish_pending()

    def _publish_pending(self) -> None:
        manifest = folders.read_text_file(self.spark, self._pending_note) or ""
        # A trailing newline confirms that the commit manifest was fully written.
        if not manifest.endswith("\n"):
            return
        operation, *replaced_partitions = manifest.split()
        staging_table = PartitionedTable(
            self.spark, self._pending_rows, self.schema, self.partitioning
        )
        if operation == _APPEND:
            for partition in staging_table.partitions():
                folders.move_files(
                    self.spark,
                    staging_table._folder_of(partition),
                    self._folder_of(partition),
                )
        else:
            self._swap_in(staging_table, replaced_partitions)
        folders.write_text_file(self.spark, self._pending_note)

    def _swap_in(
        self, staging_table: PartitionedTable, replaced_partitions: list[str]
    ) -> None:
        staged_df = self.spark.read.schema(self._full_schema).parquet(
            staging_table.path
        )
        writer = staged_df.write.partitionBy(self.partitioning.name).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
        for stale_partition in set(replaced_partitions).difference(
            staging_table.partitions()
        ):
            if folders.exists(self.spark, self._folder_of(stale_partition)):
                self._no_rows().write.mode("overwrite").parquet(
                    self._folder_of(stale_partition)
                )
