"""Exact deduplication by sorting texts and comparing adjacent rows.

Spark range-partitions the corpus on sampled boundaries, and its external sort makes equal texts
adjacent within each partition. The partition key is the text's prefix, digest, id and input
partition rather than the full text. This keeps the sample small, distributes texts with a common
prefix, and lets a huge duplicate group span many partitions, even if its rows share an id. Only a
partition's first and last runs can continue in another partition, so only those are compared again.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    desc_nulls_last,
    first,
    lit,
    lower,
    row_number,
    sha2,
    substring,
    unhex,
    when,
)

from playtrail.llm.frames import (
    ROW_KEY_TYPE,
    ascii_lower,
    filter_by_row_keys,
    row_key,
    text_or_empty,
)
from playtrail.llm.repeats import origin
from playtrail.llm.workers import prepare_workers
from playtrail.storage.scratch import materialize

KeepStrategy = Literal["smallest", "largest"]

_SPLITTER_BYTES = 32
_ID_SORT_ORDERS = {"smallest": asc_nulls_last, "largest": desc_nulls_last}
_RUN_SCHEMA = (
    f"row_key {ROW_KEY_TYPE}, digest binary, "
    "keep_id long, group_size long, kept boolean, edge long, edge_content binary"
)


def find_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Map each row of ``docs`` to the canonical row of its duplicate group.

    Texts are duplicates if they match after ASCII lowercasing; null is treated as empty. Each group
    keeps the row with the smallest or largest id, according to ``keep``, with null ids last.
    Identical rows all count towards the group size, and exactly one row per group is ``kept``.
    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised text's ``text_sha256``.
    """
    digest = lower(F.hex("digest")).alias("text_sha256")
    return _group_duplicates(docs, keep).select(
        "row_key.doc_id", "keep_id", "group_size", "kept", digest
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all their columns."""
    return filter_by_row_keys(docs, _group_duplicates(docs, keep).where("kept"))


def _group_duplicates(docs: DataFrame, keep: KeepStrategy) -> DataFrame:
    if keep not in _ID_SORT_ORDERS:
        raise ValueError(f"keep must be one of {', '.join(_ID_SORT_ORDERS)}")
    prepare_workers(docs.sparkSession)
    id_order = _ID_SORT_ORDERS[keep]("row_key.doc_id"), "row_key.text_hash"
    normalized_docs = docs.select(
        row_key(), ascii_lower(text_or_empty()).cast("binary").alias("content")
    )
    sorted_docs = (
        normalized_docs.withColumn("lead", substring("content", 1, _SPLITTER_BYTES))
        .withColumn("digest", unhex(sha2("content", 256)))
        .select("*", origin())
        .repartitionByRange("lead", "digest", *id_order, "origin")
        .sortWithinPartitions("lead", "digest", "content", *id_order)
    )
    runs = materialize(
        sorted_docs.drop("lead", "origin").mapInArrow(_mark_runs, _RUN_SCHEMA)
    )
    # Small enough to broadcast: at most two rows per partition.
    boundary_runs = broadcast(_merge_boundary_runs(runs))
    return runs.join(boundary_runs, "edge", "left").select(
        "row_key",
        "digest",
        when(col("edge").isNull(), col("keep_id"))
        .otherwise(col("whole_keep_id"))
        .alias("keep_id"),
        coalesce("whole_size", "group_size").alias("group_size"),
        (col("kept") & coalesce("opens_group", lit(True))).alias("kept"),
    )


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Annotate each row of a sorted partition with its run of equal texts.

    Texts are streamed in batches; only the partition's keys and digests are buffered. Rows in the
    first and last runs get an ``edge`` id, and the first row of each also carries its content.
    """
    key_batches = []
    run_start_flags = []
    first_content = None
    last_content = None
    for batch in batches:
        content = batch["content"]
        run_start_flags.append([content[0].as_py() != last_content])
        run_start_flags.append(
            pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False)
        )
        first_content = content[0].as_py() if first_content is None else first_content
        last_content = content[-1].as_py()
        # Copy the keys, since they share a buffer with the batch's texts and would keep it alive.
        key_batches.append(batch.drop_columns("content").take(np.arange(len(batch))))
    if not key_batches:
        return

    table = pa.Table.from_batches(key_batches)
    is_run_start = np.concatenate(run_start_flags)
    run_starts = np.flatnonzero(is_run_start)
    run_ids = np.cumsum(is_run_start) - 1
    is_interior = (run_ids > 0) & (run_ids < run_ids[-1])
    boundary_contents = {0: first_content, int(run_starts[-1]): last_content}
    run_columns = {
        "keep_id": pc.struct_field(table["row_key"], "doc_id").take(
            run_starts[run_ids]
        ),
        "group_size": np.bincount(run_ids)[run_ids],
        "kept": is_run_start,
        "edge": pa.array(
            2 * TaskContext.get().partitionId() + np.sign(run_ids), mask=is_interior
        ),
        "edge_content": pa.array(
            map(boundary_contents.get, range(len(is_run_start))), pa.binary()
        ),
    }
    annotated = pa.table(
        {"row_key": table["row_key"], "digest": table["digest"], **run_columns}
    )
    yield from annotated.to_batches()


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Return the canonical id and total group size for each run at a partition boundary."""
    group_window = Window.partitionBy("edge_content")
    ordered_window = group_window.orderBy("edge")
    return runs.where(col("edge_content").isNotNull()).select(
        "edge",
        first("keep_id").over(ordered_window).alias("whole_keep_id"),
        F.sum("group_size").over(group_window).alias("whole_size"),
        (row_number().over(ordered_window) == 1).alias("opens_group"),
    )
