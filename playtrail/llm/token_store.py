"""Compressed storage for a tokenized corpus that can be queried without a separate index.

A store is a directory of Zstandard-compressed Parquet files. Each file holds one shard: the token
ids of consecutive documents as a wavelet matrix, plus the document offsets. Tasks write their range
partitions independently, so a shard records its offset within its partition, and the reader adds
the sizes of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from playtrail.llm.frames import row_key, text_or_empty
from playtrail.llm.repeats import origin
from playtrail.llm.text import RaggedArray, lengths_to_offsets, split_by_size
from playtrail.llm.tokens import Vocabulary
from playtrail.llm.wavelet import WaveletMatrix
from playtrail.llm.workers import prepare_workers

SHARD_TOKENS = 1 << 21

_SHARD_SCHEMA = (
    "range_no long, range_start long, range_end long, "
    "doc_ids array<long>, doc_offsets array<long>, alphabet array<int>, planes binary"
)
_TOKEN_ID_DTYPE = np.dtype("<u4")
_TOKENS_PER_BATCH = 1 << 20


class Shard(NamedTuple):
    """One file of a store. ``start`` is a global token offset; ``offsets`` are shard-local."""

    start: int
    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix

    def locate(self, positions: np.ndarray) -> dict[str, np.ndarray | pa.Array]:
        """Map shard-local positions to global positions, document ids and in-document positions."""
        doc_indices = np.searchsorted(self.offsets, positions, side="right") - 1
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids.take(doc_indices),
            "doc_position": positions - self.offsets[doc_indices],
        }


def write_token_store(
    docs: DataFrame, path: str, vocabulary: Vocabulary, shard_tokens: int = SHARD_TOKENS
) -> TokenStore:
    """Tokenize each text in full and write the ids to a new store in ascending ``doc_id`` order.

    A shard is flushed once it reaches ``shard_tokens`` tokens; documents are never split across
    files. A null or empty text is stored as just the end-of-document id. All rows are kept,
    including duplicates. Ties on ``doc_id`` are ordered by text hash, and null ids sort last. Empty
    input produces an empty store. The write fails if ``path`` already exists.
    """
    prepare_workers(docs.sparkSession)
    sort_keys = asc_nulls_last("doc_id"), "text_hash"
    keyed = docs.select(row_key(), text_or_empty().alias("text")).select(
        "row_key.*", "text", origin()
    )
    partitioned = keyed.repartitionByRange(*sort_keys, "origin").sortWithinPartitions(
        *sort_keys
    )
    build_shards = partial(_build_shards, vocabulary, shard_tokens)
    shards = partitioned.select("doc_id", "text").mapInArrow(
        build_shards, _SHARD_SCHEMA
    )
    shards.write.options(compression="zstd", maxRecordsPerFile=1).parquet(path)
    return TokenStore(docs.sparkSession, path)


class TokenStore:
    """Reader for a token store. Positions are zero-based token offsets across all documents."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        prepare_workers(spark)
        self._shards = spark.read.schema(_SHARD_SCHEMA).parquet(path)
        # Collects only one row per task that wrote the store.
        sizes = dict(self._shards.groupBy("range_no").max("range_end").collect())
        ranges = range(max(sizes, default=0) + 1)
        self._range_starts = lengths_to_offsets(
            [sizes.get(range_no, 0) for range_no in ranges]
        )
        self.token_count = int(self._range_starts[-1])

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start``, ``n_tokens`` and ``token_ids``.

        Token ids are packed as little-endian uint32, the layout that data loaders memory-map.
        """

        def decode_documents(shard: Shard) -> Iterator[dict]:
            rows = RaggedArray(
                shard.matrix.decode().astype(_TOKEN_ID_DTYPE), shard.offsets
            ).rows()
            lengths = np.diff(shard.offsets)
            for first, end in split_by_size(lengths, _TOKENS_PER_BATCH):
                yield {
                    "doc_id": shard.doc_ids[first:end],
                    "start": shard.start + shard.offsets[first:end],
                    "n_tokens": lengths[first:end],
                    "token_ids": [row.tobytes() for row in rows[first:end]],
                }

        return self._scan(
            decode_documents, "doc_id long, start long, n_tokens long, token_ids binary"
        )

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the ``token_id`` and document for each position in ``[start, stop)``."""

        def read_tokens(shard: Shard) -> Iterator[dict]:
            positions = np.arange(*_clip_span_to_shard(shard, start, stop))
            yield {
                **shard.locate(positions),
                "token_id": shard.matrix.access(positions),
            }

        schema = "position long, doc_id long, doc_position long, token_id int"
        return self._scan(read_tokens, schema, start, stop)

    def counts(
        self, token_ids: Sequence[int], start: int = 0, stop: int | None = None
    ) -> DataFrame:
        """Count the given token ids in the store or in ``[start, stop)``, omitting absent ids."""
        query_ids = np.unique(np.array(token_ids, np.int32))
        stop = self.token_count if stop is None else stop

        def count_tokens(shard: Shard) -> Iterator[dict]:
            counts = [
                shard.matrix.count(token_id, *_clip_span_to_shard(shard, start, stop))
                for token_id in query_ids
            ]
            yield {"token_id": query_ids, "occurrences": np.array(counts, np.int64)}

        shard_counts = self._scan(
            count_tokens, "token_id int, occurrences long", start, stop
        )
        nonzero_counts = shard_counts.where(col("occurrences") > 0)
        return nonzero_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return ``position``, ``doc_id`` and ``doc_position`` for each occurrence of a token."""

        def find_occurrences(shard: Shard) -> Iterator[dict]:
            yield shard.locate(shard.matrix.occurrences(token_id))

        return self._scan(
            find_occurrences, "position long, doc_id long, doc_position long"
        )

    def _scan(
        self,
        query_fn: Callable[[Shard], Iterator[dict]],
        schema: str,
        start: int = 0,
        stop: int | None = None,
    ) -> DataFrame:
        """Query the shards overlapping ``[start, stop)``. Parquet statistics prune other files."""
        range_starts = self._range_starts

        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield from map(
                        pa.record_batch, query_fn(_open_shard(row, range_starts))
                    )

        first_range, start_offset = self._place(start)
        last_range, stop_offset = self._place(
            self.token_count if stop is None else stop
        )
        range_no = col("range_no")
        overlapping = self._shards.where(
            range_no.between(first_range, last_range)
            & ((range_no > first_range) | (col("range_end") > start_offset))
            & ((range_no < last_range) | (col("range_start") < stop_offset))
        )
        return overlapping.mapInArrow(query_shards, schema)

    def _place(self, position: int) -> tuple[int, int]:
        """Convert a global position to a range partition number and an offset within it."""
        range_no = max(
            int(np.searchsorted(self._range_starts, position, side="right")) - 1, 0
        )
        return range_no, position - int(self._range_starts[range_no])


def _build_shards(
    vocabulary: Vocabulary, shard_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    doc_ids = []
    rows = []
    range_start = 0
    range_end = 0
    for batch in batches:
        encoded = (
            row for ids in vocabulary.encode(batch["text"]) for row in ids.rows()
        )
        for doc_id, row in zip(batch["doc_id"].to_pylist(), encoded):
            doc_ids.append(doc_id)
            rows.append(row)
            range_end += len(row)
            if range_end - range_start >= shard_tokens:
                yield _build_shard_row(doc_ids, rows, range_start)
                doc_ids, rows, range_start = [], [], range_end
    if rows:
        yield _build_shard_row(doc_ids, rows, range_start)


def _build_shard_row(
    doc_ids: list[int | None], rows: list[np.ndarray], start: int
) -> pa.RecordBatch:
    matrix = WaveletMatrix.build(np.concatenate(rows))
    return pa.record_batch(
        {
            "range_no": [TaskContext.get().partitionId()],
            "range_start": [start],
            "range_end": [start + matrix.length],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "doc_offsets": [lengths_to_offsets([len(row) for row in rows])],
            "alphabet": [matrix.alphabet],
            "planes": [matrix.packed],
        }
    )


def _open_shard(row: pa.StructScalar, range_starts: np.ndarray) -> Shard:
    offsets = row["doc_offsets"].values.to_numpy()
    alphabet = row["alphabet"].values.to_numpy()
    matrix = WaveletMatrix(alphabet, row["planes"].as_buffer(), int(offsets[-1]))
    start = int(range_starts[row["range_no"].as_py()]) + row["range_start"].as_py()
    return Shard(start, row["doc_ids"].values, offsets, matrix)


def _clip_span_to_shard(shard: Shard, start: int, stop: int) -> np.ndarray:
    """Clip the global span ``[start, stop)`` to a shard and return its shard-local bounds."""
    return np.clip(
        [start - shard.start, max(start, stop) - shard.start], 0, shard.matrix.length
    )
