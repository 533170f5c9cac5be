"""Pack small per-word records so that each costs only a few bytes to shuffle.

A Spark row costs about twenty bytes in a shuffle, several times the size of the word it represents. Each task therefore
packs the records for the same bucket into one compressed row (a packet), and Spark shuffles and groups those rows.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from table_parity.llm import limits
from table_parity.llm.arrays import mix64, find_runs, sum_by_key
from table_parity.llm.cluster import get_shuffle_partitions

PACKET_SCHEMA = "bucket long, payload binary"

# With at least this many records, it is worth compressing each byte plane as a block with its own entropy statistics.
MIN_RECORDS_PER_COMPRESSION_BLOCK = 256


def compute_num_buckets(spark: SparkSession, n_records: int) -> int:
    """Return a bucket count at which each bucket fits in one task."""
    target_parallelism = min(
        get_shuffle_partitions(spark), n_records // limits.SMALL_BUCKET_RECORDS
    )
    return max(1, target_parallelism, math.ceil(n_records / limits.BUCKET_RECORDS))


def group_by_bucket(packets: DataFrame, n_buckets: int) -> GroupedData:
    """Group ``packets`` by bucket, assigning buckets to tasks round-robin. Hashing so few buckets would cause skew.

    To salt a bucket, add ``k * n_buckets`` to it, which shifts its assignment by ``k`` tasks.
    """
    n_tasks = min(n_buckets, get_shuffle_partitions(packets.sparkSession))
    partition_id = F.expr(
        f"int((bucket % {n_buckets} + bucket div {n_buckets}) % {n_tasks})"
    )
    return (
        packets.withColumn("task", partition_id)
        .repartitionById(n_tasks, "task")
        .groupBy("bucket", "task")
    )


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine ``batches`` of narrow rows into tables large enough to fill packets."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= limits.MAX_CANDIDATE_PAIRS:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


class RecordLayout:
    """Column types of a fixed-width record. Bytes at the same offset are stored as one plane to improve compression."""

    def __init__(self, *dtypes: type):
        self.dtypes = [np.dtype(dtype) for dtype in dtypes]
        self.width = sum(dtype.itemsize for dtype in self.dtypes)

    def pack(self, *columns: np.ndarray) -> bytes:
        return _compress(zstandard.ZstdCompressor(level=1), self._planes(columns))

    def unpack(self, payloads: Iterable[bytes]) -> list[np.ndarray]:
        """Decode all ``payloads`` into one array per column."""
        return self._columns(list(self._decompressed(payloads)))

    def packets(self, buckets: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack records into one ``PACKET_SCHEMA`` row per bucket, preserving input order within each bucket."""
        order = np.argsort(
            buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
        )
        starts, lengths = find_runs(buckets[order])
        planes = self._planes(column[order] for column in columns)
        compressor = zstandard.ZstdCompressor(level=1)
        payloads = [
            _compress(compressor, planes[:, start : start + length])
            for start, length in zip(starts, lengths, strict=True)
        ]
        return pa.record_batch(
            {
                "bucket": buckets[order[starts]].astype(np.int64),
                "payload": pa.array(payloads, pa.binary()),
            }
        )

    def stream(self, batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        """Decode ``PACKET_SCHEMA`` rows into columns, yielding bounded chunks regardless of the input size."""
        buffer, n_buffered = [], 0
        for planes in self._decompressed(
            payload.as_py() for batch in batches for payload in batch["payload"]
        ):
            buffer.append(planes)
            n_buffered += planes.shape[1]
            if n_buffered >= limits.MAX_CANDIDATE_PAIRS:
                yield self._columns(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield self._columns(buffer)

    def _planes(self, columns: Iterable[np.ndarray]) -> np.ndarray:
        arrays = [
            np.ascontiguousarray(column, dtype)
            for column, dtype in zip(columns, self.dtypes, strict=True)
        ]
        return np.stack(
            [
                array.view(np.uint8)[byte_offset :: array.itemsize]
                for array in arrays
                for byte_offset in range(array.itemsize)
            ]
        )

    def _decompressed(self, payloads: Iterable[bytes]) -> Iterator[np.ndarray]:
        decompressor = zstandard.ZstdDecompressor()
        for payload in payloads:
            yield np.frombuffer(decompressor.decompress(payload), np.uint8).reshape(
                self.width, -1
            )

    def _columns(self, plane_chunks: list[np.ndarray]) -> list[np.ndarray]:
        planes = np.concatenate(
            [np.empty((self.width, 0), np.uint8), *plane_chunks], axis=1
        )
        columns = [np.empty(planes.shape[1], dtype) for dtype in self.dtypes]
        plane_iter = iter(planes)
        for column in columns:
            for byte_offset in range(column.itemsize):
                column.view(np.uint8)[byte_offset :: column.itemsize] = next(plane_iter)
        return columns


# A document ID and a partial sum to add to that document's total.
PARTIAL_SUM_LAYOUT = RecordLayout(np.int64, np.int64)


def pack_partial_sums(
    doc_ids: np.ndarray, partial_sums: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack per-document partial sums into packets for aggregation by ``sum_by_document``."""
    return PARTIAL_SUM_LAYOUT.packets(
        mix64(doc_ids.view(np.uint64)) % n_buckets, doc_ids, partial_sums
    )


def sum_by_document(packets: DataFrame, n_buckets: int, output_col: str) -> DataFrame:
    """Aggregate the partial sums by ``doc_id`` and return the totals in ``output_col``."""

    def aggregate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids = totals = np.empty(0, np.int64)
        for chunk_doc_ids, partial_sums in PARTIAL_SUM_LAYOUT.stream(batches):
            doc_ids, totals = sum_by_key(
                np.concatenate([doc_ids, chunk_doc_ids]),
                np.concatenate([totals, partial_sums]),
            )
        yield pa.record_batch({"doc_id": doc_ids, output_col: totals})

    return group_by_bucket(packets, n_buckets).applyInArrow(
        aggregate_bucket, f"doc_id long, {output_col} long"
    )


def _compress(compressor: zstandard.ZstdCompressor, planes: np.ndarray) -> bytes:
    if planes.shape[1] < MIN_RECORDS_PER_COMPRESSION_BLOCK:
        return compressor.compress(planes.tobytes())
    frame = compressor.compressobj(size=planes.size)
    blocks = [
        frame.compress(plane) + frame.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, frame.flush()])
