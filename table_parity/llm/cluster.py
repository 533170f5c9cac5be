"""Spark helpers for corpus operators: Python tasks, intermediate tables, and joins that minimize text shuffling."""

import shutil
import uuid
import weakref
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from table_parity.llm import limits
from table_parity.llm.words import iter_chunks
from table_parity.runtime import new_scratch_path

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_contexts_with_package = weakref.WeakSet()


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from rows with a non-null id, replacing null text with an empty string."""
    return docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to executors once per SparkContext so Python workers can import it without installing it."""
    package_dir = Path(__file__).resolve().parents[1]
    sc = spark.sparkContext
    if package_dir.is_dir() and sc not in _contexts_with_package:
        archive_base = Path(
            SparkFiles.getRootDirectory(),
            "outgoing",
            f"{package_dir.name}-{uuid.uuid4().hex}",
        )
        sc.addPyFile(
            shutil.make_archive(
                str(archive_base), "zip", package_dir.parent, package_dir.name
            )
        )
        _contexts_with_package.add(sc)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to ``df`` in Arrow batches of bounded ``text`` size."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(func, iter_chunks(batches))

    distribute_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, cleaning up the upstream shuffle files that are no longer needed."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def materialize_to_scratch(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch space. The files are retained for downstream reads."""
    return materialize_to_parquet(df, new_scratch_path(df.sparkSession, label))


class Scratch:
    """Context manager for a scratch directory of intermediate tables. The directory is deleted on exit."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, label)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def table(self, df: DataFrame) -> DataFrame:
        return materialize_to_parquet(df, f"{self._folder}/{uuid.uuid4().hex}")


def join_on_doc_id(docs: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
    """Join ``docs`` to ``lookup``, a materialized table of numbers and numeric arrays with one row per ``doc_id``.

    ``lookup`` is broadcast if it has no array columns and its row count is within the broadcast limit. Otherwise a
    shuffle hash join is used, so the text is shuffled once and never sorted.
    """
    is_narrow = not any(
        isinstance(field.dataType, ArrayType) for field in lookup.schema
    )
    can_broadcast = is_narrow and lookup.count() <= limits.BROADCAST_ROWS
    return docs.join(
        lookup.hint("broadcast" if can_broadcast else "shuffle_hash"), "doc_id", how
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Return up to ``size`` rows with the smallest ``doc_id`` hashes. Intended for narrow DataFrames.

    A prefilter keeps only a small multiple of ``size`` rows, which bounds the input to the final top-k task.
    """
    unit_hash = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 53)) / (1 << 53)
    sample_fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(unit_hash < sample_fraction).orderBy(unit_hash, "doc_id").limit(size)
    )
