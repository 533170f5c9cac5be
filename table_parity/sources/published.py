"""Partitioned Parquet tables with atomic writes.

Overwriting partitions in place exposes partial writes to readers and loses rows on failure. Instead, a write stages new
versions of the affected partitions, then replaces a small manifest that points to the current version of each. There
are at most ``MAX_PARTITIONS`` partitions, so the commit cost does not grow with the number of previous writes.
"""

import json
import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from table_parity.errors import ConcurrentWriteError, SchemaMismatchError
from table_parity.functions.names import quoted
from table_parity.operators.joins import join_null_safe
from table_parity.runtime import checkpointed, create_local_df
from table_parity.sources.folders import StorageDirectory

MAX_PARTITIONS = 1024
ROWS_PER_PARTITION = 250_000
MANIFEST_FILE = "current.json"

# (stream name, micro-batch ID)
BatchKey = tuple[str, int]
Transform = Callable[[DataFrame], DataFrame]


class VersionedTable:
    """A table at ``path``, range-partitioned by the integer expression ``key`` and sorted by ``order_by``.

    The initial load sets the range width: ``width``, or more if the keys are so sparse that a range would hold fewer
    than ``ROWS_PER_PARTITION`` rows. Without a key, every write replaces the whole table. Old versions are not deleted,
    so a DataFrame keeps reading the same snapshot. ``locations`` lists the directories a cleanup job must retain.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str | None = None,
        order_by: Sequence[str] = (),
        width: int = 1024,
    ):
        self.spark = spark
        self.schema = schema
        self.folder = StorageDirectory(spark, path)
        self._key = key
        self._order_by = order_by
        self._width = width

    def locations(self) -> list[str]:
        """Return the Parquet directories that make up the current snapshot."""
        return [
            f"{self.folder.path}/{relative_path}"
            for relative_path in self._current()["parts"].values()
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result."""
        return self._read(self._current()["parts"].values())

    def append(self, df: DataFrame, batch: BatchKey | None = None) -> None:
        """Append ``df`` to the table. The input is evaluated twice."""
        df = self._conformed(df)
        self.rewrite(lambda existing_df: existing_df.union(df), df, batch)

    def replace_where(self, condition: Column, df: DataFrame) -> None:
        """Replace the existing rows that match ``condition`` with ``df``."""
        df = checkpointed(self._conformed(df))
        with self.folder.lock:
            affected = self.read().filter(condition).union(df)
            self.rewrite(
                lambda existing_df: existing_df.filter(
                    ~condition.eqNullSafe(True)
                ).union(df),
                affected,
            )

    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the rows that match ``keys_df`` and insert ``df``, whose keys must all be in ``keys_df``."""
        df = self._conformed(df)
        self.rewrite(
            lambda existing_df: join_null_safe(
                existing_df, keys_df, keys_df.columns, "anti"
            ).union(df),
            keys_df,
        )

    def rewrite(
        self,
        transform: Transform,
        affected: DataFrame | None = None,
        batch: BatchKey | None = None,
    ) -> None:
        """Replace the existing rows with the result of ``transform``. A streaming ``batch`` is applied only once.

        If ``affected`` is given, ``transform`` receives only the partitions those rows fall into, and must not
        produce rows outside them.
        """
        with self.folder.lock:
            manifest = self._current()
            if batch and manifest["batches"].get(batch[0], -1) >= batch[1]:
                return
            partitions, affected_ids = manifest["parts"], set(manifest["parts"])
            width = manifest["width"] if partitions else self._first_width(affected)
            partition_expr = (
                self._key
                and f"pmod(coalesce({self._key} div {width}, 0), {MAX_PARTITIONS})"
            )
            if partitions and partition_expr and affected is not None:
                affected_ids &= {
                    str(part_id)
                    for (part_id,) in affected.selectExpr(partition_expr)
                    .distinct()
                    .collect()
                }
            staged = self._stage(
                transform(
                    self._read(partitions[part_id] for part_id in sorted(affected_ids))
                ),
                partition_expr,
            )
            unchanged = {
                part_id: relative_path
                for part_id, relative_path in partitions.items()
                if part_id not in affected_ids
            }
            if staged.keys() & unchanged.keys():
                raise ValueError(
                    f"A write to {self.folder.path} has rows outside the partitions that it affects"
                )
            if self._current() != manifest:
                raise ConcurrentWriteError(
                    f"{self.folder.path} was written by someone else meanwhile"
                )
            batches = manifest["batches"] | dict([batch] if batch else [])
            self._publish(parts=unchanged | staged, width=width, batches=batches)

    def _first_width(self, df: DataFrame | None) -> int:
        if not self._key or df is None:
            return self._width
        n_rows, min_key, max_key = df.selectExpr(
            *(f"{agg}({self._key})" for agg in ("count", "min", "max"))
        ).first()
        return min(
            max(
                self._width,
                n_rows
                and (max_key - min_key)
                * ROWS_PER_PARTITION
                // max(n_rows, ROWS_PER_PARTITION),
            ),
            2**62,
        )

    def _current(self) -> dict:
        return {"parts": {}, "batches": {}} | json.loads(
            self.folder.read_text(MANIFEST_FILE) or "{}"
        )

    def _publish(self, **updates) -> None:
        with self.folder.writing(MANIFEST_FILE) as write:
            write(json.dumps(self._current() | updates))

    def _stage(self, df: DataFrame, partition_expr: str | None) -> dict[str, str]:
        """Write ``df`` to a staging location invisible to readers and return each partition's relative path."""
        df = self._conformed(df)
        location = self.folder.new_location("data")
        relative_path = location.removeprefix(f"{self.folder.path}/")
        sort_cols = list(map(quoted, self._order_by))
        if not partition_expr:
            (df.sortWithinPartitions(sort_cols) if sort_cols else df).write.parquet(
                location
            )
            return {"all": relative_path}
        # Rebalance so that a small partition is written as one file and a large one is split across tasks.
        df = df.selectExpr("*", f"{partition_expr} AS stored_part").hint(
            "rebalance", "stored_part"
        )
        df.sortWithinPartitions("stored_part", *sort_cols).write.partitionBy(
            "stored_part"
        ).parquet(location)
        return {
            name.partition("=")[2]: f"{relative_path}/{name}"
            for name in self.folder.names(location)
        }

    def _conformed(self, df: DataFrame) -> DataFrame:
        actual = sorted(
            (field.name, field.dataType.simpleString()) for field in df.schema
        )
        expected = sorted(
            (field.name, field.dataType.simpleString()) for field in self.schema
        )
        if actual != expected:
            missing = sorted(set(expected) - set(actual))
            unexpected = sorted(set(actual) - set(expected))
            raise SchemaMismatchError(
                f"Rows for {self.folder.path} lack {missing} and must not have {unexpected}"
            )
        return (
            df
            if df.columns == self.schema.names
            else df.select(*map(quoted, self.schema.names))
        )

    def _read(self, relative_paths: Iterable[str]) -> DataFrame:
        pattern = self._pattern(relative_paths)
        if not pattern:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(pattern)

    def _pattern(self, relative_paths: Iterable[str]) -> str | None:
        """Build one glob pattern matching all ``relative_paths``, or return None if there are none."""
        joined_paths = ",".join(relative_paths)
        return (
            re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", self.folder.path)
            + f"/{{{joined_paths}}}"
            if joined_paths
            else None
        )


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the ``VersionedTable`` at ``path``, inferring the schema from its files."""
    locations = VersionedTable(spark, path, StructType()).locations()
    if not locations:
        raise LookupError(f"Nothing has been published at {path}")
    return spark.read.parquet(*locations)
