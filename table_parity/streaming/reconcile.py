"""Reconcile two streams, either of which may lag behind the other.

The streams are unioned and aggregated rather than joined. Spark's state per key holds only the row
counts and hash differences of the two sides, so it does not grow with the number of rows per key
or with the lag between the streams.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from table_parity.functions.names import quoted
from table_parity.operators.cells import Sheet
from table_parity.operators.locate import compare_rows_by_key, failed_columns_by_key
from table_parity.operators.pairs import pair_sheet
from table_parity.runtime import checkpointed
from table_parity.schemas import LONG_TYPE, DEFAULT_PRECISION, TEXT, build_schema
from table_parity.sources.published import VersionedTable
from table_parity.streaming.job import StreamingJob

# Keep state on disk in RocksDB and upload only the changelog after each batch. The default state store is on-heap.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class KeyedComparison(StreamingJob):
    """Base class for comparing two streams grouped by the ``key`` column.

    Spark fixes ``state_partitions`` when the query first starts; None uses the session's shuffle
    partition count. If ``key_range`` is set, the output table is range-partitioned on an integer key
    with at least that many values per range, and each batch rewrites only the affected partitions.
    """

    fields: StructType
    state_settings: Mapping[str, str] = {}
    listed = "true"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: StructField,
        precision: int = DEFAULT_PRECISION,
        state_partitions: int | None = None,
        key_range: int | None = None,
        trigger: Mapping[str, object] | None = None,
    ):
        super().__init__(spark, path, trigger)
        self.key = key
        self._precision = precision
        self._state_partitions = state_partitions
        schema = StructType([key, *self.fields])
        partition_key = key_range and quoted(key.name)
        self._table = VersionedTable(
            spark,
            f"{path}/table",
            schema,
            partition_key,
            [key.name],
            width=key_range or 1,
        )

    def compare(self, pair: Sheet) -> DataFrame:
        """Return one row per key with the columns in ``fields``, using a single aggregation."""
        raise NotImplementedError

    def start(self, qa_df: DataFrame, prod_df: DataFrame) -> StreamingQuery:
        """Start or resume the query on both streams. Explicit session config takes precedence over ``state_settings``."""
        key_col = quoted(self.key.name)
        comparison_df = self.compare(pair_sheet(qa_df, prod_df, self._precision))
        output_df = comparison_df.selectExpr(
            f"CAST({key_col} AS {self.key.dataType.simpleString()}) AS {key_col}",
            *self.fields.names,
        )
        overrides = {
            name: self.spark.conf.get(name, value)
            for name, value in self.state_settings.items()
        }
        if self._state_partitions:
            overrides["spark.sql.shuffle.partitions"] = str(self._state_partitions)
        with _override_conf(qa_df.sparkSession, overrides):
            return self._start(output_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = checkpointed(batch_df)
        self._table.replace_keys(
            updates_df.select(quoted(self.key.name)), updates_df.filter(self.listed)
        )

    def read(self) -> DataFrame:
        """Return the current comparison results."""
        return self._table.read()


class SliceStatus(KeyedComparison):
    """Tracks both row counts, the number of mismatched columns and a status for each slice, such as a day."""

    fields = build_schema(
        qa_rows=LONG_TYPE, prod_rows=LONG_TYPE, n_columns_failed=LONG_TYPE, status=TEXT
    )

    def compare(self, pair: Sheet) -> DataFrame:
        status_expr = """CASE WHEN qa_rows <> prod_rows THEN 'rows_differ'
                         WHEN n_columns_failed > 0 THEN 'values_differ' ELSE 'match' END"""
        return failed_columns_by_key(pair, self.key.name).selectExpr(
            "*", f"{status_expr} AS status"
        )


class OpenBreaks(KeyedComparison):
    """Tracks keys with row-level mismatches. A key is removed once both sides match and re-added if they diverge."""

    fields = build_schema(issue=TEXT, qa_rows=LONG_TYPE, prod_rows=LONG_TYPE)
    state_settings = LARGE_STATE_CONF
    listed = "issue IS NOT NULL"

    def compare(self, pair: Sheet) -> DataFrame:
        issue_expr = """CASE WHEN prod_rows = 0 THEN 'only_qa' WHEN qa_rows = 0 THEN 'only_prod'
                        WHEN qa_rows <> prod_rows THEN 'count_differs'
                        WHEN NOT rows_match THEN 'values_differ' END"""
        return compare_rows_by_key(pair, self.key.name).selectExpr(
            "*", f"{issue_expr} AS issue"
        )


@contextmanager
def _override_conf(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``overrides`` to the session config. A query started in this context keeps its own copy."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
