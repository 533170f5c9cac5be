"""Incremental profiling of a single stream."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, StructType

from table_parity.functions.names import to_aliased_columns, quoted
from table_parity.functions.text import to_utc_date
from table_parity.operators.cells import Sheet, column_name
from table_parity.operators.codes import CODE_COLUMNS, encode_cells
from table_parity.operators.extremes import (
    compute_column_stats,
    empty_column_stats,
    metrics_from_stats,
    merge_column_stats,
)
from table_parity.operators.joins import union_all
from table_parity.operators.totals import (
    fingerprint,
    sum_column_names,
    sum_aggregates,
    terms,
    with_average,
)
from table_parity.runtime import create_local_df
from table_parity.schemas import LONG_TYPE, DEFAULT_PRECISION, TEXT, build_schema
from table_parity.sources.published import VersionedTable
from table_parity.streaming.job import StreamingJob
from table_parity.workflows.daily import DistinctDays, get_daily_table

DAILY_VALUES_SCHEMA = build_schema(
    day=DateType(),
    column_id=IntegerType(),
    high=LONG_TYPE,
    low=LONG_TYPE,
    n=LONG_TYPE,
    n_late=LONG_TYPE,
)
DAILY_COUNTS_SCHEMA = build_schema(
    day=DateType(),
    column_name=TEXT,
    n_rows=LONG_TYPE,
    n_late_rows=LONG_TYPE,
    null_count=LONG_TYPE,
    distinct_values_count=LONG_TYPE,
)


class RunningProfile(StreamingJob):
    """Maintains mergeable metrics over all rows received from a stream with the given ``schema``.

    The metrics are row and null counts, min/max, mean and fingerprint, and they match those of a
    stored profile. State is bounded at one row per column, regardless of how long the stream runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        precision: int = DEFAULT_PRECISION,
        trigger: Mapping[str, object] | None = None,
    ):
        super().__init__(spark, path, trigger)
        self._precision = precision
        self._sheet = Sheet.of(create_local_df(spark, [], schema), precision)
        self._totals = VersionedTable(
            spark, f"{path}/totals", self._merged(*self._parts(self._sheet)).schema
        )

    def start(self, stream_df: DataFrame) -> StreamingQuery:
        """Start or resume the streaming query on ``stream_df``."""
        return self._start(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        sheet = Sheet.of(batch_df, self._precision)
        self._totals.rewrite(
            lambda existing_df: self._merged(existing_df, *self._parts(sheet)),
            batch=("stream", batch_id),
        )

    def read(self) -> DataFrame:
        """Return the current profile, or the profile of an empty table if no rows have arrived."""
        sheet = self._sheet
        totals_df = self._merged(self._totals.read(), empty_column_stats(sheet))
        return with_average(totals_df, sheet.columns).select(
            column_name(sheet.columns),
            *metrics_from_stats(sheet),
            "average_value",
            *to_aliased_columns(hash_agg=fingerprint()),
        )

    @staticmethod
    def _parts(sheet: Sheet) -> list[DataFrame]:
        return [
            compute_column_stats(sheet),
            terms(encode_cells(sheet), sheet)
            .groupBy("column_id")
            .agg(*sum_aggregates(sheet.columns)),
        ]

    def _merged(self, *partial_dfs: DataFrame) -> DataFrame:
        sum_exprs = to_aliased_columns(
            **{name: f"sum({name})" for name in sum_column_names(self._sheet.columns)}
        )
        return merge_column_stats(union_all(partial_dfs), self._sheet, *sum_exprs)


class DailyCounts(StreamingJob):
    """Maintains row, late-row, null and exact distinct counts per column and UTC day of ``event_time``.

    A row is late if its ``arrival_time`` is more than ``lateness`` after its event time. Each micro-batch
    is merged into a stored frequency table, from which the counts for the affected days are recomputed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        event_time: str,
        arrival_time: str,
        lateness: timedelta = timedelta(hours=24),
        precision: int = DEFAULT_PRECISION,
        trigger: Mapping[str, object] | None = None,
    ):
        super().__init__(spark, path, trigger)
        delay_expr = (
            f"unix_micros({quoted(arrival_time)}) - unix_micros({quoted(event_time)})"
        )
        self._keys = {
            "day": to_utc_date(quoted(event_time)),
            "late": f"{delay_expr} > {lateness // timedelta(microseconds=1)}",
        }
        self._precision = precision
        self._values = get_daily_table(spark, f"{path}/values", DAILY_VALUES_SCHEMA)
        self._counts = get_daily_table(spark, f"{path}/counts", DAILY_COUNTS_SCHEMA)

    def start(self, stream_df: DataFrame) -> StreamingQuery:
        """Start or resume the streaming query on ``stream_df``."""
        return self._start(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        sheet = Sheet.of(
            batch_df,
            self._precision,
            keys={name: F.expr(key_expr) for name, key_expr in self._keys.items()},
        )
        group_cols = ("day", "column_id", *CODE_COLUMNS)
        batch_frequencies_df = (
            encode_cells(sheet, with_nulls=True)
            .groupBy(*group_cols)
            .agg(*to_aliased_columns(n="count(*)", n_late="count_if(late)"))
        )
        sum_exprs = to_aliased_columns(n="sum(n)", n_late="sum(n_late)")
        self._values.rewrite(
            lambda existing_df: existing_df.unionByName(batch_frequencies_df)
            .groupBy(*group_cols)
            .agg(*sum_exprs),
            sheet.rows,
            ("stream", batch_id),
        )

        day_filter = DistinctDays(sheet.rows, "day").contain("day")
        frequencies_df = self._values.read().filter(day_filter)
        count_exprs = to_aliased_columns(
            n_rows="sum(n)",
            n_late_rows="sum(n_late)",
            null_count="sum(IF(low IS NULL, n, 0))",
            distinct_values_count="count(low)",
        )
        counts_df = (
            frequencies_df.groupBy("day", "column_id")
            .agg(*count_exprs)
            .withColumn("column_name", column_name(sheet.columns))
        )
        self._counts.replace_where(day_filter, counts_df.drop("column_id"))

    def read(self) -> DataFrame:
        """Return the current daily counts."""
        return self._counts.read()
