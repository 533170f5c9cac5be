"""Incrementally maintain the exact profile of a growing table without rescanning earlier loads."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructType

from table_parity import limits
from table_parity.errors import SchemaMismatchError
from table_parity.functions.names import to_aliased_columns
from table_parity.operators.cells import Sheet, column_name, column_attribute
from table_parity.operators.codes import CODE_COLUMNS, encode_cells
from table_parity.operators.extremes import (
    compute_column_stats,
    empty_column_stats,
    merge_column_stats,
)
from table_parity.operators.joins import union_all
from table_parity.operators.median import (
    code_bounds,
    histogram_bin,
    histogram_brackets,
    merged_bounds,
    search_median,
)
from table_parity.operators.metrics import finalize_metrics
from table_parity.operators.totals import (
    count_values,
    sum_column_names,
    sum_aggregates,
    terms,
)
from table_parity.runtime import run_concurrently, create_local_df
from table_parity.schemas import (
    LONG_TYPE,
    DEFAULT_PRECISION,
    METRIC_FIELDS,
    METRIC_TYPES,
    TEXT,
    build_schema,
)
from table_parity.sources.folders import StorageDirectory

FREQUENCIES_SCHEMA = build_schema(
    column_id=IntegerType(), high=LONG_TYPE, low=LONG_TYPE, n=LONG_TYPE
)
LOAD_PROFILES_SCHEMA = build_schema(
    load_date=DateType(), column_name=TEXT, **METRIC_TYPES
)

# The fields of the previous totals that a state update needs in order to plan its reads.
_RANGES_SCHEMA = build_schema(
    column_id=IntegerType(),
    origin=LONG_TYPE,
    min_high=LONG_TYPE,
    max_high=LONG_TYPE,
    min_low=LONG_TYPE,
    max_low=LONG_TYPE,
)

# The state components that have at most one row per column and together make up the profile.
_STATE_COMPONENTS = ("extents", "totals", "middles")

# With more ranges in one filter, its generated code grows too large for the JIT compiler.
RANGES_PER_SCAN = 20


class IncrementalProfile:
    """Maintain the cumulative profile of a table with ``schema`` after each load, storing all state under ``path``.

    Each load adds to the state a frequency table of its own values (as sorted 16-byte codes), a histogram of those
    values, and each column's cumulative totals and middle values. These are derived from the load and the previous
    state, and are published together. Saved frequencies are immutable and are only read by range: where a load
    overlaps them, to identify new values, and where the histograms locate the medians.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        precision: int = DEFAULT_PRECISION,
    ):
        self._spark = spark
        self._precision = precision
        self._folder = StorageDirectory(spark, path)
        self._sheet = Sheet.of(create_local_df(spark, [], schema), precision)

    def apply(self, loads: Mapping[date, DataFrame]) -> None:
        """Apply one or more loads in date order, saving the state after each.

        A load that was already applied is skipped without being read. A new load that is older than the latest
        applied one raises ``ValueError``.
        """
        for load_date, load_df in sorted(loads.items()):
            sheet, applied_dates = Sheet.of(load_df, self._precision), self._saved()
            if _get_column_types(sheet) != _get_column_types(self._sheet):
                raise SchemaMismatchError(
                    f"The load of {load_date} has other columns than the table"
                )
            if load_date in applied_dates:
                continue
            if applied_dates and load_date < applied_dates[-1]:
                raise ValueError(
                    f"The load of {load_date} is out of turn: that of {applied_dates[-1]} has been applied"
                )
            staging_path = self._folder.new_location()
            _StateUpdate(
                sheet,
                load_date,
                [self._location(applied_date) for applied_date in applied_dates],
                staging_path,
            ).write()
            self._folder.publish(staging_path, f"loads/{load_date}")

    def read(self) -> DataFrame:
        """Return the saved profiles, with one row per load and column."""
        if not (applied_dates := self._saved()):
            return create_local_df(self._spark, [], LOAD_PROFILES_SCHEMA)
        component_dfs = [
            self._spark.read.parquet(
                *(f"{self._location(load)}/{part}" for load in applied_dates)
            )
            for part in _STATE_COMPONENTS
        ]
        sheet_by_load = Sheet(component_dfs[0], self._sheet.columns, ["load_date"])
        return finalize_metrics(sheet_by_load, component_dfs).select(
            "load_date", column_name(sheet_by_load.columns), *METRIC_FIELDS
        )

    def _saved(self) -> list[date]:
        return [
            date.fromisoformat(name)
            for name in self._folder.names(f"{self._folder.path}/loads")
        ]

    def _location(self, load: date) -> str:
        return f"{self._folder.path}/loads/{load}"


class _StateUpdate:
    """Write a new state to the path ``after``, from the load in ``sheet`` and the state paths ``before``, oldest first."""

    def __init__(self, sheet: Sheet, load: date, before: Sequence[str], after: str):
        self._spark = sheet.spark
        self._sheet = sheet
        self._load = load
        self._before = before
        self._after = after

    def write(self) -> None:
        """Write independent state components concurrently, since a load often has few files and runs few tasks."""
        self._side_by_side(self._write_extents, self._write_values)

    def _write_extents(self) -> None:
        stats_df = union_all(
            [compute_column_stats(self._sheet), empty_column_stats(self._sheet)]
        )
        self._save(
            merge_column_stats(self._with_last(stats_df, "extents"), self._sheet),
            "extents",
        )

    def _write_values(self) -> None:
        frequencies_df = count_values(encode_cells(self._sheet)).sortWithinPartitions(
            "column_id", *CODE_COLUMNS
        )
        frequencies_df.write.option(
            "parquet.page.row.count.limit", limits.PAGE_ROWS
        ).parquet(f"{self._after}/frequencies")
        previous_totals = (
            self._spark.read.schema(_RANGES_SCHEMA)
            .parquet(f"{self._before[-1]}/totals")
            .collect()
            if self._before
            else []
        )
        histogram_df = self._histogram(self._origins(previous_totals))
        histogram_df.write.parquet(f"{self._after}/histogram")

        def read_histograms(*state_paths: str) -> DataFrame:
            return self._spark.read.schema(histogram_df.schema).parquet(
                *(f"{state_path}/histogram" for state_path in state_paths)
            )

        self._side_by_side(
            lambda: self._write_totals(read_histograms(self._after), previous_totals),
            lambda: self._write_middles(read_histograms(*self._before, self._after)),
        )

    def _origins(self, previous_totals: Iterable[Row]) -> dict[int, int]:
        """Return each column's histogram origin, fixed at the approximate median of the first numeric values loaded."""
        origins = {
            row.column_id: row.origin
            for row in previous_totals
            if row.origin is not None
        }
        if ids_without_origin := [
            column.id
            for column in self._sheet.columns
            if column.is_numeric and column.id not in origins
        ]:
            numeric_df = (
                self._frequencies(self._after)
                .filter(F.col("column_id").isin(ids_without_origin))
                .filter("high = 0")
            )
            origins.update(
                numeric_df.groupBy("column_id")
                .agg(F.percentile_approx("low", 0.5, 100))
                .collect()
            )
        return origins

    def _histogram(self, origins: Mapping[int, int]) -> DataFrame:
        """Aggregate the load's sums, distinct counts and bounds by bin. A column's non-numeric codes share one bin."""
        columns = self._sheet.columns
        origin_sql = f"bigint({column_attribute(columns, lambda column: origins.get(column.id))}) AS origin"
        frequencies_df = self._frequencies(self._after).selectExpr(
            "*", origin_sql, "high AS any_high", "low AS any_low"
        )
        terms_df = terms(
            frequencies_df,
            Sheet(frequencies_df, columns, ["origin", "any_high", "any_low"]),
        )
        aggregates = [
            *sum_aggregates(columns),
            *to_aliased_columns(n_distinct="count(*)"),
            *code_bounds("any_high", "any_low"),
        ]
        return terms_df.groupBy("column_id", "origin", *histogram_bin("origin")).agg(
            *aggregates
        )

    def _write_totals(
        self, histogram_df: DataFrame, previous_totals: Sequence[Row]
    ) -> None:
        partial_dfs = [
            self._with_last(histogram_df.drop("high_bin", "low_bin"), "totals")
        ]
        # The number of bins is bounded, so one task can read them.
        load_bounds_df = (
            histogram_df.coalesce(1).groupBy("column_id").agg(*merged_bounds())
        )
        if previous_totals and (
            overlaps := _find_overlapping_ranges(
                previous_totals, load_bounds_df.collect()
            )
        ):
            double_counted_df = _find_common_values(
                self._frequencies(*self._before),
                self._frequencies(self._after),
                overlaps,
            )
            partial_dfs.append(
                double_counted_df.selectExpr("column_id", "-1L AS n_distinct")
            )
        sum_exprs = {
            name: f"sum({name})"
            for name in (*sum_column_names(self._sheet.columns), "n_distinct")
        }
        totals_df = (
            union_all(partial_dfs)
            .groupBy("column_id")
            .agg(
                *to_aliased_columns(**sum_exprs, origin="max(origin)"), *merged_bounds()
            )
        )
        self._save(totals_df, "totals")

    def _write_middles(self, histograms_df: DataFrame) -> None:
        brackets_df = histogram_brackets(histograms_df, self._sheet.group)
        brackets = brackets_df.collect()
        all_frequencies_df = self._frequencies(*self._before, self._after)

        def filter_to_brackets(column_ids: Collection[int]) -> DataFrame:
            return _filter_to_ranges(
                all_frequencies_df,
                [bracket for bracket in brackets if bracket.column_id in column_ids],
            )

        initial_brackets_df = create_local_df(
            self._spark, brackets, brackets_df.schema
        ).coalesce(1)
        self._save(
            search_median(initial_brackets_df, filter_to_brackets, self._sheet),
            "middles",
        )

    def _frequencies(self, *state_paths: str) -> DataFrame:
        return self._spark.read.schema(FREQUENCIES_SCHEMA).parquet(
            *(f"{state_path}/frequencies" for state_path in state_paths)
        )

    def _with_last(self, df: DataFrame, part: str) -> DataFrame:
        """Union ``df`` with the state component ``part`` of the previous load, if there is one."""
        if not self._before:
            return df
        return df.union(
            self._spark.read.schema(df.schema).parquet(f"{self._before[-1]}/{part}")
        )

    def _save(self, component_df: DataFrame, part: str) -> None:
        component_df.select(
            "*", *to_aliased_columns(load_date=f"DATE '{self._load}'")
        ).write.parquet(f"{self._after}/{part}")

    def _side_by_side(self, *write_fns: Callable[[], None]) -> None:
        run_concurrently(self._spark, lambda write_fn: write_fn(), write_fns)


def _find_overlapping_ranges(saved: Iterable[Row], arrived: Iterable[Row]) -> list[Row]:
    """Return the intersection of the saved and incoming code ranges for each column where they overlap."""
    saved_by_column = {row.column_id: row for row in saved}
    ranges = [
        Row(
            column_id=new.column_id,
            min_high=max(old.min_high, new.min_high),
            max_high=min(old.max_high, new.max_high),
            min_low=max(old.min_low, new.min_low),
            max_low=min(old.max_low, new.max_low),
        )
        for new in arrived
        if (old := saved_by_column.get(new.column_id))
    ]
    return [
        bounds
        for bounds in ranges
        if bounds.min_high <= bounds.max_high and bounds.min_low <= bounds.max_low
    ]


def _filter_to_ranges(frequencies_df: DataFrame, ranges: Iterable[Row]) -> DataFrame:
    """Filter frequencies to ``ranges``, which must not overlap. Literal bounds let Parquet skip pages outside them."""

    def build_predicate(bounds: Row) -> str:
        return f"""column_id = {bounds.column_id} AND high BETWEEN {bounds.min_high}L AND {bounds.max_high}L
                   AND low BETWEEN {bounds.min_low}L AND {bounds.max_low}L"""

    return union_all(
        frequencies_df.filter(" OR ".join(map(build_predicate, batch)))
        for batch in batched(ranges, RANGES_PER_SCAN)
    )


def _find_common_values(
    saved: DataFrame, arrived: DataFrame, overlaps: Sequence[Row]
) -> DataFrame:
    """Return the distinct values present in both frequency tables, reading only the ranges in ``overlaps``."""
    # The join sorts fastest when its first key has high cardinality.
    join_keys = ["low", "high", "column_id"]
    return (
        _filter_to_ranges(saved, overlaps)
        .join(_filter_to_ranges(arrived, overlaps), join_keys)
        .select(join_keys)
        .distinct()
    )


def _get_column_types(sheet: Sheet) -> list[tuple]:
    return [(column.name, column.dtype) for column in sheet.columns]
