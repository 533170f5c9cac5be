"""Approximate metrics from bounded-size sketches, using one scan and shuffling kilobytes per task and column.

Distinct counts use HyperLogLog and theta sketches with 2**14 entries, for a standard error under
1%. Quantiles use KLL sketches with a rank error of about 0.1%. An estimated quantile is an actual
value from the column, so 18-digit integers keep full precision.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from table_parity.functions.exact import METRIC_TYPE
from table_parity.functions.floats import normalize_float
from table_parity.functions.names import to_aliased_columns
from table_parity.operators.cells import Sheet, column_name
from table_parity.operators.codes import LONG_DIGITS, is_numeric_code, unit_scale
from table_parity.operators.columns import ProfiledColumn
from table_parity.operators.pairs import cell_hash
from table_parity.schemas import DEFAULT_PRECISION

LG_NOMINAL_ENTRIES = 14
QUANTILE_SKETCH_SIZE = 4096

# Builds named SQL aggregates over a column's ``<field>``, ``<field>_hash`` and ``<field>_number``.
SummaryBuilder = Callable[[ProfiledColumn], dict[str, str]]


def approx_profile(table: DataFrame, precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Return exact row and null counts, an approximate distinct count and an approximate median per column."""
    sheet = Sheet.of(table, precision)
    estimates = to_aliased_columns(
        total_tbl_row_count="n_rows",
        null_count="n_rows - n_filled",
        approx_distinct="hll_sketch_estimate(sketch)",
        approx_median=f"coalesce({_quantile(sheet, 50)}, 0)",
    )
    return _aggregate_summaries(sheet, _count_summary, _quantile_summary).select(
        column_name(sheet.columns), *estimates
    )


def daily_sketches(
    table: DataFrame, day: str, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Return ``n_rows`` and an HLL ``sketch`` (at most 17 KB) per column and value of the date column ``day``."""
    sheet = Sheet.of(table, precision)
    summaries_df = _aggregate_summaries(
        sheet.with_keys(day=sheet.column(day).field), _count_summary
    )
    return summaries_df.select("day", column_name(sheet.columns), "n_rows", "sketch")


def roll_up_sketches(daily_df: DataFrame) -> DataFrame:
    """Roll up ``daily_sketches`` into daily, monthly and overall row counts and approximate distinct counts."""
    periods_expr = "stack(3, 'day', day, 'month', trunc(day, 'month'), 'all', NULL) AS (grain, period_start)"
    return (
        daily_df.selectExpr(periods_expr, "column_name", "n_rows", "sketch")
        .filter("grain = 'all' OR period_start IS NOT NULL")
        .groupBy("grain", "period_start", "column_name")
        .agg(
            *to_aliased_columns(
                n_rows="sum(n_rows)",
                approx_distinct="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
    )


def value_sketches(sheet: Sheet) -> DataFrame:
    """Return a theta ``sketch`` of each column's distinct values."""
    summaries_df = _aggregate_summaries(
        sheet,
        lambda column: {
            "sketch": f"theta_sketch_agg({column.field}_hash, {LG_NOMINAL_ENTRIES})"
        },
    )
    return summaries_df.select(column_name(sheet.columns), "sketch")


def approx_value_overlap(pair: Sheet) -> DataFrame:
    """Estimate the union size and Jaccard similarity of the QA and PROD values per column of a ``pair_sheet``.

    Each side is sketched separately. The intersection is counted within the union's retained sample,
    so the numerator and denominator have correlated errors and identical columns give exactly 1.
    """
    qa_df, prod_df = (
        value_sketches(sheet).withColumnRenamed("sketch", side)
        for side, sheet in _split_by_side(pair).items()
    )
    intersection_size = "theta_sketch_estimate(theta_intersection(theta_intersection(qa, prod), either))"
    return (
        qa_df.join(prod_df, "column_name")
        .selectExpr("*", f"theta_union(qa, prod, {LG_NOMINAL_ENTRIES}) AS either")
        .selectExpr(
            "column_name",
            "theta_sketch_estimate(either) AS approx_union",
            f"IF(approx_union = 0, 1D, {intersection_size} / approx_union) AS approx_overlap",
        )
    )


def approx_quantile_compare(
    pair: Sheet, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Return QA and PROD value counts and quantile estimates per numeric column of a ``pair_sheet`` and percentile."""
    numeric_sheet = pair.numeric()
    stack_args = ", ".join(
        f"{percentile}L, {_quantile(numeric_sheet, percentile)}"
        for percentile in percentiles
    )
    qa_df, prod_df = (
        _aggregate_summaries(sheet, _quantile_summary).selectExpr(
            "column_id",
            f"n_values AS {side}_values",
            f"stack({len(percentiles)}, {stack_args}) AS (pct, {side}_quantile)",
        )
        for side, sheet in _split_by_side(numeric_sheet).items()
    )
    return qa_df.join(prod_df, ["column_id", "pct"]).select(
        column_name(numeric_sheet.columns),
        "pct",
        "qa_values",
        "prod_values",
        "qa_quantile",
        "prod_quantile",
    )


def _split_by_side(pair: Sheet) -> dict[str, Sheet]:
    conditions = {"qa": "is_qa", "prod": "NOT is_qa"}
    return {
        side: Sheet(pair.rows.filter(condition), pair.columns)
        for side, condition in conditions.items()
    }


def _aggregate_summaries(sheet: Sheet, *builders: SummaryBuilder) -> DataFrame:
    """Return one row per key and column with the aggregates defined by ``builders``."""
    input_exprs, struct_exprs = [], []
    for column in sheet.columns:
        input_exprs.append(
            f"IF({column.field} IS NULL, NULL, {cell_hash(column)}) AS {column.field}_hash"
        )
        input_exprs.append(f"{_number(column)} AS {column.field}_number")
        fields = [
            f"{expr} AS {name}"
            for builder in builders
            for name, expr in builder(column).items()
        ]
        struct_exprs.append(f"struct({column.id} AS column_id, {', '.join(fields)})")
    # Sketch aggregates evaluate their arguments in interpreted mode, so precompute them in a projection that uses codegen.
    inputs_df = sheet.rows.selectExpr("*", *input_exprs)
    aggregated_df = inputs_df.groupBy(*sheet.keys).agg(
        *to_aliased_columns(summaries=f"array({', '.join(struct_exprs)})")
    )
    return aggregated_df.selectExpr(*sheet.keys, "inline(summaries)")


def _count_summary(column: ProfiledColumn) -> dict[str, str]:
    hash_field = f"{column.field}_hash"
    return {
        "n_rows": "count(*)",
        "n_filled": f"count({hash_field})",
        "sketch": f"hll_sketch_agg({hash_field}, {LG_NOMINAL_ENTRIES})",
    }


def _is_wide_decimal(column: ProfiledColumn) -> bool:
    return getattr(column.dtype, "precision", 0) > LONG_DIGITS


def _number(column: ProfiledColumn) -> str:
    """Return SQL for the sketch input: a double for floats and wide decimals, the unscaled bigint for other numerics."""
    if column.is_float:
        rounded = normalize_float(column.field, column.dtype, column.precision)
        return f"IF({is_numeric_code(column.field, column.dtype)}, {rounded}, NULL)"
    if _is_wide_decimal(column):
        return f"double({column.field})"
    return (
        f"bigint({column.field} * {10**column.scale})" if column.is_numeric else "NULL"
    )


def _quantile_summary(column: ProfiledColumn) -> dict[str, str]:
    """Build the KLL aggregates. Wide decimals lose precision as doubles, so their exact min and max bound the estimate."""
    number_field = f"{column.field}_number"
    summary = {
        "n_values": f"count({number_field})",
        "of_bigint": "binary(NULL)",
        "of_double": "binary(NULL)",
    }
    if column.is_numeric:
        sketch_type = (
            "double" if column.is_float or _is_wide_decimal(column) else "bigint"
        )
        summary[f"of_{sketch_type}"] = (
            f"kll_sketch_agg_{sketch_type}({number_field}, {QUANTILE_SKETCH_SIZE})"
        )
    for agg_func in ("min", "max"):
        bound = f"{agg_func}({column.field})" if _is_wide_decimal(column) else "NULL"
        summary[f"{agg_func}_value"] = f"CAST({bound} AS {METRIC_TYPE})"
    return summary


def _quantile(sheet: Sheet, percentile: int) -> str:
    """Return SQL that estimates a quantile from a ``_quantile_summary`` row, or null if there are no values."""
    rank = f"{percentile / 100}D"
    bigint_quantile = f"concat(kll_sketch_get_quantile_bigint(of_bigint, {rank}), 'E', -{unit_scale(sheet.columns)})"
    double_quantile = f"string(kll_sketch_get_quantile_double(of_double, {rank}))"
    estimate = f"CAST(coalesce({bigint_quantile}, {double_quantile}) AS {METRIC_TYPE})"
    return f"IF(n_values = 0, NULL, least(greatest({estimate}, min_value), max_value))"
