"""Exact comparisons of the numeric distributions of two tables. Each function takes a ``pair_sheet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from table_parity.errors import NoProfilableColumnsError
from table_parity.functions.exact import METRIC_TYPE
from table_parity.functions.floats import as_double, round_float, nan_to_zero
from table_parity.functions.names import to_aliased_columns
from table_parity.operators.cells import Sheet, column_name, column_attribute
from table_parity.operators.codes import (
    CODE_COLUMNS,
    OUT_OF_RANGE_SENTINEL,
    encode_cells,
    is_numeric_code,
    with_addends,
)
from table_parity.operators.columns import ProfiledColumn
from table_parity.operators.joins import union_all
from table_parity.operators.pairs import side_counts
from table_parity.operators.series import with_preceding_aggregates
from table_parity.operators.totals import with_mean_digits


def float_precision_sweep(
    pair: Sheet, precisions: Sequence[int] = range(11)
) -> DataFrame:
    """Return each side's distinct count and the number of unmatched values, per float column and precision.

    Values are pre-aggregated, so each distinct value is rounded only once per precision.
    """
    float_sheet = pair.only(lambda column: column.is_float)
    if not float_sheet.columns:
        raise NoProfilableColumnsError("The tables share no float column")
    value_counts_df = (
        float_sheet.cells()
        .groupBy("column_id", *float_sheet.slots)
        .agg(*side_counts("n"))
    )
    rounding_exprs = ", ".join(
        f"{precision}L, {round_float('value', DoubleType(), precision)}"
        for precision in precisions
    )
    return (
        union_all([value_counts_df, float_sheet.column_ids()])
        .selectExpr(
            "*",
            f"{nan_to_zero(float_sheet.from_slots(as_double), DoubleType())} AS value",
        )
        .selectExpr(
            "*",
            f"stack({len(precisions)}, {rounding_exprs}) AS (float_precision, rounded)",
        )
        .groupBy("column_id", "float_precision", "rounded")
        .agg(*to_aliased_columns(qa_n="sum(qa_n)", prod_n="sum(prod_n)"))
        .groupBy("column_id", "float_precision")
        .agg(
            *to_aliased_columns(
                qa_distinct="count_if(rounded IS NOT NULL AND qa_n > 0)",
                prod_distinct="count_if(rounded IS NOT NULL AND prod_n > 0)",
                unmatched_values="coalesce(sum(abs(qa_n - prod_n)), 0)",
            )
        )
        .select(
            column_name(float_sheet.columns),
            "float_precision",
            "qa_distinct",
            "prod_distinct",
            "unmatched_values",
        )
    )


def distribution_distance(pair: Sheet) -> DataFrame:
    """Return the Kolmogorov-Smirnov distance per numeric column, and the lowest value at which it occurs.

    The distance is the largest gap between the QA and PROD empirical CDFs, which are compared
    as exact fractions. Both results are null when either side has no values.
    """
    numeric_sheet = pair.numeric()
    sample_sizes = _count_numeric_values(numeric_sheet)
    qa_size, prod_size = (
        f"CAST({column_attribute(numeric_sheet.columns, lambda column, side=side: sample_sizes[column.id][side])} AS bigint)"
        for side in (0, 1)
    )
    frequencies_df = (
        encode_cells(numeric_sheet)
        .groupBy("column_id", *CODE_COLUMNS)
        .agg(*side_counts("n"))
    )
    preceding_aggs = {"qa_below": ("sum", "qa_n"), "prod_below": ("sum", "prod_n")}
    qa_scaled_cdf, prod_scaled_cdf = (
        f"CAST(coalesce({side}_below, 0) + {side}_n AS decimal(18,0)) * CAST({other_size} AS decimal(18,0))"
        for side, other_size in (("qa", prod_size), ("prod", qa_size))
    )
    # Out-of-range floats sort last, so they do not affect the cumulative count of any other value.
    gaps_df = (
        with_preceding_aggregates(
            frequencies_df,
            ["column_id"],
            CODE_COLUMNS,
            preceding_aggs,
            max(map(sum, sample_sizes.values())),
        )
        .filter(f"high <> {OUT_OF_RANGE_SENTINEL}")
        .selectExpr(
            "column_id",
            f"struct(-abs({qa_scaled_cdf} - {prod_scaled_cdf}) AS negated_gap, high, low) AS point",
        )
    )
    max_gaps_df = (
        union_all([gaps_df, numeric_sheet.column_ids()])
        .groupBy("column_id")
        .agg(*to_aliased_columns(point="min(point)"))
    )
    max_gaps_df = with_addends(
        max_gaps_df.select("*", "point.high", "point.low"), numeric_sheet.columns
    )
    return (
        with_mean_digits(max_gaps_df, "value", "add", "1", numeric_sheet.columns)
        .selectExpr("*", f"{qa_size} AS qa_values", f"{prod_size} AS prod_values")
        .select(
            column_name(numeric_sheet.columns),
            "qa_values",
            "prod_values",
            *to_aliased_columns(
                max_gap="try_divide(CAST(-point.negated_gap AS double), CAST(qa_values AS double) * prod_values)",
                at_value=f"IF(qa_values > 0 AND prod_values > 0, CAST(value AS {METRIC_TYPE}), NULL)",
            ),
        )
    )


def _count_numeric_values(numeric_sheet: Sheet) -> dict[int, tuple[int, int]]:
    """Map each column id to its QA and PROD counts of values that contribute to means and medians."""

    def build_counts_expr(column: ProfiledColumn) -> str:
        value = column.field
        is_included = (
            is_numeric_code(value, column.dtype)
            if column.is_float
            else f"{value} IS NOT NULL"
        )
        return f"struct(count_if(is_qa AND {is_included}), count_if(NOT is_qa AND {is_included}))"

    counts_row = numeric_sheet.rows.selectExpr(
        *map(build_counts_expr, numeric_sheet.columns)
    ).first()
    return {
        column.id: tuple(counts)
        for column, counts in zip(numeric_sheet.columns, counts_row)
    }
