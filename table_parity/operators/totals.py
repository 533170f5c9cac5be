"""Sum aggregates over encoded cells, and the means and fingerprints derived from them."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from table_parity.functions.exact import (
    METRIC_TYPE,
    METRIC_SCALE,
    INTEGER_DECIMAL_TYPE,
    exact_sum,
    fraction,
)
from table_parity.functions.names import to_aliased_columns
from table_parity.operators.cells import Columns, Stack, column_attribute
from table_parity.operators.codes import (
    CODE_RADIX,
    CODE_COLUMNS,
    MAX_INTEGER_DIGITS,
    is_in_metric_range,
    code_hash,
    is_number,
    unit_scale,
    combine_halves,
    with_addends,
)
from table_parity.operators.columns import ProfiledColumn


def count_values(cells_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate weighted cells into a frequency table with one row per key, column and value.

    The shuffle is partitioned by value and preceded by partial aggregation, so neither a hot
    column nor a hot value skews the work onto a single task.
    """
    return cells_df.groupBy(*keys, "column_id", *CODE_COLUMNS).agg(
        *to_aliased_columns(n="sum(n)")
    )


def terms(cells_df: DataFrame, stack: Stack) -> DataFrame:
    """Prepare weighted cells for summation: add ``hash`` and the addends, and null out non-numeric codes."""
    numeric_code_exprs = [
        f"IF({is_number(stack.columns)}, {code_col}, NULL) AS {code_col}"
        for code_col in CODE_COLUMNS
    ]
    hashed_df = cells_df.selectExpr(
        *stack.group, "n", f"{code_hash(stack.columns)} AS hash", *numeric_code_exprs
    )
    return with_addends(hashed_df, stack.columns)


def sum_column_names(columns: Columns) -> list[str]:
    """Return the names of the aggregates that are additive across partitions of a table."""
    return [
        "n_values",
        *(f"sum_{name}" for name in is_in_metric_range(columns)),
        "sum_hash",
    ]


def sum_aggregates(columns: Columns) -> list[Column]:
    """Return the aggregates that compute ``sum_column_names`` from the output of ``terms``."""
    return to_aliased_columns(
        n_values="sum(IF(low IS NULL, 0, n))",
        **{
            f"sum_{name}": exact_sum(f"add_{name}", "n")
            for name in is_in_metric_range(columns)
        },
        sum_hash=exact_sum("hash", "n"),
    )


def fingerprint(n_rows: str = "n_rows", sum_hash: str = "sum_hash") -> str:
    """Return a SQL expression for a column's fingerprint.

    Each cell contributes 2**64 plus the hash of its value, or just 2**64 if it is null. The result is
    independent of row order, changes whenever a row is added, and is '0' only for an empty column.
    """
    return f"CAST(CAST({n_rows} * {CODE_RADIX} + coalesce({sum_hash}, 0) AS {INTEGER_DECIMAL_TYPE}) AS string)"


def distinct_metrics(columns: Columns) -> list[Column]:
    """Return the distinct count and its ratio to ``n_rows``. Float columns round the ratio to the float precision."""
    distinct_count = "coalesce(n_distinct, 0)"
    distinct_ratio = _round_to_column_precision(
        columns, lambda places: fraction(distinct_count, "n_rows", places)
    )
    return to_aliased_columns(
        distinct_values_count=distinct_count, distinct_values_percent=distinct_ratio
    )


def with_mean_digits(
    df: DataFrame, output_col: str, sum_prefix: str, count_expr: str, columns: Columns
) -> DataFrame:
    """Add ``output_col``, the mean of ``count_expr`` values with addend sums in ``<sum_prefix>_high``, ``<sum_prefix>_low``, etc.

    Uses long division over the high and low halves, because the sum can overflow 38 digits even
    when the mean is small. The result is a decimal string truncated 18 places below the unit, so
    rounding happens only once, when it is cast.
    """
    df, carry, quarters = _carry_fractional_sums(
        df, [f"{sum_prefix}_{addend}" for addend in is_in_metric_range(columns)[2:]]
    )
    n = f"nullif({count_expr}, 0)"
    low_dividend = f"{output_col}_rest"
    remainder = f"{output_col}_left"
    floor = f"{output_col}_floor"
    high_remainder = f"pmod({sum_prefix}_high, {n})"
    remainder_quarters = f"bigint(4 * {remainder} + {quarters})"
    high_quotient = f"(({sum_prefix}_high - {high_remainder}) div {n})"
    low_quotient = (
        f"CAST(({low_dividend} - {remainder}) / {n} AS {INTEGER_DECIMAL_TYPE})"
    )
    integer_part = f"IF({floor} < 0, concat('-', -{floor} - IF({remainder_quarters} > 0, 1, 0)), CAST({floor} AS string))"
    fractional_part = f"lpad(IF({floor} < 0, pmod(-{remainder_quarters}, 4 * {n}), {remainder_quarters}) * {10**18 // 4}BD div {n}, 18, '0')"
    return df.selectExpr(
        "*",
        f"{high_remainder} * {CODE_RADIX} + {sum_prefix}_low + {carry} AS {low_dividend}",
        f"pmod({low_dividend}, {n}) AS {remainder}",
        f"{combine_halves(high_quotient, low_quotient)} AS {floor}",
        f"concat({integer_part}, '.', {fractional_part}, 'E', -{unit_scale(columns)}) AS {output_col}",
    )


def _carry_fractional_sums(
    df: DataFrame, fraction_cols: Sequence[str]
) -> tuple[DataFrame, str, str]:
    """Propagate carries through ``fraction_cols``, returning the DataFrame, the integer carry and the remainder in quarters.

    The remainder is 0 for zero, 1 for below half, 2 for exactly half and 3 for above half, which is enough for rounding.
    """
    carry = "0"
    for name in reversed(fraction_cols):
        df = df.selectExpr(
            "*",
            f"pmod({name} + {carry}, {10**18}) AS {name}_digits",
            f"({name} + {carry} - {name}_digits) div {10**18} AS {name}_carry",
        )
        carry = f"{name}_carry"
    if not fraction_cols:
        return df, "0", "0"
    leading_digits, *trailing_digits = (f"{name}_digits" for name in fraction_cols)
    residual = " + ".join([f"{leading_digits} % {10**18 // 2}", *trailing_digits])
    return df, carry, f"2 * ({leading_digits} div {10**18 // 2}) + int({residual} > 0)"


def with_average(totals_df: DataFrame, columns: Columns) -> DataFrame:
    """Add ``average_value``, rounded to 10 places (the float precision for floats), or 0 if there are no numeric values."""

    def round_mean(places: int) -> str:
        if places < 0:
            return (
                f"CAST(round(CAST(mean AS {METRIC_TYPE}), {places}) AS {METRIC_TYPE})"
            )
        return f"CAST(CAST(mean AS decimal(38,{places})) AS {METRIC_TYPE})"

    mean_df = with_mean_digits(totals_df, "mean", "sum", "n_values", columns)
    return mean_df.selectExpr(
        "*",
        f"coalesce({_round_to_column_precision(columns, round_mean)}, 0) AS average_value",
    )


def _round_to_column_precision(columns: Columns, round_fn: Callable[[int], str]) -> str:
    """Build a CASE expression that applies ``round_fn`` at each float column's precision, and at 10 places otherwise."""

    def get_scale(column: ProfiledColumn) -> int:
        return (
            max(-MAX_INTEGER_DIGITS - 1, min(column.places, METRIC_SCALE))
            if column.is_float
            else METRIC_SCALE
        )

    cases = [
        f"WHEN {scale} THEN {round_fn(scale)}"
        for scale in sorted(set(map(get_scale, columns)))
    ]
    return f"CASE {column_attribute(columns, get_scale)} {' '.join(cases)} END"
