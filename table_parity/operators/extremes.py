"""Low-cost column statistics: row counts, null counts and the min/max of the raw values.

Each scan task partially aggregates its partition to one row per column, so very little data is shuffled.
"""

from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StringType

from table_parity.functions.exact import fraction
from table_parity.functions.names import to_aliased_columns
from table_parity.functions.text import as_one_line
from table_parity.operators.cells import Sheet, Stack, column_attribute
from table_parity.operators.joins import union_all

# Above this many columns, the generated code for one aggregation is too large for the JIT compiler.
COLUMNS_PER_AGGREGATION = 48


def compute_column_stats(stack: Stack) -> DataFrame:
    """Compute ``n_rows``, ``n_filled`` and the min/max per slot, for each key and column that has rows.

    Min and max values keep their type, so partial statistics for a table can be merged.

    Narrow tables are aggregated directly, and wide tables are unpivoted to long format first. String
    columns are never unpivoted, because grouping them by column would force a sort-based aggregation.
    """
    wide_sheets, long_sheets = [], []
    for sheet in stack.sheets:
        wide_sheet = sheet
        if len(sheet.columns) > COLUMNS_PER_AGGREGATION:
            wide_sheet = sheet.only(lambda column: column.dtype == StringType())
            long_sheets.append(sheet.only(lambda column: column.dtype != StringType()))
        wide_sheets += [
            Sheet(sheet.rows, batch, sheet.keys)
            for batch in batched(wide_sheet.columns, COLUMNS_PER_AGGREGATION)
        ]
    strategies = (
        (_aggregate_stats_wide, wide_sheets),
        (_aggregate_stats_long, long_sheets),
    )
    return union_all(
        aggregate(Stack(sheets))
        for aggregate, sheets in strategies
        if any(sheet.columns for sheet in sheets)
    )


def empty_column_stats(stack: Stack) -> DataFrame:
    """Return zero-count statistics. Merging them in guarantees a row per column, even for an empty table."""
    return stack.column_ids().selectExpr("column_id", "0L AS n_rows", "0L AS n_filled")


def merge_column_stats(
    partial_stats_df: DataFrame, stack: Stack, *extra_aggs: Column
) -> DataFrame:
    """Merge partial statistics into statistics for the whole table, along with any ``extra_aggs``."""
    merge_aggs = _stats_fields(
        stack,
        "sum(n_rows)",
        "sum(n_filled)",
        "min(least_{slot})",
        "max(greatest_{slot})",
    )
    return partial_stats_df.groupBy(stack.group).agg(*merge_aggs, *extra_aggs)


def metrics_from_stats(stack: Stack) -> list[Column]:
    """Build the expressions that derive a profile's row count, null metrics and min/max from a statistics row.

    For a column with no values, min and max default to '0' if it is numeric and '' otherwise.
    """
    default_expr = f"IF({column_attribute(stack.columns, lambda column: column.is_numeric)}, '0', '')"
    min_expr = stack.from_slots(lambda slot, dtype: as_one_line(f"least_{slot}", dtype))
    max_expr = stack.from_slots(
        lambda slot, dtype: as_one_line(f"greatest_{slot}", dtype)
    )
    return to_aliased_columns(
        total_tbl_row_count="n_rows",
        null_count="n_rows - n_filled",
        null_count_percent=fraction("(n_rows - n_filled)", "n_rows"),
        minimum_value=f"coalesce({min_expr}, {default_expr})",
        maximum_value=f"coalesce({max_expr}, {default_expr})",
    )


def _stats_fields(
    stack: Stack,
    row_count_expr: str,
    non_null_count_expr: str,
    min_template: str,
    max_template: str,
) -> list[Column]:
    """Build the columns of a statistics row. ``min_template`` and ``max_template`` are formatted for each ``{slot}``."""
    return to_aliased_columns(
        n_rows=row_count_expr,
        n_filled=non_null_count_expr,
        **{f"least_{slot}": min_template.format(slot=slot) for slot in stack.slots},
        **{f"greatest_{slot}": max_template.format(slot=slot) for slot in stack.slots},
    )


def _aggregate_stats_wide(stack: Stack) -> DataFrame:
    def aggregate_sheet(sheet: Sheet) -> Sheet:
        stats_template = "struct(count(*) AS rows, count({0}) AS filled, min({0}) AS least, max({0}) AS greatest)"
        stats_aggs = to_aliased_columns(
            **{
                column.field: stats_template.format(column.field)
                for column in sheet.columns
            }
        )
        return Sheet(
            sheet.rows.groupBy(*sheet.keys).agg(*stats_aggs), sheet.columns, sheet.keys
        )

    row_count_expr, non_null_count_expr = (
        stack.from_slots(lambda slot, _, stat=stat: f"{slot}.{stat}")
        for stat in ("rows", "filled")
    )
    cells_df = Stack(map(aggregate_sheet, stack.sheets)).cells()
    return cells_df.select(
        *stack.group,
        *_stats_fields(
            stack,
            row_count_expr,
            non_null_count_expr,
            "{slot}.least",
            "{slot}.greatest",
        ),
    )


def _aggregate_stats_long(stack: Stack) -> DataFrame:
    non_null_count_expr = " + ".join(f"count({slot})" for slot in stack.slots)
    return (
        stack.cells()
        .groupBy(stack.group)
        .agg(
            *_stats_fields(
                stack, "count(*)", non_null_count_expr, "min({slot})", "max({slot})"
            )
        )
    )
