"""Aggregate column comparison results into a per-table summary."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from table_parity.functions.exact import INTEGER_DECIMAL_TYPE, percent
from table_parity.functions.names import to_aliased_columns, table_path
from table_parity.operators.compare import compare_distinct

# Scores use 13 measures per column, although 14 tests can fail. Stored scores depend on this value.
MEASURES_PER_COLUMN = 13

# Sentinel score for an empty QA table.
NO_ROWS_SCORE = -1

# The QA table name is not a grouping key. Unmatched QA columns are grouped under a null PROD table.
SUMMARY_KEYS = (
    "job_name",
    "qa_database_name",
    "qa_schema_name",
    "prod_table_name",
    "run_id",
)

_MEASURES_FAILED_EXPR = "sum(num_measures_failed * copies)"
_MEASURES_CHECKED_EXPR = f"sum(copies) * {MEASURES_PER_COLUMN}"


def percent_passed(
    failed_expr: str = _MEASURES_FAILED_EXPR,
    checked_expr: str = _MEASURES_CHECKED_EXPR,
    copies: str = "copies",
) -> str:
    """Return a SQL aggregate for the percentage of measures passed, or ``NO_ROWS_SCORE`` if no QA column has rows."""
    qa_row_count = (
        f"coalesce(sum(CAST(qa_row_count AS {INTEGER_DECIMAL_TYPE}) * {copies}), 0)"
    )
    return f"IF({qa_row_count} = 0, {NO_ROWS_SCORE}, {percent(f'{checked_expr} - {failed_expr}', checked_expr)})"


SUMMARY_FIELDS = {
    "num_columns_checked": "sum(copies)",
    "num_columns_failed": "sum(IF(num_measures_failed > 0, copies, 0))",
    "num_measures_checked": _MEASURES_CHECKED_EXPR,
    "num_measures_failed": _MEASURES_FAILED_EXPR,
    "prod_profile_gen_time_in_secs": (
        "unix_seconds(max(prod_profile_timestamp)) - unix_seconds(min(qa_profile_timestamp))"
    ),
    "prod_row_count": "min(prod_row_count)",
    "percent_failed": percent(_MEASURES_FAILED_EXPR, _MEASURES_CHECKED_EXPR),
    "percent_passed": percent_passed(),
    "qa_profile_timestamp": "max(qa_profile_timestamp)",
    "prod_profile_timestamp": "max(prod_profile_timestamp)",
    "prod_float_precision": "max(prod_float_precision)",
    "prod_table_filter": "max(prod_table_filter)",
    "prod_table_path": table_path(
        "max(prod_database)", "max(prod_schema)", "prod_table_name"
    ),
}


def summarize_tables(
    comparison_df: DataFrame, fields: Mapping[str, str] = SUMMARY_FIELDS
) -> DataFrame:
    """Aggregate ``compare_columns`` or ``compare_distinct`` output by job, QA schema, PROD table and run."""
    weighted_df = (
        comparison_df
        if "copies" in comparison_df.columns
        else comparison_df.selectExpr("*", "1L AS copies")
    )
    return weighted_df.groupBy(*SUMMARY_KEYS).agg(*to_aliased_columns(**fields))


def summary_sql(relation: str) -> str:
    """Return the SQL equivalent of ``summarize_tables`` over ``relation``, ordered by run, for use in a view."""
    keys = ", ".join(SUMMARY_KEYS)
    fields = ", ".join(
        f"{agg_expr} AS {name}" for name, agg_expr in SUMMARY_FIELDS.items()
    )
    return f"SELECT {keys}, {fields} FROM (SELECT *, 1L AS copies FROM {relation}) GROUP BY {keys} ORDER BY run_id"


def score_profiles(
    profiles_df: DataFrame,
    is_qa: Column | None = None,
    extra_join_keys: Sequence[str] = (),
) -> DataFrame:
    """Compare stored profiles and summarize the results per table."""
    return summarize_tables(compare_distinct(profiles_df, is_qa, extra_join_keys))
