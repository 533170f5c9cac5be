"""Strict comparison and scoring for migration sign-off.

The standard comparison matches columns across unrelated tables, treats nulls as passing, ignores
PROD-only columns and scores 14 tests against a denominator of 13. This module avoids all four.
"""

from pyspark.sql import Column, DataFrame

from table_parity.functions.names import to_aliased_columns, table_path
from table_parity.operators.compare import prod_profiles, qa_profiles
from table_parity.operators.joins import join_skewed
from table_parity.operators.summary import percent_passed
from table_parity.runtime import checkpointed
from table_parity.schemas import COMPARED_FIELDS

TABLE_PAIR_KEYS = ("run_id", "qa_table_path", "prod_table_path")


def compare_columns_strict(
    profiles: DataFrame, is_qa: Column | None = None, pair_by: str = "table_name"
) -> DataFrame:
    """Return one row per table pair and column on either side, listing the fields that differ.

    Fields are compared with null-safe equality, and a missing column is null in every field. Tables
    are paired on ``pair_by``; an unmatched QA table is paired with every PROD table in its run.
    """
    return _join_and_compare(profiles, is_qa, pair_by).drop("qa_row_count")


def summarize_tables_strict(
    profiles: DataFrame, is_qa: Column | None = None, pair_by: str = "table_name"
) -> DataFrame:
    """Return one row per table pair, scored on all 14 tests. Columns missing from either side lower the score."""
    failed_expr = "sum(num_measures_failed)"
    checked_expr = f"count(*) * {len(COMPARED_FIELDS)}"
    agg_exprs = to_aliased_columns(
        num_columns_checked="count(*)",
        num_columns_failed="count_if(num_measures_failed > 0)",
        num_qa_only="count_if(prod_column_name IS NULL)",
        num_prod_only="count_if(qa_column_name IS NULL)",
        num_measures_checked=checked_expr,
        num_measures_failed=failed_expr,
        percent_passed=percent_passed(failed_expr, checked_expr, copies="1"),
    )
    return (
        _join_and_compare(profiles, is_qa, pair_by)
        .groupBy(*TABLE_PAIR_KEYS)
        .agg(*agg_exprs)
    )


def _join_and_compare(
    profiles: DataFrame, is_qa: Column | None, pair_by: str
) -> DataFrame:
    qa_df = _select_side(qa_profiles(profiles, is_qa), "qa", pair_by)
    prod_df = _select_side(prod_profiles(profiles, is_qa), "prod", pair_by)
    table_pairs_df = checkpointed(_pair_tables(qa_df, prod_df))
    qa_columns_df = (
        qa_df.drop("table_name")
        .distinct()
        .join(table_pairs_df, ["run_id", "qa_table_path"])
    )
    prod_columns_df = (
        prod_df.drop("table_name")
        .distinct()
        .join(table_pairs_df, ["run_id", "prod_table_path"])
    )
    joined_df = qa_columns_df.join(
        prod_columns_df, [*TABLE_PAIR_KEYS, "name"], "full"
    ).filter("qa IS NULL OR qa.is_active = 'YES'")
    equality_checks = {
        field: f"qa.{field} <=> prod.{field}" for field in sorted(COMPARED_FIELDS)
    }
    failed_field_exprs = ", ".join(
        f"IF({check}, NULL, '{field}')" for field, check in equality_checks.items()
    )
    return joined_df.selectExpr(
        *TABLE_PAIR_KEYS,
        "qa.column_name AS qa_column_name",
        "prod.column_name AS prod_column_name",
        f"concat_ws(',', {failed_field_exprs}) AS failed_fields",
        " + ".join(f"IF({check}, 0L, 1L)" for check in equality_checks.values())
        + " AS num_measures_failed",
        "qa.total_tbl_row_count AS qa_row_count",
    )


def _select_side(profiles: DataFrame, side: str, pair_by: str) -> DataFrame:
    return profiles.selectExpr(
        "run_id",
        f"{pair_by} AS table_name",
        f"{table_path()} AS {side}_table_path",
        "upper(column_name) AS name",
        f"struct(column_name, is_active, {', '.join(COMPARED_FIELDS)}) AS {side}",
    )


def _pair_tables(qa_df: DataFrame, prod_df: DataFrame) -> DataFrame:
    """Pair each QA table with its run's PROD tables of the same name, falling back to all of them, then to null."""
    qa_tables_df = qa_df.select("run_id", "table_name", "qa_table_path").distinct()
    prod_tables_df = prod_df.select(
        "run_id", "table_name", "prod_table_path"
    ).distinct()
    name_matches_df = qa_tables_df.join(
        prod_tables_df, ["run_id", "table_name"], "left"
    )
    fallback_df = prod_tables_df.selectExpr(
        "run_id", "true AS takes_any", "prod_table_path AS other_path"
    )
    flagged_df = name_matches_df.selectExpr("*", "prod_table_path IS NULL AS takes_any")
    return join_skewed(
        flagged_df, fallback_df, ["run_id", "takes_any"], "left"
    ).selectExpr(
        "run_id",
        "qa_table_path",
        "coalesce(prod_table_path, other_path) AS prod_table_path",
    )
