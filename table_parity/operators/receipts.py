"""Status summaries and run audits for the profile store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from table_parity.functions.names import to_aliased_columns, table_path
from table_parity.operators.compare import filter_active_columns, side_rule
from table_parity.operators.joins import join_skewed
from table_parity.schemas import COLUMN_KEY, PROFILE_KEY

# Message template for a completed profile. Arguments: table path, column count and run ID.
COMPLETION_MESSAGE = "Data profiling completed: %s, %d columns, RUN_ID: %d"


def with_active_column_count(profiles: DataFrame) -> DataFrame:
    """Add each profile's active column count as ``n_cols``, dropping profiles with no active columns."""
    counts_df = (
        filter_active_columns(profiles)
        .groupBy(*PROFILE_KEY)
        .agg(*to_aliased_columns(n_cols="count(DISTINCT column_name)"))
    )
    return join_skewed(profiles, counts_df, PROFILE_KEY)


def summarize_profile_status(profiles: DataFrame) -> DataFrame:
    """Return one row per stored profile with its column counts, status and, if finished, completion message."""
    columns_df = profiles.selectExpr(
        *COLUMN_KEY,
        "is_active <=> 'YES' AS active",
        "update_ts IS NOT NULL AS measured",
    )
    status_df = (
        columns_df.distinct()
        .groupBy(*PROFILE_KEY)
        .agg(
            *to_aliased_columns(
                n_columns="count(*)",
                n_active_columns="count_if(active)",
                finished="bool_and(measured)",
            )
        )
    )
    message = F.format_string(
        COMPLETION_MESSAGE, F.expr(table_path()), "n_columns", "run_id"
    )
    return status_df.withColumn("message", F.when(F.col("finished"), message))


def audit_runs(profiles: DataFrame, is_qa: Column | None = None) -> DataFrame:
    """Return one row per run with checks for issues that would make its score misleading.

    A run is ``comparable`` when it has both QA and PROD tables, is finished, has no duplicate
    rows, and used the same filter and precision throughout.
    """
    setting_columns = ("table_filter", "float_precision")
    columns_df = profiles.groupBy(
        *COLUMN_KEY,
        *setting_columns,
        side_rule(is_qa).alias("is_qa"),
        *to_aliased_columns(unfinished="update_ts IS NULL"),
    ).count()
    tables_df = columns_df.groupBy(*PROFILE_KEY, "is_qa").agg(
        *to_aliased_columns(
            unfinished="count_if(unfinished)", repeated="sum(count - 1)"
        ),
        *to_aliased_columns(
            **{
                f"{agg_func}_{name}": f"{agg_func}({name})"
                for name in setting_columns
                for agg_func in ("min", "max")
            }
        ),
    )
    runs_df = tables_df.groupBy("run_id").agg(
        *to_aliased_columns(
            n_qa_tables="count_if(is_qa)",
            n_prod_tables="count_if(NOT is_qa)",
            n_unfinished_columns="sum(unfinished)",
            n_repeated_rows="sum(repeated)",
            mixed_filters="min(min_table_filter) IS DISTINCT FROM max(max_table_filter)",
            mixed_precisions="min(min_float_precision) IS DISTINCT FROM max(max_float_precision)",
        )
    )
    return runs_df.selectExpr(
        "*",
        """n_qa_tables > 0 AND n_prod_tables > 0 AND n_unfinished_columns = 0 AND n_repeated_rows = 0
           AND NOT mixed_filters AND NOT mixed_precisions AS comparable""",
    )
