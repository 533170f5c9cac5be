"""Historical analysis of the profile store: trends, failure streaks, drift and row count anomalies.

The store can be heavily skewed toward one frequently profiled table. A table's history is processed
in a single task only when a count of the runs has shown that it is small enough.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from table_parity import limits
from table_parity.functions.exact import (
    METRIC_TYPE,
    PERCENT_TYPE,
    pct_variance,
    percent,
)
from table_parity.functions.names import to_aliased_columns, table_path
from table_parity.operators.catalog import (
    COLUMN_DEFINITION_EXPR,
    diff_column_definitions,
)
from table_parity.operators.compare import (
    PASSED,
    QA_PATH,
    compare_distinct,
    prod_profiles,
)
from table_parity.operators.joins import join_aggregated, join_skewed
from table_parity.operators.series import with_preceding_aggregates
from table_parity.operators.summary import SUMMARY_FIELDS
from table_parity.runtime import checkpointed
from table_parity.schemas import COMPARED_FIELDS

MICROSECONDS_PER_DAY = 86_400_000_000


def score_trend(profiles_df: DataFrame, is_qa: Column | None = None) -> DataFrame:
    """Return each QA table's score per run, with the change from the previous run and the running maximum."""
    scores_df = (
        compare_distinct(profiles_df, is_qa)
        .groupBy(*to_aliased_columns(qa_table_path=QA_PATH), "run_id")
        .agg(
            *to_aliased_columns(
                n_columns=SUMMARY_FIELDS["num_columns_checked"],
                num_measures_failed=SUMMARY_FIELDS["num_measures_failed"],
                percent_passed=SUMMARY_FIELDS["percent_passed"],
            )
        )
    )
    preceding_aggs = {
        "previous": ("max", "struct(run_id, percent_passed)"),
        "best": ("max", "percent_passed"),
    }
    return with_preceding_aggregates(
        scores_df,
        ["qa_table_path"],
        ["run_id"],
        preceding_aggs,
        _run_count_upper_bound(profiles_df),
    ).selectExpr(
        *scores_df.columns,
        "previous.run_id AS previous_run_id",
        f"CAST(percent_passed - previous.percent_passed AS {PERCENT_TYPE}) AS score_change",
        "greatest(best, percent_passed) AS best_so_far",
    )


def failure_rates_by_test(
    profiles_df: DataFrame, is_qa: Column | None = None
) -> DataFrame:
    """Return the failure rate of each of the 14 tests, per type family and overall (null ``data_type``)."""
    test_columns = [f"{field}_test" for field in COMPARED_FIELDS]
    failure_count_exprs = [
        f"IF({test} = '{PASSED}', 0, copies) AS {test}" for test in test_columns
    ]
    per_run_df = (
        compare_distinct(profiles_df, is_qa)
        .selectExpr("data_type", "run_id", "copies", *failure_count_exprs)
        .withColumn("data_type", F.expr("explode(array(data_type, NULL))"))
        .groupBy("data_type", "run_id")
        .agg(
            *to_aliased_columns(
                **{name: f"sum({name})" for name in ("copies", *test_columns)}
            )
        )
    )
    rate_structs = ", ".join(
        f"struct('{test}' AS test_name, sum(copies) AS n_checked, sum({test}) AS n_failed,"
        f" count_if({test} > 0) AS n_runs_failed)"
        for test in test_columns
    )
    return (
        per_run_df.groupBy("data_type")
        .agg(*to_aliased_columns(rates=f"array({rate_structs})"))
        .selectExpr("data_type", "inline(rates)")
        .selectExpr("*", f"{percent('n_failed', 'n_checked')} AS percent_failed")
    )


def failure_streaks(profiles_df: DataFrame, is_qa: Column | None = None) -> DataFrame:
    """Return each streak of consecutive failed runs for a QA column, and the run that fixed it.

    Runs in which the column is missing or muted do not end a streak. A streak that follows a pass is a regression.
    """
    partition_keys = ["qa_table_path", "column_name"]
    outcomes_df = (
        compare_distinct(profiles_df, is_qa)
        .groupBy(
            *to_aliased_columns(
                qa_table_path=QA_PATH, column_name="upper(column_name)"
            ),
            "run_id",
        )
        .agg(*to_aliased_columns(failed="bool_or(num_measures_failed > 0)"))
    )
    preceding_aggs = {"last_pass": ("max", "IF(failed, NULL, run_id)")}
    # Gaps and islands: runs with the same ``last_pass`` form one streak plus the passing run that ends it.
    return (
        with_preceding_aggregates(
            outcomes_df,
            partition_keys,
            ["run_id"],
            preceding_aggs,
            _run_count_upper_bound(profiles_df),
        )
        .groupBy(*partition_keys, "last_pass")
        .agg(
            *to_aliased_columns(
                first_run_id="min(run_id)",
                last_run_id="max(IF(failed, run_id, NULL))",
                n_runs="count_if(failed)",
                fixed_in_run_id="max(IF(failed, NULL, run_id))",
                is_regression="last_pass IS NOT NULL",
            )
        )
        .filter("n_runs > 0")
        .drop("last_pass")
    )


def profile_drift(profiles_df: DataFrame) -> DataFrame:
    """Compare each completed column profile with the previous one that has the same filter and precision."""
    partition_keys = ["table_path", "column_name", "table_filter", "float_precision"]
    tracked_metrics = [
        "total_tbl_row_count",
        "distinct_values_count",
        "null_count_percent",
        "average_value",
        "hash_agg",
    ]
    completed_df = (
        _with_table_path(profiles_df)
        .filter("update_ts IS NOT NULL")
        .select(*partition_keys, "run_id", *tracked_metrics)
    )
    preceding_aggs = {
        "previous": ("max", f"struct(run_id, {', '.join(tracked_metrics)})")
    }
    # Cast down first, because subtracting two 38-digit decimals would lose a digit of scale.
    null_percent_change = "CAST(null_count_percent AS decimal(37,10)) - CAST(previous.null_count_percent AS decimal(37,10))"
    return (
        with_preceding_aggregates(
            completed_df.distinct(),
            partition_keys,
            ["run_id"],
            preceding_aggs,
            _run_count_upper_bound(profiles_df),
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            "table_path",
            "column_name",
            "run_id",
            "previous.run_id AS previous_run_id",
            "total_tbl_row_count - previous.total_tbl_row_count AS row_count_change",
            "distinct_values_count - previous.distinct_values_count AS distinct_count_change",
            f"CAST({null_percent_change} AS {METRIC_TYPE}) AS null_percent_change",
            f"{pct_variance('average_value', 'previous.average_value')} AS average_value_pct_variance",
            "hash_agg IS DISTINCT FROM previous.hash_agg AS data_changed",
        )
    )


def schema_change_history(profiles_df: DataFrame) -> DataFrame:
    """Return the columns that were added, dropped or altered between consecutive runs of each table."""
    columns_df = _with_table_path(profiles_df).selectExpr(
        "table_path", "run_id", "column_name", f"{COLUMN_DEFINITION_EXPR} AS declared"
    )
    runs_df = columns_df.select("table_path", "run_id").distinct()
    run_pairs_df = (
        with_preceding_aggregates(
            runs_df,
            ["table_path"],
            ["run_id"],
            {"previous_run_id": ("max", "run_id")},
            _run_count_upper_bound(profiles_df),
        )
        .filter("previous_run_id IS NOT NULL")
        .selectExpr("*", "explode(array(previous_run_id, run_id)) AS end_run")
    )
    definition_pairs_df = (
        join_skewed(
            columns_df.withColumnRenamed("run_id", "end_run"),
            run_pairs_df,
            ["table_path", "end_run"],
        )
        .groupBy("table_path", "run_id", "column_name", "previous_run_id")
        .agg(
            *to_aliased_columns(
                old="max(IF(end_run < run_id, declared, NULL))",
                new="max(IF(end_run = run_id, declared, NULL))",
            )
        )
    )
    changes_expr = diff_column_definitions(
        "old", "new", only_first="dropped", only_second="added"
    )
    return definition_pairs_df.selectExpr(
        "*", f"inline({changes_expr}) AS (change_kind, old_value, new_value)"
    ).select(
        "table_path",
        "run_id",
        "column_name",
        "change_kind",
        "previous_run_id",
        "old_value",
        "new_value",
    )


def row_count_anomalies(
    profiles_df: DataFrame,
    tolerance: float = 0.25,
    min_runs: int = 5,
    is_qa: Column | None = None,
) -> DataFrame:
    """Compare the row counts of each PROD table and filter with their least-squares trend line over time.

    A load is flagged as an anomaly when its relative deviation from the trend exceeds ``tolerance``. Series with
    fewer than ``min_runs`` observations are excluded.
    """
    series_keys = ["table_path", "table_filter"]
    observations_df = checkpointed(
        prod_profiles(profiles_df, is_qa)
        .filter("update_ts IS NOT NULL AND total_tbl_row_count IS NOT NULL")
        .groupBy(
            *to_aliased_columns(
                table_path=table_path(), table_filter="coalesce(table_filter, '')"
            ),
            "run_id",
        )
        .agg(
            *to_aliased_columns(
                row_count="max(total_tbl_row_count)",
                micros="unix_micros(max(update_ts))",
            )
        )
    )
    # Measure time from the start of each series to preserve microsecond precision in a double.
    start_times_df = (
        observations_df.groupBy(*series_keys)
        .agg(*to_aliased_columns(start="min(micros)", n="count(*)"))
        .filter(F.col("n") >= min_runs)
    )
    elapsed_df = join_aggregated(
        observations_df, start_times_df, series_keys
    ).selectExpr("*", f"(micros - start) / {MICROSECONDS_PER_DAY} AS day")
    regression_df = elapsed_df.groupBy(*series_keys).agg(
        *to_aliased_columns(
            mean_day="avg(day)",
            mean_rows="avg(row_count)",
            rows_per_day="IF(max(day) = 0, 0D, covar_pop(row_count, day) / var_pop(day))",
        )
    )
    return (
        join_aggregated(elapsed_df, regression_df, series_keys)
        .selectExpr("*", "mean_rows + rows_per_day * (day - mean_day) AS expected_rows")
        .select(*series_keys, "run_id", "row_count", "expected_rows", "rows_per_day")
        .withColumn(
            "is_anomaly",
            F.expr("abs(row_count - expected_rows)")
            > tolerance * F.abs("expected_rows"),
        )
    )


def _with_table_path(profiles_df: DataFrame) -> DataFrame:
    return profiles_df.selectExpr("*", f"{table_path()} AS table_path")


def _run_count_upper_bound(profiles_df: DataFrame) -> int:
    """Return an upper bound on the runs per table. The row count is cheap on Parquet and often sufficient."""
    n_rows = profiles_df.count()
    return (
        n_rows
        if n_rows <= limits.WINDOW_ROWS
        else profiles_df.select("run_id").distinct().count()
    )
