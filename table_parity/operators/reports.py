"""The seven dashboard reports. Each covers all runs by default; a ``run_id`` filter is pushed down to the scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from table_parity.functions.text import as_text
from table_parity.operators.compare import QA_PATH, VARIANCE_COLUMNS, compare_columns
from table_parity.operators.joins import sort_with_tiebreaker
from table_parity.operators.summary import (
    SUMMARY_FIELDS,
    score_profiles,
    summarize_tables,
)
from table_parity.runtime import checkpointed

# Test columns of the detail report, in output order. The ordinal position test is excluded.
REPORT_TEST_COLUMNS = (
    "row_count_test",
    "minimum_value_test",
    "maximum_value_test",
    "average_value_test",
    "median_value_test",
    "distinct_values_count_test",
    "distinct_values_percent_test",
    "null_count_test",
    "null_count_percent_test",
    "hash_agg_test",
    "column_default_test",
    "is_nullable_test",
    "data_type_test",
)

# Columns of the summary report, in output order.
REPORT_TOTAL_COLUMNS = (
    "percent_passed",
    "num_columns_checked",
    "num_columns_failed",
    "num_measures_checked",
    "num_measures_failed",
    "prod_profile_gen_time_in_secs",
    "prod_row_count",
)


def report_runs(df: DataFrame) -> DataFrame:
    """Return distinct run IDs, ascending. A summary, a comparison and active QA profiles all give the same result."""
    return df.select("run_id").distinct().orderBy("run_id")


def report_run_info(comparison: DataFrame, run_id: int | None = None) -> DataFrame:
    """Return five header attributes per summary row, each with the profile timestamp of its side."""
    summary = summarize_tables(
        filter_by_run(comparison, run_id),
        {**SUMMARY_FIELDS, "qa_table_name": "max(qa_table_name)"},
    )
    qa_time, prod_time = (
        as_text(f"{side}_profile_timestamp", TimestampType()) for side in ("qa", "prod")
    )
    attributes = (
        ("DATASET NAME", "job_name", "' '"),
        ("QA TABLE PATH", QA_PATH, qa_time),
        ("PROD TABLE PATH", "prod_table_path", prod_time),
        ("TABLE FILTER", "prod_table_filter", prod_time),
        ("FLOAT ROUNDING PRECISION", "CAST(prod_float_precision AS string)", prod_time),
    )
    stack_args = ", ".join(
        f"'{attribute}', {value}, {time}" for attribute, value, time in attributes
    )
    return summary.selectExpr(
        "run_id",
        f"stack({len(attributes)}, {stack_args}) AS (attribute, value, date_profiled)",
    )


def report_percent_passed(summary: DataFrame, run_id: int | None = None) -> DataFrame:
    """Return the pass percentage of each summary row."""
    return filter_by_run(summary, run_id).select("run_id", "percent_passed")


def report_failures_by_column(
    comparison: DataFrame, run_id: int | None = None
) -> DataFrame:
    """Return the column name and failed test count of each failing column pair."""
    return _filter_failed_columns(comparison, run_id).select(
        "run_id", "column_name", "num_measures_failed"
    )


def report_summary(summary: DataFrame, run_id: int | None = None) -> DataFrame:
    """Return the score, counts, profiling lag and PROD row count of each summary row."""
    return filter_by_run(summary, run_id).select("run_id", *REPORT_TOTAL_COLUMNS)


def report_failed_measures(
    comparison: DataFrame, run_id: int | None = None
) -> DataFrame:
    """Return the test details of each failing column pair, ordered by run and column name."""
    failed_df = _filter_failed_columns(comparison, run_id).withColumnRenamed(
        "total_tbl_row_count_test", "row_count_test"
    )
    leading_columns = ("run_id", "column_name", "data_type", "num_measures_failed")
    report_df = failed_df.select(
        *leading_columns,
        *REPORT_TEST_COLUMNS,
        *VARIANCE_COLUMNS.values(),
        "prod_profile_timestamp",
    )
    return sort_with_tiebreaker(report_df, "run_id", "column_name")


def report_raw_profiles(profiles: DataFrame, run_id: int | None = None) -> DataFrame:
    """Return the stored profile rows, sorted so that each column's QA and PROD rows are adjacent."""
    return sort_with_tiebreaker(
        filter_by_run(profiles, run_id), "run_id", "column_name", "table_schema"
    )


def build_run_reports(
    profiles: DataFrame, run_id: int, is_qa: Column | None = None
) -> dict[str, DataFrame]:
    """Build the six reports for one run, keyed by name. The comparison is computed only once."""
    comparison = checkpointed(compare_columns(filter_by_run(profiles, run_id), is_qa))
    summary = summarize_tables(comparison)
    sources = {
        report_run_info: comparison,
        report_percent_passed: summary,
        report_failures_by_column: comparison,
        report_summary: summary,
        report_failed_measures: comparison,
        report_raw_profiles: profiles,
    }
    return {
        report.__name__: report(source, run_id) for report, source in sources.items()
    }


def find_worst_run(profiles: DataFrame, is_qa: Column | None = None) -> int | None:
    """Return the ID of the run with the most failed measures (lowest ID on ties), or None if no run is compared."""
    failures_df = (
        score_profiles(profiles, is_qa)
        .groupBy("run_id")
        .agg(F.sum("num_measures_failed").alias("n"))
    )
    worst_run = failures_df.orderBy(F.desc("n"), "run_id").first()
    return worst_run and worst_run.run_id


def find_largest_run(profiles: DataFrame) -> int | None:
    """Return the ID of the run with the most stored rows (lowest ID on ties), or None if the store is empty."""
    largest_run = (
        profiles.groupBy("run_id").count().orderBy(F.desc("count"), "run_id").first()
    )
    return largest_run and largest_run.run_id


def filter_by_run(df: DataFrame, run_id: int | None) -> DataFrame:
    """Filter to a single run, or return all rows if ``run_id`` is None."""
    return df if run_id is None else df.filter(F.col("run_id") == run_id)


def _filter_failed_columns(comparison: DataFrame, run_id: int | None) -> DataFrame:
    return filter_by_run(comparison, run_id).filter("num_measures_failed > 0")
