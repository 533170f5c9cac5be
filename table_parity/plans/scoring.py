"""Jobs that compare and score stored profiles and build the dashboard reports, without reading source tables."""

from pyspark.sql import DataFrame, SparkSession

from table_parity import cli
from table_parity.operators import compare, reports, strict
from table_parity.operators.summary import score_profiles
from table_parity.plans.freight import create_store_with_history, read_stored_profiles
from table_parity.runtime import run_concurrently, new_scratch_path
from table_parity.sources.folders import StorageDirectory
from table_parity.workflows.dashboard import Dashboard

QA_SUFFIX = "_QA"
TOLERANCE_PERCENT = 1
SIDE_RULES = {
    "database": "--qa-database=QA_DB",
    "suffix": f"--qa-suffix={QA_SUFFIX}",
    "prefix": "--qa-prefix=INVOICE_",
}


def compare_columns(
    spark: SparkSession, data_dir: str, run_id: int | None = None
) -> DataFrame:
    """Return the 14 test results and 3 percent variances for each stored QA/PROD column pair."""
    return compare.compare_columns(
        reports.filter_by_run(read_stored_profiles(spark, data_dir), run_id)
    )


def summarize_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard for each compared table, ordered by run ID."""
    return score_profiles(read_stored_profiles(spark, data_dir)).orderBy("run_id")


def summarize_by_name_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard with QA tables identified by their table name suffix."""
    return score_profiles(
        read_stored_profiles(spark, data_dir), compare.with_table_suffix(QA_SUFFIX)
    ).orderBy("run_id")


def compare_columns_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's mismatched fields per table pair, using a full outer join and null-safe comparison."""
    return strict.compare_columns_strict(read_stored_profiles(spark, data_dir))


def summarize_tables_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strict score used for sign-off for each table pair."""
    return strict.summarize_tables_strict(read_stored_profiles(spark, data_dir))


def variances_over_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the means, medians and distinct counts that differ from PROD by more than one percent."""
    return compare.variances_over_tolerance(
        read_stored_profiles(spark, data_dir), TOLERANCE_PERCENT
    )


def report_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the runs that have a scorecard. These are the runs with an active QA column, so no comparison is needed."""
    return reports.report_runs(
        compare.filter_active_columns(
            compare.qa_profiles(read_stored_profiles(spark, data_dir))
        )
    )


def report_run_info(
    spark: SparkSession, data_dir: str, run_id: int | None = None
) -> DataFrame:
    """Return the dashboard header: dataset name, table paths, filter and precision."""
    return reports.report_run_info(
        compare.compare_distinct(
            reports.filter_by_run(read_stored_profiles(spark, data_dir), run_id)
        )
    )


def report_percent_passed(
    spark: SparkSession, data_dir: str, run_id: int | None = None
) -> DataFrame:
    """Return the percent passed for the dashboard's score tile."""
    return reports.report_percent_passed(
        score_profiles(
            reports.filter_by_run(read_stored_profiles(spark, data_dir), run_id)
        )
    )


def report_failures_by_column(
    spark: SparkSession, data_dir: str, run_id: int | None = None
) -> DataFrame:
    """Return the number of failed measures per column for the dashboard chart."""
    return reports.report_failures_by_column(compare_columns(spark, data_dir, run_id))


def report_summary(
    spark: SparkSession, data_dir: str, run_id: int | None = None
) -> DataFrame:
    """Return the dashboard summary: counts of checked and failed columns and measures."""
    return reports.report_summary(
        score_profiles(
            reports.filter_by_run(read_stored_profiles(spark, data_dir), run_id)
        )
    )


def report_failed_measures(
    spark: SparkSession, data_dir: str, run_id: int | None = None
) -> DataFrame:
    """Return the dashboard detail view: the QA and PROD values for each failed test."""
    return reports.report_failed_measures(compare_columns(spark, data_dir, run_id))


def report_raw_profiles(
    spark: SparkSession, data_dir: str, run_id: int | None = None
) -> DataFrame:
    """Return one run's raw profiles for the dashboard, defaulting to the run with the most stored rows."""
    profiles_df = read_stored_profiles(spark, data_dir)
    return reports.report_raw_profiles(
        profiles_df, reports.find_largest_run(profiles_df) if run_id is None else run_id
    )


def publish_run_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all seven reports twice, overwriting the first output, and return row counts per run and report."""
    dashboard = Dashboard(spark, new_scratch_path(spark, "dashboard"))
    for _ in range(2):
        dashboard.publish(read_stored_profiles(spark, data_dir))
    return dashboard.row_counts()


def dashboard_from_command_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CLI output for each QA selection rule: the run list and all reports for the run with most failures."""
    store = create_store_with_history(spark, data_dir)
    output_dir = StorageDirectory(spark, new_scratch_path(spark, "printed"))

    def write_cli_output(rule_name: str) -> None:
        with output_dir.writing(f"lines/side_rule={rule_name}/printed.txt") as write:
            for command in ("runs", "dashboard"):
                args = ["--store", store.folder.path, SIDE_RULES[rule_name], command]
                cli.main(args, spark, lambda line: write(f"{line}\n"))

    run_concurrently(spark, write_cli_output, SIDE_RULES)
    lines_df = spark.read.text(f"{output_dir.path}/lines").selectExpr(
        "side_rule", r"split(value, '\t', 2) AS fields"
    )
    return lines_df.selectExpr(
        "side_rule",
        "fields[0] AS report",
        "bigint(get_json_object(fields[1], '$.run_id')) AS run_id",
        "fields[1] AS record",
    )
