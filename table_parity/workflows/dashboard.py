"""Materialize the dashboard reports so that viewing a run does not recompute the comparison."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from table_parity.functions.names import to_aliased_columns
from table_parity.operators import reports
from table_parity.operators.compare import (
    filter_active_columns,
    compare_columns,
    qa_profiles,
)
from table_parity.operators.joins import join_skewed, union_all
from table_parity.operators.summary import summarize_tables
from table_parity.runtime import run_concurrently, materialize_to_parquet
from table_parity.sources.folders import StorageDirectory
from table_parity.sources.published import MANIFEST_FILE


class Dashboard:
    """The seven report tables at ``path``. Publishing replaces all of them atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = StorageDirectory(spark, path)

    def publish(self, profiles_df: DataFrame, is_qa: Column | None = None) -> None:
        """Write the reports for every compared run in ``profiles_df``, computing the comparison only once."""
        location = self.folder.new_location("data")
        comparison_df = materialize_to_parquet(
            compare_columns(profiles_df, is_qa), "comparison"
        )
        summary_df = summarize_tables(comparison_df)
        runs_df = reports.report_runs(
            filter_active_columns(qa_profiles(profiles_df, is_qa))
        )
        report_dfs = {
            "report_runs": runs_df,
            "report_run_info": reports.report_run_info(comparison_df),
            "report_percent_passed": reports.report_percent_passed(summary_df),
            "report_failures_by_column": reports.report_failures_by_column(
                comparison_df
            ),
            "report_summary": reports.report_summary(summary_df),
        }
        # Sort by run_id so that Parquet min/max statistics let a single-run query skip the other runs.
        report_dfs = {name: df.orderBy("run_id") for name, df in report_dfs.items()} | {
            "report_failed_measures": reports.report_failed_measures(comparison_df),
            "report_raw_profiles": reports.report_raw_profiles(
                join_skewed(profiles_df, runs_df, ["run_id"])
            ),
        }
        run_concurrently(
            self.spark,
            lambda name: report_dfs[name].write.parquet(f"{location}/{name}"),
            report_dfs,
        )
        schemas = {name: df.schema.jsonValue() for name, df in report_dfs.items()}
        with self.folder.writing(MANIFEST_FILE) as write:
            write(json.dumps({"location": location, "schemas": schemas}))

    def reports(self, run_id: int | None = None) -> dict[str, DataFrame]:
        """Return the latest published reports keyed by name, optionally filtered to ``run_id``."""
        manifest = json.loads(self.folder.read_text(MANIFEST_FILE) or "{}")
        if not manifest:
            raise LookupError(f"No dashboard has been published at {self.folder.path}")
        return {
            name: reports.filter_by_run(
                self.spark.read.schema(StructType.fromJson(schema)).parquet(
                    f"{manifest['location']}/{name}"
                ),
                run_id,
            )
            for name, schema in manifest["schemas"].items()
        }

    def row_counts(self) -> DataFrame:
        """Return the row count for each published run and report."""
        report_dfs = self.reports()
        tagged_dfs = [
            df.selectExpr("run_id", f"'{name}' AS report", "1 AS one")
            for name, df in report_dfs.items()
        ]
        expected_df = report_dfs["report_runs"].select(
            "run_id", F.explode(F.lit(list(report_dfs))).alias("report")
        )
        return (
            union_all([*tagged_dfs, expected_df])
            .groupBy("run_id", "report")
            .agg(*to_aliased_columns(n_rows="count(one)"))
        )
