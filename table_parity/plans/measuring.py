"""Column profiling jobs: individual metrics, wide and nested tables, and grouped and incremental profiles."""

from calendar import monthrange
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from table_parity.functions.text import to_utc_date
from table_parity.operators import keys, metrics, nested
from table_parity.plans.freight import read_table
from table_parity.runtime import new_scratch_path
from table_parity.workflows.daily import DailyProfiles
from table_parity.workflows.incremental import IncrementalProfile

TEXT_TABLES = ("documents", "pages", "conversations")
KEY_CANDIDATES = (
    "shipment_id",
    "account_id",
    "barcode",
    "depot",
    "stage",
    "picked_at",
    "loaded_at",
)
FIRST_DAILY_BUILD = datetime(2024, 6, 1, tzinfo=UTC)


def column_counts_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, null count, minimum and maximum of each PROD shipments column."""
    return metrics.counts_and_extremes(read_table(spark, data_dir, "prod_shipments"))


def column_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's exact distinct count and ratio, rounding floats to ignore floating-point noise."""
    return metrics.distinct_counts(read_table(spark, data_dir, "prod_shipments"))


def column_means_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean and median of each numeric column."""
    return metrics.means_and_medians(read_table(spark, data_dir, "prod_shipments"))


def column_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the QA and PROD fingerprints of each shared column as a fast equality check of both table pairs."""
    table_pairs = {
        name.upper(): (
            read_table(spark, data_dir, f"qa_{name}"),
            read_table(spark, data_dir, f"prod_{name}"),
        )
        for name in ("accounts", "shipments")
    }
    return metrics.compare_fingerprints(table_pairs)


def profile_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a table with hundreds of sparse columns."""
    return metrics.measure_columns(read_table(spark, data_dir, "account_features"))


def profile_long_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile tables with long text values, without truncating them."""
    tables = {name.upper(): read_table(spark, data_dir, name) for name in TEXT_TABLES}
    return metrics.measure_tables(tables).drop("ordinal_position")


def profile_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the struct fields, array elements and binary columns of the shipments table."""
    return nested.profile_nested_fields(read_table(spark, data_dir, "prod_shipments"))


def profile_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile shipments by month, computing all months together."""
    by_month = {"ship_month": F.trunc("ship_date", "month")}
    metrics_df = metrics.measure_columns(
        read_table(spark, data_dir, "prod_shipments"), by=by_month
    )
    return metrics_df.drop("ordinal_position", "data_type")


def profile_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact cumulative shipments profile after each monthly load, using only that load and saved state."""
    shipments_df = read_table(spark, data_dir, "prod_shipments")

    def filter_by_load_month(month: date) -> DataFrame:
        last_day = month.replace(day=monthrange(month.year, month.month)[1])
        return shipments_df.filter(
            f"loaded_at BETWEEN '{month} 00:00:00Z' AND '{last_day} 23:59:59.999999Z'"
        )

    months = (
        shipments_df.selectExpr(f"trunc({to_utc_date('loaded_at')}, 'month')")
        .distinct()
        .collect()
    )
    profile = IncrementalProfile(
        spark, new_scratch_path(spark, "incremental"), shipments_df.schema
    )
    profile.apply({month: filter_by_load_month(month) for (month,) in months})
    return profile.read().withColumnRenamed("load_date", "load_month")


def refresh_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily profiles as of the start of June, then refresh the days with late-arriving rows."""
    shipments_df = read_table(spark, data_dir, "prod_shipments")
    is_late = F.col("loaded_at") >= FIRST_DAILY_BUILD
    profiles = DailyProfiles(spark, new_scratch_path(spark, "daily"), "ship_date")
    profiles.build(shipments_df.filter(~is_late))
    profiles.refresh(shipments_df, arrived=shipments_df.filter(is_late))
    return profiles.read()


def minimal_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal combinations of the seven candidate columns that uniquely identify a shipment record."""
    return keys.minimal_unique_keys(
        read_table(spark, data_dir, "prod_shipments"), KEY_CANDIDATES
    )
