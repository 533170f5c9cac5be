"""Jobs that use sketches and sampling to screen tables too large for an exact check on every run."""

from pyspark.sql import DataFrame, SparkSession

from table_parity.operators import locate, sketches
from table_parity.plans.freight import read_table, read_shipment_pair
from table_parity.runtime import new_scratch_path
from table_parity.workflows.daily import DailySketches

SAMPLE_FRACTION = 0.1


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the PROD shipments table in a single scan, using approximate distinct counts and medians."""
    return sketches.approx_profile(read_table(spark, data_dir, "prod_shipments"))


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored daily sketches into approximate distinct counts per day, per month and overall."""
    daily_sketches = DailySketches(
        spark, new_scratch_path(spark, "sketches"), "ship_date"
    )
    daily_sketches.add(
        read_table(spark, data_dir, "prod_shipments"), load="first half of 2024"
    )
    return daily_sketches.roll_up()


def approx_value_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap between the distinct QA and PROD values of each column."""
    return sketches.approx_value_overlap(read_shipment_pair(spark, data_dir))


def approx_quantile_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare approximate QA and PROD percentiles to detect shifts in the distribution tails."""
    return sketches.approx_quantile_compare(read_shipment_pair(spark, data_dir))


def sampled_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mismatch rate of each column from a 10% sample of shipment IDs."""
    return locate.sampled_reconcile(
        read_shipment_pair(spark, data_dir), "shipment_id", SAMPLE_FRACTION
    )
