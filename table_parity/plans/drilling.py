"""Drill-down jobs that find where and how the QA and PROD shipments differ after a failed check."""

from pyspark.sql import DataFrame, SparkSession

from table_parity.operators import (
    differences,
    distributions,
    locate,
    nested,
    rules,
    variants,
)
from table_parity.operators.joins import union_all
from table_parity.plans.freight import (
    read_qa_and_prod_shipments,
    read_table,
    read_shipment_pair,
)

RULE_FEATURES = ("ship_date", "depot", "service", "pieces", "weight_kg")


def reconcile_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare QA and PROD per day and column to show where they differ."""
    return locate.compare_slices(read_shipment_pair(spark, data_dir), by="ship_date")


def reconcile_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mismatched columns for each customer account."""
    return locate.failed_columns_by_key(
        read_shipment_pair(spark, data_dir), by="account_id"
    )


def whole_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, whether the columns match and whether the rows do, which exposes swapped values."""
    return locate.whole_row_check(read_shipment_pair(spark, data_dir), by="ship_date")


def narrow_mismatch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatched shipment ID ranges, narrowing from about a million IDs down to 16."""
    return locate.mismatch_ranges(
        read_shipment_pair(spark, data_dir), key="shipment_id"
    )


def unmatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose occurrence counts differ between QA and PROD."""
    return differences.unmatched_rows(
        locate.filter_to_mismatched_ranges(
            read_shipment_pair(spark, data_dir), "shipment_id"
        )
    )


def cell_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatched cells in each shipment's latest record, with their QA and PROD values."""
    return differences.cell_differences(
        read_shipment_pair(spark, data_dir), key="shipment_id", version="loaded_at"
    )


def value_frequency_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 values per column with the largest frequency difference between QA and PROD."""
    return differences.value_frequency_diff(read_shipment_pair(spark, data_dir), top=20)


def float_precision_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the float columns at each precision from 0 to 10 to help choose one."""
    return distributions.float_precision_sweep(read_shipment_pair(spark, data_dir))


def distribution_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric column's distribution shift and find the value where it is largest."""
    return distributions.distribution_distance(read_shipment_pair(spark, data_dir))


def reconcile_variant_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the JSON values in ``attrs`` per day, ignoring formatting."""
    return variants.compare_json_column(
        *read_qa_and_prod_shipments(spark, data_dir), column="attrs", by="ship_date"
    )


def reconcile_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the struct fields, array elements and binary columns of shipments and manifests per day."""

    def compare_table(name: str) -> DataFrame:
        qa_df, prod_df = (
            read_table(spark, data_dir, f"{side}_{name}") for side in ("qa", "prod")
        )
        return nested.compare_nested_fields(qa_df, prod_df, by="ship_date").selectExpr(
            f"'{name.upper()}' AS table_name", "*"
        )

    return union_all(map(compare_table, ("shipments", "manifests")))


def explain_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive short rules over date, depot, service and size that describe each column's mismatched shipments."""
    return rules.explain_mismatches(
        read_shipment_pair(spark, data_dir), "shipment_id", "loaded_at", RULE_FEATURES
    )
