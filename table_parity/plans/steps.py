"""Each reconciliation step as a standalone job, so it can run without the cost of the full pipeline.

Each step reads only the source columns and profile fields it needs.
"""

from pyspark.sql import DataFrame, SparkSession

from table_parity.functions.names import to_aliased_columns, quoted
from table_parity.operators import (
    columns,
    compare,
    documents,
    metrics,
    profile,
    receipts,
    summary,
)
from table_parity.plans.freight import (
    CHECKED_AT,
    PROD_ACCOUNTS,
    PROD_SHIPMENTS,
    QA_ACCOUNTS,
    SETTLED_FILTER,
    create_empty_store,
    read_table,
    create_store_with_history,
    read_stored_profiles,
    warehouse,
)
from table_parity.refs import TableRef
from table_parity.workflows.reconcile import reconcile_frames

MIN_MAX_COLUMNS = ("column_name", "minimum_value", "maximum_value")


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the PROD shipments table by its fully qualified name."""
    return warehouse(spark, data_dir).scan_table(PROD_SHIPMENTS)


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profilable shipment columns with their warehouse catalog metadata."""
    catalog_df = read_table(spark, data_dir, "catalog_columns")
    return profile.column_catalog(
        scan_table(spark, data_dir), TableRef.parse(PROD_SHIPMENTS), catalog_df
    )


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the shipments to the settled period for profiling."""
    return profile.filter_rows(select_profilable(spark, data_dir), SETTLED_FILTER)


def select_profilable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the shipment columns that can be profiled."""
    return columns.select_profilable(scan_table(spark, data_dir))


def normalize_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shipment's float columns, normalized for comparison."""
    shipments_df = scan_table(spark, data_dir)
    float_columns = [
        column
        for column in columns.get_profilable_columns(shipments_df.schema)
        if column.is_float
    ]
    normalized_exprs = {
        column.name: column.normalize(quoted(column.name)) for column in float_columns
    }
    return shipments_df.select("shipment_id", *to_aliased_columns(**normalized_exprs))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipments row count, repeated for each profiled column."""
    return metrics.row_counts(scan_table(spark, data_dir))


def null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column. NaN and empty strings do not count as null."""
    return metrics.null_counts(scan_table(spark, data_dir)).select(
        "column_name", "null_count"
    )


def null_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of null values in each column."""
    return metrics.null_counts(scan_table(spark, data_dir)).select(
        "column_name", "null_count_percent"
    )


def number_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min and max of each integer and decimal column."""
    return metrics.counts_and_extremes(
        _read_shipment_columns(spark, data_dir, "exact")
    ).select(*MIN_MAX_COLUMNS)


def float_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded min and max of each float column. NaN sorts highest."""
    return metrics.counts_and_extremes(
        _read_shipment_columns(spark, data_dir, "float")
    ).select(*MIN_MAX_COLUMNS)


def generic_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min and max of each string, boolean and temporal column, using its type's sort order."""
    return metrics.counts_and_extremes(
        _read_shipment_columns(spark, data_dir, "generic")
    ).select(*MIN_MAX_COLUMNS)


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct values in each non-float column."""
    return metrics.distinct_counts(
        _read_shipment_columns(spark, data_dir, "exact", "generic")
    ).drop("distinct_values_percent")


def distinct_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of distinct values to rows for each non-float column."""
    return metrics.distinct_counts(
        _read_shipment_columns(spark, data_dir, "exact", "generic")
    ).drop("distinct_values_count")


def float_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct rounded values in each float column."""
    return metrics.distinct_counts(
        _read_shipment_columns(spark, data_dir, "float")
    ).drop("distinct_values_percent")


def float_distinct_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each float column's ratio of distinct rounded values to rows, rounded to the float precision."""
    return metrics.distinct_counts(
        _read_shipment_columns(spark, data_dir, "float")
    ).drop("distinct_values_count")


def number_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean of each integer and decimal column."""
    return metrics.means(_read_shipment_columns(spark, data_dir, "exact"))


def float_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of the rounded values in each float column."""
    return metrics.means(_read_shipment_columns(spark, data_dir, "float"))


def number_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each integer and decimal column."""
    return metrics.means_and_medians(
        _read_shipment_columns(spark, data_dir, "exact")
    ).select("column_name", "median_value")


def float_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median of the rounded values in each float column."""
    return metrics.means_and_medians(
        _read_shipment_columns(spark, data_dir, "float")
    ).select("column_name", "median_value")


def column_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fingerprint (aggregate hash) of each non-float column."""
    return metrics.fingerprints(
        _read_shipment_columns(spark, data_dir, "exact", "generic")
    )


def float_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fingerprint of each float column, ignoring floating-point noise removed by rounding."""
    return metrics.fingerprints(_read_shipment_columns(spark, data_dir, "float"))


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the QA and PROD accounts tables without storing the results or assigning a run ID."""
    source_warehouse = warehouse(spark, data_dir)
    requests = [
        profile.ProfileRequest(
            source_warehouse.scan_table(path), TableRef.parse(path), now=CHECKED_AT
        )
        for path in (QA_ACCOUNTS, PROD_ACCOUNTS)
    ]
    return profile.profile_tables(
        requests, read_table(spark, data_dir, "catalog_columns")
    )


def assign_run_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both accounts tables and assign the next run ID after the stored history."""
    return create_store_with_history(spark, data_dir).assign_run_id(
        profile_tables(spark, data_dir)
    )


def stamp_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipment counts and min/max values with the job name, settings and timestamp added."""
    return profile.with_profile_metadata(
        metrics.counts_and_extremes(scan_table(spark, data_dir)),
        "first pass",
        now=CHECKED_AT,
    )


def store_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the profile history to a new store and read it back."""
    store = create_empty_store(spark)
    store.append(read_stored_profiles(spark, data_dir))
    return store.read()


def pivot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the stored metrics to long format, then pivot them back into typed columns."""
    return documents.pivot_metrics(
        documents.unpivot_profiles(read_stored_profiles(spark, data_dir))
    )


def columns_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows with each profile's active column count."""
    return receipts.with_active_column_count(read_stored_profiles(spark, data_dir))


def qa_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored profile rows for the rebuilt (QA) tables."""
    return compare.qa_profiles(read_stored_profiles(spark, data_dir))


def prod_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored profile rows for the PROD tables."""
    return compare.prod_profiles(read_stored_profiles(spark, data_dir))


def active_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored profile rows for active (unmuted) columns."""
    return compare.filter_active_columns(read_stored_profiles(spark, data_dir))


def pair_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each active QA column to the PROD table and column it is compared with."""
    return _run_pair_check(spark, data_dir, "prod.column_name AS prod_column_name")


def column_default_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that QA and PROD column defaults match. A QA column with no default always passes."""
    return _run_pair_check(spark, data_dir, compare.field_test("column_default"))


def ordinal_position_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that QA and PROD ordinal positions match."""
    return _run_pair_check(spark, data_dir, compare.field_test("ordinal_position"))


def is_nullable_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that QA and PROD columns have the same declared nullability."""
    return _run_pair_check(spark, data_dir, compare.field_test("is_nullable"))


def data_type_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that QA and PROD columns have the same type family."""
    return _run_pair_check(spark, data_dir, compare.field_test("data_type"))


def minimum_value_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that QA and PROD minimum values match when compared as strings."""
    return _run_pair_check(spark, data_dir, compare.field_test("minimum_value"))


def maximum_value_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that QA and PROD maximum values match when compared as strings."""
    return _run_pair_check(spark, data_dir, compare.field_test("maximum_value"))


def average_value_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that QA and PROD means match to 10 decimal places."""
    return _run_pair_check(spark, data_dir, compare.field_test("average_value"))


def median_value_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that QA and PROD medians match to 10 decimal places."""
    return _run_pair_check(spark, data_dir, compare.field_test("median_value"))


def total_tbl_row_count_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that QA and PROD row counts match. The count defaults to -1 for a missing PROD column."""
    return _run_pair_check(spark, data_dir, compare.field_test("total_tbl_row_count"))


def distinct_values_count_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that QA and PROD distinct counts match. The count defaults to -1 for a missing PROD column."""
    return _run_pair_check(spark, data_dir, compare.field_test("distinct_values_count"))


def distinct_values_percent_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that QA and PROD distinct ratios match."""
    return _run_pair_check(
        spark, data_dir, compare.field_test("distinct_values_percent")
    )


def null_count_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that QA and PROD null counts match."""
    return _run_pair_check(spark, data_dir, compare.field_test("null_count"))


def null_count_percent_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that QA and PROD null ratios match."""
    return _run_pair_check(spark, data_dir, compare.field_test("null_count_percent"))


def hash_agg_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that QA and PROD fingerprints match. The fingerprint defaults to MISSING for a missing PROD column."""
    return _run_pair_check(spark, data_dir, compare.field_test("hash_agg"))


def average_value_pct_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage by which the QA mean is below PROD for each column pair."""
    return _run_pair_check(spark, data_dir, compare.field_variance("average_value"))


def median_value_pct_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage by which the QA median is below PROD for each column pair."""
    return _run_pair_check(spark, data_dir, compare.field_variance("median_value"))


def distinct_values_pct_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage by which the QA distinct count is below PROD for each column pair."""
    return _run_pair_check(
        spark, data_dir, compare.field_variance("distinct_values_count")
    )


def num_measures_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the 14 checks fail for each column pair."""
    return _run_pair_check(spark, data_dir, compare.num_measures_failed())


def summary_column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checked and failed column counts for each compared table."""
    return _select_score_fields(
        spark, data_dir, "num_columns_checked", "num_columns_failed"
    )


def summary_measure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checked and failed measure counts for each compared table."""
    return _select_score_fields(
        spark, data_dir, "num_measures_checked", "num_measures_failed"
    )


def summary_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fail and pass percentages for each compared table."""
    return _select_score_fields(spark, data_dir, "percent_failed", "percent_passed")


def summary_profile_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the QA and PROD profile timestamps and the lag between them for each compared table."""
    return _select_score_fields(
        spark,
        data_dir,
        "prod_profile_gen_time_in_secs",
        "qa_profile_timestamp",
        "prod_profile_timestamp",
    )


def summary_prod_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PROD row count, profile settings and table path for each compared table."""
    return _select_score_fields(
        spark,
        data_dir,
        "prod_row_count",
        "prod_float_precision",
        "prod_table_filter",
        "prod_table_path",
    )


def reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the accounts DataFrames directly, without a store or catalog, and return the scorecard."""
    qa_df, prod_df = (
        read_table(spark, data_dir, name) for name in ("qa_accounts", "prod_accounts")
    )
    return reconcile_frames(qa_df, prod_df, "FREIGHT.ACCOUNTS", now=CHECKED_AT).summary


def _columns_with_treatment(table: DataFrame, *treatments: str) -> list[str]:
    return [
        column.name
        for column in columns.get_profilable_columns(table.schema)
        if column.treatment in treatments
    ]


def _read_shipment_columns(
    spark: SparkSession, data_dir: str, *treatments: str
) -> DataFrame:
    shipments_df = scan_table(spark, data_dir)
    return shipments_df.select(
        *map(quoted, _columns_with_treatment(shipments_df, *treatments))
    )


def _run_pair_check(spark: SparkSession, data_dir: str, check_expr: str) -> DataFrame:
    return compare.check_pairs(read_stored_profiles(spark, data_dir), check_expr)


def _select_score_fields(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return summary.score_profiles(read_stored_profiles(spark, data_dir)).select(
        *summary.SUMMARY_KEYS, *fields
    )
