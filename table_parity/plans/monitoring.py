"""Jobs that monitor the overall migration using the catalog and the stored profile history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from table_parity.operators import catalog, history, lineage, muting
from table_parity.plans.freight import read_table, read_stored_profiles

# Hold out every Nth run from training so that the muting model's suggestions can be evaluated.
HOLDOUT_INTERVAL = 5


def discover_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every profilable column in the warehouse."""
    return catalog.discover_columns(
        read_table(spark, data_dir, "catalog_columns"),
        read_table(spark, data_dir, "catalog_tables"),
    )


def catalog_schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema differences for all table pairs without scanning their data."""
    return catalog.catalog_schema_diff(read_table(spark, data_dir, "catalog_columns"))


def migration_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each PROD table as passing, failing, not compared or never profiled."""
    return catalog.migration_status(
        read_table(spark, data_dir, "catalog_tables"),
        read_stored_profiles(spark, data_dir),
    )


def score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each rebuilt table's score across runs."""
    return history.score_trend(read_stored_profiles(spark, data_dir))


def failure_rates_by_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test's failure rate, by column type and overall."""
    return history.failure_rates_by_test(read_stored_profiles(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the length of each column's failure streaks and when they were resolved."""
    return history.failure_streaks(read_stored_profiles(spark, data_dir))


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each column's drift since its previous profile."""
    return history.profile_drift(read_stored_profiles(spark, data_dir))


def schema_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns added, dropped or altered in each table over time."""
    return history.schema_change_history(read_stored_profiles(spark, data_dir))


def row_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each PROD table's row counts with its growth trend, flagging loads that deviate by 25%."""
    return history.row_count_anomalies(read_stored_profiles(spark, data_dir))


def renamed_column_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that a rebuild renamed without changing their data."""
    return lineage.renamed_column_matches(read_stored_profiles(spark, data_dir))


def copied_table_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables that copy column data from one another and are best migrated together."""
    return lineage.copied_table_groups(read_stored_profiles(spark, data_dir))


def suggest_muted_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each column in the holdout runs is muted, alongside the actual label."""
    return muting.suggest_muted_columns(
        read_stored_profiles(spark, data_dir), F.col("run_id") % HOLDOUT_INTERVAL == 0
    )
