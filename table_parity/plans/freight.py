"""Table readers and shared configuration for the freight jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from table_parity import schemas
from table_parity.operators.cells import Sheet
from table_parity.operators.pairs import pair_sheet
from table_parity.runtime import new_scratch_path
from table_parity.sources.store import ProfileStore
from table_parity.sources.tables import Warehouse
from table_parity.workflows.profiler import Profiler

PROD_SHIPMENTS = "PROD_DB.FREIGHT.SHIPMENTS"
QA_SHIPMENTS = "QA_DB.FREIGHT.SHIPMENTS"
PROD_ACCOUNTS = "PROD_DB.FREIGHT.ACCOUNTS"
QA_ACCOUNTS = "QA_DB.FREIGHT.ACCOUNTS"

SOURCE_TABLES = {
    PROD_SHIPMENTS: "prod_shipments",
    QA_SHIPMENTS: "qa_shipments",
    PROD_ACCOUNTS: "prod_accounts",
    QA_ACCOUNTS: "qa_accounts",
    "PROD_DB.FREIGHT.ACCOUNT_FEATURES": "account_features",
}

# The timestamp the jobs record, fixed so that reruns are deterministic.
CHECKED_AT = datetime(2024, 8, 1, tzinfo=UTC)

# Ship dates before June no longer receive late-arriving rows.
SETTLED_FILTER = "WHERE ship_date < '2024-06-01'"

_DECLARED_SCHEMAS = {
    "data_profile": schemas.PROFILE_SCHEMA,
    "metric_documents": schemas.METRIC_DOCUMENTS_SCHEMA,
    "catalog_tables": schemas.CATALOG_TABLES_SCHEMA,
    "catalog_columns": schemas.CATALOG_COLUMNS_SCHEMA,
}


def table_location(data_dir: str, name: str) -> str:
    """Return the Parquet path of table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name``, applying the declared schema for the library's own tables."""
    reader = (
        spark.read.schema(_DECLARED_SCHEMAS[name])
        if name in _DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_location(data_dir, name))


def read_stored_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the profile history."""
    return read_table(spark, data_dir, "data_profile")


def read_qa_and_prod_shipments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the QA (rebuilt) and PROD shipments tables."""
    return read_table(spark, data_dir, "qa_shipments"), read_table(
        spark, data_dir, "prod_shipments"
    )


def read_shipment_pair(spark: SparkSession, data_dir: str) -> Sheet:
    """Read both shipments tables into a ``Sheet`` for row-level comparison."""
    return pair_sheet(*read_qa_and_prod_shipments(spark, data_dir))


def warehouse(
    spark: SparkSession, data_dir: str, tables: dict[str, str] = SOURCE_TABLES
) -> Warehouse:
    """Create a ``Warehouse`` that exposes the source tables by fully qualified name."""
    return Warehouse(
        spark, {path: table_location(data_dir, name) for path, name in tables.items()}
    )


def create_empty_store(spark: SparkSession) -> ProfileStore:
    """Create an empty profile store in the shared scratch directory."""
    return ProfileStore(spark, new_scratch_path(spark, "store"))


def create_store_with_history(spark: SparkSession, data_dir: str) -> ProfileStore:
    """Create a profile store seeded with a copy of the profile history."""
    store = create_empty_store(spark)
    store.append(read_stored_profiles(spark, data_dir))
    return store


def create_profiler(
    store: ProfileStore, data_dir: str, tables: dict[str, str] = SOURCE_TABLES
) -> Profiler:
    """Create a profiler that writes to ``store`` and reads column defaults and nullability from the warehouse catalog."""
    catalog_df = read_table(store.spark, data_dir, "catalog_columns")
    return Profiler(store, warehouse(store.spark, data_dir, tables), catalog_df)
