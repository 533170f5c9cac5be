"""Schemas for the library's internal tables, and the keys and field groups shared across jobs."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG_TYPE = LongType()
DECIMAL_TYPE = DecimalType(38, 10)

DEFAULT_PRECISION = 3
QA_DATABASE = "QA_DB"


def build_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


PROFILE_SCHEMA = build_schema(
    run_id=LONG_TYPE,
    table_database=TEXT,
    table_schema=TEXT,
    table_name=TEXT,
    column_name=TEXT,
    ordinal_position=LONG_TYPE,
    column_default=TEXT,
    is_nullable=TEXT,
    data_type=TEXT,
    minimum_value=TEXT,
    maximum_value=TEXT,
    average_value=DECIMAL_TYPE,
    median_value=DECIMAL_TYPE,
    total_tbl_row_count=LONG_TYPE,
    distinct_values_count=LONG_TYPE,
    distinct_values_percent=DECIMAL_TYPE,
    null_count=LONG_TYPE,
    null_count_percent=DECIMAL_TYPE,
    is_active=TEXT,
    update_date=DateType(),
    update_ts=TimestampType(),
    hash_agg=TEXT,
    job_name=TEXT,
    table_filter=TEXT,
    float_precision=LONG_TYPE,
)

METRIC_DOCUMENTS_SCHEMA = build_schema(
    doc_id=LONG_TYPE,
    run_id=LONG_TYPE,
    table_database=TEXT,
    table_schema=TEXT,
    metric_json=TEXT,
    job_name=TEXT,
    table_filter=TEXT,
    float_precision=LONG_TYPE,
    produced_at=TimestampType(),
)

CATALOG_TABLES_SCHEMA = build_schema(
    table_catalog=TEXT, table_schema=TEXT, table_name=TEXT, table_type=TEXT
)

CATALOG_COLUMNS_SCHEMA = build_schema(
    table_catalog=TEXT,
    table_schema=TEXT,
    table_name=TEXT,
    column_name=TEXT,
    ordinal_position=LONG_TYPE,
    column_default=TEXT,
    is_nullable=TEXT,
    data_type=TEXT,
)

TABLE_KEY = ("table_database", "table_schema", "table_name")
PROFILE_KEY = ("run_id", *TABLE_KEY)
COLUMN_KEY = (*PROFILE_KEY, "column_name")

# Column metadata from the catalog.
SCHEMA_FIELDS = ("column_default", "ordinal_position", "is_nullable", "data_type")

# Column metrics computed by the profiler.
METRIC_FIELDS = (
    "minimum_value",
    "maximum_value",
    "average_value",
    "median_value",
    "total_tbl_row_count",
    "distinct_values_count",
    "distinct_values_percent",
    "null_count",
    "null_count_percent",
    "hash_agg",
)

METRIC_TYPES = {name: PROFILE_SCHEMA[name].dataType for name in METRIC_FIELDS}
COMPARED_FIELDS = (*SCHEMA_FIELDS, *METRIC_FIELDS)
