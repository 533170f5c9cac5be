"""Read and write table exports stored as directories of CSV files with headers or JSON Lines files."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from table_parity.runtime import materialize_to_parquet
from table_parity.schemas import TEXT, build_schema
from table_parity.sources.published import VersionedTable

REJECTED_RECORDS_SCHEMA = build_schema(
    export=TEXT, file_format=TEXT, file_path=TEXT, record=TEXT
)

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

# By default, Spark trims whitespace, truncates timestamps to milliseconds and splits values at line breaks.
_FORMAT_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "lineSep": "\n",
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        **_TIMESTAMP_OPTIONS,
    },
    "json": _TIMESTAMP_OPTIONS,
}
_CORRUPT_RECORD_COLUMN = "_rejected_record"


def write_export(df: DataFrame, path: str, file_format: str) -> None:
    """Append ``df`` to ``path`` as 'csv' or 'json', using options that round-trip through ``read_export``."""
    df.write.format(file_format).options(**_FORMAT_OPTIONS[file_format]).mode(
        "append"
    ).save(path)


def read_export(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType,
    quarantine_path: str,
) -> DataFrame:
    """Read the records at ``path`` that match ``schema`` and quarantine the rest.

    Rejected records are written idempotently to the table at ``quarantine_path``. The input is parsed
    once and materialized as Parquet so that all later passes see the same rejected records.
    """
    # CSV encodes null as an empty field and an empty string as "". A nullValue that matches neither keeps them distinct.
    read_options = {
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        "nullValue": uuid.uuid4().hex,
        "enforceSchema": False,
    }
    raw_df = (
        spark.read.format(file_format)
        .options(**_FORMAT_OPTIONS[file_format], **read_options)
        .schema(StructType(list(schema)).add(_CORRUPT_RECORD_COLUMN, TEXT))
        .load(path)
    )
    corrupt_record = F.col(_CORRUPT_RECORD_COLUMN)
    quarantine_struct = F.struct(
        F.lit(path), F.lit(file_format), "_metadata.file_path", corrupt_record
    ).cast(REJECTED_RECORDS_SCHEMA)
    parsed_df = materialize_to_parquet(
        raw_df.withColumn(
            _CORRUPT_RECORD_COLUMN,
            F.when(corrupt_record.isNotNull(), quarantine_struct),
        ),
        "parsed",
    )
    rejected_df = parsed_df.filter(corrupt_record.isNotNull()).select(
        f"{_CORRUPT_RECORD_COLUMN}.*"
    )
    get_quarantine_table(spark, quarantine_path).replace_where(
        F.col("export") == path, rejected_df
    )
    return parsed_df.filter(corrupt_record.isNull()).drop(_CORRUPT_RECORD_COLUMN)


def get_quarantine_table(spark: SparkSession, quarantine_path: str) -> VersionedTable:
    """Return the table of records rejected by ``read_export``."""
    return VersionedTable(
        spark, quarantine_path, REJECTED_RECORDS_SCHEMA, key="xxhash64(export)"
    )
