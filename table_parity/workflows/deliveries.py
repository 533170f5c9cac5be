"""Ingest text-format data from external systems and quarantine malformed records."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from table_parity.operators.documents import (
    flatten_metrics,
    parse_documents,
    unreadable_documents,
)
from table_parity.operators.metrics import measure_tables
from table_parity.runtime import checkpointed, run_concurrently
from table_parity.schemas import DEFAULT_PRECISION, METRIC_FIELDS
from table_parity.sources.exports import read_export, get_quarantine_table

log = logging.getLogger(__name__)


def profile_exports(
    spark: SparkSession,
    export_paths: Mapping[str, str],
    schema: StructType,
    quarantine_path: str,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Profile the records that conform to ``schema``, given one directory per file format ('csv' or 'json').

    Invalid records are written to the table at ``quarantine_path`` and counted in ``n_rejected``.
    """
    valid_dfs = run_concurrently(
        spark,
        lambda fmt: read_export(spark, export_paths[fmt], fmt, schema, quarantine_path),
        export_paths,
    )
    rejected_df = (
        get_quarantine_table(spark, quarantine_path)
        .read()
        .filter(F.col("export").isin(*export_paths.values()))
    )
    return (
        measure_tables(dict(zip(export_paths, valid_dfs)), precision)
        .withColumnRenamed("table_name", "file_format")
        .join(rejected_df.groupBy("file_format").count(), "file_format", "left")
        .selectExpr(
            "file_format",
            "column_name",
            "coalesce(count, 0) AS n_rejected",
            *METRIC_FIELDS,
        )
    )


def flatten_documents(documents_df: DataFrame, report_path: str) -> DataFrame:
    """Flatten valid documents to one row per metric. Write malformed document IDs to the new directory ``report_path``."""
    parsed_df = checkpointed(parse_documents(documents_df).select("doc_id", "tables"))
    unreadable_documents(parsed_df).write.parquet(report_path)
    if (
        n_malformed := documents_df.sparkSession.read.schema("doc_id bigint")
        .parquet(report_path)
        .count()
    ):
        log.warning(
            "%d metric documents are unreadable; their ids are in %s",
            n_malformed,
            report_path,
        )
    return flatten_metrics(parsed_df)
