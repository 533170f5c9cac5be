"""Helpers for building and collecting small test DataFrames. All values are synthetic."""

from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from table_parity.runtime import create_local_df
from table_parity.schemas import METRIC_DOCUMENTS_SCHEMA, PROFILE_SCHEMA

NAN, INF = float("nan"), float("inf")
NOON = datetime(2024, 3, 10, 12, tzinfo=UTC)


def table(spark: SparkSession, schema: str | StructType, *rows: tuple) -> DataFrame:
    """Create a DataFrame with multiple partitions so that tests exercise merging of partial results."""
    return create_local_df(
        spark, rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).repartition(3)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect ``df`` as a list of dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect ``df`` as a dictionary of rows indexed by ``keys``, which must be unique."""
    rows = collect_dicts(df)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def tuples(df: DataFrame) -> list[tuple]:
    """Collect ``df`` as a list of tuples in ``sort_rows`` order, for deterministic comparison."""
    return sort_rows(tuple(row.values()) for row in collect_dicts(df))


def sort_rows(rows) -> list:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_mixed_type_df(spark: SparkSession) -> DataFrame:
    """Create a six-row DataFrame with mixed column types, two of which the profiler skips."""
    return table(
        spark,
        "id bigint, qty int, tags array<string>, price decimal(10,2), score double,"
        " note string, flag boolean, day date, blob binary",
        (1, 10, ["a"], Decimal("1.50"), 1.0001, "a\nb", True, date(2024, 1, 1), b"1"),
        (2, 20, [], Decimal("2.50"), 1.0004, "m", False, date(2024, 1, 2), None),
        (3, 20, None, Decimal("2.50"), NAN, "m", True, date(2024, 1, 2), None),
        (4, None, None, Decimal("4.00"), 0.0, 'z"q', None, None, None),
        (5, 50, None, None, 2.0005, None, True, date(2024, 3, 1), None),
        (6, None, None, Decimal("10.25"), None, None, False, date(2024, 2, 29), None),
    )


def make_profile_row(
    run_id: int = 1, path: str = "QA_DB.S.T", column: str = "A", **overrides
) -> tuple:
    """Build a completed profile store row, with optional field overrides."""
    defaults = dict(
        zip(
            ("run_id", "table_database", "table_schema", "table_name", "column_name"),
            (run_id, *path.split("."), column),
        ),
        ordinal_position=1,
        column_default=None,
        is_nullable="YES",
        data_type="NUMBER",
        minimum_value="1",
        maximum_value="9",
        average_value=Decimal(5),
        median_value=Decimal(4),
        total_tbl_row_count=10,
        distinct_values_count=8,
        distinct_values_percent=Decimal("0.8"),
        null_count=0,
        null_count_percent=Decimal(0),
        is_active="YES",
        update_date=NOON.date(),
        update_ts=NOON,
        hash_agg="17",
        job_name="job",
        table_filter="",
        float_precision=3,
    )
    return tuple((defaults | overrides)[name] for name in PROFILE_SCHEMA.names)


def make_unfinished_row(
    run_id: int = 1, path: str = "QA_DB.S.T", column: str = "A"
) -> tuple:
    """Build the row left by a profiling call that stops before computing its metrics."""
    null_fields = [
        name
        for name in PROFILE_SCHEMA.names[PROFILE_SCHEMA.names.index("minimum_value") :]
        if name != "is_active"
    ]
    return make_profile_row(run_id, path, column, **dict.fromkeys(null_fields))


def profiles(spark: SparkSession, *rows: tuple) -> DataFrame:
    return table(spark, PROFILE_SCHEMA, *rows)


def make_metric_document(
    doc_id: int, text: str | None, run_id: int = 1, produced_at: datetime = NOON
) -> tuple:
    """Build a metric document row for schema QA_DB.S, with ``text`` as its payload and null settings."""
    return doc_id, run_id, "QA_DB", "S", text, None, None, None, produced_at


def documents(spark: SparkSession, *rows: tuple) -> DataFrame:
    return table(spark, METRIC_DOCUMENTS_SCHEMA, *rows)
