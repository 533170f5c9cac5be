"""Compute full profiles (all 25 stored fields per column) for one or more tables."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from table_parity.errors import InvalidFilterError
from table_parity.operators.cells import Stack
from table_parity.operators.columns import ProfiledColumn, get_profilable_columns
from table_parity.operators.extremes import compute_column_stats
from table_parity.operators.joins import union_all
from table_parity.operators.metrics import measure_stack
from table_parity.refs import TableRef
from table_parity.runtime import checkpointed, create_local_df
from table_parity.schemas import DEFAULT_PRECISION, PROFILE_SCHEMA, TABLE_KEY

_LEADING_WHERE = re.compile(r"\s*where\b", re.IGNORECASE)
_CATALOG_FIELDS = (
    *TABLE_KEY,
    "column_name",
    "ordinal_position",
    "column_default",
    "is_nullable",
    "data_type",
    "is_active",
)
_CATALOG_SCHEMA = StructType(
    [
        StructField("column_id", IntegerType()),
        *(PROFILE_SCHEMA[name] for name in _CATALOG_FIELDS),
    ]
)


@dataclass(frozen=True)
class ProfileRequest:
    """A table to profile and the metadata to store with its metrics. ``now`` defaults to the current time."""

    table: DataFrame
    ref: TableRef
    table_filter: str | None = None
    float_precision: int = DEFAULT_PRECISION
    run_id: int | None = None
    job_name: str | None = None
    now: datetime | None = None


def filter_rows(table: DataFrame, table_filter: str | None) -> DataFrame:
    """Filter ``table`` by a SQL predicate, which may start with ``WHERE``. None and '' keep all rows."""
    if not table_filter:
        return table
    where_match = _LEADING_WHERE.match(table_filter)
    condition = table_filter[where_match.end() :] if where_match else table_filter
    try:
        # Validate both forms: without parentheses a trailing word parses as an alias, and with them "a) OR (b" parses.
        table.filter(f"({condition}\n)")
        return table.filter(condition)
    except AnalysisException as error:
        raise InvalidFilterError(
            f"{table_filter!r} is not a condition on the table: {error.getMessage()}"
        ) from error


def column_catalog(
    table: DataFrame, ref: TableRef, catalog: DataFrame | None = None
) -> DataFrame:
    """Return one row per profilable column with its table, name, position, default, nullability and type family.

    Parquet does not preserve defaults or nullability, so ``catalog`` can supply them. Columns
    missing from ``catalog`` fall back to the DataFrame's schema.
    """
    return _with_catalog_metadata(
        _build_column_listing(table, ref, get_profilable_columns(table.schema)),
        [ref],
        catalog,
    ).select(*_CATALOG_FIELDS)


def timestamp_fields(now: datetime | None) -> dict[str, Column]:
    """Return ``update_ts`` and its UTC date. Naive datetimes are treated as UTC; None means the current time."""
    now = now or datetime.now(UTC)
    now = now.astimezone(UTC) if now.tzinfo else now.replace(tzinfo=UTC)
    return {
        "update_ts": F.lit(now.isoformat()).cast("timestamp"),
        "update_date": F.lit(str(now.date())).cast("date"),
    }


def with_profile_metadata(
    profile: DataFrame,
    job_name: str | None = None,
    table_filter: str | None = None,
    float_precision: int = DEFAULT_PRECISION,
    now: datetime | None = None,
) -> DataFrame:
    """Add the job name, profiling settings and update timestamp to every row."""
    settings = {
        "job_name": F.lit(job_name or ""),
        "table_filter": F.lit(table_filter or ""),
        "float_precision": F.lit(float_precision).cast("bigint"),
    }
    return profile.withColumns({**settings, **timestamp_fields(now)})


def profile_tables(
    requests: Sequence[ProfileRequest], catalog: DataFrame | None = None
) -> DataFrame:
    """Profile all ``requests`` in one batch, in the store's schema. Results match profiling each table separately."""
    stack = Stack.of_tables(
        (filter_rows(request.table, request.table_filter), request.float_precision)
        for request in requests
    )
    # The column stats have one row per column and include the row counts used to plan the remaining metrics.
    metrics_df = measure_stack(stack, checkpointed(compute_column_stats(stack)))
    metadata_dfs = [
        with_profile_metadata(
            _build_column_listing(request.table, request.ref, sheet.columns).withColumn(
                "run_id", F.lit(request.run_id).cast("bigint")
            ),
            request.job_name,
            request.table_filter,
            request.float_precision,
            request.now,
        )
        for request, sheet in zip(requests, stack.sheets)
    ]
    # Safe to broadcast: the metadata has one row per column, regardless of table size.
    profiles = metrics_df.join(F.broadcast(union_all(metadata_dfs)), "column_id")
    return _with_catalog_metadata(
        profiles, [request.ref for request in requests], catalog
    ).selectExpr(*PROFILE_SCHEMA.names)


def _build_column_listing(
    table: DataFrame, ref: TableRef, columns: Sequence[ProfiledColumn]
) -> DataFrame:
    def to_row(column: ProfiledColumn) -> tuple:
        default = column.declared.metadata.get("CURRENT_DEFAULT")
        nullable = "YES" if column.declared.nullable else "NO"
        return (
            column.id,
            *ref,
            column.name,
            column.ordinal,
            default,
            nullable,
            column.family,
            "YES",
        )

    return create_local_df(table.sparkSession, map(to_row, columns), _CATALOG_SCHEMA)


def _with_catalog_metadata(
    columns_df: DataFrame, refs: Sequence[TableRef], catalog: DataFrame | None
) -> DataFrame:
    if catalog is None:
        return columns_df
    databases, schemas, table_names = map(set, zip(*refs))
    declared_df = catalog.filter(
        F.col("table_catalog").isin(databases)
        & F.col("table_schema").isin(schemas)
        & F.col("table_name").isin(table_names)
    ).selectExpr(
        "table_catalog AS table_database",
        "table_schema",
        "table_name",
        "column_name",
        "struct(column_default, is_nullable) AS declared",
    )
    return columns_df.join(
        declared_df, [*TABLE_KEY, "column_name"], "left"
    ).withColumns(
        {
            name: F.expr(f"IF(declared IS NULL, {name}, declared.{name})")
            for name in ("column_default", "is_nullable")
        }
    )
