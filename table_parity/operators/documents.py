"""Convert metrics between JSON documents, long format (one row per metric) and wide format (one row per column).

A document is ``{"TABLES": {table: {column: [{METRIC: "value", ...}]}}}`` with string or null values.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from table_parity.functions.json_values import parse_strict_json
from table_parity.functions.names import to_aliased_columns
from table_parity.functions.text import as_text
from table_parity.operators.joins import join_skewed
from table_parity.operators.profile import timestamp_fields
from table_parity.schemas import (
    COLUMN_KEY,
    LONG_TYPE,
    DEFAULT_PRECISION,
    METRIC_FIELDS,
    PROFILE_SCHEMA,
    TEXT,
)

SETTING_COLUMNS = ("job_name", "table_filter", "float_precision")

# Ordering for deduplication: when documents describe the same column, the highest version takes precedence.
VERSION_COLUMNS = ("produced_at", "doc_id")

_CONTENT_SCHEMA = "map<string,map<string,array<variant>>>"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Compact, valid JSON matches if and only if it is an object whose values are all strings or nulls.
_METRICS_PATTERN = (
    rf"\A\{{(?:{_JSON_STRING_PATTERN}:(?:{_JSON_STRING_PATTERN}|null),?+)*+\}}\z"
)
_INTEGER_PATTERN = r"\A[-+]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[-+]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)\z"


def parse_documents(documents_df: DataFrame) -> DataFrame:
    """Deduplicate documents and parse their content into ``tables``, which is null for malformed documents.

    A document is malformed if it is null, is not strictly valid JSON, does not match the schema, or has duplicate
    keys in an object. Siblings of ``TABLES`` and array elements after the first are ignored, regardless of schema.
    """
    is_valid = f"elements IS NOT NULL AND (size(elements) = 0 OR (to_json(elements[0]) RLIKE r'{_METRICS_PATTERN}') IS TRUE)"
    tables_expr = f"""IF(
        forall(map_values(parts), part -> part IS NOT NULL AND forall(map_values(part), elements -> {is_valid})),
        transform_values(parts, (table_name, part) ->
            transform_values(part, (column_name, elements) -> CAST(get(elements, 0) AS map<string,string>))),
        NULL)"""
    parsed_df = documents_df.distinct().selectExpr(
        "*",
        *parse_strict_json("metric_json", "parsed"),
        f"try_variant_get(parsed, '$.TABLES', '{_CONTENT_SCHEMA}') AS parts",
    )
    # The generator blocks predicate pushdown, so downstream filters do not make Spark parse the JSON again.
    return parsed_df.selectExpr(
        *documents_df.columns, f"explode(array({tables_expr})) AS tables"
    )


def unreadable_documents(documents_df: DataFrame) -> DataFrame:
    """Return the distinct documents that are malformed and therefore yield no metrics."""
    return _read(documents_df).filter("tables IS NULL").drop("tables")


def flatten_metrics(documents_df: DataFrame) -> DataFrame:
    """Return one row per document, table, column and metric. Only the first element of a column's array is used."""
    return _columns(documents_df).selectExpr(
        "doc_id",
        "table_name",
        "column_name",
        "explode(metrics) AS (metric_name, metric_value)",
    )


def stage_metrics(documents_df: DataFrame) -> DataFrame:
    """Return one row per document and column, with the ten typed metrics and the document's settings and timestamp.

    Equivalent to ``flatten_metrics`` followed by ``pivot_metrics``, but avoids the intermediate shuffle.
    """
    metric_exprs = [
        f"{_cast_metric(f"metrics['{field.upper()}']", field)} AS {field}"
        for field in METRIC_FIELDS
    ]
    return (
        _columns(documents_df)
        .filter("size(metrics) > 0")
        .selectExpr(*VERSION_COLUMNS, *COLUMN_KEY, *metric_exprs, *SETTING_COLUMNS)
    )


def pivot_metrics(metrics_df: DataFrame) -> DataFrame:
    """Pivot ``metric_name`` and ``metric_value`` into the ten typed metrics, grouping by all other columns.

    A metric is null if it is missing, overflows its type or is not a plain number. Unknown names are ignored.
    """
    pivot_exprs = {
        field: f"max(IF(metric_name = '{field.upper()}', metric_value, NULL))"
        for field in METRIC_FIELDS
    }
    group_keys = [
        name
        for name in metrics_df.columns
        if name not in ("metric_name", "metric_value")
    ]
    return metrics_df.groupBy(*group_keys).agg(
        *to_aliased_columns(
            **{field: _cast_metric(expr, field) for field, expr in pivot_exprs.items()}
        )
    )


def unpivot_profiles(profiles_df: DataFrame) -> DataFrame:
    """Unpivot each profile row into ten rows of string-valued metrics. ``pivot_metrics`` reverses this losslessly."""
    stack_args = ", ".join(
        f"'{field.upper()}', {as_text(field, PROFILE_SCHEMA[field].dataType)}"
        for field in METRIC_FIELDS
    )
    return profiles_df.selectExpr(
        *COLUMN_KEY,
        f"stack({len(METRIC_FIELDS)}, {stack_args}) AS (metric_name, metric_value)",
    )


def latest_metrics(staged_df: DataFrame) -> DataFrame:
    """Return the staged row from the latest document for each run, table and column."""
    window_spec = f"PARTITION BY {', '.join(COLUMN_KEY)} ORDER BY {', '.join(f'{field} DESC' for field in VERSION_COLUMNS)}"
    # Spark pushes down the rank limit, so each task shuffles only one row per key for this window.
    return (
        staged_df.selectExpr("*", f"row_number() OVER ({window_spec}) AS place")
        .filter("place = 1")
        .drop("place")
    )


def merge_metrics(
    profiles_df: DataFrame, latest_df: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Update matching rows of ``profiles_df`` with the metrics and settings from ``latest_metrics``.

    No rows are inserted or deleted. The run is part of the join key, so other runs of a table are unaffected.
    """
    setting_exprs = (
        "coalesce(job_name, '') AS job_name",
        "coalesce(table_filter, '') AS table_filter",
        f"coalesce(float_precision, {DEFAULT_PRECISION}) AS float_precision",
    )
    timestamp_columns = timestamp_fields(now)
    updated_columns = (*METRIC_FIELDS, *SETTING_COLUMNS, *timestamp_columns)
    updates_df = (
        latest_df.selectExpr(*COLUMN_KEY, *METRIC_FIELDS, *setting_exprs)
        .withColumns(timestamp_columns)
        .selectExpr(*COLUMN_KEY, f"struct({', '.join(updated_columns)}) AS staged")
    )
    return join_skewed(profiles_df, updates_df, COLUMN_KEY, "left").selectExpr(
        *[
            (
                f"IF(staged IS NULL, {name}, staged.{name}) AS {name}"
                if name in updated_columns
                else name
            )
            for name in PROFILE_SCHEMA.names
        ]
    )


def _read(documents_df: DataFrame) -> DataFrame:
    return (
        documents_df
        if "tables" in documents_df.columns
        else parse_documents(documents_df)
    )


def _columns(documents_df: DataFrame) -> DataFrame:
    metadata_columns = [
        name for name in documents_df.columns if name not in ("metric_json", "tables")
    ]
    return (
        _read(documents_df)
        .selectExpr(*metadata_columns, "explode(tables) AS (table_name, columns)")
        .selectExpr(
            *metadata_columns,
            "table_name",
            "explode(columns) AS (column_name, metrics)",
        )
    )


def _cast_metric(value_expr: str, field: str) -> str:
    dtype = PROFILE_SCHEMA[field].dataType
    if dtype == TEXT:
        return value_expr
    number_pattern = _INTEGER_PATTERN if dtype == LONG_TYPE else _DECIMAL_PATTERN
    return f"IF({value_expr} RLIKE r'{number_pattern}', try_cast({value_expr} AS {dtype.simpleString()}), NULL)"
