"""DuckDB reference queries for the ``drilling`` jobs."""

from table_parity.plans.freight_sql import shipment_cells_sql, format_float

_FLOAT_COLUMN_TYPES = {"weight_kg": "DOUBLE", "fuel_rate": "DOUBLE", "temp_c": "FLOAT"}
_SIDE_COUNTS = (
    "count(*) FILTER (is_qa) AS qa_count, count(*) FILTER (NOT is_qa) AS prod_count"
)
_UNIONED_SHIPMENTS = "(SELECT *, true AS is_qa FROM qa_shipments UNION ALL SELECT *, false FROM prod_shipments)"


def _round_float(name: str, places: int) -> str:
    decimal_expr = f"try_cast({name}::VARCHAR AS DECIMAL(38, {places}))"
    return f"if(isnan({name}), '0', coalesce({decimal_expr}::VARCHAR, {name}::VARCHAR))"


ROUNDED_FLOATS = ", ".join(
    f"{_round_float(name, 3)}::{dtype} AS {name}"
    for name, dtype in _FLOAT_COLUMN_TYPES.items()
)
ROW_COUNTS = f"""(
SELECT * EXCLUDE (is_qa), {_SIDE_COUNTS}
FROM (SELECT * EXCLUDE (handling, dest, seal) REPLACE ({ROUNDED_FLOATS}) FROM {_UNIONED_SHIPMENTS})
GROUP BY ALL)"""


def column_matches_sql(key: str) -> str:
    """Build a subquery of QA and PROD counts per key and column, flagging whether value frequencies match."""
    return f"""(
    SELECT key AS {key}, column_name, ordinal_position,
        sum(qa_count)::BIGINT AS qa_rows, sum(prod_count)::BIGINT AS prod_rows,
        sum(if(value IS NULL, qa_count, 0))::BIGINT AS qa_nulls,
        sum(if(value IS NULL, prod_count, 0))::BIGINT AS prod_nulls,
        count(value) FILTER (qa_count > 0) AS qa_distinct, count(value) FILTER (prod_count > 0) AS prod_distinct,
        bool_and(qa_count = prod_count) AS values_match
    FROM (SELECT key, column_name, ordinal_position, value, {_SIDE_COUNTS} FROM {shipment_cells_sql(key)} GROUP BY ALL)
    GROUP BY ALL)"""


def row_matches_sql(key: str) -> str:
    """Build a subquery of QA and PROD row counts grouped by the ``key`` expression, flagging whether the rows match."""
    return f"""(
    SELECT {key}, sum(qa_count)::BIGINT AS qa_rows, sum(prod_count)::BIGINT AS prod_rows,
        bool_and(qa_count = prod_count) AS rows_match
    FROM {ROW_COUNTS} GROUP BY 1)"""


DAILY_COLUMN_MATCHES = (
    f"SELECT * EXCLUDE (ordinal_position) FROM {column_matches_sql('ship_date')}"
)

ACCOUNT_FAILURES = f"""
SELECT account_id, qa_rows, prod_rows, count(*) FILTER (NOT values_match) AS n_columns_failed,
    coalesce(string_agg(column_name, ',' ORDER BY ordinal_position) FILTER (NOT values_match), '') AS failed_columns
FROM {column_matches_sql("account_id")} GROUP BY ALL"""

DAILY_ROW_MATCHES = f"""
SELECT r.ship_date, r.qa_rows, r.prod_rows, bool_and(values_match) AS columns_match, rows_match
FROM {row_matches_sql("ship_date")} r JOIN {column_matches_sql("ship_date")} c ON r.ship_date IS NOT DISTINCT FROM c.ship_date
GROUP BY ALL"""

DIFFERING_RANGES = " UNION ALL ".join(
    f"""SELECT {width}::BIGINT AS range_width, * EXCLUDE (rows_match)
        FROM {row_matches_sql(f"shipment_id & (-{width}) AS range_start")} WHERE NOT rows_match"""
    for width in (16, 256, 4096, 65536, 1048576)
)

UNMATCHED_ROWS = f"SELECT * FROM {ROW_COUNTS} WHERE qa_count != prod_count"

DIFFERING_CELLS = f"""
WITH latest AS (
    SELECT key.id AS shipment_id, * FROM {shipment_cells_sql("{'id': shipment_id, 'loaded': loaded_at}")}
    QUALIFY key.loaded = max(key.loaded) OVER (PARTITION BY is_qa, key.id)),
sides AS (
    SELECT shipment_id, column_name,
        count(DISTINCT [value]) FILTER (is_qa) AS qa_versions,
        count(DISTINCT [value]) FILTER (NOT is_qa) AS prod_versions,
        count(DISTINCT [value]) AS versions,
        arg_max(shown, rank_key) FILTER (is_qa) AS qa_value, arg_max(shown, rank_key) FILTER (NOT is_qa) AS prod_value
    FROM latest GROUP BY ALL),
issues AS (
    SELECT shipment_id, CASE WHEN max(prod_versions) = 0 THEN 'only_qa' WHEN max(qa_versions) = 0 THEN 'only_prod'
        WHEN max(greatest(qa_versions, prod_versions)) > 1 THEN 'ambiguous' ELSE 'changed' END AS issue
    FROM sides GROUP BY shipment_id)
SELECT shipment_id, column_name, issue, qa_value, prod_value
FROM issues JOIN sides USING (shipment_id) WHERE issue = 'changed' AND versions > 1
UNION ALL SELECT shipment_id, NULL, issue, NULL, NULL FROM issues WHERE issue != 'changed'"""

VALUE_FREQUENCY_DIFF = f"""
SELECT column_name,
    row_number() OVER (
        PARTITION BY column_name ORDER BY abs(qa_count - prod_count) DESC, value IS NOT NULL,
        CASE data_type WHEN 'FLOAT' THEN value::DOUBLE END, number, value) AS diff_rank,
    CASE data_type WHEN 'FLOAT' THEN {format_float("value::DOUBLE::VARCHAR")} ELSE shown END AS value_text,
    qa_count, prod_count
FROM (
    SELECT column_name, data_type, value, number, min(shown) AS shown, {_SIDE_COUNTS}
    FROM {shipment_cells_sql()} GROUP BY ALL)
WHERE qa_count != prod_count QUALIFY diff_rank <= 20"""

PRECISION_SWEEP = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {places}::BIGINT AS float_precision,
        count(value) FILTER (qa_count > 0) AS qa_distinct, count(value) FILTER (prod_count > 0) AS prod_distinct,
        sum(abs(qa_count - prod_count))::BIGINT AS unmatched_values
    FROM (SELECT {_round_float(name, places)}::DOUBLE AS value, {_SIDE_COUNTS} FROM {_UNIONED_SHIPMENTS} GROUP BY ALL)"""
    for name in _FLOAT_COLUMN_TYPES
    for places in range(11)
)

DISTRIBUTION_DISTANCES = f"""
SELECT column_name, qa_values, prod_values, gap / (qa_values * prod_values) AS max_gap, number AS at_value
FROM (
    SELECT column_name, number,
        (sum(qa_count) OVER whole)::BIGINT AS qa_values, (sum(prod_count) OVER whole)::BIGINT AS prod_values,
        abs(sum(qa_count) OVER upto * sum(prod_count) OVER whole
            - sum(prod_count) OVER upto * sum(qa_count) OVER whole) AS gap
    FROM (SELECT column_name, number, {_SIDE_COUNTS} FROM {shipment_cells_sql()} WHERE number IS NOT NULL GROUP BY ALL)
    WINDOW whole AS (PARTITION BY column_name), upto AS (PARTITION BY column_name ORDER BY number))
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY gap DESC, number) = 1"""

# Canonicalize each JSON value as a sorted list of its nodes. This assumes integer numbers and no duplicate keys.
DAILY_JSON_MATCHES = f"""
WITH spellings AS (
    SELECT attrs, list_sort(list([fullkey, type, atom::VARCHAR]))::VARCHAR AS value
    FROM (SELECT DISTINCT attrs, if(json_valid(attrs), attrs, NULL) AS valid FROM {_UNIONED_SHIPMENTS}), json_tree(valid)
    GROUP BY attrs)
SELECT ship_date,
    sum(if(missing, qa_count, 0))::BIGINT AS qa_nulls, sum(if(missing, prod_count, 0))::BIGINT AS prod_nulls,
    sum(if(value IS NULL, qa_count, 0))::BIGINT - qa_nulls AS qa_invalid,
    sum(if(value IS NULL, prod_count, 0))::BIGINT - prod_nulls AS prod_invalid,
    count(value) FILTER (qa_count > 0) AS qa_distinct, count(value) FILTER (prod_count > 0) AS prod_distinct,
    bool_and(qa_count = prod_count) AS values_match
FROM (
    SELECT ship_date, attrs IS NULL AS missing, value, {_SIDE_COUNTS}
    FROM {_UNIONED_SHIPMENTS} LEFT JOIN spellings USING (attrs) GROUP BY ALL)
GROUP BY ship_date"""
