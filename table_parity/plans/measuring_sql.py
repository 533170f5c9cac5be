"""DuckDB reference queries for the ``measuring`` jobs, excluding fingerprint values."""

from itertools import combinations

from table_parity.plans.freight_sql import (
    REPORTED_METRICS,
    cells,
    cell_metrics_sql,
    table_metrics_sql,
)
from table_parity.plans.measuring import KEY_CANDIDATES, TEXT_TABLES

SHIPMENT_METRICS = table_metrics_sql("prod_shipments")

COUNTS_AND_EXTREMES = f"""
SELECT column_name, ordinal_position, data_type, total_tbl_row_count, null_count, null_count_percent,
    minimum_value, maximum_value
FROM {SHIPMENT_METRICS}"""
DISTINCT_COUNTS = f"SELECT column_name, distinct_values_count, distinct_values_percent FROM {SHIPMENT_METRICS}"
MEANS_AND_MEDIANS = f"""
SELECT column_name, n_values, average_value, median_value
FROM {SHIPMENT_METRICS} WHERE data_type IN ('NUMBER', 'FLOAT')"""
FINGERPRINT_MATCHES = " UNION ALL ".join(
    f"""SELECT upper('{name}') AS table_name, column_name, q.hash_agg = p.hash_agg AS is_equal
        FROM {table_metrics_sql(f"qa_{name}")} q JOIN {table_metrics_sql(f"prod_{name}")} p USING (column_name)"""
    for name in ("accounts", "shipments")
)
WIDE_METRICS = f"SELECT column_name, ordinal_position, data_type, {REPORTED_METRICS} FROM {table_metrics_sql('account_features')}"
LONG_TEXT_METRICS = " UNION ALL ".join(
    f"SELECT upper('{name}') AS table_name, column_name, data_type, {REPORTED_METRICS} FROM {table_metrics_sql(name)}"
    for name in TEXT_TABLES
)
NESTED_METRICS = " UNION ALL ".join(
    f"""SELECT column_name AS field_path, data_type, {REPORTED_METRICS}
        FROM {table_metrics_sql(f"(SELECT {fields} FROM prod_shipments)")}"""
    for fields in (
        'dest.area AS "dest.area", dest.lat AS "dest.lat", dest.lon AS "dest.lon", hex(seal) AS seal',
        'unnest(handling) AS "handling[]"',
    )
)
MONTHLY_METRICS = f"""
SELECT key AS ship_month, column_name, {REPORTED_METRICS}
FROM {table_metrics_sql("prod_shipments", key="date_trunc('month', ship_date)::DATE")}"""
CUMULATIVE_METRICS = f"""
WITH loaded AS {cells("prod_shipments", key="date_trunc('month', make_timestamp(epoch_us(loaded_at)))::DATE")},
so_far AS (
    SELECT loaded.* REPLACE (loads.key AS key)
    FROM (SELECT DISTINCT key FROM loaded) loads JOIN loaded ON loaded.key <= loads.key)
SELECT key AS load_month, column_name, {REPORTED_METRICS} FROM {cell_metrics_sql("so_far")}"""
DAILY_METRICS = f"""
SELECT ship_date, column_name, refreshed, {REPORTED_METRICS}
FROM {table_metrics_sql("prod_shipments", key="ship_date")}
JOIN (
    SELECT ship_date, max(loaded_at) >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AS refreshed
    FROM prod_shipments GROUP BY ship_date
) ON key IS NOT DISTINCT FROM ship_date"""

_KEY_CARDINALITIES = " UNION ALL ".join(
    f"SELECT {list(key)} AS key, count(*) AS n FROM (SELECT DISTINCT {', '.join(key)} FROM prod_shipments)"
    for size in range(1, len(KEY_CANDIDATES) + 1)
    for key in combinations(KEY_CANDIDATES, size)
)
MINIMAL_KEYS = f"""
WITH keys AS (SELECT key FROM ({_KEY_CARDINALITIES}) QUALIFY n = max(n) OVER ())
SELECT array_to_string(key, ',') AS key_columns, len(key) AS n_columns
FROM keys whole ANTI JOIN keys part ON list_has_all(whole.key, part.key) AND whole.key != part.key"""
