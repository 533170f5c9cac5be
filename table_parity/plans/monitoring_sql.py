"""DuckDB reference queries for the expected output of the ``monitoring`` jobs."""

from table_parity.plans.freight_sql import PATH, rounded_ratio
from table_parity.plans.scoring_sql import QA_PATH, comparison, score, pct_variance_sql
from table_parity.schemas import SCHEMA_FIELDS

_STORED_TABLES = "(FROM catalog_tables WHERE table_type LIKE '%TABLE%' AND table_schema != 'INFORMATION_SCHEMA')"


def _declaration_changes(only_a_label: str, only_b_label: str) -> str:
    """Return SQL listing the differences between column definitions ``a`` and ``b`` as (label, a value, b value)."""
    fields = ", ".join(
        f"['{field}', a.{field}::VARCHAR, b.{field}::VARCHAR]"
        for field in SCHEMA_FIELDS
    )
    return f"""CASE WHEN b.data_type IS NULL THEN [['{only_a_label}', a.data_type, NULL]]
        WHEN a.data_type IS NULL THEN [['{only_b_label}', NULL, b.data_type]]
        ELSE [entry FOR entry IN [{fields}] IF entry[2] IS DISTINCT FROM entry[3]] END"""


PROFILABLE_COLUMNS = f"""
SELECT * RENAME (table_catalog AS table_database), 'YES' AS is_active,
    if(data_type = 'NUMBER', 'exact', if(data_type = 'FLOAT', 'float', 'generic')) AS treatment,
    count(*) OVER (PARTITION BY table_catalog, table_schema, table_name) AS n_cols
FROM catalog_columns SEMI JOIN {_STORED_TABLES} USING (table_catalog, table_schema, table_name)
WHERE data_type NOT IN ('ARRAY', 'BINARY', 'GEOGRAPHY', 'OBJECT')"""

SCHEMA_DIFFERENCES = f"""
WITH qa AS (FROM catalog_columns WHERE table_catalog = 'QA_DB'),
b AS (
    SELECT table_catalog AS prod_database, upper(column_name) AS name, *
    FROM catalog_columns SEMI JOIN qa USING (table_schema, table_name) WHERE table_catalog != 'QA_DB'),
a AS (
    SELECT DISTINCT prod_database, upper(qa.column_name) AS name, qa.* FROM qa JOIN b USING (table_schema, table_name))
SELECT * EXCLUDE (entry), entry[1] AS difference, entry[2] AS qa_value, entry[3] AS prod_value
FROM (
    SELECT prod_database, table_schema, table_name, name AS column_name,
        unnest({_declaration_changes("only_qa", "only_prod")}) AS entry
    FROM a FULL JOIN b USING (prod_database, table_schema, table_name, name))"""

TABLE_STATUSES = f"""
WITH runs AS (
    SELECT prod_database AS table_catalog, prod_schema AS table_schema, prod_table_name AS table_name, run_id,
        sum(num_measures_failed)::BIGINT AS failed
    FROM {comparison()} WHERE qa_profile_timestamp IS NOT NULL AND prod_profile_timestamp IS NOT NULL GROUP BY ALL)
SELECT table_catalog, table_schema, table_name,
    CASE WHEN count(run_id) > 0 THEN if(arg_max(failed, run_id) = 0, 'passing', 'failing')
         WHEN concat_ws('.', table_catalog, table_schema, table_name) IN (SELECT {PATH} FROM data_profile)
         THEN 'not_compared' ELSE 'never_profiled' END AS status,
    count(run_id) AS n_runs_compared, max(run_id) AS last_run_id, arg_max(failed, run_id) AS num_measures_failed
FROM {_STORED_TABLES} LEFT JOIN runs USING (table_catalog, table_schema, table_name)
WHERE table_catalog != 'QA_DB' GROUP BY table_catalog, table_schema, table_name"""

SCORE_TREND = f"""
SELECT *, lag(run_id) OVER runs AS previous_run_id,
    (percent_passed - lag(percent_passed) OVER runs)::DECIMAL(38, 6) AS score_change,
    max(percent_passed) OVER runs AS best_so_far
FROM (
    SELECT {QA_PATH} AS qa_table_path, run_id, count(*) AS n_columns,
        sum(c.num_measures_failed)::BIGINT AS num_measures_failed, {score(13)} AS percent_passed
    FROM {comparison()} c GROUP BY qa_table_path, run_id)
WINDOW runs AS (PARTITION BY qa_table_path ORDER BY run_id)"""

FAILURE_RATES = f"""
SELECT data_type, test_name, count(*) AS n_checked, count(*) FILTER (outcome != ' ') AS n_failed,
    count(DISTINCT run_id) FILTER (outcome != ' ') AS n_runs_failed,
    {rounded_ratio("100 * n_failed", "n_checked", 6)} AS percent_failed
FROM {comparison()} UNPIVOT (outcome FOR test_name IN (COLUMNS('_test$')))
GROUP BY GROUPING SETS ((data_type, test_name), (test_name))"""

FAILURE_STREAKS = f"""
WITH outcomes AS (
    SELECT {QA_PATH} AS qa_table_path, upper(column_name) AS column_name, run_id, max(num_measures_failed) > 0 AS failed
    FROM {comparison()} GROUP BY 1, 2, 3),
placed AS (
    SELECT *, count(*) FILTER (NOT failed) OVER runs AS passes, lead(run_id) OVER runs AS next_run
    FROM outcomes WINDOW runs AS (PARTITION BY qa_table_path, column_name ORDER BY run_id))
SELECT qa_table_path, column_name, min(run_id) AS first_run_id, max(run_id) AS last_run_id, count(*) AS n_runs,
    last(next_run ORDER BY run_id) AS fixed_in_run_id, passes > 0 AS is_regression
FROM placed WHERE failed GROUP BY qa_table_path, column_name, passes"""

PROFILE_DRIFT = f"""
SELECT table_path, column_name, run_id, earlier.run_id AS previous_run_id,
    total_tbl_row_count - earlier.total_tbl_row_count AS row_count_change,
    distinct_values_count - earlier.distinct_values_count AS distinct_count_change,
    null_count_percent - earlier.null_count_percent AS null_percent_change,
    {pct_variance_sql("average_value", "earlier.average_value")} AS average_value_pct_variance,
    hash_agg IS DISTINCT FROM earlier.hash_agg AS data_changed
FROM (
    SELECT *, lag(stored) OVER (
        PARTITION BY table_path, column_name, table_filter, float_precision ORDER BY run_id) AS earlier
    FROM (SELECT DISTINCT *, {PATH} AS table_path FROM data_profile WHERE update_ts IS NOT NULL) AS stored)
WHERE earlier IS NOT NULL"""

SCHEMA_CHANGES = f"""
WITH store AS (SELECT DISTINCT *, {PATH} AS table_path FROM data_profile),
steps AS (
    SELECT *, lag(run_id) OVER (PARTITION BY table_path ORDER BY run_id) AS previous_run_id
    FROM (SELECT DISTINCT table_path, run_id FROM store) QUALIFY previous_run_id IS NOT NULL),
a AS (FROM steps JOIN (SELECT * RENAME (run_id AS previous_run_id) FROM store) USING (table_path, previous_run_id)),
b AS (FROM steps JOIN store USING (table_path, run_id))
SELECT table_path, run_id, column_name, entry[1] AS change_kind, previous_run_id,
    entry[2] AS old_value, entry[3] AS new_value
FROM (
    SELECT table_path, run_id, column_name, previous_run_id, unnest({_declaration_changes("dropped", "added")}) AS entry
    FROM a FULL JOIN b USING (table_path, run_id, previous_run_id, column_name))"""

ROW_COUNT_ANOMALIES = f"""
WITH seen AS (
    SELECT {PATH} AS table_path, coalesce(table_filter, '') AS table_filter, run_id,
        max(total_tbl_row_count) AS row_count, epoch_us(max(update_ts)) AS micros
    FROM data_profile WHERE table_database != 'QA_DB' AND update_ts IS NOT NULL AND total_tbl_row_count IS NOT NULL
    GROUP BY 1, 2, 3),
timed AS (
    SELECT *, (micros - min(micros) OVER series) / 86400e6 AS days FROM seen
    WINDOW series AS (PARTITION BY table_path, table_filter) QUALIFY count(*) OVER series >= 5),
fitted AS (
    SELECT *, if(max(days) OVER series = 0, 0, regr_slope(row_count, days) OVER series) AS rows_per_day,
        if(max(days) OVER series = 0, avg(row_count) OVER series, regr_intercept(row_count, days) OVER series) AS start
    FROM timed WINDOW series AS (PARTITION BY table_path, table_filter))
SELECT table_path, table_filter, run_id, row_count, start + rows_per_day * days AS expected_rows, rows_per_day,
    abs(row_count - expected_rows) > 0.25 * abs(expected_rows) AS is_anomaly
FROM fitted"""

RENAMED_COLUMNS = f"""
WITH alone AS (
    SELECT *, {PATH} AS path FROM (SELECT DISTINCT *, table_database = 'QA_DB' AS is_qa FROM data_profile)
    QUALIFY count(DISTINCT is_qa) OVER (PARTITION BY run_id, upper(column_name)) = 1 AND distinct_values_count > 1)
SELECT run_id, q.path AS qa_table_path, q.column_name AS qa_column_name,
    p.path AS prod_table_path, p.column_name AS prod_column_name,
    count(*) OVER (PARTITION BY run_id, q.path, q.column_name) AS n_candidates
FROM alone q JOIN alone p USING (run_id, hash_agg, total_tbl_row_count) WHERE q.is_qa AND NOT p.is_qa"""

TABLE_GROUPS = f"""
WITH RECURSIVE held AS (
    SELECT DISTINCT {PATH} AS path, hash_agg, total_tbl_row_count FROM data_profile WHERE distinct_values_count > 1),
links AS (SELECT DISTINCT a.path AS near, b.path AS far FROM held a JOIN held b USING (hash_agg, total_tbl_row_count)),
reached AS (
    SELECT DISTINCT {PATH} AS table_path, {PATH} AS other FROM data_profile
    UNION SELECT table_path, far FROM reached JOIN links ON other = near)
SELECT table_path, min(other) AS group_path, count(*) AS group_size FROM reached GROUP BY table_path"""
