"""DuckDB reference queries for the expected output of the ``scoring`` jobs."""

from table_parity.plans.freight_sql import (
    PATH,
    to_unscaled_integer,
    rounded_ratio,
    union_all_sql,
)
from table_parity.schemas import COMPARED_FIELDS

QA_PATH = "qa_database_name || '.' || qa_schema_name || '.' || qa_table_name"
PROD_PATH = "prod_database || '.' || prod_schema || '.' || prod_table_name"

# Defaults substituted for null PROD values.
_NULL_DEFAULTS = {
    "column_default": "'MISSING'",
    "total_tbl_row_count": -1,
    "distinct_values_count": -1,
    "hash_agg": "'MISSING'",
}
_VARIANCE_FIELDS = {
    "average_value": "average_value",
    "median_value": "median_value",
    "distinct_values_count": "distinct_values",
}


def pct_variance_sql(qa: str, prod: str) -> str:
    """Return SQL for ``100 - 100 * qa / prod``, using integer arithmetic on values scaled by 10^6."""
    qa = to_unscaled_integer(qa, 6)
    prod = to_unscaled_integer(prod, 6)
    return f"if({prod} = 0, 0, {rounded_ratio(f'100 * ({prod} - {qa})', prod, 6)})::DECIMAL(38, 6)"


def column_pairs_sql(
    store: str = "data_profile",
    is_qa: str = "table_database = 'QA_DB'",
    also: str = "true",
) -> str:
    """Return a FROM clause that left joins active QA rows ``q`` to PROD rows ``p`` on run ID and column name."""
    return f"""(SELECT * FROM {store} WHERE {is_qa} AND is_active = 'YES') q
        LEFT JOIN (SELECT * FROM {store} WHERE NOT {is_qa}) p
        ON q.run_id = p.run_id AND upper(q.column_name) = upper(p.column_name) AND {also}"""


def comparison(pairs_sql: str = column_pairs_sql()) -> str:
    """Return a subquery that selects the 34 comparison fields."""
    select_exprs = []
    for field in COMPARED_FIELDS:
        prod_expr = f"coalesce(p.{field}, {_NULL_DEFAULTS.get(field, 'NULL')})"
        failure_expr = f"concat_ws(' <> ', q.{field}, {prod_expr})"
        select_exprs.append(
            f"CASE WHEN q.{field} != {prod_expr} THEN {failure_expr} ELSE ' ' END AS {field}_test"
        )
        if field in _VARIANCE_FIELDS:
            select_exprs.append(
                f"{pct_variance_sql(f'q.{field}', f'p.{field}')} AS {_VARIANCE_FIELDS[field]}_pct_variance"
            )
    test_columns = ", ".join(f"{field}_test" for field in COMPARED_FIELDS)
    return f"""(SELECT q.column_name, q.data_type, q.run_id,
        q.total_tbl_row_count AS qa_row_count, p.total_tbl_row_count AS prod_row_count, {", ".join(select_exprs)},
        len([test FOR test IN [{test_columns}] IF test != ' ']) AS num_measures_failed,
        q.table_database AS qa_database_name, q.table_schema AS qa_schema_name, q.table_name AS qa_table_name,
        q.update_ts AS qa_profile_timestamp,
        p.table_database AS prod_database, p.table_schema AS prod_schema, p.table_name AS prod_table_name,
        p.update_ts AS prod_profile_timestamp,
        q.job_name, p.float_precision AS prod_float_precision, p.table_filter AS prod_table_filter
    FROM {pairs_sql})"""


def score(measures_per_column: int) -> str:
    """Return an aggregate expression for the percent of measures passed in a group of compared columns."""
    num_checked = f"{measures_per_column} * count(*)"
    percent_passed = rounded_ratio(
        f"100 * ({num_checked} - sum(c.num_measures_failed))", num_checked, 6
    )
    return (
        f"if(coalesce(sum(qa_row_count), 0) = 0, -1, {percent_passed})::DECIMAL(38, 6)"
    )


def scorecard_sql(comparison_sql: str = comparison(), extra: str = "") -> str:
    """Return a subquery that selects the 18 scorecard fields."""
    return f"""(SELECT job_name, qa_database_name, qa_schema_name, prod_table_name, run_id,
        count(*) AS num_columns_checked,
        count(*) FILTER (c.num_measures_failed > 0) AS num_columns_failed,
        13 * count(*) AS num_measures_checked,
        sum(c.num_measures_failed)::BIGINT AS num_measures_failed,
        epoch_us(max(c.prod_profile_timestamp)) // 1000000 - epoch_us(min(c.qa_profile_timestamp)) // 1000000
            AS prod_profile_gen_time_in_secs,
        min(prod_row_count) AS prod_row_count,
        {rounded_ratio("100 * sum(c.num_measures_failed)", "13 * count(*)", 6)} AS percent_failed,
        {score(13)} AS percent_passed,
        max(COLUMNS('_profile_timestamp|prod_float_precision|prod_table_filter')),
        max(prod_database) || '.' || max(prod_schema) || '.' || prod_table_name AS prod_table_path {extra}
    FROM {comparison_sql} c GROUP BY job_name, qa_database_name, qa_schema_name, prod_table_name, run_id)"""


COLUMN_COMPARISON = f"SELECT * FROM {comparison()}"
SCORECARD = f"SELECT * FROM {scorecard_sql()}"
SUFFIX_SCORECARD = f"SELECT * FROM {scorecard_sql(comparison(column_pairs_sql(is_qa="ends_with(table_name, '_QA')")))}"

RUNS = f"SELECT DISTINCT run_id FROM {scorecard_sql()}"
RUN_INFO = f"""
SELECT run_id,
    unnest(['DATASET NAME', 'QA TABLE PATH', 'PROD TABLE PATH', 'TABLE FILTER', 'FLOAT ROUNDING PRECISION'])
        AS attribute,
    unnest([job_name, {QA_PATH}, prod_table_path, prod_table_filter, prod_float_precision::VARCHAR]) AS value,
    unnest([' ', qa_time, prod_time, prod_time, prod_time]) AS date_profiled
FROM (
    SELECT *, make_timestamp(epoch_us(qa_profile_timestamp))::VARCHAR AS qa_time,
        make_timestamp(epoch_us(prod_profile_timestamp))::VARCHAR AS prod_time
    FROM {scorecard_sql(extra=", max(qa_table_name) AS qa_table_name")})"""
PERCENT_PASSED = f"SELECT run_id, percent_passed FROM {scorecard_sql()}"
FAILURES_BY_COLUMN = f"""
SELECT run_id, column_name, num_measures_failed FROM {comparison()} WHERE num_measures_failed > 0"""
RUN_TOTALS = f"""
SELECT run_id, percent_passed, COLUMNS('^num_'), prod_profile_gen_time_in_secs, prod_row_count FROM {scorecard_sql()}"""
FAILED_MEASURES = f"""
SELECT run_id, column_name, data_type, num_measures_failed, total_tbl_row_count_test AS row_count_test,
    COLUMNS('(_value|^distinct_.*|^null_.*|hash_agg)_test$'), COLUMNS('(column_default|is_nullable|data_type)_test'),
    COLUMNS('_pct_variance$'), prod_profile_timestamp
FROM {comparison()} WHERE num_measures_failed > 0"""
LARGEST_RUN = """
SELECT * FROM data_profile
WHERE run_id = (SELECT run_id FROM data_profile GROUP BY run_id ORDER BY count(*) DESC, run_id LIMIT 1)"""

_REPORTS = {
    "report_runs": RUNS,
    "report_run_info": RUN_INFO,
    "report_percent_passed": PERCENT_PASSED,
    "report_failures_by_column": FAILURES_BY_COLUMN,
    "report_summary": RUN_TOTALS,
    "report_failed_measures": FAILED_MEASURES,
    "report_raw_profiles": "SELECT * FROM data_profile",
}
DASHBOARD_ROW_COUNTS = " UNION ALL ".join(
    f"""SELECT runs.run_id, '{name}' AS report, count(shown.run_id) AS n_rows
        FROM ({RUNS}) runs LEFT JOIN ({query}) shown ON runs.run_id = shown.run_id GROUP BY runs.run_id"""
    for name, query in _REPORTS.items()
)

_VARIANCE_ROWS = [
    f"""(SELECT q.run_id, concat_ws('.', q.table_database, q.table_schema, q.table_name) AS qa_table_path,
        concat_ws('.', p.table_database, p.table_schema, p.table_name) AS prod_table_path, q.column_name,
        '{field}' AS metric_name, q.{field}::DECIMAL(38, 10) AS qa_value, p.{field}::DECIMAL(38, 10) AS prod_value,
        {pct_variance_sql(f"q.{field}", f"p.{field}")} AS pct_variance FROM {column_pairs_sql()})"""
    for field in _VARIANCE_FIELDS
]
MATERIAL_VARIANCES = (
    f"SELECT * FROM {union_all_sql(_VARIANCE_ROWS)} WHERE abs(pct_variance) > 1"
)

_FAILED_FIELD_EXPRS = ", ".join(
    f"if(q.{field} IS DISTINCT FROM p.{field}, '{field}', NULL)"
    for field in COMPARED_FIELDS
)
_STRICT_SUBQUERY = f"""(
WITH store AS (SELECT DISTINCT *, {PATH} AS path, table_database = 'QA_DB' AS is_qa FROM data_profile),
profiled AS (SELECT DISTINCT run_id, table_name, path, is_qa FROM store),
paired AS (
    SELECT q.run_id, q.path AS qa_table_path, p.path AS prod_table_path
    FROM profiled q LEFT JOIN profiled p ON q.run_id = p.run_id AND NOT p.is_qa
    WHERE q.is_qa
    QUALIFY rank() OVER (PARTITION BY q.run_id, q.path ORDER BY q.table_name = p.table_name DESC) = 1),
q AS (SELECT paired AS pair, store.* FROM paired JOIN store ON paired.run_id = store.run_id AND qa_table_path = path),
p AS (SELECT paired AS pair, store.* FROM paired JOIN store ON paired.run_id = store.run_id AND prod_table_path = path)
SELECT unnest(coalesce(q.pair, p.pair)), q.column_name AS qa_column_name, p.column_name AS prod_column_name,
    list_sort([field FOR field IN [{_FAILED_FIELD_EXPRS}] IF field IS NOT NULL]) AS failed,
    coalesce(array_to_string(failed, ','), '') AS failed_fields, len(failed) AS num_measures_failed,
    q.total_tbl_row_count AS qa_row_count
FROM q FULL JOIN p ON q.pair = p.pair AND upper(q.column_name) = upper(p.column_name)
WHERE q.column_name IS NULL OR q.is_active = 'YES')"""
STRICT_COMPARISON = f"SELECT * EXCLUDE (failed, qa_row_count) FROM {_STRICT_SUBQUERY}"
STRICT_SCORECARD = f"""
SELECT run_id, qa_table_path, prod_table_path, count(*) AS num_columns_checked,
    count(*) FILTER (c.num_measures_failed > 0) AS num_columns_failed,
    count(*) - count(prod_column_name) AS num_qa_only, count(*) - count(qa_column_name) AS num_prod_only,
    14 * count(*) AS num_measures_checked, sum(c.num_measures_failed)::BIGINT AS num_measures_failed,
    {score(14)} AS percent_passed
FROM {_STRICT_SUBQUERY} c GROUP BY run_id, qa_table_path, prod_table_path"""
