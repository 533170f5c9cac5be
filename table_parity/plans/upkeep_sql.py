"""DuckDB reference queries for the jobs in ``upkeep``."""

from table_parity.plans.freight_sql import CHECKED_AT_SQL, PATH
from table_parity.plans.scoring_sql import comparison, column_pairs_sql, scorecard_sql
from table_parity.schemas import METRIC_FIELDS, PROFILE_SCHEMA

STORE_INVENTORY = " UNION ALL ".join(
    f"""SELECT '{name}' AS object_name, {n_fields}::BIGINT AS n_fields, count(*) AS n_rows,
        count(DISTINCT run_id) AS n_runs FROM {source_sql}"""
    for name, n_fields, source_sql in (
        ("data_profile", 25, "data_profile"),
        ("qa_tables_vw", 25, "data_profile WHERE table_database = 'QA_DB'"),
        ("prod_tables_vw", 25, "data_profile WHERE table_database != 'QA_DB'"),
        ("column_compare_vw", 34, comparison()),
        ("table_summary_vw", 18, scorecard_sql()),
    )
)

_STAGES = {
    "qa_stored": "(FROM data_profile WHERE table_database = 'QA_DB')",
    "both_stored": "data_profile",
}
RUN_COUNTS_BY_STAGE = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, run_id, n_stored, n_qa, n_stored - n_qa AS n_prod,
        coalesce(n_compared, 0)::BIGINT AS n_compared, coalesce(n_scorecards, 0) AS n_scorecards,
        coalesce(failed, 0)::BIGINT AS num_measures_failed
    FROM (
        SELECT run_id, count(*) AS n_stored, count(*) FILTER (table_database = 'QA_DB') AS n_qa FROM {source_sql} GROUP BY 1
    )
    LEFT JOIN (
        SELECT run_id, sum(num_columns_checked) AS n_compared, count(*) AS n_scorecards,
            sum(num_measures_failed) AS failed
        FROM {scorecard_sql(comparison(column_pairs_sql(source_sql)))} GROUP BY 1
    ) USING (run_id)""" for stage, source_sql in _STAGES.items()
)

# DuckDB parses JSON leniently, so this query only covers documents that are valid, truncated or incorrectly escaped.
FLAT_METRICS = """
SELECT doc_id, tables.key AS table_name, columns.key AS column_name, metrics.key AS metric_name,
    metrics.value ->> '$' AS metric_value
FROM (SELECT DISTINCT doc_id, if(json_valid(metric_json), metric_json, '{}') AS document FROM metric_documents),
    json_each(document, '$.TABLES') tables, json_each(tables.value) columns, json_each(columns.value, '$[0]') metrics"""
UNREADABLE_DOCUMENTS = """
SELECT DISTINCT doc_id, run_id, table_database, table_schema, produced_at
FROM metric_documents WHERE json_valid(metric_json) IS NOT TRUE"""

_TYPED_METRICS = ", ".join(
    f"""try_cast(any_value(metric_value) FILTER (metric_name = '{field.upper()}')
        AS {PROFILE_SCHEMA[field].dataType.simpleString()}) AS {field}"""
    for field in METRIC_FIELDS
)
_COLUMN_KEY = "run_id, table_database, table_schema, table_name, column_name"
STAGED_METRICS = f"""
SELECT doc_id, {_COLUMN_KEY}, {_TYPED_METRICS} FROM ({FLAT_METRICS}) JOIN metric_documents USING (doc_id) GROUP BY ALL"""

_UPDATES = {field: f"w.{field}" for field in METRIC_FIELDS} | {
    "job_name": "coalesce(w.job_name, '')",
    "table_filter": "coalesce(w.table_filter, '')",
    "float_precision": "coalesce(w.float_precision, 3)",
    "update_date": "DATE '2024-08-01'",
    "update_ts": CHECKED_AT_SQL,
}
MERGED_STORE = f"""
WITH winners AS (
    SELECT staged.*, job_name, table_filter, float_precision
    FROM ({STAGED_METRICS}) staged JOIN metric_documents USING (doc_id, run_id, table_database, table_schema)
    QUALIFY row_number() OVER (PARTITION BY {_COLUMN_KEY} ORDER BY produced_at DESC, doc_id DESC) = 1)
SELECT s.* REPLACE ({", ".join(f"if(w.doc_id IS NULL, s.{name}, {update_expr}) AS {name}" for name, update_expr in _UPDATES.items())})
FROM data_profile s LEFT JOIN winners w USING ({_COLUMN_KEY})"""

METRIC_ROWS = " UNION ALL ".join(
    f"SELECT {_COLUMN_KEY}, '{field.upper()}' AS metric_name, {field}::VARCHAR AS metric_value FROM data_profile"
    for field in METRIC_FIELDS
)

PROFILE_STATUSES = f"""
SELECT run_id, table_database, table_schema, table_name, count(*) AS n_columns,
    count(*) FILTER (is_active = 'YES') AS n_active_columns, count(update_ts) = count(*) AS finished,
    if(finished, format('Data profiling completed: {{}}, {{}} columns, RUN_ID: {{}}', {PATH}, n_columns, run_id), NULL)
        AS message
FROM (SELECT DISTINCT * FROM data_profile) GROUP BY run_id, table_database, table_schema, table_name"""

RUN_AUDIT = f"""
SELECT run_id,
    count(DISTINCT {PATH}) FILTER (table_database = 'QA_DB') AS n_qa_tables,
    count(DISTINCT {PATH}) FILTER (table_database != 'QA_DB') AS n_prod_tables,
    count(DISTINCT stored) FILTER (update_ts IS NULL) AS n_unfinished_columns,
    count(*) - count(DISTINCT stored) AS n_repeated_rows,
    count(DISTINCT table_filter) > 1 AS mixed_filters,
    count(DISTINCT float_precision) > 1 AS mixed_precisions,
    n_qa_tables * n_prod_tables > 0 AND n_unfinished_columns + n_repeated_rows = 0
        AND NOT (mixed_filters OR mixed_precisions) AS comparable
FROM data_profile AS stored GROUP BY run_id"""

_UNMUTED_PROFILES = """(SELECT * FROM data_profile
    WHERE table_database != 'QA_DB' OR upper(column_name) NOT IN ('LOAD_TS', 'WRITTEN_AT', 'BATCH_ID'))"""
MUTED_SCORECARD = (
    f"SELECT * FROM {scorecard_sql(comparison(column_pairs_sql(_UNMUTED_PROFILES)))}"
)

PROFILE_DESTINATIONS_SQL = f"""
WITH profiles AS ({PROFILE_STATUSES}),
recent AS (
    SELECT run_id FROM profiles WHERE finished
    QUALIFY rank() OVER (PARTITION BY table_database, table_schema, table_name ORDER BY run_id DESC) <= 5)
SELECT run_id, table_database, table_schema, table_name,
    if(finished, if(run_id IN (FROM recent), 'store', 'archive'), 'quarantine') AS destination, n_columns AS n_rows
FROM profiles"""
