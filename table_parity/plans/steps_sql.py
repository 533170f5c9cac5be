"""DuckDB reference queries for the jobs in ``steps``. Each job returns a subset of one query's columns."""

from table_parity.plans.drilling_sql import ROUNDED_FLOATS
from table_parity.plans.freight import (
    PROD_ACCOUNTS,
    PROD_SHIPMENTS,
    QA_ACCOUNTS,
    SETTLED_FILTER,
)
from table_parity.plans.freight_sql import profile, union_all_sql
from table_parity.plans.measuring_sql import SHIPMENT_METRICS
from table_parity.plans.profiling_sql import NEXT_RUN_ID
from table_parity.plans.scoring_sql import (
    PROD_PATH,
    QA_PATH,
    comparison,
    column_pairs_sql,
    scorecard_sql,
)


def _account_profiles_sql(run_id: str) -> str:
    return union_all_sql(
        [
            profile("qa_accounts", QA_ACCOUNTS, run_id),
            profile("prod_accounts", PROD_ACCOUNTS, run_id),
        ]
    )


SHIPMENTS = "SELECT * FROM prod_shipments"
PROFILABLE_SHIPMENTS = "SELECT * EXCLUDE (handling, dest, seal) FROM prod_shipments"
SETTLED_SHIPMENTS = f"{PROFILABLE_SHIPMENTS} {SETTLED_FILTER}"
NORMALIZED_FLOATS = f"SELECT shipment_id, {ROUNDED_FLOATS} FROM prod_shipments"

FIRST_PASS_PROFILE = "FROM " + profile(
    "prod_shipments", PROD_SHIPMENTS, job="first pass"
)
NUMBER_METRICS = f"FROM {SHIPMENT_METRICS} WHERE data_type = 'NUMBER'"
FLOAT_METRICS = f"FROM {SHIPMENT_METRICS} WHERE data_type = 'FLOAT'"
GENERIC_METRICS = f"FROM {SHIPMENT_METRICS} WHERE data_type NOT IN ('NUMBER', 'FLOAT')"
UNROUNDED_METRICS = f"FROM {SHIPMENT_METRICS} WHERE data_type != 'FLOAT'"

PROFILES_WITHOUT_RUN_ID = "FROM " + _account_profiles_sql("NULL")
PROFILES_WITH_RUN_ID = "FROM " + _account_profiles_sql(NEXT_RUN_ID)
SCORECARD_WITHOUT_CATALOG = f"""
WITH store AS MATERIALIZED (
    SELECT * REPLACE (NULL::VARCHAR AS column_default, 'YES' AS is_nullable) FROM {_account_profiles_sql("1")})
SELECT * FROM {scorecard_sql(comparison(column_pairs_sql("store")))}"""

STORED_ROWS = "SELECT * FROM data_profile"
DISTINCT_ROWS = "SELECT DISTINCT * FROM data_profile"
QA_ROWS = f"{STORED_ROWS} WHERE table_database = 'QA_DB'"
PROD_ROWS = f"{STORED_ROWS} EXCEPT ALL {QA_ROWS}"
ACTIVE_ROWS = f"{STORED_ROWS} WHERE is_active = 'YES'"
ROWS_WITH_COLUMN_COUNTS = """
SELECT *, count(DISTINCT column_name) FILTER (is_active = 'YES')
    OVER (PARTITION BY run_id, table_database, table_schema, table_name) AS n_cols
FROM data_profile QUALIFY n_cols > 0"""

MATCHED_COLUMN_PAIRS = f"""
SELECT q.run_id, concat_ws('.', q.table_database, q.table_schema, q.table_name) AS qa_table_path,
    p.table_database || '.' || p.table_schema || '.' || p.table_name AS prod_table_path,
    q.column_name, p.column_name AS prod_column_name
FROM {column_pairs_sql()}"""
PAIR_CHECKS = f"SELECT *, {QA_PATH} AS qa_table_path, {PROD_PATH} AS prod_table_path FROM {comparison()}"
