"""DuckDB reference queries for the expected output of the ``reconciling`` jobs.

The results match except for the failure text of fingerprint tests.
"""

from table_parity.plans.freight import (
    PROD_SHIPMENTS,
    QA_SHIPMENTS,
    SETTLED_FILTER,
    SOURCE_TABLES,
)
from table_parity.plans.freight_sql import cells, profile, union_all_sql
from table_parity.plans.reconciling import ACCOUNT_TABLES, SHIPMENTS
from table_parity.plans.scoring_sql import comparison, column_pairs_sql, scorecard_sql

_COMPARISON = comparison(column_pairs_sql("store", also="q.table_name = p.table_name"))


def _query_with_store(profile_queries: list[str], result_sql: str) -> str:
    return f"WITH store AS MATERIALIZED {union_all_sql(profile_queries)} SELECT * FROM {result_sql}"


SHIPMENTS_SCORECARD = _query_with_store(
    [
        profile("qa_shipments", QA_SHIPMENTS, job="shipments"),
        profile(
            "prod_shipments",
            PROD_SHIPMENTS,
            job="shipments",
            clock="TIMESTAMPTZ '2024-08-01 00:05:00+00'",
        ),
    ],
    scorecard_sql(_COMPARISON),
)
SETTLED_COMPARISON = _query_with_store(
    [
        profile(
            SOURCE_TABLES[path], path, job="settled", where=SETTLED_FILTER, places=4
        )
        for path in SHIPMENTS
    ],
    _COMPARISON,
)
ACCOUNTS_COMPARISON = _query_with_store(
    [profile(SOURCE_TABLES[path], path, job="accounts") for path in ACCOUNT_TABLES],
    _COMPARISON,
)
MIGRATION_SCORECARD = _query_with_store(
    [
        profile(SOURCE_TABLES[path], path, job="migration")
        for path in (*ACCOUNT_TABLES, *SHIPMENTS)
    ],
    scorecard_sql(_COMPARISON),
)

UNEXPECTED_CELLS = f"""
WITH standard AS (
    SELECT column_name, count(*) = count(rank_key) AS never_null,
        min((real, number, if(data_type IN ('NUMBER', 'FLOAT'), '', text))) FILTER (text IS NOT NULL) AS least,
        max((real, number, if(data_type IN ('NUMBER', 'FLOAT'), '', text))) FILTER (text IS NOT NULL) AS greatest
    FROM {cells("prod_shipments")} GROUP BY 1),
judged AS (
    SELECT key AS shipment_id, column_name, (real, number, if(data_type IN ('NUMBER', 'FLOAT'), '', text)) AS own,
        CASE WHEN text IS NULL THEN if(never_null, 'null', NULL) WHEN data_type IN ('TEXT', 'BOOLEAN') THEN NULL
             WHEN own < least THEN 'below' WHEN own > greatest THEN 'above' END AS issue
    FROM {cells("qa_shipments", key="shipment_id")} JOIN standard USING (column_name))
SELECT shipment_id, column_name, issue, count(*) AS n_rows FROM judged WHERE issue IS NOT NULL GROUP BY ALL"""
