"""DuckDB reference queries for the expected output of the ``profiling`` jobs.

The results match except for the text of newly computed fingerprints.
"""

from table_parity.plans.freight import (
    PROD_ACCOUNTS,
    PROD_SHIPMENTS,
    QA_ACCOUNTS,
    QA_SHIPMENTS,
)
from table_parity.plans.freight_sql import profile, union_all_sql
from table_parity.plans.profiling import PUBLIC_TABLES, SETTLED_NON_SAME_DAY_FILTER

NEXT_RUN_ID = "(SELECT max(run_id) + 1 FROM data_profile)"
_NEXT_NIGHTLY_RUN_TS = "TIMESTAMPTZ '2024-08-02 00:00:00+00'"

SHIPMENTS_PROFILE = "FROM " + profile("prod_shipments", PROD_SHIPMENTS, NEXT_RUN_ID)
FILTERED_PROFILE = "FROM " + profile(
    "qa_shipments", QA_SHIPMENTS, "77", "owner's check", SETTLED_NON_SAME_DAY_FILTER, 6
)
REPROFILED_STORE = "FROM " + union_all_sql(
    [
        "data_profile",
        profile("prod_accounts", QA_ACCOUNTS, NEXT_RUN_ID, "before"),
        profile("qa_accounts", QA_ACCOUNTS, f"{NEXT_RUN_ID} + 1", "after"),
    ]
)
SCHEMA_PROFILES = "FROM " + union_all_sql(
    [
        profile(name, f"PROD_DB.PUBLIC.{name.upper()}", job="schema_baseline")
        for name in PUBLIC_TABLES
    ]
)
RESUMED_PROFILES = "FROM " + union_all_sql(
    [
        profile("prod_accounts", PROD_ACCOUNTS, job="nightly"),
        profile("qa_accounts", QA_ACCOUNTS, job="nightly"),
        profile(
            "prod_shipments", PROD_SHIPMENTS, job="nightly", clock=_NEXT_NIGHTLY_RUN_TS
        ),
        profile(
            "qa_shipments", QA_SHIPMENTS, job="nightly", clock=_NEXT_NIGHTLY_RUN_TS
        ),
    ]
)
