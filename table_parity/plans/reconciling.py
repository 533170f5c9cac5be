"""Jobs that profile both sides of a table pair and compare the stored profiles."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from table_parity.functions.names import to_aliased_columns
from table_parity.plans.freight import (
    CHECKED_AT,
    PROD_ACCOUNTS,
    PROD_SHIPMENTS,
    QA_ACCOUNTS,
    QA_SHIPMENTS,
    SETTLED_FILTER,
    create_empty_store,
    create_profiler,
)
from table_parity.runtime import new_scratch_path
from table_parity.workflows.gates import ScreenedLoad
from table_parity.workflows.reconcile import reconcile

SHIPMENTS = (QA_SHIPMENTS, PROD_SHIPMENTS)
ACCOUNT_TABLES = (QA_ACCOUNTS, PROD_ACCOUNTS)


def reconcile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the full QA and PROD shipments tables and return the scorecard."""
    profile_timestamps = {
        QA_SHIPMENTS: CHECKED_AT,
        PROD_SHIPMENTS: CHECKED_AT + timedelta(minutes=5),
    }
    profiler = create_profiler(create_empty_store(spark), data_dir)
    return reconcile(
        profiler,
        [SHIPMENTS],
        run_id=1,
        job_name="shipments",
        clock=profile_timestamps.get,
    ).summary


def reconcile_filtered_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-column test results for shipments in the settled period, with floats rounded to 4 decimal places."""
    profiler = create_profiler(create_empty_store(spark), data_dir)
    return reconcile(
        profiler,
        [SHIPMENTS],
        SETTLED_FILTER,
        4,
        1,
        "settled",
        clock=lambda _: CHECKED_AT,
    ).comparison


def reconcile_changed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-column test results for accounts, whose QA table has reordered, renamed, retyped and added columns."""
    profiler = create_profiler(create_empty_store(spark), data_dir)
    return reconcile(
        profiler,
        [ACCOUNT_TABLES],
        run_id=1,
        job_name="accounts",
        clock=lambda _: CHECKED_AT,
    ).comparison


def reconcile_many_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all table pairs in one run and return the scorecard. Columns are matched only within a pair."""
    profiler = create_profiler(create_empty_store(spark), data_dir)
    result = reconcile(
        profiler,
        [ACCOUNT_TABLES, SHIPMENTS],
        run_id=1,
        job_name="migration",
        clock=lambda _: CHECKED_AT,
    )
    return result.summary


def screen_load_against_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate QA shipments against the stored PROD profile and count quarantined rows by shipment, column and issue.

    Rows are quarantined for unexpected nulls or out-of-range values.
    """
    profiler = create_profiler(create_empty_store(spark), data_dir)
    baseline_df = profiler.store.run(
        profiler.profile(PROD_SHIPMENTS, now=CHECKED_AT).run_id
    )
    screened_load = ScreenedLoad.screen(
        profiler.warehouse.scan_table(QA_SHIPMENTS),
        baseline_df,
        new_scratch_path(spark, "load"),
    )
    issues_df = screened_load.quarantined.selectExpr(
        "row.shipment_id", "inline(issues)"
    )
    return issues_df.groupBy(issues_df.columns).agg(
        *to_aliased_columns(n_rows="count(*)")
    )
