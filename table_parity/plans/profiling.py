"""Jobs that profile source tables and write the results to a profile store."""

from dataclasses import replace
from datetime import timedelta
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from table_parity.plans.freight import (
    CHECKED_AT,
    PROD_ACCOUNTS,
    PROD_SHIPMENTS,
    QA_ACCOUNTS,
    QA_SHIPMENTS,
    SETTLED_FILTER,
    create_empty_store,
    create_profiler,
    read_table,
    create_store_with_history,
    warehouse,
)
from table_parity.runtime import run_concurrently
from table_parity.workflows.profiler import ProfileCall, Profiler
from table_parity.workflows.queue import run_calls

SETTLED_NON_SAME_DAY_FILTER = f"{SETTLED_FILTER} AND service <> 'same_day'"
PUBLIC_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
    "embeddings",
)


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the PROD shipments table in a new run and return that run's stored rows."""
    store = create_store_with_history(spark, data_dir)
    result = create_profiler(store, data_dir).profile(PROD_SHIPMENTS, now=CHECKED_AT)
    return store.run(result.run_id)


def profile_table_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the QA shipments table with an explicit filter, float precision, run ID and job name."""
    store = create_empty_store(spark)
    create_profiler(store, data_dir).profile(
        QA_SHIPMENTS.lower(),
        SETTLED_NON_SAME_DAY_FILTER,
        "6",
        run_id=77,
        job_name="owner's check",
        now=CHECKED_AT,
    )
    return store.read()


def run_profile_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the queued profiler calls and return the status of each."""
    profiler = create_profiler(create_store_with_history(spark, data_dir), data_dir)
    return run_calls(profiler, read_table(spark, data_dir, "profile_calls"), CHECKED_AT)


def reprofile_replaces_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a table in two runs, rebuild it, reprofile it twice in the second run, and return all stored profiles.

    The second run is overwritten with the rebuilt table's columns, without duplicates. The first run is unchanged.
    """
    store = create_store_with_history(spark, data_dir)
    old_profiler = create_profiler(store, data_dir, {QA_ACCOUNTS: "prod_accounts"})
    first_run_id = store.next_run_id()
    run_ids = [first_run_id, first_run_id + 1]
    run_concurrently(
        spark,
        lambda run_id: old_profiler.profile(
            QA_ACCOUNTS, run_id=run_id, job_name="before", now=CHECKED_AT
        ),
        run_ids,
    )
    new_profiler = create_profiler(store, data_dir)
    for _ in range(2):
        new_profiler.profile(
            QA_ACCOUNTS, run_id=run_ids[1], job_name="after", now=CHECKED_AT
        )
    return store.read()


def profile_many_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all ``PROD_DB.PUBLIC`` tables, which have different schemas, in a single run."""
    tables = {f"PROD_DB.PUBLIC.{name.upper()}": name for name in PUBLIC_TABLES}
    store = create_empty_store(spark)
    calls = [
        ProfileCall(path, run_id=1, job_name="schema_baseline", now=CHECKED_AT)
        for path in tables
    ]
    Profiler(store, warehouse(spark, data_dir, tables)).profile_all(calls)
    return store.read()


def resume_profile_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a four-table run after two tables, then resume it a day later, skipping the completed tables."""
    store = create_empty_store(spark)
    paths = (PROD_ACCOUNTS, QA_ACCOUNTS, PROD_SHIPMENTS, QA_SHIPMENTS)
    calls = [
        ProfileCall(path, run_id=1, job_name="nightly", now=CHECKED_AT)
        for path in paths
    ]
    list(
        islice(create_profiler(store, data_dir).profile_remaining(calls, at_once=2), 2)
    )
    next_day_calls = [
        replace(call, now=CHECKED_AT + timedelta(days=1)) for call in calls
    ]
    list(create_profiler(store, data_dir).profile_remaining(next_day_calls, at_once=2))
    return store.read()
