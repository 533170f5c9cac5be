"""Store maintenance jobs: merging late-arriving metrics, muting columns and compaction.

Each job is idempotent and updates the store in a single write.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from table_parity.functions.names import to_aliased_columns
from table_parity.operators.documents import (
    latest_metrics,
    merge_metrics,
    stage_metrics,
)
from table_parity.operators.joins import join_aggregated, union_all
from table_parity.operators.muting import should_mute
from table_parity.runtime import checkpointed, run_concurrently, materialize_to_parquet
from table_parity.schemas import PROFILE_SCHEMA, PROFILE_KEY, TABLE_KEY
from table_parity.sources.store import ProfileStore

DEFAULT_RETAINED_RUNS = 5


def merge_documents(
    store: ProfileStore, documents_df: DataFrame, now: datetime | None = None
) -> None:
    """Update each stored column with the metrics from its latest parseable document, if there is one."""
    merge_latest_metrics(
        store, checkpointed(latest_metrics(stage_metrics(documents_df))), now
    )


def merge_latest_metrics(
    store: ProfileStore, latest_df: DataFrame, now: datetime | None = None
) -> None:
    """Merge the output of ``latest_metrics`` into the store, rewriting only the affected runs' partitions."""
    store.rewrite(
        lambda stored_df: merge_metrics(stored_df, latest_df, now), affected=latest_df
    )


def mute_columns(
    store: ProfileStore, column_names: Iterable[str], is_qa: Column | None = None
) -> None:
    """Exclude the named QA columns from scoring in all runs. Their rows and metrics are retained."""
    is_muted = should_mute(column_names, is_qa)
    is_active = F.when(is_muted, "NO").otherwise(F.col("is_active"))
    with store.folder.lock:
        store.rewrite(
            lambda stored_df: stored_df.withColumn("is_active", is_active),
            affected=store.read().filter(is_muted),
        )


def compact_store(
    store: ProfileStore,
    archive: ProfileStore,
    quarantine: ProfileStore,
    kept_runs: int = DEFAULT_RETAINED_RUNS,
) -> None:
    """Deduplicate rows, and move incomplete profiles to ``quarantine`` and old runs to ``archive``.

    A run is retained, with both its QA and PROD sides, while it is among the latest ``kept_runs`` of any table.
    The store is rewritten last, so an interruption at worst leaves rows in two stores, which a rerun cleans up.
    """

    def route_rows(stored_df: DataFrame) -> DataFrame:
        routed_df = stored_df.distinct().join(
            _assign_destinations(stored_df, kept_runs), list(PROFILE_KEY)
        )
        routed_df = materialize_to_parquet(
            routed_df.sortWithinPartitions("destination"), "compaction"
        )

        def filter_by_destination(destination: str) -> DataFrame:
            return routed_df.filter(F.col("destination") == destination).select(
                PROFILE_SCHEMA.names
            )

        def upsert_to(destination: str) -> None:
            moved_df = filter_by_destination(destination)
            target_stores[destination].replace_keys(
                moved_df.select(*PROFILE_KEY, "column_name"), moved_df
            )

        target_stores = {"archive": archive, "quarantine": quarantine}
        run_concurrently(store.spark, upsert_to, target_stores)
        return filter_by_destination("store")

    store.rewrite(route_rows)


def list_profile_locations(**stores: ProfileStore) -> DataFrame:
    """List every profile in ``stores`` with its row count and its store's name as ``destination``."""
    combined_df = union_all(
        store.read().withColumn("destination", F.lit(name))
        for name, store in stores.items()
    )
    return combined_df.groupBy(*PROFILE_KEY, "destination").agg(
        *to_aliased_columns(n_rows="count(*)")
    )


def _assign_destinations(stored_df: DataFrame, kept_runs: int) -> DataFrame:
    profiles_df = stored_df.groupBy(*PROFILE_KEY).agg(
        *to_aliased_columns(finished="bool_and(update_ts IS NOT NULL)")
    )
    # Spark applies the rank limit within each task, so only its latest runs per table are shuffled for this window.
    recency_sql = f"row_number() OVER (PARTITION BY {', '.join(TABLE_KEY)} ORDER BY run_id DESC) AS recency"
    retained_runs_df = (
        profiles_df.filter("finished")
        .selectExpr("run_id", recency_sql)
        .filter(F.col("recency") <= kept_runs)
        .selectExpr("run_id", "true AS is_current")
        .distinct()
    )
    destination_sql = "CASE WHEN NOT finished THEN 'quarantine' WHEN is_current THEN 'store' ELSE 'archive' END"
    return join_aggregated(
        profiles_df, retained_runs_df, ["run_id"], "left"
    ).selectExpr(*PROFILE_KEY, f"{destination_sql} AS destination")
