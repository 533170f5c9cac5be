"""Streaming jobs that write to the profile store."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from table_parity.operators.documents import (
    VERSION_COLUMNS,
    latest_metrics,
    parse_documents,
    stage_metrics,
    unreadable_documents,
)
from table_parity.operators.joins import join_lookup
from table_parity.operators.summary import score_profiles
from table_parity.runtime import checkpointed, run_concurrently
from table_parity.schemas import COLUMN_KEY, METRIC_DOCUMENTS_SCHEMA, PROFILE_SCHEMA
from table_parity.sources.published import VersionedTable
from table_parity.sources.store import ProfileStore
from table_parity.streaming.job import StreamingJob
from table_parity.workflows.maintenance import merge_latest_metrics

MERGED_VERSIONS_SCHEMA = StructType(
    [
        *(PROFILE_SCHEMA[name] for name in COLUMN_KEY),
        *(METRIC_DOCUMENTS_SCHEMA[name] for name in VERSION_COLUMNS),
    ]
)


class StreamingScorecard(StreamingJob):
    """Appends a stream of profile rows to ``store`` and keeps their scorecard up to date.

    A run is rescored whenever it receives rows, and all its scorecard rows are replaced. The row for
    unmatched QA columns is therefore updated or removed when the PROD profile arrives.
    """

    def __init__(
        self,
        store: ProfileStore,
        path: str,
        is_qa: Column | None = None,
        trigger: Mapping[str, object] | None = None,
    ):
        super().__init__(store.spark, path, trigger)
        self._store, self._is_qa = store, is_qa
        schema = score_profiles(store.read().limit(0)).schema
        self._scores = VersionedTable(
            self.spark, f"{path}/scorecard", schema, "run_id", ["run_id"]
        )

    def start(self, profiles_df: DataFrame) -> StreamingQuery:
        """Start or resume the streaming query on ``profiles_df``, which must match the store's schema."""
        return self._start(profiles_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._store.append(batch_df, (self.path, batch_id))
        run_ids_df = checkpointed(batch_df.select("run_id").distinct())
        n_runs, *run_id_bounds = run_ids_df.selectExpr(
            "count(*)", "min(run_id)", "max(run_id)"
        ).first()
        # Run IDs increase over time, so a range filter lets the scan skip nearly all of the store.
        affected_df = join_lookup(
            self._store.read().filter(F.col("run_id").between(*run_id_bounds)),
            run_ids_df,
            ["run_id"],
            n_runs,
        )
        self._scores.replace_keys(run_ids_df, score_profiles(affected_df, self._is_qa))

    def read(self) -> DataFrame:
        """Return the current scorecard."""
        return self._scores.read()


class MetricMerger(StreamingJob):
    """Merges a stream of metric documents into ``store`` and quarantines the malformed ones.

    The job tracks the source document version of each column's metrics, so late-arriving older
    documents and duplicates overwrite nothing. ``now`` overrides the recorded timestamp.
    """

    def __init__(
        self,
        store: ProfileStore,
        path: str,
        now: datetime | None = None,
        trigger: Mapping[str, object] | None = None,
    ):
        super().__init__(store.spark, path, trigger)
        self._store, self._now = store, now
        self._merged = VersionedTable(
            self.spark, f"{path}/merged", MERGED_VERSIONS_SCHEMA, "run_id", ["run_id"]
        )
        self._quarantine = VersionedTable(
            self.spark,
            f"{path}/quarantine",
            METRIC_DOCUMENTS_SCHEMA,
            "run_id",
            ["doc_id"],
        )

    def start(self, documents_df: DataFrame) -> StreamingQuery:
        """Start or resume the streaming query on ``documents_df``."""
        return self._start(documents_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        documents_df = checkpointed(parse_documents(batch_df))
        run_concurrently(
            self.spark, lambda step: step(documents_df), (self._set_aside, self._merge)
        )

    def quarantined(self) -> DataFrame:
        """Return the malformed documents received so far, deduplicated."""
        return self._quarantine.read()

    def _set_aside(self, documents_df: DataFrame) -> None:
        malformed_df = unreadable_documents(documents_df)
        self._quarantine.replace_keys(
            malformed_df.select("run_id", "doc_id"), malformed_df
        )

    def _merge(self, documents_df: DataFrame) -> None:
        run_id_filter = F.col("run_id").between(
            *documents_df.selectExpr("min(run_id)", "max(run_id)").first()
        )
        staged_df = (
            latest_metrics(stage_metrics(documents_df))
            .withColumn("version", F.struct(*VERSION_COLUMNS))
            .alias("new")
        )
        versions_df = (
            self._merged.read()
            .filter(run_id_filter)
            .withColumn("version", F.struct(*VERSION_COLUMNS))
            .alias("old")
        )
        stale_conditions = [
            *(f"new.{name} = old.{name}" for name in COLUMN_KEY),
            "new.version <= old.version",
        ]
        updates_df = checkpointed(
            staged_df.join(
                versions_df, F.expr(" AND ".join(stale_conditions)), "left_anti"
            )
        )
        # Write to the store first: if the job fails between the two writes, replaying the merge is idempotent.
        merge_latest_metrics(self._store, updates_df, self._now)
        self._merged.replace_keys(
            updates_df.select(*COLUMN_KEY),
            updates_df.select(MERGED_VERSIONS_SCHEMA.names),
        )
