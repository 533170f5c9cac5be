"""Jobs that set up, update, reshape and audit the profile store."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from table_parity.functions.names import to_aliased_columns
from table_parity.operators import documents, receipts
from table_parity.operators.compare import prod_profiles, qa_profiles
from table_parity.operators.joins import union_all
from table_parity.operators.summary import score_profiles
from table_parity.plans.freight import (
    CHECKED_AT,
    create_empty_store,
    read_table,
    create_store_with_history,
    read_stored_profiles,
)
from table_parity.runtime import new_scratch_path
from table_parity.sources.store import VIEW_NAMES, ProfileStore
from table_parity.workflows import maintenance
from table_parity.workflows.deliveries import flatten_documents

# Dashboard query: row counts per run for the store and each of its views.
RUN_COUNTS = """
SELECT run_id, count_if(object = 0) AS n_stored, count_if(object = 1) AS n_qa, count_if(object = 2) AS n_prod,
    count_if(object = 3) AS n_compared, count_if(object = 4) AS n_scorecards, sum(failed) AS num_measures_failed
FROM (
    SELECT run_id, 0 AS object, 0L AS failed FROM data_profile
    UNION ALL SELECT run_id, 1, 0 FROM qa_tables_vw
    UNION ALL SELECT run_id, 2, 0 FROM prod_tables_vw
    UNION ALL SELECT run_id, 3, 0 FROM column_compare_vw
    UNION ALL SELECT run_id, 4, num_measures_failed FROM table_summary_vw
)
GROUP BY run_id"""

# Load metadata columns, which differ between any two loads of the same data.
LOAD_AUDIT_COLUMNS = ("LOAD_TS", "WRITTEN_AT", "BATCH_ID")


def setup_profile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up the store with its history twice to exercise idempotency, then return counts for it and its views."""
    store = create_empty_store(spark)
    database = _new_database_name()
    for _ in range(2):
        store.setup(read_stored_profiles(spark, data_dir), database)

    def summarize_view(view_name: str) -> DataFrame:
        view_df = spark.table(f"{database}.{view_name}")
        count_exprs = to_aliased_columns(
            n_fields=f"{len(view_df.columns)}L",
            n_rows="count(*)",
            n_runs="count(DISTINCT run_id)",
        )
        return view_df.agg(F.lit(view_name).alias("object_name"), *count_exprs)

    return union_all(map(summarize_view, VIEW_NAMES))


def share_store_between_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append QA and PROD profiles from separate sessions, querying run counts via SQL from a third after each write."""
    qa_session, prod_session, reader_session = (spark.newSession() for _ in range(3))
    store_path = new_scratch_path(spark, "store")
    results_path = new_scratch_path(spark, "seen")
    database = _new_database_name()
    ProfileStore(qa_session, store_path).setup(database=database)
    reader_session.sql(f"USE {database}")
    for stage, session, filter_profiles in (
        ("qa_stored", qa_session, qa_profiles),
        ("both_stored", prod_session, prod_profiles),
    ):
        ProfileStore(session, store_path).append(
            filter_profiles(read_stored_profiles(session, data_dir))
        )
        reader_session.sql(
            f"SELECT '{stage}' AS stage, * FROM ({RUN_COUNTS})"
        ).write.mode("append").parquet(results_path)
    return spark.read.parquet(results_path)


def flatten_metric_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid documents to one row per metric. Write out the IDs of malformed documents and emit a warning."""
    return flatten_documents(
        read_table(spark, data_dir, "metric_documents"),
        new_scratch_path(spark, "unreadable"),
    )


def unreadable_metric_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs and source metadata of malformed metric documents that need to be redelivered."""
    malformed_df = documents.unreadable_documents(
        read_table(spark, data_dir, "metric_documents")
    )
    return malformed_df.select(
        "doc_id", "run_id", "table_database", "table_schema", "produced_at"
    )


def pivot_metric_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot metric documents to one typed row per document and column, ready to merge."""
    staged_df = documents.stage_metrics(read_table(spark, data_dir, "metric_documents"))
    return staged_df.drop("produced_at", *documents.SETTING_COLUMNS)


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending metric documents into the store and return its contents."""
    store = create_store_with_history(spark, data_dir)
    maintenance.merge_documents(
        store, read_table(spark, data_dir, "metric_documents"), CHECKED_AT
    )
    return store.read()


def unpivot_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the stored profiles to one row per metric, for charts and exports."""
    return documents.unpivot_profiles(read_stored_profiles(spark, data_dir))


def profile_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a status summary for each stored profile."""
    return receipts.summarize_profile_status(read_stored_profiles(spark, data_dir))


def audit_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run's score is reliable, along with any issues that invalidate it."""
    return receipts.audit_runs(read_stored_profiles(spark, data_dir))


def mute_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mute the load audit columns in the store and return the resulting scorecard."""
    store = create_store_with_history(spark, data_dir)
    maintenance.mute_columns(store, LOAD_AUDIT_COLUMNS)
    return score_profiles(store.read())


def compact_profile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store and report each profile's destination: store, archive or quarantine."""
    store = create_store_with_history(spark, data_dir)
    archive = create_empty_store(spark)
    quarantine = create_empty_store(spark)
    maintenance.compact_store(store, archive, quarantine)
    return maintenance.list_profile_locations(
        store=store, archive=archive, quarantine=quarantine
    )


def _new_database_name() -> str:
    """Generate a unique database name so that a scratch store's views do not overwrite existing ones."""
    return f"checks_{uuid.uuid4().hex}"
