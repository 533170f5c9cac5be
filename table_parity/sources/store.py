"""The profile store: one row per run, table and column, with catalog views for SQL users."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from table_parity.functions.names import quoted
from table_parity.functions.text import sql_string_literal
from table_parity.operators.compare import comparison_sql
from table_parity.operators.receipts import summarize_profile_status
from table_parity.operators.summary import summary_sql
from table_parity.schemas import PROFILE_SCHEMA, PROFILE_KEY, QA_DATABASE
from table_parity.sources.published import VersionedTable

# Identifies a stored profile: (run ID, database, schema, table name).
ProfileKey = tuple[int, str, str, str]

STORE_VIEW = "data_profile"
VIEW_NAMES = (
    STORE_VIEW,
    "qa_tables_vw",
    "prod_tables_vw",
    "column_compare_vw",
    "table_summary_vw",
)


class ProfileStore(VersionedTable):
    """The profile store at ``path``. Supports concurrent writes from the threads and sessions of one application.

    Run IDs increase over time, so a write affects the latest partition and does not rewrite historical ones.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, PROFILE_SCHEMA, key="run_id", order_by=PROFILE_KEY
        )

    def setup(
        self,
        history_df: DataFrame | None = None,
        database: str | None = None,
        qa_condition: str = f"table_database = '{QA_DATABASE}'",
    ) -> None:
        """Create the store if needed, backfill it from ``history_df`` if empty, and create the views in ``VIEW_NAMES``.

        The views are created in ``database`` (default: the current one) and persist in the catalog. Any session sharing
        the catalog can query them without this library, and sees writes from such sessions atomically.
        """
        database = database or self.spark.catalog.currentDatabase()
        store_view, qa_view, prod_view, comparison_view, summary_view = (
            f"{quoted(database)}.{view}" for view in VIEW_NAMES
        )
        with self.folder.lock:
            if history_df is not None and not self.locations():
                self.append(history_df)
            self._publish(database=database)
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
            queries = {
                store_view: self._rows_sql(),
                qa_view: f"SELECT * FROM {store_view} WHERE {qa_condition}",
                prod_view: f"SELECT * FROM {store_view} WHERE NOT ({qa_condition})",
                comparison_view: comparison_sql(qa_view, prod_view),
                summary_view: summary_sql(comparison_view),
            }
            for view, query in queries.items():
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {view} COMMENT {sql_string_literal(self.folder.path)} AS {query}"
                )

    def run(self, run_id: int) -> DataFrame:
        """Return the stored rows for ``run_id``."""
        return self.read().filter(F.col("run_id") == run_id)

    def next_run_id(self, *reserved_ids: int | None) -> int:
        """Return the highest stored or reserved run ID plus one, skipping 0. The new ID is not persisted."""
        max_stored_id = self.read().selectExpr("max(run_id)").first()[0]
        return (
            max(
                (
                    run_id
                    for run_id in (max_stored_id, *reserved_ids)
                    if run_id is not None
                ),
                default=0,
            )
            + 1
            or 1
        )

    def assign_run_id(
        self, profile_df: DataFrame, run_id: int | None = None
    ) -> DataFrame:
        """Set the ``run_id`` column of ``profile_df``, using the next run ID if ``run_id`` is None or 0."""
        return profile_df.withColumn(
            "run_id", F.lit(run_id or self.next_run_id()).cast("bigint")
        )

    def replace_profiles(self, keys: Collection[ProfileKey], df: DataFrame) -> None:
        """Overwrite the profiles identified by ``keys`` with ``df``, removing rows for columns that no longer exist."""
        df = self._conformed(df)
        self.rewrite(
            lambda existing_df: existing_df.filter(~_build_profile_filter(keys)).union(
                df
            ),
            df,
        )

    def finished_profiles(self, keys: Collection[ProfileKey]) -> set[ProfileKey]:
        """Return the subset of ``keys`` whose profiles are stored with all their metrics."""
        finished_df = summarize_profile_status(
            self.read().filter(_build_profile_filter(keys))
        ).filter("finished")
        return {tuple(row) for row in finished_df.select(*PROFILE_KEY).collect()}

    def _publish(self, **updates) -> None:
        """Commit the manifest and point the store's view at the new snapshot, if it exists in this session's catalog."""
        super()._publish(**updates)
        if database := self._current().get("database"):
            view = f"{quoted(database)}.{STORE_VIEW}"
            catalog = self.spark.catalog
            if (
                catalog.tableExists(view)
                and catalog.getTable(view).description == self.folder.path
            ):
                self.spark.sql(f"ALTER VIEW {view} AS {self._rows_sql()}")

    def _rows_sql(self) -> str:
        if pattern := self._pattern(self._current()["parts"].values()):
            return f"SELECT {', '.join(PROFILE_SCHEMA.names)} FROM parquet.{quoted(pattern)}"
        null_columns = ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in PROFILE_SCHEMA
        )
        return f"SELECT {null_columns} WHERE false"


def _build_profile_filter(keys: Collection[ProfileKey]) -> Column:
    """Build a filter matching the profiles in ``keys``. The ``run_id`` predicate is pushed down to the scan."""
    target_keys = [F.array(*[F.lit(str(part)) for part in key]) for key in keys]
    row_key = F.array(*[F.col(field).cast("string") for field in PROFILE_KEY])
    return F.col("run_id").isin({key[0] for key in keys}) & row_key.isin(target_keys)
