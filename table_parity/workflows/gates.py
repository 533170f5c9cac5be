"""Data quality gates that validate a rebuilt table or a new load against production."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from table_parity.operators.bounds import cell_issues
from table_parity.sources.folders import StorageDirectory
from table_parity.sources.published import VersionedTable
from table_parity.workflows.profiler import Profiler
from table_parity.workflows.reconcile import Reconciliation, reconcile


@dataclass(frozen=True)
class SignOffResult:
    """The strict reconciliation of one table pair, with its row from ``summarize_tables_strict``."""

    run: Reconciliation
    score: Row

    @property
    def passed(self) -> bool:
        """Whether all checks passed for every column on either side. An empty table does not pass."""
        return self.score.percent_passed == 100


def sign_off(
    profiler: Profiler, qa: str, prod: str, publish_to: str | None = None, **options
) -> SignOffResult:
    """Reconcile the ``qa`` table against ``prod`` in strict mode, forwarding ``options`` to ``reconcile``.

    Both profiles are stored regardless of the result. If the table passes, it atomically replaces the table at
    ``publish_to``, which can be read with ``read_published``. If it fails, the published table is unchanged.
    """
    reconciliation = reconcile(profiler, [(qa, prod)], strict=True, **options)
    result = SignOffResult(reconciliation, reconciliation.summary.first())
    if result.passed and publish_to:
        qa_df = profiler.warehouse.scan_table(qa)
        VersionedTable(qa_df.sparkSession, publish_to, qa_df.schema).rewrite(
            lambda _: qa_df
        )
    return result


@dataclass(frozen=True)
class ScreenedLoad:
    """A load split into accepted and quarantined rows, stored at ``path``."""

    spark: SparkSession
    path: str
    schema: StructType

    @classmethod
    def screen(cls, df: DataFrame, baseline_df: DataFrame, path: str) -> "ScreenedLoad":
        """Split ``df`` by its ``cell_issues`` against the stored profile ``baseline_df``, in one scan with no shuffle.

        ``path`` must be a new location. Accepted and quarantined rows are published there together, atomically.
        """
        directory = StorageDirectory(df.sparkSession, path)
        checked_df = df.select(
            F.struct("*").alias("row"),
            cell_issues(df.schema, baseline_df).alias("issues"),
        )
        checked_df = checked_df.withColumn(
            "outcome", F.expr("IF(size(issues) = 0, 'accepted', 'quarantined')")
        )
        staging_path = directory.new_location()
        checked_df.write.partitionBy("outcome").parquet(staging_path)
        directory.publish(staging_path, "rows")
        return cls(df.sparkSession, directory.path, checked_df.schema)

    @property
    def accepted(self) -> DataFrame:
        """The rows that passed validation, unchanged."""
        return self._read("accepted").select("row.*")

    @property
    def quarantined(self) -> DataFrame:
        """The rows that failed validation, as a ``row`` struct and an ``issues`` array of (``column_name``, ``issue``)."""
        return self._read("quarantined").select("row", "issues")

    def _read(self, outcome: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(f"{self.path}/rows")
            .filter(F.col("outcome") == outcome)
        )
