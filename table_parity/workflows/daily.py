"""Persisted daily table summaries: exact profiles refreshed for late-arriving data, and distinct-count sketches."""

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DateType, StructType

from table_parity.functions.names import quoted
from table_parity.operators.metrics import measure_columns
from table_parity.operators.sketches import daily_sketches, roll_up_sketches
from table_parity.runtime import create_local_df
from table_parity.schemas import (
    LONG_TYPE,
    DEFAULT_PRECISION,
    METRIC_TYPES,
    TEXT,
    build_schema,
)
from table_parity.sources.folders import StorageDirectory
from table_parity.sources.published import VersionedTable

DAILY_PROFILES_SCHEMA = build_schema(
    day=DateType(), column_name=TEXT, refreshed=BooleanType(), **METRIC_TYPES
)
DAILY_SKETCHES_SCHEMA = build_schema(
    day=DateType(), column_name=TEXT, n_rows=LONG_TYPE, sketch=BinaryType()
)


def get_daily_table(
    spark: SparkSession, path: str, schema: StructType
) -> VersionedTable:
    """Return a table partitioned on its ``day`` column into ranges of at least 32 days."""
    return VersionedTable(
        spark, path, schema, key="unix_date(day)", order_by=["day"], width=32
    )


class DistinctDays:
    """The distinct values of a date column, including null. Dates have low cardinality, so they are safe to collect."""

    def __init__(self, df: DataFrame, day: str):
        self._numbers = [
            epoch_day
            for (epoch_day,) in df.selectExpr(f"unix_date({quoted(day)})")
            .distinct()
            .collect()
        ]

    def contain(self, day: str) -> Column:
        """Build a filter matching these dates in the ``day`` column. Unlike a join, this allows file skipping."""
        predicates = [f"{quoted(day)} IS NULL"] if None in self._numbers else []
        if dates := [
            f"date_from_unix_date({epoch_day})"
            for epoch_day in self._numbers
            if epoch_day is not None
        ]:
            predicates.append(f"{quoted(day)} IN ({', '.join(dates)})")
        return F.expr(" OR ".join(predicates) or "false")


class DailyProfiles:
    """One profile per value of the date column ``day``, stored at ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day: str,
        precision: int = DEFAULT_PRECISION,
    ):
        self._day, self._precision = day, precision
        self._table = get_daily_table(spark, path, DAILY_PROFILES_SCHEMA)

    def build(self, df: DataFrame) -> None:
        """Profile every day in ``df`` and overwrite all stored profiles."""
        self._table.rewrite(lambda _: self._profiles(df, refreshed=False))

    def refresh(self, df: DataFrame, arrived: DataFrame) -> None:
        """Recompute the profiles for only the days present in ``arrived``, using all rows in ``df`` for those days."""
        affected_days = DistinctDays(arrived, self._day)
        profiles_df = self._profiles(
            df.filter(affected_days.contain(self._day)), refreshed=True
        )
        self._table.replace_where(affected_days.contain("day"), profiles_df)

    def read(self) -> DataFrame:
        """Return the stored profiles. ``refreshed`` flags the days profiled after the initial build."""
        return self._table.read().withColumnRenamed("day", self._day)

    def _profiles(self, df: DataFrame, refreshed: bool) -> DataFrame:
        metrics_df = measure_columns(
            df, self._precision, by={"day": F.col(quoted(self._day))}
        )
        return metrics_df.withColumn("refreshed", F.lit(refreshed)).select(
            DAILY_PROFILES_SCHEMA.names
        )


class DailySketches:
    """One distinct-count sketch per column and value of the date column ``day``, stored at ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day: str,
        precision: int = DEFAULT_PRECISION,
    ):
        self._day, self._precision = day, precision
        self._spark = spark
        self._folder = StorageDirectory(spark, path)

    def add(self, df: DataFrame, load: str | int) -> None:
        """Store sketches for the new rows in ``df``. Idempotent per ``load`` ID; loads may arrive in any order."""
        dir_name = f"load-{quote(str(load), safe='')}"
        if dir_name not in self._folder.names(self._folder.path):
            staging_path = self._folder.new_location()
            daily_sketches(df, self._day, self._precision).write.parquet(staging_path)
            self._folder.publish(staging_path, dir_name)

    def roll_up(self) -> DataFrame:
        """Return daily, monthly and overall row counts and approximate distinct counts without scanning the source."""
        if not self._folder.names(self._folder.path):
            return roll_up_sketches(
                create_local_df(self._spark, [], DAILY_SKETCHES_SCHEMA)
            )
        return roll_up_sketches(
            self._spark.read.schema(DAILY_SKETCHES_SCHEMA).parquet(
                f"{self._folder.path}/load-*"
            )
        )
