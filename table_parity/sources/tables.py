"""Resolve source tables by their three-part name."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from table_parity.errors import TableNotFoundError
from table_parity.functions.names import quoted
from table_parity.refs import TableRef


class Warehouse:
    """Resolves tables to profile, checking ``tables`` first and falling back to the session's catalogs.

    ``tables`` maps a three-part name to a DataFrame or a Parquet location, so data can be referenced
    without a catalog. Locations are read lazily, when their table is requested.
    """

    def __init__(
        self, spark: SparkSession, tables: Mapping[str, DataFrame | str] | None = None
    ):
        self.spark = spark
        self._tables = {
            TableRef.parse(path): table for path, table in (tables or {}).items()
        }

    def scan_table(self, path: str | None) -> DataFrame:
        """Return the table with the three-part name ``path``. The lookup is case-insensitive."""
        ref = TableRef.parse(path)
        table = self._tables.get(ref)
        try:
            if table is None:
                return self.spark.table(".".join(quoted(part.lower()) for part in ref))
            return self.spark.read.parquet(table) if isinstance(table, str) else table
        except AnalysisException as error:
            raise TableNotFoundError(f"There is no table {ref.path}") from error
