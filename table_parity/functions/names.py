"""Helpers for column names and table paths."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def table_path(
    database: str = "table_database",
    schema: str = "table_schema",
    table: str = "table_name",
) -> str:
    """Build an expression for ``database.schema.table`` that is null if any part is null."""
    return f"concat({database}, '.', {schema}, '.', {table})"


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword name, for use in ``agg`` and ``select``."""
    return [
        F.expr(f"{expression} AS {quoted(name)}")
        for name, expression in expressions.items()
    ]


def names_matching_conditions(conditions: Mapping[str, str]) -> Column:
    """Return an array column of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(
            *[F.when(F.expr(condition), name) for name, condition in conditions.items()]
        )
    )
