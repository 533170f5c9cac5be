"""Unpivot tables into long format, with one row per cell.

All columns can then be processed in a single aggregation grouped by ``column_id``. The query plan
has one expression per data type rather than per column, so it stays small and still uses code
generation for hundreds of columns, whether they come from one table or many.
"""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from table_parity.errors import NoProfilableColumnsError
from table_parity.operators.columns import (
    ProfiledColumn,
    find_column,
    get_profilable_columns,
)
from table_parity.operators.joins import union_all
from table_parity.schemas import DEFAULT_PRECISION

Columns = Sequence[ProfiledColumn]


def _attribute_json_array(
    columns: Columns, getter: Callable[[ProfiledColumn], object]
) -> str:
    """Return a JSON array of ``getter`` applied to each column, indexed by column id."""
    values_by_id = {column.id: getter(column) for column in columns}
    return json.dumps(
        [values_by_id.get(column_id) for column_id in range(max(values_by_id) + 1)]
    )


def column_attribute(
    columns: Columns, getter: Callable[[ProfiledColumn], bool | int | None]
) -> str:
    """Return SQL that looks up a boolean or integer column attribute by the row's ``column_id``."""
    return f"get(array({_attribute_json_array(columns, getter)[1:-1]}), column_id)"


def column_text_attribute(
    columns: Columns, getter: Callable[[ProfiledColumn], str | None]
) -> Column:
    """Look up a string column attribute by the row's ``column_id``."""
    return F.get(
        F.from_json(F.lit(_attribute_json_array(columns, getter)), "array<string>"),
        "column_id",
    )


def column_name(columns: Columns) -> Column:
    """Look up the source column name by the row's ``column_id``."""
    return column_text_attribute(columns, lambda column: column.name).alias(
        "column_name"
    )


def column_metadata(columns: Columns) -> list[Column]:
    """Look up the column name, ordinal position and type family by the row's ``column_id``."""
    return [
        column_name(columns),
        F.expr(
            f"CAST({column_attribute(columns, lambda column: column.ordinal)} AS bigint) AS ordinal_position"
        ),
        column_text_attribute(columns, lambda column: column.family).alias("data_type"),
    ]


class Stack:
    """One or more tables unpivoted in a single query plan. Column ids are unique across the tables."""

    def __init__(self, sheets: Iterable["Sheet"]):
        self.sheets = list(sheets)
        self.columns = [column for sheet in self.sheets for column in sheet.columns]
        self.keys = self.sheets[0].keys
        self.spark = self.sheets[0].spark

    @classmethod
    def of_tables(cls, tables: Iterable[tuple[DataFrame, int]]) -> "Stack":
        """Build a stack from the profilable columns of several (table, float precision) pairs."""
        sheets: list[Sheet] = []
        for df, precision in tables:
            sheets.append(
                Sheet.of(
                    df, precision, first_id=sum(len(sheet.columns) for sheet in sheets)
                )
            )
        return cls(sheets)

    @property
    def group(self) -> list[str]:
        """The grouping keys for metrics: the slice keys and ``column_id``."""
        return [*self.keys, "column_id"]

    @property
    def slots(self) -> dict[str, DataType]:
        """The value fields of a cell, one per data type. Only the slot for the cell's own type is populated."""
        return {column.slot: column.dtype for column in self.columns}

    def from_slots(self, convert: Callable[[str, DataType], str]) -> str:
        """Return SQL that applies ``convert`` to each slot and coalesces the results."""
        return f"coalesce({', '.join(convert(slot, dtype) for slot, dtype in self.slots.items())})"

    def only(self, predicate: Callable[[ProfiledColumn], bool]) -> Self:
        """Select the columns that match ``predicate``. The others are pruned from the scan."""
        return Stack(sheet.only(predicate) for sheet in self.sheets)

    def numeric(self) -> Self:
        """Select the integer, decimal and float columns. Raise ``NoProfilableColumnsError`` if there are none."""
        numeric_stack = self.only(lambda column: column.is_numeric)
        if not numeric_stack.columns:
            raise NoProfilableColumnsError(
                f"No numeric column among {[column.name for column in self.columns]}"
            )
        return numeric_stack

    def column_ids(self) -> DataFrame:
        """Return one row per column id, so that an aggregation can retain columns that have no cells."""
        return self.spark.sql(
            f"SELECT explode({_column_ids_expr(self.columns)}) AS column_id"
        )

    def cells(self, with_nulls: bool = True) -> DataFrame:
        """Unpivot to one row per cell, with the keys, ``column_id`` and the slots."""
        cells_df = (
            union_all(sheet.packed() for sheet in self.sheets if sheet.columns)
            .selectExpr("*", "posexplode(ids) AS (position, column_id)")
            .selectExpr(
                *self.group,
                *[
                    f"get({slot}, position - {slot}_start) AS {slot}"
                    for slot in self.slots
                ],
            )
        )
        return (
            cells_df
            if with_nulls
            else cells_df.filter(
                " OR ".join(f"{slot} IS NOT NULL" for slot in self.slots)
            )
        )


class Sheet(Stack):
    """A single-table stack. ``rows`` holds the ``keys`` and each of ``columns`` under its internal name."""

    def __init__(self, df: DataFrame, columns: Columns, keys: Sequence[str] = ()):
        self.rows = df
        self.columns = columns
        self.keys = tuple(keys)
        self.spark = df.sparkSession
        super().__init__([self])

    @classmethod
    def of(
        cls,
        df: DataFrame,
        precision: int = DEFAULT_PRECISION,
        names: Iterable[str] | None = None,
        keys: Mapping[str, Column] | None = None,
        first_id: int = 0,
    ) -> "Sheet":
        """Build a sheet from the profilable columns of ``df``. ``keys`` are expressions carried through to each cell."""
        keys = keys or {}
        columns = get_profilable_columns(df.schema, precision, names, first_id)
        keyed_df = df.select("*", *keys.values()) if keys else df
        renamed_df = keyed_df.toDF(
            *[f"s{ordinal}" for ordinal, _ in enumerate(df.schema, 1)], *keys
        )
        return cls(
            renamed_df.selectExpr(*keys, *[column.selection for column in columns]),
            columns,
            list(keys),
        )

    def column(self, name: str) -> ProfiledColumn:
        """Look up a column by its source name."""
        return find_column(self.columns, name)

    def with_keys(self, **keys: str) -> "Sheet":
        """Return a sheet with additional keys, given as SQL expressions over the internal column names."""
        keyed_df = self.rows.selectExpr(
            "*", *[f"{expression} AS {key}" for key, expression in keys.items()]
        )
        return Sheet(keyed_df, self.columns, [*self.keys, *keys])

    def only(self, predicate: Callable[[ProfiledColumn], bool]) -> "Sheet":
        return Sheet(self.rows, list(filter(predicate, self.columns)), self.keys)

    def packed(self) -> DataFrame:
        """Pack each row into one array per slot, with the column ``ids`` and each slot's start offset in ``ids``."""
        ordered_columns, slot_exprs = [], []
        for slot in self.slots:
            slot_columns = [column for column in self.columns if column.slot == slot]
            slot_exprs.append(
                f"array({', '.join(column.field for column in slot_columns)}) AS {slot}"
            )
            slot_exprs.append(f"{len(ordered_columns)} AS {slot}_start")
            ordered_columns += slot_columns
        return self.rows.selectExpr(
            *self.keys, f"{_column_ids_expr(ordered_columns)} AS ids", *slot_exprs
        )


def _column_ids_expr(columns: Columns) -> str:
    return f"array({', '.join(str(column.id) for column in columns)})"
