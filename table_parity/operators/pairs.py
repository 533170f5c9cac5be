"""Two tables as one sheet, for comparing their rows and values directly.

The rows of both sides are stacked and marked, not joined. Every comparison is then an aggregation,
which tasks perform on their own rows before the shuffle, so a hot key or a much repeated row
costs no more than any other.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from table_parity.functions.exact import split_into_limbs
from table_parity.functions.floats import as_double
from table_parity.functions.names import to_aliased_columns
from table_parity.functions.text import as_text
from table_parity.operators.cells import Columns, Sheet
from table_parity.operators.columns import ProfiledColumn, get_profilable_columns
from table_parity.schemas import DEFAULT_PRECISION

_LONG_AS_DECIMAL = DecimalType(19, 0)


def pair_sheet(
    qa: DataFrame,
    prod: DataFrame,
    precision: int = DEFAULT_PRECISION,
    columns: Iterable[str] | None = None,
) -> Sheet:
    """The rows of both tables with the key ``is_qa``, in the profilable columns that they share by name.

    A column whose type differs is compared in a type that holds both: the wider decimal, a double
    if one side has floats, and otherwise text.
    """
    sides = [Sheet.of(table, precision) for table in (qa, prod)]
    in_prod = {column.name.upper(): column for column in sides[1].columns}
    shared = [
        (column, in_prod[column.name.upper()])
        for column in sides[0].columns
        if column.name.upper() in in_prod
    ]
    schema = StructType(
        [StructField(both[0].name, _common_type(*both)) for both in shared]
    )
    common = get_profilable_columns(schema, precision, columns)
    qa_rows, prod_rows = (
        sheet.rows.selectExpr(
            f"{side == 0} AS is_qa",
            *[
                f"{_cast_column(shared[column.id][side], column.dtype)} AS {column.field}"
                for column in common
            ],
        )
        for side, sheet in enumerate(sides)
    )
    return Sheet(qa_rows.union(prod_rows), common, ("is_qa",))


def side_counts(suffix: str) -> list[Column]:
    """Aggregates: the number of rows of each side, as ``qa_<suffix>`` and ``prod_<suffix>``."""
    return to_aliased_columns(
        **{f"qa_{suffix}": "count_if(is_qa)", f"prod_{suffix}": "count_if(NOT is_qa)"}
    )


def cell_hash(column: ProfiledColumn) -> str:
    """A 64-bit hash of a cell as comparisons see it. Null has a hash of its own."""
    return f"xxhash64({column.normalized})"


def row_hash(columns: Columns) -> str:
    """A 64-bit hash of a row, which depends on which column holds each value and each null."""
    return f"xxhash64({', '.join(map(cell_hash, columns))})"


def hash_cells(sheet: Sheet) -> DataFrame:
    """The keys of ``sheet``, and under the name of each field its ``cell_hash``."""
    return sheet.rows.selectExpr(
        *sheet.keys,
        *[f"{cell_hash(column)} AS {column.field}" for column in sheet.columns],
    )


def hash_sum_diff(hashed: str) -> list[str]:
    """Aggregates: the sum of QA's hashes less that of PROD's, in three limbs that have room for 10^12 rows.

    All are 0 when both sides hold the same values equally often, and otherwise with a chance of 2**-63.
    """
    return [f"sum(IF(is_qa, {limb}, -{limb}))" for limb in split_into_limbs(hashed, 21)]


def differs(hashed: str) -> str:
    """Aggregate: whether the sides do not hold the same hashes equally often."""
    return f"(({' | '.join(hash_sum_diff(hashed))}) <> 0)"


def _common_type(qa: ProfiledColumn, prod: ProfiledColumn) -> DataType:
    if qa.declared.dataType == prod.declared.dataType and qa.is_numeric:
        return qa.declared.dataType
    if qa.dtype == prod.dtype:
        return qa.dtype
    if not (qa.is_numeric and prod.is_numeric):
        return StringType()
    if qa.is_float or prod.is_float:
        return DoubleType()
    decimals = [
        dtype if isinstance(dtype, DecimalType) else _LONG_AS_DECIMAL
        for dtype in (qa.dtype, prod.dtype)
    ]
    scale = max(dtype.scale for dtype in decimals)
    return DecimalType(
        min(38, scale + max(dtype.precision - dtype.scale for dtype in decimals)), scale
    )


def _cast_column(column: ProfiledColumn, dtype: DataType) -> str:
    if column.dtype == dtype:
        return column.field
    if isinstance(dtype, StringType):
        return as_text(column.normalized, column.dtype)
    if isinstance(dtype, DoubleType):
        return as_double(column.field, column.dtype)
    return f"CAST({column.field} AS {dtype.simpleString()})"
