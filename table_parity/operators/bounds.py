"""Validate cell values against the nullability and min/max bounds of a stored profile."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from table_parity.functions.floats import as_double
from table_parity.functions.names import quoted
from table_parity.functions.text import sql_string_literal, to_utc_ntz
from table_parity.operators.columns import ProfiledColumn, get_profilable_columns

NUMERIC_FAMILIES = ("NUMBER", "FLOAT")
TEMPORAL_FAMILIES = ("DATE", "TIMESTAMP_LTZ", "TIMESTAMP_NTZ")


def cell_issues(schema: StructType, baseline: DataFrame) -> Column:
    """Return an array column with the ``column_name`` and ``issue`` of each cell in a row that violates ``baseline``.

    ``baseline`` is the stored profile of one table, matched to ``schema`` by column name. The issue is 'null' for a null
    where the baseline has rows but no nulls, and 'below' or 'above' for a number, date or timestamp strictly outside its
    min/max. Values are compared unrounded, with NaN highest. Columns that are missing or all null in the baseline get
    no range check.
    """
    fields = (
        "column_name",
        "data_type",
        "minimum_value",
        "maximum_value",
        "total_tbl_row_count",
        "null_count",
    )
    baseline_rows = (
        baseline.filter("total_tbl_row_count > 0").select(*fields).distinct().collect()
    )
    baseline_by_name = {row.column_name.upper(): row for row in baseline_rows}
    if len(baseline_by_name) < len(baseline_rows):
        raise ValueError("The baseline must be the profile of one table in one run")
    issue_exprs = [
        f"IF({condition}, struct({sql_string_literal(column.name)}, '{issue}'), NULL)"
        for column in get_profilable_columns(schema)
        if column.name.upper() in baseline_by_name
        for issue, condition in _build_cell_checks(
            column, baseline_by_name[column.name.upper()]
        ).items()
    ]
    issues = F.expr(f"array({', '.join(issue_exprs)})").cast(
        "array<struct<column_name:string,issue:string>>"
    )
    return F.array_compact(issues)


def _build_cell_checks(column: ProfiledColumn, baseline_row: Row) -> dict[str, str]:
    value = quoted(column.name)
    families = {column.family, baseline_row.data_type}
    checks = {} if baseline_row.null_count else {"null": f"{value} IS NULL"}
    if baseline_row.null_count == baseline_row.total_tbl_row_count:
        return checks
    for issue, op, bound in (
        ("below", "<", baseline_row.minimum_value),
        ("above", ">", baseline_row.maximum_value),
    ):
        if families == {"NUMBER"}:
            integer_part, _, fractional_part = bound.lstrip("-0").partition(".")
            decimal_type = f"decimal({max(len(integer_part + fractional_part), 1)},{len(fractional_part)})"
            checks[issue] = (
                f"{value} {op} CAST({sql_string_literal(bound)} AS {decimal_type})"
            )
        elif families <= set(NUMERIC_FAMILIES):
            both_float = baseline_row.data_type == column.family
            float_value = value if both_float else as_double(value, column.dtype)
            dtype = column.dtype.simpleString() if both_float else "double"
            checks[issue] = (
                f"{float_value} {op} CAST({sql_string_literal(bound)} AS {dtype})"
            )
        elif families <= set(TEMPORAL_FAMILIES):
            ntz_value = (
                to_utc_ntz(value)
                if column.family == "TIMESTAMP_LTZ"
                else f"CAST({value} AS timestamp_ntz)"
            )
            checks[issue] = (
                f"{ntz_value} {op} CAST({sql_string_literal(bound)} AS timestamp_ntz)"
            )
    return checks
