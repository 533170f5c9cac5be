"""Single-feature predicates, rendered as SQL for the rules in ``table_parity.operators.rules``."""

from dataclasses import dataclass

from pyspark.sql.types import FloatType

from table_parity.functions.text import sql_string_literal
from table_parity.operators.columns import ProfiledColumn

NAN = "double('NaN')"


def sql_literal(text: str | None, column: ProfiledColumn) -> str | None:
    """Return the SQL literal for the exact value of ``column`` that ``as_text`` formats as ``text``."""
    if text is None or column.family in ("NUMBER", "BOOLEAN"):
        return text
    if not column.is_float:
        return sql_string_literal(
            f"{text}Z" if column.family == "TIMESTAMP_LTZ" else text
        )
    if text.lstrip("-").isalpha():
        return f"double('{text}')"
    return (
        f"float('{text}')" if column.dtype == FloatType() else text.removesuffix(".0")
    )


@dataclass(frozen=True)
class InRange:
    """Half-open range predicate ``[start, end)`` over SQL literals. None means unbounded, and NaN sorts highest."""

    start: str | None = None
    end: str | None = None

    def text(self, name: str) -> str:
        lower = self.start and (
            f"isnan({name})" if self.start == NAN else f"{name} >= {self.start}"
        )
        upper = self.end and (
            f"NOT isnan({name})"
            if self.end == NAN and lower
            else f"{name} < {self.end}"
        )
        return " AND ".join(filter(None, (lower, upper))) or f"{name} IS NOT NULL"


@dataclass(frozen=True)
class Among:
    """``IN`` predicate over the SQL literals in ``values``, or its complement if ``negated``. None represents null."""

    values: frozenset = frozenset()
    negated: bool = True

    def without(self, values: frozenset) -> "Among":
        return Among(
            self.values | values if self.negated else self.values - values, self.negated
        )

    def text(self, name: str) -> str:
        in_list = ", ".join(sorted(self.values - {None}))
        if not in_list:
            return f"{name} IS NOT NULL" if self.negated else f"{name} IS NULL"
        if None in self.values:
            return (
                f"{name} NOT IN ({in_list})"
                if self.negated
                else f"({name} IN ({in_list}) OR {name} IS NULL)"
            )
        return (
            f"({name} IN ({in_list})) IS NOT TRUE"
            if self.negated
            else f"{name} IN ({in_list})"
        )


IS_NULL = Among(frozenset([None]), negated=False)
