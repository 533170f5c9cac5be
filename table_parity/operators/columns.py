"""Select the columns to profile and normalize their names and types."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    CharType,
    DataType,
    DateType,
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    FloatType,
    GeographyType,
    GeometryType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimeType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
    VariantType,
    YearMonthIntervalType,
)

from table_parity.errors import NoProfilableColumnsError
from table_parity.functions.exact import METRIC_SCALE
from table_parity.functions.floats import normalize_float, clamp_precision
from table_parity.functions.names import quoted
from table_parity.schemas import DEFAULT_PRECISION

# Type families recorded in a profile. Width, scale and length are ignored.
_TYPE_FAMILIES = (
    ((IntegralType, DecimalType), "NUMBER"),
    ((FloatType, DoubleType), "FLOAT"),
    ((StringType, CharType, VarcharType, NullType), "TEXT"),
    (BooleanType, "BOOLEAN"),
    (DateType, "DATE"),
    (TimeType, "TIME"),
    (TimestampType, "TIMESTAMP_LTZ"),
    (TimestampNTZType, "TIMESTAMP_NTZ"),
    (VariantType, "VARIANT"),
    ((DayTimeIntervalType, YearMonthIntervalType), "INTERVAL"),
    (ArrayType, "ARRAY"),
    (BinaryType, "BINARY"),
    ((GeographyType, GeometryType), "GEOGRAPHY"),
)

# Type families excluded from profiling.
SKIPPED_FAMILIES = ("ARRAY", "BINARY", "GEOGRAPHY", "OBJECT")

# The profiling strategy for each numeric family. All other families use 'generic'.
TREATMENTS = {"NUMBER": "exact", "FLOAT": "float"}


def type_family(dtype: DataType) -> str:
    """Return the family of a Spark type. Structs, maps and unknown types are ``OBJECT``."""
    return next(
        (family for types, family in _TYPE_FAMILIES if isinstance(dtype, types)),
        "OBJECT",
    )


@dataclass(frozen=True)
class ProfiledColumn:
    """A profilable column. ``id`` is unique among the columns that are profiled together."""

    id: int
    ordinal: int
    declared: StructField
    precision: int = DEFAULT_PRECISION

    @property
    def name(self) -> str:
        return self.declared.name

    @cached_property
    def family(self) -> str:
        return type_family(self.declared.dataType)

    @property
    def treatment(self) -> str:
        return TREATMENTS.get(self.family, "generic")

    @property
    def is_float(self) -> bool:
        return self.family == "FLOAT"

    @property
    def is_numeric(self) -> bool:
        return self.family in TREATMENTS

    @property
    def places(self) -> int:
        """The number of decimal places that floats are rounded to."""
        return clamp_precision(self.precision)

    @property
    def is_floating(self) -> bool:
        """Whether this is a float column whose precision is out of range for fixed-point encoding."""
        return self.is_float and abs(self.precision) > METRIC_SCALE

    @property
    def scale(self) -> int:
        """The decimal scale at which values are summed."""
        if self.is_float:
            return METRIC_SCALE if self.is_floating else self.places
        return getattr(self.dtype, "scale", 0)

    @property
    def field(self) -> str:
        """The internal column name. Source names are kept out of query plans to avoid name collisions."""
        return f"c{self.id}"

    @cached_property
    def dtype(self) -> DataType:
        """The internal data type: integers are widened to long, and strings compare by code point."""
        if isinstance(self.declared.dataType, IntegralType):
            return LongType()
        return (
            StringType()
            if self.family in ("TEXT", "VARIANT")
            else self.declared.dataType
        )

    @cached_property
    def slot(self) -> str:
        """The name of the unpivoted value field for this column's internal type."""
        return re.sub(r"\W+", "_", f"as {self.dtype.simpleString()}")

    @property
    def normalized(self) -> str:
        """The SQL expression for this column's value, normalized for comparison."""
        return self.normalize(self.field)

    def normalize(self, value: str) -> str:
        """Return SQL that normalizes ``value`` for comparison, keeping this column's internal type."""
        if not self.is_float:
            return value
        return f"CAST({normalize_float(value, self.dtype, self.precision)} AS {self.dtype.simpleString()})"

    @property
    def selection(self) -> str:
        """The select expression that converts the source column ``s<ordinal>`` to its internal name and type."""
        source = (
            f"to_json(s{self.ordinal})"
            if self.family == "VARIANT"
            else f"s{self.ordinal}"
        )
        return f"CAST({source} AS {self.dtype.simpleString()}) AS {self.field}"


def get_profilable_columns(
    schema: StructType,
    precision: int = DEFAULT_PRECISION,
    names: Iterable[str] | None = None,
    first_id: int = 0,
) -> list[ProfiledColumn]:
    """Return the profilable columns of ``schema``, optionally restricted to ``names``.

    Ordinals are positions in the full schema, so skipped columns leave gaps.
    """
    profilable_fields = [
        (ordinal, field)
        for ordinal, field in enumerate(schema, 1)
        if type_family(field.dataType) not in SKIPPED_FAMILIES
    ]
    columns = [
        ProfiledColumn(column_id, *entry, precision)
        for column_id, entry in enumerate(profilable_fields, first_id)
    ]
    if names is not None:
        selected_ids = {find_column(columns, name).id for name in names}
        columns = [column for column in columns if column.id in selected_ids]
    if not columns:
        raise NoProfilableColumnsError(
            f"No column to profile in {schema.simpleString()}"
        )
    return columns


def find_column(columns: Sequence[ProfiledColumn], name: str) -> ProfiledColumn:
    """Look up a column by case-insensitive name."""
    for column in columns:
        if column.name.upper() == name.upper():
            return column
    raise ValueError(
        f"{name!r} is not among the profiled columns {[column.name for column in columns]}"
    )


def select_profilable(df: DataFrame) -> DataFrame:
    """Drop the array, binary, spatial, struct and map columns from ``df``."""
    return df.select(
        *[quoted(column.name) for column in get_profilable_columns(df.schema)]
    )
