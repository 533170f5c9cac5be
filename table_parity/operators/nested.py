"""Profile and compare data the standard profile skips: struct fields, array elements, map entries and binary values."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from table_parity.errors import NoProfilableColumnsError
from table_parity.functions.exact import METRIC_SCALE
from table_parity.functions.floats import is_float, normalize_float
from table_parity.functions.names import to_aliased_columns, quoted
from table_parity.functions.text import as_text
from table_parity.operators.codes import LONG_DIGITS
from table_parity.operators.columns import SKIPPED_FAMILIES, type_family
from table_parity.operators.joins import union_all
from table_parity.operators.metrics import measure_tables
from table_parity.operators.pairs import side_counts
from table_parity.schemas import DEFAULT_PRECISION, METRIC_FIELDS

# A nested field's path, column expression and data type.
NestedField = tuple[str, Column, DataType]

# Decimals with up to this many digits can be stored as doubles and scaled without losing precision.
_DOUBLE_DIGITS = 15


def profile_nested_fields(
    table: DataFrame, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Compute the ten metrics for every nested field of ``table``, at any depth, keyed by ``field_path``.

    ``dest.area`` has one value per row, and ``tags[]`` one per array element. A map ``m`` produces
    ``m[].key`` and ``m[].value``. Binary values are profiled as hex strings.
    """
    skipped_fields = [
        field
        for field in table.schema
        if type_family(field.dataType) in SKIPPED_FAMILIES
    ]
    flat_tables = list(
        _flatten_to_tables(
            table,
            [
                (field.name, F.col(quoted(field.name)), field.dataType)
                for field in skipped_fields
            ],
        )
    )
    if not flat_tables:
        raise NoProfilableColumnsError(
            f"Nothing is nested in {table.schema.simpleString()}"
        )
    metrics = measure_tables(
        {str(index): df for index, df in enumerate(flat_tables)}, precision
    )
    return metrics.selectExpr("column_name AS field_path", "data_type", *METRIC_FIELDS)


def compare_nested_fields(
    qa: DataFrame, prod: DataFrame, by: str, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Return each side's value, null and distinct counts, and whether values match, per ``by`` value and ``field_path``.

    Paths cover every struct, array, map or binary column of either table and everything nested in it. Fields are matched
    by name, and a field missing from one side is null there. Structs compare field by field, arrays in order and maps by
    key, with floats normalised at any depth. Null is distinct from an empty value.

    Values are encoded as longs for the shuffle where possible, and otherwise as 128-bit digests, which do not
    compress. Paths are shuffled as integer ids.
    """
    shape = _Shape.of([qa.schema, prod.schema])
    nested_shapes = {
        name: child for name, child in shape.fields.items() if child.is_skipped
    }
    if not nested_shapes:
        raise NoProfilableColumnsError("Nothing is nested in either table")
    paths = list(
        dict.fromkeys(
            path for name, child in nested_shapes.items() for path in child.paths(name)
        )
    )
    path_ids = {path: index for index, path in enumerate(paths)}
    digests = []
    for side, table in enumerate((qa, prod)):
        rows = table.selectExpr(
            f"{side == 0} AS is_qa", f"{quoted(by)} AS key", "struct(*) AS value"
        )
        fields = [
            (name, child.within("value", name, side), child)
            for name, child in nested_shapes.items()
        ]
        digests += _hash_nested_fields(rows, fields, path_ids, side, precision)
    aggregates = {
        f"{side}_{name}": template.format(f"{side}_n")
        for name, template in (
            ("values", "coalesce(sum({}), 0)"),
            ("nulls", "coalesce(sum({}) FILTER (WHERE low IS NULL), 0)"),
            ("distinct", "count_if(low IS NOT NULL AND {} > 0)"),
        )
        for side in ("qa", "prod")
    }
    frequencies = (
        union_all(digests)
        .groupBy("key", "path_id", "high", "low")
        .agg(*side_counts("n"))
    )
    keys = qa.select(quoted(by)).union(prod.select(quoted(by))).toDF("key").distinct()
    all_key_paths = keys.select(
        "key", F.explode(F.lit(list(path_ids.values()))).alias("path_id")
    )
    aggregates["values_match"] = "bool_and(qa_n <=> prod_n)"
    compared = (
        union_all([frequencies, all_key_paths])
        .groupBy("key", "path_id")
        .agg(*to_aliased_columns(**aggregates))
    )
    return compared.select(
        F.col("key").alias(by),
        F.get(F.lit(paths), "path_id").alias("field_path"),
        *aggregates,
    )


@dataclass(frozen=True)
class _Shape:
    """A node in the merged schema of both sides, with its ``types`` per side (None if absent) and its children."""

    types: Sequence[DataType | None]
    fields: dict[str, "_Shape"]
    element: "_Shape | None"

    @classmethod
    def of(cls, types: Sequence[DataType | None]) -> "_Shape":
        fields_by_side = [
            (
                {field.name: field.dataType for field in dtype}
                if isinstance(dtype, StructType)
                else {}
            )
            for dtype in types
        ]
        names = dict.fromkeys(
            name for side_fields in fields_by_side for name in side_fields
        )
        element_types = [
            (
                _map_entry_type(dtype)
                if isinstance(dtype, MapType)
                else getattr(dtype, "elementType", None)
            )
            for dtype in types
        ]
        element = (
            cls.of(element_types)
            if any(dtype is not None for dtype in element_types)
            else None
        )
        return cls(
            types,
            {
                name: cls.of([side_fields.get(name) for side_fields in fields_by_side])
                for name in names
            },
            element,
        )

    @property
    def is_skipped(self) -> bool:
        return any(
            dtype is not None and type_family(dtype) in SKIPPED_FAMILIES
            for dtype in self.types
        )

    def paths(self, path: str) -> Iterator[str]:
        yield path
        for name, child in self.fields.items():
            yield from child.paths(f"{path}.{name}")
        if self.element:
            yield from self.element.paths(f"{path}[]")

    def within(self, struct: str, name: str, side: int) -> str:
        """Return SQL that selects this field from ``struct``, or NULL if it is absent on ``side``."""
        return "NULL" if self.types[side] is None else f"{struct}.{quoted(name)}"

    def elements(self, value: str, side: int) -> str | None:
        """Return SQL for ``value`` as an array, or None if it is neither an array nor a map on ``side``."""
        if isinstance(self.types[side], MapType):
            return f"transform(sort_array(map_keys({value})), k -> named_struct('key', k, 'value', {value}[k]))"
        return value if isinstance(self.types[side], ArrayType) else None

    def number(self, value: str, side: int, precision: int) -> str:
        """Return SQL that encodes ``value`` as a unique long, consistent across sides, or as null if it cannot."""
        dtype = self.types[side]
        present_types = [side_type for side_type in self.types if side_type is not None]
        if (
            dtype is None
            or len(
                {
                    (type_family(side_type), getattr(side_type, "scale", 0))
                    for side_type in present_types
                }
            )
            > 1
        ):
            return "bigint(NULL)"
        if isinstance(dtype, (IntegralType, BooleanType)):
            return f"bigint({value})"
        if isinstance(dtype, DecimalType) and dtype.scale <= LONG_DIGITS:
            return f"try_cast(try_multiply({value}, {10**dtype.scale}) AS bigint)"
        if is_float(dtype) and 0 <= precision <= METRIC_SCALE:
            scaled = f"rint({normalize_float(value, dtype, precision)} * 1E{precision})"
            return f"IF(abs({scaled}) < 1E{_DOUBLE_DIGITS}, bigint({scaled}), NULL)"
        if isinstance(dtype, DateType):
            return f"bigint(unix_date({value}))"
        return (
            f"unix_micros({value})"
            if isinstance(dtype, TimestampType)
            else "bigint(NULL)"
        )

    def digest(self, value: str, side: int, precision: int, seed: int) -> str:
        """Return SQL that hashes ``value``, ignoring field order and numeric type width. Null hashes to 0."""
        dtype = self.types[side]
        if dtype is None:
            return "0L"
        if isinstance(dtype, StructType):
            fields = self.fields.items()
            field_digests = [
                child.digest(child.within(value, name, side), side, precision, seed)
                for name, child in fields
            ]
            hash_input = ", ".join(["'struct'", *field_digests])
        elif elements := self.elements(value, side):
            hash_input = f"'array', transform({elements}, item -> {self.element.digest('item', side, precision, seed)})"
        elif is_float(dtype):
            hash_input = normalize_float(value, dtype, precision)
        elif isinstance(dtype, DecimalType) and dtype.scale:
            hash_input = f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM {as_text(value, dtype)}))"
        else:
            hash_input = (
                value
                if isinstance(dtype, (BinaryType, TimestampType))
                else as_text(value, dtype)
            )
        return f"IF({value} IS NULL, 0L, xxhash64({seed}, {hash_input}))"


def _hash_nested_fields(
    rows: DataFrame,
    fields: list[tuple[str, str, _Shape]],
    path_ids: Mapping[str, int],
    side: int,
    precision: int,
) -> Iterator[DataFrame]:
    """Yield a DataFrame of per-row digests for ``fields`` and their subfields, plus DataFrames for their elements.

    Values that can be encoded as a long are not hashed: ``low`` holds the encoded value and ``high`` is 0.
    """
    number_exprs = []
    cells = []
    pending = list(fields)
    while pending:
        path, value, shape = pending.pop()
        number_col = f"number{len(number_exprs)}"
        number_exprs.append(f"{shape.number(value, side, precision)} AS {number_col}")
        high, low = (
            f"IF({value} IS NULL, NULL, {shape.digest(value, side, precision, seed)})"
            for seed in (0, 1)
        )
        cells.append(
            f"struct({path_ids[path]}, IF({number_col} IS NULL, {high}, 0L), coalesce({number_col}, {low}))"
        )
        pending += [
            (f"{path}.{name}", child.within(value, name, side), child)
            for name, child in shape.fields.items()
        ]
        if elements := shape.elements(value, side):
            exploded = rows.selectExpr(
                "is_qa", "key", f"explode({elements}) AS item"
            ).toDF("is_qa", "key", "value")
            yield from _hash_nested_fields(
                exploded,
                [(f"{path}[]", "value", shape.element)],
                path_ids,
                side,
                precision,
            )
    encoded = rows.selectExpr("*", *number_exprs)
    yield encoded.selectExpr(
        "is_qa", "key", f"inline(array({', '.join(cells)})) AS (path_id, high, low)"
    )


def _map_entry_type(dtype: MapType) -> StructType:
    return StructType(
        [StructField("key", dtype.keyType), StructField("value", dtype.valueType)]
    )


def _flatten_to_tables(
    rows: DataFrame, fields: list[NestedField]
) -> Iterator[DataFrame]:
    """Yield a DataFrame of the scalar values in ``fields``, then DataFrames for their exploded arrays."""
    leaves = [leaf for field in fields for leaf in _leaf_fields(*field)]
    scalar_columns = [
        value.alias(path)
        for path, value, dtype in leaves
        if type_family(dtype) not in SKIPPED_FAMILIES
    ]
    if scalar_columns:
        yield rows.select(*scalar_columns)
    for path, value, dtype in leaves:
        if isinstance(dtype, ArrayType):
            elements = rows.select(F.explode(value).alias("element"))
            yield from _flatten_to_tables(
                elements, [(f"{path}[]", F.col("element"), dtype.elementType)]
            )


def _leaf_fields(path: str, value: Column, dtype: DataType) -> Iterator[NestedField]:
    """Recursively flatten ``value`` into its scalar and array fields."""
    if isinstance(dtype, StructType):
        for field in dtype:
            yield from _leaf_fields(
                f"{path}.{field.name}", value.getField(field.name), field.dataType
            )
    elif isinstance(dtype, MapType):
        yield path, F.map_entries(value), ArrayType(_map_entry_type(dtype))
    elif isinstance(dtype, BinaryType):
        yield path, F.hex(value), StringType()
    else:
        yield path, value, dtype
