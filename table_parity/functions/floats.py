"""Float rounding based on the shortest decimal representation, with ties rounded away from zero."""

from pyspark.sql.types import DataType, DoubleType, FloatType

from table_parity.schemas import DEFAULT_PRECISION

# No float has a significant digit this far from the decimal point, on either side.
_MAX_ROUNDING_PLACES = 350

# Powers of ten up to this exponent are exactly representable as doubles.
_MAX_EXACT_POWER_OF_TEN = 22

# Bound on the relative error between a scaled float and the decimal it represents, including a safety margin.
_RELATIVE_ERROR = {FloatType(): 2.0**-22, DoubleType(): 2.0**-50}

# Significant digit counts to try. The last is enough to round-trip every value of the type.
_SIGNIFICANT_DIGITS = {FloatType(): (6, 7, 8, 9), DoubleType(): (15, 16, 17)}


def is_float(dtype: DataType) -> bool:
    """Return whether ``dtype`` is ``FloatType`` or ``DoubleType``."""
    return isinstance(dtype, (FloatType, DoubleType))


def clamp_precision(precision: int) -> int:
    """Clamp ``precision`` to a range that every function accepts, without changing how any float is rounded."""
    return max(-_MAX_ROUNDING_PLACES, min(precision, _MAX_ROUNDING_PLACES))


def to_decimal_string(value: str, dtype: DataType) -> str:
    """Convert a finite float to its decimal string. Only large values need the round-trip checks."""
    return f"IF(abs({value}) < 1E{_SIGNIFICANT_DIGITS[dtype][0]}, CAST({value} AS string), {to_shortest_scientific(value, dtype)})"


def format_float(value: str, dtype: DataType) -> str:
    """Format a float for reports, e.g. ``2.0``, ``0.1``, ``1.0E-4`` or ``NaN``. Zero is always unsigned."""
    scientific = rf"regexp_replace({to_shortest_scientific(value, dtype)}, '([.][0-9]+?)0*e[+]?(-?)0*([0-9]+)', '$1E$2$3')"
    return f"""CASE WHEN {value} = 0 THEN '0.0'
                    WHEN abs({value}) < 1E-3 OR abs({value}) >= 1E7 THEN {scientific}
                    ELSE CAST({value} AS string) END"""


def nan_to_zero(value: str, dtype: DataType) -> str:
    """Replace NaN with 0."""
    return f"nanvl({value}, CAST(0 AS {dtype.simpleString()}))"


def fast_round_scaled(value: str, dtype: DataType, places: int) -> str:
    """Round ``value * 10**places`` to an integer-valued double when floating-point error cannot affect the result.

    Return null for near-ties and very large values, which need decimal rounding instead.
    That fallback is rare but much slower.
    """
    scaled = f"(CAST({value} AS double) * 1E{places})"
    return f"IF(abs({scaled} - rint({scaled})) + abs({scaled}) * {_RELATIVE_ERROR[dtype]} < 0.5D, rint({scaled}), NULL)"


def as_double(value: str, dtype: DataType) -> str:
    """Cast a number to double, preserving its decimal digits so the float 0.1 does not become 0.10000000149."""
    return (
        f"CAST(CAST({value} AS string) AS double)"
        if dtype == FloatType()
        else f"CAST({value} AS double)"
    )


def round_float(value: str, dtype: DataType, precision: int) -> str:
    """Round a float by its decimal digits to a double: 2.0005 becomes 2.001 at 3 places, and -0.0 becomes 0.0."""
    places = clamp_precision(precision)
    rounded = f"round({as_double(value, dtype)}, {places})"
    if 0 <= places <= _MAX_EXACT_POWER_OF_TEN:
        rounded = f"coalesce({fast_round_scaled(value, dtype, places)} / 1E{places}, {rounded})"
    return f"({rounded} + 0D)"


def normalize_float(
    value: str, dtype: DataType = DoubleType(), precision: int = DEFAULT_PRECISION
) -> str:
    """Normalize a float to a double for comparison: replace NaN with 0 and round off floating-point noise."""
    return round_float(nan_to_zero(value, dtype), dtype, precision)


def to_shortest_scientific(value: str, dtype: DataType) -> str:
    """Format a float in scientific notation using the fewest digits that round-trip, padded with zeros.

    Before version 19, Java prints extra digits for some large and small values (2e23 prints as
    1.9999999999999998E23), so each candidate digit count is tried in turn.
    """
    *shorter_formats, longest_format = [
        f"'%.{digits - 1}e'" for digits in _SIGNIFICANT_DIGITS[dtype]
    ]
    when_clauses = [
        f"WHEN CAST(printf({fmt}, {value}) AS {dtype.simpleString()}) = {value} THEN {fmt}"
        for fmt in shorter_formats
    ]
    return f"printf(CASE {' '.join(when_clauses)} ELSE {longest_format} END, {value})"
