"""Encode every cell as a 128-bit code, stored in two longs, ``high`` and ``low``.

Equal values in a column have equal codes, so counting values shuffles only 16 bytes per value,
regardless of its size.

* Numbers are encoded as unscaled integers, ``high * 2**64 + low``, at the scale of their column.
  For floats, the scale is the rounding precision. The encoding preserves sort order, and
  ``high`` is 0 whenever the unscaled value fits in a long.
* Beyond 10 decimal places the unscaled value would overflow, so floats use scientific notation:
  ``low`` holds 17 significant digits and ``high`` the exponent, both with the sign of the value.
  This also preserves sort order.
* Infinite or very large floats have no unscaled value. Their ``high`` is ``OUT_OF_RANGE_SENTINEL``.
* Strings are encoded as a 128-bit hash of all their bytes. The probability of any collision
  among a trillion distinct strings is about 10^-15.
* All other values fit in 64 bits and map one-to-one to ``low``. Dates and timestamps keep their order.
"""

from itertools import batched, count

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    TimestampType,
)

from table_parity.functions.exact import METRIC_TYPE, METRIC_SCALE, INTEGER_DECIMAL_TYPE
from table_parity.functions.floats import (
    fast_round_scaled,
    to_decimal_string,
    to_shortest_scientific,
    is_float,
    nan_to_zero,
)
from table_parity.operators.cells import Columns, Stack, column_attribute
from table_parity.operators.joins import union_all

CODE_COLUMNS = ("high", "low")
CODE_RADIX = 2**64
OUT_OF_RANGE_SENTINEL = 2**63 - 1
LONG_DIGITS = 18

# Means and medians only include floats below this power of ten, so that they fit in a stored metric.
MAX_INTEGER_DIGITS = 38 - METRIC_SCALE

# The number of significant digits in a float's code, and the bias that makes its exponent positive.
FLOAT_DIGITS = 17
EXPONENT_BIAS = 330

# With more data types per scan, the generated code becomes too large for the JIT compiler.
TYPES_PER_SCAN = 9

# The three largest primes below 2**31. Stored fingerprints depend on them.
_PRIMES = (2147483587, 2147483629, 2147483647)


def unit_scale(columns: Columns) -> str:
    """Return SQL for the decimal scale of the codes in the current row's column."""
    return column_attribute(columns, lambda column: column.scale)


def is_number(columns: Columns) -> str:
    """Return a SQL condition for whether the row's code is an in-range number, and so is included in means and medians."""
    return f"({column_attribute(columns, lambda column: column.is_numeric)} AND high <> {OUT_OF_RANGE_SENTINEL})"


def is_numeric_code(value: str, dtype: DataType) -> str:
    """Return a SQL condition for whether a float is NaN (encoded as zero) or small enough for a stored mean."""
    return f"(isnan({value}) OR abs({value}) < CAST(1E{MAX_INTEGER_DIGITS} AS {dtype.simpleString()}))"


def is_in_metric_range(columns: Columns) -> list[str]:
    """Return the names of the long addends used for sums: ``high``, ``low``, then one per 18 extra decimal places."""
    extra_places = max(
        (column.places - column.scale for column in columns if column.is_floating),
        default=0,
    )
    return [
        *CODE_COLUMNS,
        *(f"places{start}" for start in range(0, extra_places, LONG_DIGITS)),
    ]


def with_addends(codes_df: DataFrame, columns: Columns) -> DataFrame:
    """Split each encoded number into ``add_<name>`` columns, one per addend name from ``is_in_metric_range``."""
    if not any(column.is_floating for column in columns):
        return codes_df.selectExpr("*", "high AS add_high", "low AS add_low")
    is_floating = _is_floating(columns)
    extra_addends = is_in_metric_range(columns)[2:]
    leading_zeros = (
        f"repeat('0', int({EXPONENT_BIAS + MAX_INTEGER_DIGITS - 1} - abs(high)))"
    )
    split_exprs, half_exprs = _split_wide_decimal()
    extra_digit_exprs = (
        f"int(sign(low)) * bigint(substr(plain, {position}, {LONG_DIGITS}))"
        for position in count(39, LONG_DIGITS)
    )
    return codes_df.selectExpr(
        "*",
        f"IF({is_floating}, rpad(concat({leading_zeros}, abs(low)), {38 + LONG_DIGITS * len(extra_addends)}, '0'), NULL) AS plain",
        f"CAST(concat(IF(low < 0, '-', ''), left(plain, 38)) AS {INTEGER_DECIMAL_TYPE}) AS wide",
        *split_exprs,
    ).selectExpr(
        *codes_df.columns,
        *(
            f"IF({is_floating}, {half}, {name}) AS add_{name}"
            for name, half in zip(CODE_COLUMNS, half_exprs)
        ),
        *(
            f"IF({is_floating}, {digits}, 0) AS add_{name}"
            for name, digits in zip(extra_addends, extra_digit_exprs)
        ),
    )


def combine_halves(high: str = "high", low: str = "low") -> str:
    """Return SQL for ``high * 2**64 + low``, ordered so that intermediate values fit in 38 digits if the result does."""
    sign = f"CAST(sign({high}) AS int)"
    return f"CAST(({high} - {sign}) * {CODE_RADIX} + ({sign} * {CODE_RADIX} + {low}) AS {INTEGER_DECIMAL_TYPE})"


def code_hash(columns: Columns) -> str:
    """Return SQL for a 64-bit hash of the row's encoded value, independent of its data type.

    Numbers are hashed by their residues modulo three primes. These are the same for 1.50 and 1.5,
    so precision and scale do not affect the hash. Dates are hashed as ISO strings, and the hash
    of null is null.
    """

    def build_residue_expr(prime: int) -> str:
        scale_factor = column_attribute(
            columns, lambda column: pow(10, -column.scale, prime)
        )
        fixed_point_residue = f"pmod((high % {prime} * {CODE_RADIX % prime} + low % {prime}) % {prime} * {scale_factor}, {prime})"
        if not any(column.is_floating for column in columns):
            return fixed_point_residue
        exponents = range(
            1 - FLOAT_DIGITS - EXPONENT_BIAS, 1 - FLOAT_DIGITS + MAX_INTEGER_DIGITS
        )
        exponent_factor = f"get(array({', '.join(str(pow(10, exponent, prime)) for exponent in exponents)}), int(abs(high)))"
        return f"IF({_is_floating(columns)}, pmod(low % {prime} * {exponent_factor}, {prime}), {fixed_point_residue})"

    is_date = column_attribute(columns, lambda column: column.family == "DATE")
    is_timestamp_ltz = column_attribute(
        columns, lambda column: column.family == "TIMESTAMP_LTZ"
    )
    return f"""CASE WHEN low IS NULL THEN NULL
                    WHEN {is_number(columns)} THEN xxhash64({", ".join(map(build_residue_expr, _PRIMES))})
                    WHEN {is_date} THEN xxhash64(string(date_from_unix_date(int(low))))
                    WHEN {is_timestamp_ltz} THEN xxhash64(low)
                    ELSE low END"""


def encode_cells(stack: Stack, with_nulls: bool = False) -> DataFrame:
    """Return one row per cell, with the keys, ``column_id``, ``high``, ``low`` and a weight ``n`` of 1.

    Null cells are dropped unless ``with_nulls`` is set, in which case their code is null.
    """
    encoded_dfs = []
    for encoding in dict.fromkeys(
        (column.places, column.is_floating) for column in stack.columns
    ):
        substack = stack.only(
            lambda column, encoding=encoding: (column.places, column.is_floating)
            == encoding
        )
        places = encoding[0]
        encode = _encode_float_scan if encoding[1] else _encode_scan
        for slots in batched(substack.slots, TYPES_PER_SCAN):
            encoded_dfs.append(
                encode(
                    substack.only(lambda column, slots=slots: column.slot in slots),
                    places,
                    with_nulls,
                )
            )
    return union_all(encoded_dfs)


def _is_floating(columns: Columns) -> str:
    return column_attribute(columns, lambda column: column.is_floating)


def _encode_float_scan(stack: Stack, places: int, with_nulls: bool) -> DataFrame:
    """Encode each float as significant digits and an exponent, after rounding to ``places``."""
    scientific_expr = stack.from_slots(
        lambda slot, dtype: f"IF(abs({slot}) < double('inf'), {to_shortest_scientific(f'abs({slot})', dtype)}, NULL)"
    )
    code_expr = f"""CASE WHEN raw IS NULL THEN NULL
                    WHEN isnan(raw) OR rounded = 0 THEN struct(0L, 0L)
                    WHEN written IS NULL THEN struct({OUT_OF_RANGE_SENTINEL}, xxhash64(raw))
                    WHEN magnitude < {MAX_INTEGER_DIGITS} THEN struct(side * (magnitude + {EXPONENT_BIAS}), side * digits)
                    ELSE struct({OUT_OF_RANGE_SENTINEL}, xxhash64(side * digits, magnitude)) END"""
    encoded_df = stack.cells(with_nulls).selectExpr(
        *stack.group,
        f"{stack.from_slots(lambda slot, _: f'double({slot})')} AS raw",
        "IF(raw < 0, -1L, 1L) AS side",
        f"{scientific_expr} AS written",
        "int(substring_index(written, 'e', -1)) AS exponent",
        f"bigint(rpad('1', least(greatest({FLOAT_DIGITS - places} - exponent, 1), {FLOAT_DIGITS + 2}), '0')) AS step",
        f"bigint(rpad(replace(substring_index(written, 'e', 1), '.'), {FLOAT_DIGITS}, '0')) AS unrounded",
        "(unrounded + step div 2) div step * step AS rounded",
        f"exponent + int(rounded = {10**FLOAT_DIGITS}) AS magnitude",
        "IF(magnitude > exponent, rounded div 10, rounded) AS digits",
        f"{code_expr} AS code",
    )
    return encoded_df.selectExpr(
        *stack.group, "inline_outer(array(code)) AS (high, low)", "1L AS n"
    )


def _split_wide_decimal() -> tuple[list[str], list[str]]:
    """Return the intermediate expressions that split the 38-digit ``wide`` column, and those for its high and low halves."""
    intermediate_exprs = [
        f"wide % {CODE_RADIX} AS rest",
        f"CASE WHEN rest >= {CODE_RADIX // 2} THEN 1 WHEN rest < -{CODE_RADIX // 2}BD THEN -1 ELSE 0 END AS carry",
    ]
    return intermediate_exprs, [
        f"wide div {CODE_RADIX} + carry",
        f"CAST(rest - carry * {CODE_RADIX} AS bigint)",
    ]


def _encode_scan(stack: Stack, places: int, with_nulls: bool) -> DataFrame:
    """Encode each cell with the first option that applies: a ``short`` code, a split ``wide`` decimal, or the sentinel."""
    intermediate_exprs = [
        stack.from_slots(lambda slot, dtype: _short_code(slot, dtype, places))
        + " AS short"
    ]
    high_exprs = [
        f"IF({slot} IS NULL, NULL, xxhash64(octet_length({slot}), {slot}))"
        for slot, dtype in stack.slots.items()
        if isinstance(dtype, StringType)
    ]
    high_exprs = [*high_exprs, "IF(short IS NULL, NULL, 0L)"]
    low_exprs = ["short"]

    if digit_exprs := _plain_digits(stack, places):
        split_exprs, (high, low) = _split_wide_decimal()
        intermediate_exprs.append(
            f"IF(short IS NULL, CAST(replace(coalesce({', '.join(digit_exprs)}), '.') AS {INTEGER_DECIMAL_TYPE}), NULL) AS wide"
        )
        intermediate_exprs = [*intermediate_exprs, *split_exprs]
        high_exprs = [*high_exprs, high]
        low_exprs = [*low_exprs, low]

    if float_exprs := [
        f"CAST({slot} AS double)"
        for slot, dtype in stack.slots.items()
        if is_float(dtype)
    ]:
        out_of_range_value = f"coalesce({', '.join(float_exprs)})"
        high_exprs.append(
            f"IF({out_of_range_value} IS NULL, NULL, {OUT_OF_RANGE_SENTINEL})"
        )
        low_exprs.append(
            f"IF({out_of_range_value} IS NULL, NULL, xxhash64({out_of_range_value}))"
        )

    # A non-nullable code stops the optimizer from evaluating it two more times for null checks.
    fallback = "NULL" if with_nulls else "0"
    code_exprs = (
        f"coalesce({', '.join(high_exprs)}, {fallback}) AS high",
        f"coalesce({', '.join(low_exprs)}, {fallback}) AS low",
    )
    return (
        stack.cells(with_nulls)
        .selectExpr("*", *intermediate_exprs)
        .selectExpr(*stack.group, *code_exprs, "1L AS n")
    )


def _short_code(value: str, dtype: DataType, places: int) -> str:
    """Return SQL for the ``low`` half of a code, which is null for numbers that must be encoded from their digits."""
    if isinstance(dtype, LongType):
        return value
    if is_float(dtype):
        return f"CAST({fast_round_scaled(nan_to_zero(value, dtype), dtype, places)} AS bigint)"
    if isinstance(dtype, DecimalType):
        scaled = (
            f"try_multiply({value}, {10**dtype.scale})"
            if dtype.scale <= LONG_DIGITS
            else "NULL"
        )
        return f"try_cast({scaled} AS bigint)"
    if isinstance(dtype, DateType):
        return f"CAST(unix_date({value}) AS bigint)"
    if isinstance(dtype, TimestampType):
        return f"unix_micros({value})"
    if isinstance(dtype, BooleanType):
        return f"CASE {value} WHEN true THEN xxhash64('true') WHEN false THEN xxhash64('false') END"
    return f"IF({value} IS NULL, NULL, xxhash64({value}))"


def _plain_digits(stack: Stack, places: int) -> list[str]:
    """Return SQL that formats numbers as fixed-point strings at their scale, for slots that may lack a short code."""
    decimal_exprs = [
        slot
        for slot, dtype in stack.slots.items()
        if getattr(dtype, "precision", 0) > LONG_DIGITS
    ]
    float_cases = [
        f"WHEN {is_numeric_code(slot, dtype)} THEN {to_decimal_string(slot, dtype)}"
        for slot, dtype in stack.slots.items()
        if is_float(dtype)
    ]
    float_string = f"CASE {' '.join(float_cases)} END"
    if float_cases and places >= 0:
        decimal_exprs.append(f"CAST({float_string} AS decimal(38,{places}))")
    elif float_cases:
        decimal_exprs.append(
            f"CAST(round(CAST({float_string} AS {METRIC_TYPE}), {places}) / {10**-places} AS {INTEGER_DECIMAL_TYPE})"
        )
    return [f"try_cast({expr} AS string)" for expr in decimal_exprs]
