"""String formatting that is independent of the session time zone and ANSI mode."""

import re

from pyspark.sql.types import DataType, DecimalType, StringType, TimestampType

from table_parity.functions.floats import is_float, format_float

_MICROS_PER_DAY = 86_400_000_000


def to_utc_ntz(timestamp: str) -> str:
    """Convert ``timestamp`` to a ``TIMESTAMP_NTZ`` in UTC."""
    return f"timestampadd(MICROSECOND, unix_micros({timestamp}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def to_utc_date(timestamp: str) -> str:
    """Return the UTC date of ``timestamp``."""
    micros = f"unix_micros({timestamp})"
    return f"date_from_unix_date(int({micros} div {_MICROS_PER_DAY}) - int({micros} % {_MICROS_PER_DAY} < 0))"


def as_text(value: str, dtype: DataType) -> str:
    """Format ``value``: decimals in plain notation at their scale, floats in shortest form, timestamps in UTC."""
    if is_float(dtype):
        return format_float(value, dtype)
    if isinstance(dtype, TimestampType):
        return f"CAST({to_utc_ntz(value)} AS string)"
    if isinstance(dtype, DecimalType):
        # With ANSI mode off, a regular cast formats small decimals in scientific notation.
        return f"try_cast({value} AS string)"
    return f"CAST({value} AS string)"


def as_one_line(value: str, dtype: DataType) -> str:
    """Format ``value`` for reports like ``as_text``, replacing each line feed with a space."""
    return (
        f"replace({value}, chr(10), ' ')"
        if isinstance(dtype, StringType)
        else as_text(value, dtype)
    )


def sql_string_literal(text: str) -> str:
    """Escape ``text`` as a SQL literal, including ``${...}``, which Spark treats as a variable even inside quotes."""
    return "'" + re.sub(r"[\\']|(?<=\$)\{", r"\\\g<0>", text) + "'"
