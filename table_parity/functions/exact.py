"""Exact arithmetic for equality comparisons: results are rounded once and independent of row order."""

INTEGER_DECIMAL_TYPE = "decimal(38,0)"
PERCENT_TYPE = "decimal(38,6)"
METRIC_TYPE = "decimal(38,10)"

PERCENT_SCALE = 6
METRIC_SCALE = 10


def split_into_limbs(value: str, bits: int) -> list[str]:
    """Split a 64-bit integer into base ``2**bits`` limbs, starting with the signed most significant limb."""
    top_shift, *lower_shifts = reversed(range(0, 64 - bits + 1, bits))
    return [
        f"shiftright({value}, {top_shift})",
        *(f"(shiftright({value}, {shift}) & {2**bits - 1})" for shift in lower_shifts),
    ]


def exact_sum(value: str, weight: str) -> str:
    """Build an aggregate that sums ``value * weight`` over 64-bit integers into a 38-digit decimal.

    Each 16-bit limb is summed as a long, which is much faster than a wide decimal sum and
    supports 10^14 rows without overflow. The limbs are recombined once per group.
    """
    total = "0"
    for limb in split_into_limbs(value, 16):
        total = f"({total} * {2**16} + CAST(sum({limb} * {weight}) AS {INTEGER_DECIMAL_TYPE}))"
    return total


def exact_divide(dividend: str, divisor: str) -> str:
    """Return ``dividend / divisor`` rounded once to 6 places (half away from zero), or null for a zero divisor."""
    return f"CAST(try_divide(CAST({dividend} AS {PERCENT_TYPE}), CAST({divisor} AS {PERCENT_TYPE})) AS {PERCENT_TYPE})"


def percent(numerator: str, denominator: str) -> str:
    """Return ``100 * numerator / denominator`` to 6 decimal places, or null if ``denominator`` is 0."""
    return exact_divide(f"CAST({numerator} AS {PERCENT_TYPE}) * 100", denominator)


def fraction(numerator: str, denominator: str, scale: int = METRIC_SCALE) -> str:
    """Divide a count by an equal or larger count, rounding once to ``scale`` places. Return 0 if both are 0."""
    shift = max(-1, min(scale, METRIC_SCALE)) - PERCENT_SCALE
    scaled_ratio = exact_divide(
        f"{numerator} * 1E{max(shift, 0)}BD", f"{denominator} * 1E{max(-shift, 0)}BD"
    )
    return f"CAST(coalesce(CAST({scaled_ratio} AS decimal(12,6)) * 1E{-shift}BD, 0) AS {METRIC_TYPE})"


def pct_variance(qa: str, prod: str) -> str:
    """Return the percentage difference ``100 * (prod - qa) / prod``, with both inputs cast to 6 decimal places.

    The result is 0 if ``prod`` is 0 at that scale. Otherwise it is null if either input is null.
    """
    qa_decimal = f"CAST({qa} AS {PERCENT_TYPE})"
    prod_decimal = f"CAST({prod} AS {PERCENT_TYPE})"
    return f"IF({prod_decimal} = 0 OR {qa} = {prod}, 0, {percent(f'{prod_decimal} - {qa_decimal}', prod_decimal)})"
