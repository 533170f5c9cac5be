"""Pure-Python reference implementation of the column metrics, using exact fractions."""

import math
from decimal import Decimal
from fractions import Fraction


def round_half_up(number: Fraction, places: int) -> Fraction:
    """Round ``number`` to ``places`` decimal places, with ties rounded away from zero."""
    unit = Fraction(10) ** -places
    return (
        math.floor(abs(number) / unit + Fraction(1, 2))
        * unit
        * (1 if number >= 0 else -1)
    )


def normalized(value, places: int = 3):
    """Normalize a value for comparison. Finite numbers become fractions, and NaN becomes zero."""
    if isinstance(value, float):
        return (
            value
            if math.isinf(value)
            else round_half_up(
                Fraction(0 if math.isnan(value) else repr(value)), places
            )
        )
    return (
        Fraction(value)
        if isinstance(value, (int, Decimal)) and not isinstance(value, bool)
        else value
    )


def get_numeric_values(values, places: int = 3) -> list[Fraction]:
    """Return the sorted numeric values that contribute to the mean and median."""
    in_range_values = [
        value
        for value in values
        if not (isinstance(value, float) and abs(value) >= 1e28)
    ]
    return sorted(
        number
        for value in in_range_values
        if isinstance(number := normalized(value, places), Fraction)
    )


def compute_metrics(values: list, places: int = 3) -> dict:
    """Compute the numeric fields of a column's profile."""
    metric_places = (
        min(places, 10) if any(isinstance(value, float) for value in values) else 10
    )
    distinct_count = len({normalized(value, places) for value in values} - {None})
    null_count = values.count(None)
    numbers = get_numeric_values(values, places) or [Fraction(0)]
    return {
        "average_value": round_half_up(sum(numbers) / len(numbers), metric_places),
        "median_value": round_half_up(
            (numbers[(len(numbers) - 1) // 2] + numbers[len(numbers) // 2]) / 2, 10
        ),
        "total_tbl_row_count": len(values),
        "distinct_values_count": distinct_count,
        "distinct_values_percent": round_half_up(
            Fraction(distinct_count, len(values) or 1), metric_places
        ),
        "null_count": null_count,
        "null_count_percent": round_half_up(Fraction(null_count, len(values) or 1), 10),
    }


def assert_metrics_match(row: dict, values: list, places: int = 3) -> None:
    """Assert that the profile ``row`` matches the reference metrics for ``values``."""
    expected = compute_metrics(values, places)
    assert {name: Fraction(row[name]) for name in expected} == expected, row
