"""Tests that check the SQL expression helpers against exact arithmetic over many inputs."""

import math
import random
import struct
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.types import DoubleType, FloatType

from table_parity.functions.exact import exact_sum, fraction, pct_variance
from table_parity.functions.floats import normalize_float, format_float
from table_parity.functions.text import to_utc_date
from tests import brute
from tests.samples import INF, NAN, table


def format_java_float(value) -> str:
    """Format a finite, nonzero NumPy float in Java notation, using its shortest round-trip representation."""
    if 1e-3 <= abs(float(str(value))) < 1e7:
        return np.format_float_positional(value, trim="0")
    mantissa, exponent = np.format_float_scientific(value, trim="0").split("e")
    return f"{mantissa}E{int(exponent)}"


@pytest.mark.parametrize("places", [-2, 0, 3, 6, 10, 15])
def test_normalize_float_rounds_shortest_decimal_representation(spark, places):
    rng = random.Random(places)
    midpoints = [
        float(f"{rng.randrange(-(10**7), 10**7)}5e{-places - 1}") for _ in range(2000)
    ]
    near_midpoints = [
        math.nextafter(midpoint, direction)
        for midpoint in midpoints
        for direction in (-INF, INF)
    ]
    random_values = [
        rng.uniform(-1, 1) * 10 ** rng.randrange(-12, 16) for _ in range(2000)
    ]
    values = [
        *midpoints,
        *near_midpoints,
        *random_values,
        2.0005,
        1.005,
        0.0,
        -0.0,
        -1e-30,
        NAN,
        INF,
        -INF,
        1e300,
    ]
    df = table(spark, "x double", *[(value,) for value in values]).selectExpr(
        "x", normalize_float("x", precision=places)
    )
    for value, result in df.collect():
        assert repr(result) == repr(float(brute.normalized(value, places))), value


def test_normalize_float_rounds_float32_without_widening_error(spark):
    literals = [
        f"{integer_part}.{thousandths:03d}5"
        for integer_part in (0, 2, -7, 130)
        for thousandths in range(0, 1000, 7)
    ]
    df = table(spark, "text string", *[(text,) for text in literals])
    for text, result in df.selectExpr(
        "text", normalize_float("CAST(text AS float)", FloatType())
    ).collect():
        assert result == float(brute.round_half_up(Fraction(text), 3))


@pytest.mark.parametrize(
    "dtype, kind", [(DoubleType(), np.float64), (FloatType(), np.float32)]
)
def test_format_float_uses_shortest_decimal_representation(spark, dtype, kind):
    rng = random.Random(1)
    short_literals = [
        f"{rng.randrange(-(10**5), 10**5) or 1}e{rng.randrange(-30, 30)}"
        for _ in range(3000)
    ]
    values = [
        kind(text)
        for text in [
            *short_literals,
            "2e23",
            "123456792",
            "0.001",
            "9999999",
            "1e7",
            "0.0001",
            "2",
        ]
    ]
    values += [
        kind(rng.uniform(-1, 1) * 10 ** rng.randrange(-3, 7)) for _ in range(3000)
    ]
    df = table(
        spark, f"x {dtype.simpleString()}", *[(float(value),) for value in values]
    )
    for value, text in df.selectExpr("x", format_float("x", dtype)).collect():
        assert text == format_java_float(kind(value))


def test_format_float_handles_nan_infinity_and_negative_zero(spark):
    df = table(spark, "x double", (NAN,), (INF,), (-INF,), (-0.0,)).selectExpr(
        format_float("x", DoubleType())
    )
    assert {text for (text,) in df.collect()} == {"NaN", "Infinity", "-Infinity", "0.0"}


def test_exact_sum_of_longs_does_not_overflow(spark):
    rng = random.Random(2)
    rows = [
        (struct.unpack("q", rng.randbytes(8))[0], rng.randrange(10**11))
        for _ in range(500)
    ]
    rows += [(2**63 - 1, 10**13), (-(2**63), 3), (None, 5)]
    total = (
        table(spark, "x bigint, n bigint", *rows)
        .selectExpr(exact_sum("x", "n"))
        .first()[0]
    )
    assert total == sum(value * weight for value, weight in rows if value is not None)


@pytest.mark.parametrize("places", [-1, 0, 3, 6, 10])
def test_fraction_avoids_double_rounding(spark, places):
    just_below_midpoint = (5 * 10**7, 10**18 + 1)
    counts = [
        (0, 0),
        (1, 3),
        (2, 3),
        (1, 2),
        (7, 7),
        (1, 2000),
        (1, 2 * 10**10),
        just_below_midpoint,
    ]
    for numerator, denominator, ratio in (
        table(spark, "a bigint, b bigint", *counts)
        .selectExpr("*", fraction("a", "b", places))
        .collect()
    ):
        assert ratio == brute.round_half_up(
            Fraction(numerator, denominator or 1), places
        )


def test_pct_variance_is_exact_for_large_and_small_metrics(spark):
    rng = random.Random(3)
    values = [
        Decimal(rng.randrange(-(10**digits), 10**digits)).scaleb(-10)
        for digits in range(1, 27)
        for _ in range(20)
    ]
    pairs = [
        *zip(values, rng.sample(values, len(values))),
        (None, Decimal(0)),
        (None, Decimal(1)),
        (Decimal(1), None),
    ]
    df = table(spark, "qa decimal(38,10), prod decimal(38,10)", *pairs).selectExpr(
        "*", pct_variance("qa", "prod")
    )
    for *metrics, variance in df.collect():
        qa, prod = (
            None if metric is None else brute.round_half_up(Fraction(metric), 6)
            for metric in metrics
        )
        expected = (
            0
            if prod == 0
            else (
                None
                if None in (qa, prod)
                else brute.round_half_up(100 - 100 * qa / prod, 6)
            )
        )
        assert variance == expected


def test_utc_date_rolls_over_at_midnight_before_and_after_epoch(spark):
    micros_per_day = 86_400_000_000
    timestamps = [
        (days * micros_per_day + offset,)
        for days in (-700_000, -1, 0, 1, 19_783)
        for offset in (-1, 0, 1)
    ]
    epoch_days_expr = f"unix_date({to_utc_date('timestamp_micros(micros)')})"
    for micros, actual in (
        table(spark, "micros bigint", *timestamps, (None,))
        .selectExpr("micros", epoch_days_expr)
        .collect()
    ):
        assert actual == (None if micros is None else micros // micros_per_day)
