"""Tests for column metrics against known values and a pure-Python reference implementation."""

import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from table_parity.errors import NoProfilableColumnsError
from table_parity.operators import metrics
from table_parity.operators.nested import profile_nested_fields
from table_parity.schemas import METRIC_FIELDS
from tests import brute
from tests.samples import (
    INF,
    NAN,
    collect_by_key,
    make_mixed_type_df,
    collect_dicts,
    table,
    tuples,
)

NUMERIC_EDGE_CASE_SCHEMA = "whole bigint, cents decimal(12,2), wide decimal(38,10), fine decimal(38,38), real double"


def make_numeric_edge_cases(num_rows: int) -> list[tuple]:
    """Generate numeric rows with values at type limits, widely separated clusters and skew toward one value."""
    rng = random.Random(num_rows)

    def sample_near(*centres: int) -> int:
        return rng.choice(centres) + rng.choice([0, rng.randrange(-50, 50)])

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    boundaries = (10**38 - 51, -(10**38) + 51, 2**63, -(2**63), 2**64, 0)
    floats = (
        NAN,
        INF,
        -INF,
        -0.0,
        9.5e27,
        1e28,
        2e23,
        -1e300,
        2.0005,
        -2.0005,
        9.3e15,
        5e-324,
    )
    return [
        (
            maybe_null(
                sample_near(2**63 - 51, -(2**63) + 51, 340000000000000000, 7, 7)
            ),
            maybe_null(Decimal(f"{sample_near(-999999999900, 150, 150)}e-2")),
            maybe_null(
                Decimal(f"{sample_near(*boundaries, boundaries[0], boundaries[0])}e-10")
            ),
            maybe_null(Decimal(f"{sample_near(*boundaries, boundaries[1])}e-38")),
            maybe_null(rng.choice([rng.choice(floats), rng.gauss(0, 100)])),
        )
        for _ in range(num_rows)
    ]


def test_profiles_mixed_type_table(spark):
    checked_fields = ["ordinal_position", "data_type", *METRIC_FIELDS[:-1]]
    actual = collect_by_key(
        metrics.measure_columns(make_mixed_type_df(spark)), "column_name"
    )
    third = Decimal("0.3333333333")
    sixth = Decimal("0.1666666667")
    two_thirds = Decimal("0.6666666667")
    assert {
        name: tuple(row[field] for field in checked_fields)
        for name, row in actual.items()
    } == {
        "id": (1, "NUMBER", "1", "6", 3.5, 3.5, 6, 6, 1, 0, 0),
        "qty": (2, "NUMBER", "10", "50", 25, 20, 6, 3, 0.5, 2, third),
        "price": (
            4,
            "NUMBER",
            "1.50",
            "10.25",
            Decimal("4.15"),
            2.5,
            6,
            4,
            two_thirds,
            1,
            sixth,
        ),
        "score": (5, "FLOAT", "0.0", "NaN", Decimal("0.8"), 1, 6, 3, 0.5, 1, sixth),
        "note": (6, "TEXT", "a b", 'z"q', 0, 0, 6, 3, 0.5, 2, third),
        "flag": (7, "BOOLEAN", "false", "true", 0, 0, 6, 2, third, 1, sixth),
        "day": (
            8,
            "DATE",
            "2024-01-01",
            "2024-03-01",
            0,
            0,
            6,
            4,
            two_thirds,
            1,
            sixth,
        ),
    }


@pytest.mark.parametrize("rows", [0, 3])
def test_empty_and_all_null_columns_get_default_metrics(spark, rows):
    all_null_df = table(
        spark, "n int, f double, s string", *[(None, None, None)] * rows
    )
    actual = collect_by_key(metrics.measure_columns(all_null_df), "column_name")
    assert {
        name: (row["minimum_value"], row["maximum_value"])
        for name, row in actual.items()
    } == {
        "n": ("0", "0"),
        "f": ("0", "0"),
        "s": ("", ""),
    }
    for row in actual.values():
        brute.assert_metrics_match(row, [None] * rows)
        assert (row["hash_agg"] == "0") == (rows == 0)


@pytest.mark.parametrize("rows", ["true", "false"])
@pytest.mark.parametrize(
    "part",
    [
        metrics.row_counts,
        metrics.null_counts,
        metrics.counts_and_extremes,
        metrics.distinct_counts,
        metrics.means,
        metrics.means_and_medians,
        metrics.fingerprints,
    ],
)
def test_metric_subsets_match_full_profile(spark, part, rows):
    source_df = make_mixed_type_df(spark).filter(rows)
    full = collect_by_key(metrics.measure_columns(source_df), "column_name")
    partial = collect_by_key(part(source_df), "column_name")
    assert len(partial) == (
        4 if part in (metrics.means, metrics.means_and_medians) else 7
    )
    for name, row in partial.items():
        assert row.items() - full[name].items() <= {("n_values", row.get("n_values"))}


@pytest.mark.parametrize("precision", [-25, -1, 0, 3, 10, 20])
def test_numeric_metrics_are_exact_at_type_limits(spark, precision):
    rows = make_numeric_edge_cases(300 + precision)
    source_df = table(spark, NUMERIC_EDGE_CASE_SCHEMA, *rows)
    actual = collect_by_key(
        metrics.measure_columns(source_df, precision), "column_name"
    )
    for name, values in zip(source_df.columns, zip(*rows)):
        brute.assert_metrics_match(actual[name], list(values), precision)


EXTREME_FLOATS = {
    "huge": [1e21, 3e21, 2.0, 9.999999999999999e27, 1e28, -INF, None],
    "tiny": [1e-20, 2e-20, 3e-20, 2.5e-20, 9.5e-31, -9.9999e-13, 1e-300],
    "just_half": [2.4999999999999e-11, 1e-24, 2.5e-11, 3e-10, 0.0, NAN, -0.0],
    "under_half": [-3.5e-10, 1e-29, 1e27, -1e27, 0.0, 1e-200, -5e-11],
    "middle": [-0.1234567890499999, -0.1234567890500001, -7.0, -8.0, 1.0, 2.0, None],
}


def assert_floats_are_exact(spark, precision: int) -> None:
    source_df = table(
        spark,
        ", ".join(f"{name} double" for name in EXTREME_FLOATS),
        *zip(*EXTREME_FLOATS.values()),
    )
    for name, row in collect_by_key(
        metrics.measure_columns(source_df, precision), "column_name"
    ).items():
        brute.assert_metrics_match(row, EXTREME_FLOATS[name], precision)


@pytest.mark.parametrize("precision", [12, 18, 30, 1000])
def test_floats_are_exact_at_any_precision(spark, precision):
    assert_floats_are_exact(spark, precision)


def test_median_search_is_exact_at_high_precision(spark, as_if_huge):
    assert_floats_are_exact(spark, 20)


def test_high_precision_fingerprint_detects_last_digit_and_matches_decimals(spark):
    rows = [
        (1e-20, 2e-20, Decimal("1e-20"), 1e-20),
        (-1.5, -1.5, Decimal("-1.5"), -1.5),
        (NAN, 0.0, Decimal(0), 4e-21),
    ]
    source_df = table(spark, "a double, b double, c decimal(38,25), d float", *rows)
    a, b, c, d = (
        fingerprint for _, fingerprint in tuples(metrics.fingerprints(source_df, 20))
    )
    assert a == c == d != b


@pytest.mark.parametrize("slices", [1, 9])
def test_median_search_is_exact_per_group(spark, as_if_huge, slices):
    rows = [
        (None if i % 3 == 0 else i % slices or None, *row)
        for i, row in enumerate(make_numeric_edge_cases(400))
    ]
    source_df = table(spark, f"part int, {NUMERIC_EDGE_CASE_SCHEMA}", *rows)
    actual = collect_by_key(
        metrics.measure_columns(source_df, by={"low": F.col("part")}),
        "low",
        "column_name",
    )
    assert len(actual) == len({row[0] for row in rows}) * len(source_df.columns)
    for (group_key, name), row in actual.items():
        brute.assert_metrics_match(
            row,
            [
                values[source_df.columns.index(name)]
                for values in rows
                if values[0] == group_key
            ],
        )


def test_median_search_converges_between_distant_clusters(spark, as_if_huge):
    values = [
        sign * (10**18 + offset) for sign in (-1, 1) for offset in range(20)
    ] + [10**18 - 1, -(10**18)]
    row = collect_dicts(
        metrics.means_and_medians(
            table(spark, "x bigint", *[(value,) for value in values])
        )
    )[0]
    assert row["median_value"] == Decimal("-0.5")


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.none() | st.integers(-(2**63), 2**63 - 1),
            st.none() | st.floats(-1e15, 1e15) | st.sampled_from([NAN, INF, -INF]),
            st.none() | st.text(max_size=3),
        ),
        min_size=5,
        max_size=40,
    )
)
def test_metrics_match_python_reference_for_arbitrary_rows(spark, rows):
    rows = [*rows, (0, 0.5, "")]
    actual = collect_by_key(
        metrics.measure_columns(table(spark, "n bigint, f double, s string", *rows)),
        "column_name",
    )
    for name, values in zip("nfs", zip(*rows)):
        brute.assert_metrics_match(actual[name], list(values))
    assert actual["s"]["maximum_value"] == max(
        text for *_, text in rows if text is not None
    ).replace("\n", " ")


def test_strings_are_compared_untruncated_and_ordered_by_code_point(spark):
    long_prefix = "x" * 30_000
    strings = [
        long_prefix + "a",
        long_prefix + "b",
        long_prefix + "a ",
        "\u00e9",
        "e\u0301",
        "\U0001f4e6\n\\'\"",
        "\uffee",
        "\tz",
        "\n",
        "A",
        "a",
    ]
    row = collect_dicts(
        metrics.measure_columns(
            table(spark, "s string", *[(text,) for text in strings * 2])
        )
    )[0]
    assert (
        row["distinct_values_count"],
        row["minimum_value"],
        row["maximum_value"],
    ) == (11, "\tz", "\U0001f4e6 \\'\"")


def test_string_metrics_ignore_collation(spark):
    source_df = table(spark, "s string", ("a",), ("A",), ("B",)).selectExpr(
        "s COLLATE UTF8_LCASE AS s"
    )
    row = collect_dicts(metrics.measure_columns(source_df))[0]
    assert (row["distinct_values_count"], row["maximum_value"]) == (3, "a")


def test_timestamps_are_formatted_in_utc_and_stay_distinct_across_dst(spark):
    rows = [
        (datetime(2024, 11, 3, 8, 30, 0, 250000, UTC), datetime(2024, 3, 10, 2, 30)),
        (datetime(2024, 11, 3, 9, 30, 0, 250000, UTC), datetime(2024, 3, 10, 3, 30)),
    ]
    metrics_df = metrics.measure_columns(
        table(spark, "instant timestamp, wall timestamp_ntz", *rows)
    )
    assert tuples(
        metrics_df.select(
            "data_type", "minimum_value", "maximum_value", "distinct_values_count"
        )
    ) == [
        ("TIMESTAMP_LTZ", "2024-11-03 08:30:00.25", "2024-11-03 09:30:00.25", 2),
        ("TIMESTAMP_NTZ", "2024-03-10 02:30:00", "2024-03-10 03:30:00", 2),
    ]


def test_variants_and_intervals_are_profiled(spark):
    source_df = table(
        spark,
        "text string, n int",
        ('{"a": 1, "b": 2}', 1),
        ('{"b":2,"a":1}', 10),
        (None, 2),
    ).selectExpr(
        "parse_json(text) AS v",
        "make_dt_interval(n) AS span",
        "make_ym_interval(n) AS years",
        "NULL AS nothing",
    )
    actual = collect_by_key(metrics.measure_columns(source_df), "column_name")
    assert {
        name: (row["data_type"], row["distinct_values_count"])
        for name, row in actual.items()
    } == {
        "v": ("VARIANT", 1),
        "span": ("INTERVAL", 3),
        "years": ("INTERVAL", 3),
        "nothing": ("TEXT", 0),
    }
    assert actual["v"]["minimum_value"] == '{"a":1,"b":2}'
    assert "'10 00:00:00'" in actual["span"]["maximum_value"]


def test_supports_arbitrary_column_names(spark):
    names = [
        "a.b",
        "two words",
        "back`tick",
        "it's",
        "high",
        "n",
        "column_id",
        "c0",
        "${x}",
        "\u00e4\\",
    ]
    metrics_df = metrics.measure_columns(
        spark.range(3).select(*[(F.col("id") + 1).alias(name) for name in names])
    )
    assert tuples(metrics_df.select("column_name", "median_value")) == [
        (name, 2) for name in sorted(names)
    ]


def test_metrics_are_consistent_across_many_decimal_types(spark):
    source_df = spark.range(1, 6).selectExpr(
        *[f"CAST(id AS decimal(20,{scale})) AS d{scale}" for scale in range(12)]
    )
    metrics_df = metrics.measure_columns(source_df).select(
        "average_value", "median_value", "hash_agg"
    )
    assert [row[:2] for row in tuples(metrics_df.distinct())] == [(3, 3)]


def test_raises_when_no_columns_are_profilable(spark):
    with pytest.raises(NoProfilableColumnsError):
        metrics.measure_columns(make_mixed_type_df(spark).select("tags", "blob"))


def test_nested_fields_are_profiled_at_any_depth(spark):
    source_df = table(
        spark,
        "id int, stops array<struct<at:struct<zip:int>, marks:array<string>>>, fees map<string,double>, seal binary",
        (
            1,
            [{"at": {"zip": 5}, "marks": ["a", None, "a"]}, None],
            [("fuel", 1.5)],
            b"\x00\xff",
        ),
        (2, [{"at": None, "marks": []}], None, None),
        (3, None, [], b""),
    )
    checked_fields = (
        "field_path",
        "total_tbl_row_count",
        "null_count",
        "maximum_value",
    )
    assert tuples(profile_nested_fields(source_df).select(*checked_fields)) == [
        ("fees[].key", 1, 0, "fuel"),
        ("fees[].value", 1, 0, "1.5"),
        ("seal", 3, 1, "00FF"),
        ("stops[].at.zip", 3, 2, "5"),
        ("stops[].marks[]", 3, 1, "a"),
    ]


def check_fingerprint_equality(spark, cases: dict[str, tuple]) -> dict[str, bool]:
    pairs = {
        name: tuple(
            table(spark, f"x {dtype}", *[(value,) for value in values])
            for dtype, values in (case[:2], case[2:])
        )
        for name, case in cases.items()
    }
    return {
        name: row["is_equal"]
        for name, row in collect_by_key(
            metrics.compare_fingerprints(pairs), "table_name"
        ).items()
    }


def test_fingerprints_ignore_row_order_and_value_representation(spark):
    cases = {
        "order": ("int", [1, 2, None], "int", [None, 2, 1]),
        "width": ("tinyint", [1, -100, 0], "bigint", [1, -100, 0]),
        "scale": (
            "decimal(12,2)",
            [Decimal("1.5"), 0, 100],
            "decimal(38,30)",
            [Decimal("1.5"), 0, 100],
        ),
        "whole decimals": ("bigint", [10**18, -20], "decimal(38,10)", [10**18, -20]),
        "float and decimal": (
            "double",
            [0.1, 2e23],
            "decimal(38,1)",
            [Decimal("0.1"), 2 * 10**23],
        ),
        "float width": ("float", [0.1, 2.0005, INF], "double", [0.1, 2.0005, INF]),
        "noise": ("double", [1.0, NAN, -0.0], "double", [1.0004, 0.0, -0.0001]),
        "date and text": (
            "date",
            [date(2024, 2, 29), None],
            "string",
            ["2024-02-29", None],
        ),
        "no rows": ("int", [], "string", []),
    }
    assert check_fingerprint_equality(spark, cases) == dict.fromkeys(cases, True)


def test_fingerprints_detect_value_changes(spark):
    cases = {
        "a null more": ("int", [1], "int", [1, None]),
        "a row twice more": ("int", [1], "int", [1, 2, 2]),
        "other repeats": ("int", [1, 1, 2], "int", [1, 2, 2]),
        "same sum": ("int", [1, 4], "int", [2, 3]),
        "same digits": ("decimal(5,2)", [1], "decimal(5,2)", [Decimal("0.1")]),
        "sign": ("int", [-1], "int", [10]),
        "null and empty": ("string", [None], "string", [""]),
        "case": ("string", ["a"], "string", ["A"]),
        "space": ("string", ["a"], "string", ["a "]),
        "unicode form": ("string", ["\u00e9"], "string", ["e\u0301"]),
        "infinities": ("double", [INF], "double", [-INF]),
        "past the noise": ("double", [1.0], "double", [1.0005]),
    }
    assert check_fingerprint_equality(spark, cases) == dict.fromkeys(cases, False)
