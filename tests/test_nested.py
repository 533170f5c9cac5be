"""Tests for nested field comparison against a pure-Python reference implementation."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

from table_parity.operators.nested import compare_nested_fields
from table_parity.plans import drilling, freight
from tests import brute
from tests.costs import counting_cost
from tests.samples import INF, NAN, NOON, collect_by_key, collect_dicts, table


def comparable(value):
    """Normalize a value to a hashable form for comparison, treating null fields as missing."""
    if isinstance(value, dict):
        return frozenset(
            (name, comparable(child))
            for name, child in value.items()
            if child is not None
        )
    return (
        tuple(map(comparable, value))
        if isinstance(value, list)
        else brute.normalized(value)
    )


def get_values_at_path(row: dict, path: str) -> list:
    values = [row]
    for segment in path.replace("[]", ".[]").split("."):
        values = [
            child
            for parent in values
            for child in (
                parent or [] if segment == "[]" else [(parent or {}).get(segment)]
            )
        ]
    return values


def test_sample_table_comparison_matches_python_reference(spark, data_dir):
    actual = collect_by_key(
        drilling.reconcile_nested_fields(spark, data_dir),
        "table_name",
        "ship_date",
        "field_path",
    )
    rows_by_group = defaultdict(lambda: ([], []))
    for name in ("shipments", "manifests"):
        for side, prefix in enumerate(("qa", "prod")):
            for row in collect_dicts(
                freight.read_table(spark, data_dir, f"{prefix}_{name}")
            ):
                rows_by_group[name.upper(), row["ship_date"]][side].append(row)
    assert Counter(key[:2] for key in actual) == {
        key: 7 if key[0] == "SHIPMENTS" else 18 for key in rows_by_group
    }
    for (name, day, path), row in actual.items():
        value_counts = [
            Counter(
                comparable(value)
                for record in side
                for value in get_values_at_path(record, path)
            )
            for side in rows_by_group[name, day]
        ]
        expected_counts = [
            (counter.total(), counter[None], len(counter.keys() - {None}))
            for counter in value_counts
        ]
        assert tuple(row.values())[3:] == (
            *(n for pair in zip(*expected_counts) for n in pair),
            value_counts[0] == value_counts[1],
        ), row


def test_null_differs_from_empty_and_order_matters_only_in_arrays(spark):
    qa_rows = [
        (1, (1, NAN), [1, 2], {"a": 1, "b": 2}),
        (2, (None, None), [], {}),
        (3, None, [1, None], {"a": 1}),
    ]
    prod_rows = [
        (1, (4e-4, 1, None), [2, 1], {"b": 2, "a": 1}),
        (2, None, None, None),
        (3, None, [None, 1], {"a": 2}),
    ]
    qa_df = table(
        spark,
        "key int, s struct<n:int, x:double>, value array<int>, m map<string,int>",
        *qa_rows,
    )
    prod_df = table(
        spark,
        "key int, s struct<x:float, n:long, z:date>, value array<long>, m map<string,int>",
        *prod_rows,
    )
    actual = collect_by_key(
        compare_nested_fields(qa_df, prod_df, by="key"), "key", "field_path"
    )
    assert len(actual) == 3 * 10
    assert sorted(key for key, row in actual.items() if not row["values_match"]) == [
        (1, "value"),
        *((2, path) for path in ("m", "s", "value")),
        *((3, path) for path in ("m", "m[]", "m[].value", "value")),
    ]


def test_numeric_values_shuffle_fewer_bytes_than_their_digests(spark):
    source_df = spark.range(2000).selectExpr(
        "0 AS key", "transform(sequence(id * 50, id * 50 + 49), n -> n / 7) AS loads"
    )
    with counting_cost(spark) as cost:
        actual = collect_by_key(
            compare_nested_fields(source_df, source_df, by="key"), "field_path"
        )
    assert (
        actual["loads[]"]["qa_distinct"]
        == actual["loads[]"]["prod_distinct"]
        == 100_000
    )
    assert 0 < cost.bytes_shuffled < 2 * 100_000 * 16


def test_comparison_is_consistent_across_numeric_encoding_limits(spark):
    max_long = 2**63 - 1
    day = date(1969, 12, 31)
    microsecond = timedelta(microseconds=1)
    floats = [None, INF, -INF, 1e300, 1e12 + 0.001, 1e12 - 0.001, 1e12 - 0.002]
    decimals = [
        None,
        *(
            Decimal(unscaled).scaleb(-2)
            for unscaled in (0, max_long, max_long + 1, -max_long - 2, 10**25)
        ),
    ]
    cases = {
        "edges": (
            "double",
            [*floats, NAN, -0.0, 2.0005, 1e12 - 2e-4],
            "double",
            [*floats, 0.0, 4e-4, 2.001, 1e12],
        ),
        "narrowed": ("float", [0.1, 2.0005, 2.001], "double", [0.1, 2.001, 2.001]),
        "cents": ("decimal(30,2)", decimals, "decimal(38,2)", decimals),
        "whole": (
            "bigint",
            [max_long, -max_long - 1, 0],
            "decimal(38,0)",
            [Decimal(max_long), Decimal(-max_long - 1), Decimal(0)],
        ),
        "rescaled": (
            "decimal(9,1)",
            [Decimal("1.5")],
            "decimal(9,2)",
            [Decimal("1.50")],
        ),
        "shifted": (
            "decimal(9,1)",
            [Decimal("1.5")],
            "decimal(9,2)",
            [Decimal("0.15")],
        ),
        "written": ("date", [day], "string", [str(day)]),
        "flags": ("boolean", [True, False], "int", [1, 0]),
        "days": ("date", [day, day, None], "date", [day, None, None]),
        "instants": (
            "timestamp",
            [NOON, NOON + microsecond],
            "timestamp",
            [NOON, NOON],
        ),
    }

    def make_df(offset: int):
        fields = ", ".join(
            f"{name} array<{case[offset]}>" for name, case in cases.items()
        )
        row = (None, *(case[offset + 1] for case in cases.values()))
        return table(spark, f"key int, {fields}", row, row, (None,) * len(row))

    actual = collect_by_key(
        compare_nested_fields(make_df(0), make_df(2), by="key").filter(
            "field_path LIKE '%[]'"
        ),
        "field_path",
    )
    assert {
        path: (row["qa_distinct"], row["prod_distinct"], row["values_match"])
        for path, row in actual.items()
    } == {
        "edges[]": (9, 9, True),
        "narrowed[]": (2, 2, True),
        "cents[]": (5, 5, True),
        "whole[]": (3, 3, True),
        "rescaled[]": (1, 1, True),
        "shifted[]": (1, 1, False),
        "written[]": (1, 1, True),
        "flags[]": (2, 2, False),
        "days[]": (1, 1, False),
        "instants[]": (2, 1, False),
    }
