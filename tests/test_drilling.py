"""Tests for row-level table comparison, using small tables that cover edge cases."""

import random
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest

from table_parity.operators import differences, distributions, locate
from table_parity.operators.keys import minimal_unique_keys
from table_parity.operators.pairs import pair_sheet
from tests import brute
from tests.samples import INF, NAN, collect_by_key, table, tuples


def pair(spark, schema: str, qa_rows: list[tuple], prod_rows: list[tuple]):
    return pair_sheet(table(spark, schema, *qa_rows), table(spark, schema, *prod_rows))


def test_matches_columns_by_name_regardless_of_position_and_type(spark):
    qa_df = table(
        spark,
        "ID int, price decimal(8,2), rate float, day string, new int",
        (1, Decimal("1.5"), 0.1, "2024-01-31", 0),
    )
    prod_df = spark.sql(
        "SELECT DATE '2024-01-31' AS day, 0.1004D AS rate, 1.5000 AS price, 1L AS id, 'x' AS old"
    )
    table_pair = pair_sheet(qa_df, prod_df)
    assert [column.name for column in table_pair.columns] == [
        "ID",
        "price",
        "rate",
        "day",
    ]
    assert differences.unmatched_rows(table_pair).isEmpty()


def test_whole_row_check_detects_differences_missed_by_column_checks(spark):
    swapped = ([(1, "x", "p"), (1, "y", "q")], [(1, "x", "q"), (1, "y", "p")])
    moved_null = ([(2, None, "v")], [(2, "v", None)])
    reordered = (
        [(None, "x", None), (None, "y", "")],
        [(None, "y", ""), (None, "x", None)],
    )
    duplicated = ([(3, "x", "x")] * 3, [(3, "x", "x")])
    qa_rows, prod_rows = (
        sum(side, []) for side in zip(swapped, moved_null, reordered, duplicated)
    )
    table_pair = pair(spark, "day int, a string, b string", qa_rows, prod_rows)
    assert tuples(locate.whole_row_check(table_pair, "day")) == [
        (None, 2, 2, True, True),
        (1, 2, 2, True, False),
        (2, 1, 1, False, False),
        (3, 3, 1, False, False),
    ]
    failed_df = locate.failed_columns_by_key(table_pair, "day").select(
        "day", "failed_columns"
    )
    assert tuples(failed_df) == [(None, ""), (1, ""), (2, "a,b"), (3, "day,a,b")]


def test_cell_differences_use_latest_version_per_key(spark):
    qa_rows = [
        (1, 1, 9.0, "old"),
        (1, 2, 1.00049, "a\nb"),
        (2, 1, 0.0, "x"),
        (2, 1, 0.0, "y"),
        (3, 1, 0.0, "x"),
        (3, 1, 0.0, "y"),
    ]
    qa_rows += [
        (4, 1, NAN, None),
        (4, 1, 0.0001, None),
        (6, 1, 1e-4, None),
        (7, 1, 0.0, "x"),
        (7, 1, 0.0, "y"),
        (7, 2, 0.0, "z"),
    ]
    prod_rows = [
        (1, 2, 1.0005, None),
        (2, 1, 0.0, "x"),
        (4, 1, -0.0, None),
        (5, 1, 0.0, None),
        (6, 3, None, None),
        (7, 2, 0.0, "z"),
    ]
    diff_df = differences.cell_differences(
        pair(spark, "id int, version int, x double, s string", qa_rows, prod_rows),
        "id",
        "version",
    )
    assert tuples(diff_df) == [
        (1, "s", "changed", "a b", None),
        (1, "x", "changed", "1.00049", "1.0005"),
        (2, None, "ambiguous", None, None),
        (3, None, "only_qa", None, None),
        (5, None, "only_prod", None, None),
        (6, "version", "changed", "1", "3"),
        (6, "x", "changed", "1.0E-4", None),
    ]


@pytest.mark.parametrize("key", ["id", "s"])
def test_range_filter_prunes_matching_ranges_and_keeps_all_differences(spark, key):
    shared_rows = [(i * 10**17, str(i)) for i in range(-90, 90)]
    table_pair = pair(
        spark,
        "id bigint, s string",
        [*shared_rows, (None, "a"), (-(2**63), None), shared_rows[0]],
        [*shared_rows, (2**63 - 1, "b")],
    )
    filtered_pair = locate.filter_to_mismatched_ranges(table_pair, key)
    assert filtered_pair.rows.count() == 6
    assert tuples(differences.unmatched_rows(filtered_pair)) == tuples(
        differences.unmatched_rows(table_pair)
    )


def test_frequency_ties_sort_by_value_ascending_nulls_first(spark):
    table_pair = pair(
        spark,
        "n int, same string",
        [(10, "a"), (9, "a"), (None, "a"), (-1, "a")],
        [(5, "a")] * 4,
    )
    assert tuples(differences.value_frequency_diff(table_pair, top=4)) == [
        ("n", 1, "5", 0, 4),
        ("n", 2, None, 1, 0),
        ("n", 3, "-1", 1, 0),
        ("n", 4, "9", 1, 0),
    ]


def test_negative_key_ranges_start_at_multiples_of_range_width(spark):
    table_pair = pair(
        spark,
        "id bigint, s string",
        [(-1, "a"), (-20, "b"), (5, "c")],
        [(-1, "x"), (-20, "b"), (5, "c")],
    )
    assert tuples(locate.mismatch_ranges(table_pair, "id", levels=2)) == [
        (16, -16, 1, 1),
        (256, -256, 2, 2),
    ]


@pytest.mark.parametrize("plan", ["spark", "as_if_huge"])
def test_distribution_distance_is_exact(spark, request, plan):
    request.getfixturevalue(plan)
    rng = random.Random(4)
    edge_values = [None, NAN, INF, -INF, 2e23, -2e23]

    def generate_rows(count: int, mean: int, c_value):
        return [
            (
                rng.choice([None, 10**18 + rng.randrange(9)]),
                rng.choice([*edge_values, *[rng.gauss(mean, 3)] * 9]),
                c_value,
                7,
            )
            for _ in range(count)
        ]

    qa_rows = generate_rows(90, 0, None)
    prod_rows = generate_rows(140, 1, 1)
    actual = collect_by_key(
        distributions.distribution_distance(
            pair(spark, "a bigint, b double, c int, d int", qa_rows, prod_rows)
        ),
        "column_name",
    )
    assert tuple(actual["c"].values()) == ("c", 0, 140, None, None)
    for name, position in (("a", 0), ("b", 1), ("d", 3)):
        left, right = (
            brute.get_numeric_values([row[position] for row in side])
            for side in (qa_rows, prod_rows)
        )

        def cdf_distance(value, left=left, right=right):
            return abs(
                Fraction(sum(x <= value for x in left), len(left))
                - Fraction(sum(x <= value for x in right), len(right))
            )

        at_value = max(sorted(left + right), key=cdf_distance)
        assert tuple(actual[name].values()) == (
            name,
            len(left),
            len(right),
            pytest.approx(cdf_distance(at_value)),
            at_value,
        )


def test_empty_tables_have_no_differences(spark):
    table_pair = pair(spark, "id bigint, x double", [], [])
    assert tuples(distributions.float_precision_sweep(table_pair, [0, 1])) == [
        ("x", 0, 0, 0, 0),
        ("x", 1, 0, 0, 0),
    ]
    assert tuples(distributions.distribution_distance(table_pair)) == [
        ("id", 0, 0, None, None),
        ("x", 0, 0, None, None),
    ]
    assert tuples(locate.sampled_reconcile(table_pair, "id", 0.1)) == [
        ("id", 0, None),
        ("x", 0, None),
    ]


@pytest.mark.parametrize("n_rows", [0, 1, 12, 60])
def test_minimal_unique_keys_match_brute_force_search(spark, n_rows):
    rng = random.Random(n_rows)
    rows = [
        tuple(rng.choice([None, *range(size)]) for size in (1, 2, 3, 5, 8, 30))
        for _ in range(n_rows)
    ] * 2
    subsets = [key for size in range(1, 7) for key in combinations(range(6), size)]
    unique_keys = [
        set(key)
        for key in subsets
        if len({tuple(row[i] for i in key) for row in rows}) == len(set(rows))
    ]
    minimal_keys = [
        key for key in unique_keys if not any(other < key for other in unique_keys)
    ]
    keys_df = minimal_unique_keys(
        table(spark, "a int, b int, c int, d int, e int, f int", *rows), "fedcba"
    )
    assert tuples(keys_df) == sorted(
        (",".join("abcdef"[i] for i in sorted(key)), len(key)) for key in minimal_keys
    )


def test_cell_differences_report_max_float_of_deduplicated_rows(spark):
    qa_rows = [
        (1, 1, 1.0001, 2.0002),
        (1, 1, 1.0002, 2.0001),
        (1, 0, 9.0, 9.0),
        (2, 1, NAN, 5.0),
        (2, 1, 0.0, 5.0),
    ]
    table_pair = pair(
        spark,
        "id int, version int, x double, y double",
        qa_rows,
        [(1, 1, 5.0, 5.0), (2, 1, 5.0, 5.0)],
    )
    diff_df = differences.cell_differences(table_pair, "id", "version").select(
        "id", "column_name", "qa_value"
    )
    assert tuples(diff_df) == [(1, "x", "1.0002"), (1, "y", "2.0002"), (2, "x", "NaN")]


def test_finds_keys_among_many_candidate_columns_with_small_sample(spark, as_if_huge):
    filler_exprs = [f"id % 2 AS same{i}" for i in range(67)]
    source_df = spark.range(600).selectExpr(
        "id % 30 AS a", "id div 30 AS b", *filler_exprs, "least(id, 598) AS nearly"
    )
    actual = {
        names for names, _ in tuples(minimal_unique_keys(source_df, source_df.columns))
    }
    assert actual == {"a,b", "a,nearly", *(f"same{i},nearly" for i in range(67))}
