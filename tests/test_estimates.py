"""Tests that check the approximate jobs against exact results."""

import math
from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

import pytest

from table_parity.operators import sketches
from table_parity.operators.pairs import pair_sheet
from table_parity.plans import screening
from table_parity.plans.drilling_sql import column_matches_sql
from table_parity.plans.freight_sql import shipment_cells_sql
from table_parity.workflows.daily import DailySketches
from tests.duck import connect
from tests.samples import INF, NAN, collect_by_key, collect_dicts, table, tuples


@pytest.fixture(scope="module")
def exact(data_dir):
    """Return a SQL runner over ``cells``, which holds both shipments tables unpivoted and keyed by ship date."""
    connection = connect(data_dir)
    connection.execute(f"CREATE TABLE cells AS FROM {shipment_cells_sql('ship_date')}")
    return lambda sql: connection.sql(sql).fetchall()


@pytest.fixture(scope="module")
def numbers(exact):
    rows = exact(
        "SELECT is_qa, column_name, list(number ORDER BY number) FROM cells WHERE number IS NOT NULL GROUP BY ALL"
    )
    return {(is_qa, name): values for is_qa, name, values in rows}


def test_approx_profile_is_within_tolerance(spark, data_dir, exact, numbers):
    actual = collect_by_key(screening.approx_profile(spark, data_dir), "column_name")
    expected = exact(
        "SELECT column_name, count(*), count(value), count(DISTINCT value) FROM cells WHERE NOT is_qa GROUP BY 1"
    )
    assert len(actual) == len(expected)
    for name, row_count, non_null_count, distinct_count in expected:
        row = actual[name]
        values = numbers.get((False, name), [0])
        assert (row["total_tbl_row_count"], row["null_count"]) == (
            row_count,
            row_count - non_null_count,
        )
        assert row["approx_distinct"] == pytest.approx(distinct_count, rel=0.05, abs=2)
        assert row["approx_median"] in values
        assert bisect_left(values, row["approx_median"]) <= 0.51 * len(values)
        assert bisect_right(values, row["approx_median"]) >= 0.49 * len(values)


def test_approx_distinct_rollup_is_within_tolerance_for_every_period(
    spark, data_dir, exact
):
    actual = collect_by_key(
        screening.approx_distinct_rollup(spark, data_dir),
        "grain",
        "period_start",
        "column_name",
    )
    period_start_exprs = {
        "day": "key",
        "month": "date_trunc('month', key)::DATE",
        "all": "NULL",
    }
    expected = [
        row
        for grain, start in period_start_exprs.items()
        for row in exact(
            f"""SELECT '{grain}', {start}, column_name, count(*), count(DISTINCT value) FROM cells
                WHERE NOT is_qa AND (key IS NOT NULL OR '{grain}' = 'all') GROUP BY ALL"""
        )
    ]
    assert len(actual) == len(expected)
    for *group_key, row_count, distinct_count in expected:
        assert actual[*group_key]["n_rows"] == row_count
        assert actual[*group_key]["approx_distinct"] == pytest.approx(
            distinct_count, rel=0.05, abs=3
        )


def test_approx_value_overlap_is_within_tolerance(spark, data_dir, exact):
    actual = collect_by_key(
        screening.approx_value_overlap(spark, data_dir), "column_name"
    )
    expected = exact("""SELECT column_name, count(*), avg(sides - 1) FROM (
            SELECT column_name, value, count(DISTINCT is_qa) AS sides FROM cells WHERE value IS NOT NULL GROUP BY ALL
        ) GROUP BY 1""")
    assert len(actual) == len(expected)
    for name, union_count, overlap in expected:
        assert actual[name]["approx_union"] == pytest.approx(
            union_count, rel=0.05, abs=2
        )
        assert actual[name]["approx_overlap"] == pytest.approx(overlap, abs=0.05)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir, numbers):
    actual = collect_dicts(screening.approx_quantile_compare(spark, data_dir))
    assert len(actual) == 7 * len(numbers) // 2
    for row in actual:
        for side in ("qa", "prod"):
            values = numbers[side == "qa", row["column_name"]]
            estimate = row[f"{side}_quantile"]
            assert row[f"{side}_values"] == len(values)
            assert (
                bisect_left(values, estimate)
                <= len(values) * (row["pct"] + 0.5) / 100 + 1
            )
            assert (
                bisect_right(values, estimate)
                >= len(values) * (row["pct"] - 0.5) / 100 - 1
            )


def test_sampled_mismatch_rates_are_within_tolerance_and_deterministic(
    spark, data_dir, exact
):
    actual = collect_by_key(screening.sampled_reconcile(spark, data_dir), "column_name")
    assert actual == collect_by_key(
        screening.sampled_reconcile(spark, data_dir), "column_name"
    )
    expected = exact(
        f"SELECT column_name, count(*), avg((NOT values_match)::INT) FROM {column_matches_sql('shipment_id')} GROUP BY 1"
    )
    for name, key_count, mismatch_rate in expected:
        sample_size = actual[name]["n_sampled"]
        assert sample_size == pytest.approx(
            0.1 * key_count, abs=1.5 * math.sqrt(key_count)
        )
        assert actual[name]["differing_share"] == pytest.approx(
            mismatch_rate,
            abs=5 * math.sqrt(mismatch_rate * (1 - mismatch_rate) / sample_size),
        )


def test_sketches_stay_within_tolerance_beyond_capacity(spark):
    def make_range_df(start: int):
        return spark.range(start, start + 600_000, numPartitions=8).selectExpr(
            "id + 340000000000000000 AS shifted", "id % 200000 AS same"
        )

    table_pair = pair_sheet(make_range_df(0), make_range_df(200_000))
    overlap = collect_by_key(sketches.approx_value_overlap(table_pair), "column_name")
    assert overlap["shifted"]["approx_union"] == pytest.approx(800_000, rel=0.05)
    assert overlap["shifted"]["approx_overlap"] == pytest.approx(0.5, abs=0.02)
    assert overlap["same"]["approx_overlap"] == 1
    for row in collect_dicts(
        sketches.approx_quantile_compare(table_pair).filter("column_name = 'shifted'")
    ):
        assert int(row["qa_quantile"]) - 340000000000000000 == pytest.approx(
            6000 * row["pct"], abs=3000
        )


def test_estimates_handle_nulls_special_floats_and_wide_decimals(spark):
    wide_decimal = Decimal("1234567890123456789012345.6789")
    schema = "nothing int, real double, wide decimal(38,4), cents decimal(9,2)"
    source_df = table(
        spark,
        schema,
        *[
            (None, value, wide_decimal, Decimal("-0.05"))
            for value in (NAN, -0.0, INF, INF, INF, 2.0005)
        ],
    )
    assert tuples(
        sketches.approx_profile(source_df).select(
            "column_name", "approx_distinct", "approx_median"
        )
    ) == [
        ("cents", 1, Decimal("-0.05")),
        ("nothing", 0, 0),
        ("real", 3, 0),
        ("wide", 1, wide_decimal),
    ]
    qa_only_pair = pair_sheet(source_df, table(spark, schema))
    assert tuples(sketches.approx_value_overlap(qa_only_pair)) == [
        ("cents", 1, 0),
        ("nothing", 0, 1),
        ("real", 3, 0),
        ("wide", 1, 0),
    ]
    quantiles_df = sketches.approx_quantile_compare(qa_only_pair, [99]).filter(
        "column_name = 'real'"
    )
    assert tuples(quantiles_df) == [("real", 99, 3, 0, Decimal("2.001"), None)]


def test_late_arriving_rows_merge_into_daily_sketch_idempotently(spark, tmp_path):
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    daily_sketches = DailySketches(spark, str(tmp_path), "day")
    daily_sketches.add(
        table(
            spark,
            "day date, s string",
            (first_day, "a"),
            (second_day, "a"),
            (None, "b"),
        ),
        load=3,
    )
    for _ in range(2):
        daily_sketches.add(
            table(spark, "day date, s string", (first_day, "a"), (first_day, "c")),
            load=2,
        )
    assert tuples(
        daily_sketches.roll_up().filter("column_name = 's'").drop("column_name")
    ) == [
        ("all", None, 5, 3),
        ("day", first_day, 3, 2),
        ("day", second_day, 1, 1),
        ("month", first_day, 4, 2),
    ]
