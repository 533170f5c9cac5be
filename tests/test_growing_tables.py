"""Tests for incrementally updated profiles and for CSV and JSON table exports."""

from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction
from statistics import median

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from table_parity.errors import SchemaMismatchError
from table_parity.operators.joins import union_all
from table_parity.operators.metrics import measure_columns
from table_parity.plans.freight import read_table
from table_parity.schemas import METRIC_FIELDS
from table_parity.sources.exports import read_export, get_quarantine_table, write_export
from table_parity.workflows import incremental
from table_parity.workflows.daily import DailyProfiles
from table_parity.workflows.deliveries import profile_exports
from table_parity.workflows.incremental import IncrementalProfile
from tests.costs import counting_cost
from tests.faults import Stopped, stopping_before_write_to
from tests.samples import INF, NAN, make_mixed_type_df, collect_dicts, table, tuples

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def test_incremental_loads_are_idempotent_and_resume_after_failure(spark, tmp_path):
    source_df = make_mixed_type_df(spark)
    loads = {
        JANUARY: source_df.filter("id <= 2"),
        FEBRUARY: source_df.filter("id = 3"),
        MARCH: source_df.filter("id > 3"),
    }
    unreadable_df = source_df.filter(
        "raise_error('a saved load is not read again') IS NULL"
    )
    profile = IncrementalProfile(spark, str(tmp_path), source_df.schema)
    with pytest.raises(PySparkException):
        profile.apply(loads | {MARCH: unreadable_df})
    with pytest.raises(Stopped), stopping_before_write_to(str(MARCH)):
        profile.apply(loads)
    assert tuples(profile.read().select("load_date").distinct()) == [
        (JANUARY,),
        (FEBRUARY,),
    ]

    restarted_profile = IncrementalProfile(spark, str(tmp_path), source_df.schema)
    restarted_profile.apply(
        {JANUARY: unreadable_df, FEBRUARY: unreadable_df, MARCH: loads[MARCH]}
    )
    restarted_profile.apply({MARCH: unreadable_df})
    for month, cumulative_df in ((JANUARY, loads[JANUARY]), (MARCH, source_df)):
        actual_df = (
            restarted_profile.read().filter(f"load_date = '{month}'").drop("load_date")
        )
        assert tuples(actual_df) == tuples(
            measure_columns(cumulative_df).select("column_name", *METRIC_FIELDS)
        )
    with pytest.raises(ValueError, match="out of turn"):
        restarted_profile.apply({date(2024, 1, 15): source_df})
    with pytest.raises(SchemaMismatchError):
        restarted_profile.apply({date(2024, 4, 1): source_df.drop("qty")})


def test_incremental_profile_matches_full_profile_with_large_table_plan(
    spark, tmp_path, data_dir, request
):
    shipments_df = read_table(spark, data_dir, "prod_shipments")
    expected = tuples(
        measure_columns(shipments_df).select("column_name", *METRIC_FIELDS)
    )
    request.getfixturevalue("as_if_huge")
    profile = IncrementalProfile(spark, str(tmp_path), shipments_df.schema)
    is_early = "loaded_at < '2024-04-01'"
    profile.apply(
        {
            JANUARY: shipments_df.filter(is_early),
            FEBRUARY: shipments_df.filter(f"NOT {is_early}"),
        }
    )
    assert (
        tuples(profile.read().filter(f"load_date = '{FEBRUARY}'").drop("load_date"))
        == expected
    )


def test_small_load_adds_few_state_rows(spark, tmp_path):
    def count_state_rows() -> int:
        return sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
        )

    profile = IncrementalProfile(spark, str(tmp_path), spark.range(0).schema)
    profile.apply({JANUARY: spark.range(5000)})
    initial_row_count = count_state_rows()
    profile.apply({FEBRUARY: spark.range(4995, 5005)})
    assert count_state_rows() - initial_row_count <= 20
    assert tuples(
        profile.read().select("load_date", "distinct_values_count", "median_value")
    ) == [
        (JANUARY, 5000, Decimal("2499.5")),
        (FEBRUARY, 5005, Decimal("2504.5")),
    ]


def test_repeated_values_count_once_across_empty_and_null_loads(spark, tmp_path):
    schema = "n bigint, wide decimal(38,0), x double, word string"
    large_decimal = Decimal(10**25)
    rows = [
        (-(2**63), large_decimal, NAN, "a"),
        (2**63 - 1, -large_decimal, INF, ""),
        (7, Decimal(7), 0.5, None),
    ]
    batches = [
        [],
        rows * 2,
        [(None,) * 4],
        [rows[0], (8, large_decimal + 1, 0.0, "b")],
        rows,
    ]
    loads = {
        date(2024, month, 1): table(spark, schema, *batch)
        for month, batch in enumerate(batches, 1)
    }
    profile = IncrementalProfile(spark, str(tmp_path), loads[JANUARY].schema)
    profile.apply(loads)
    cumulative_df = union_all(
        load_df.withColumn("as_of", F.lit(as_of))
        for as_of in loads
        for month, load_df in loads.items()
        if month <= as_of
    )
    expected_df = measure_columns(
        cumulative_df, columns=loads[JANUARY].columns, by={"load_date": F.col("as_of")}
    )
    actual = tuples(profile.read())
    assert actual[4:] == tuples(
        expected_df.select("load_date", "column_name", *METRIC_FIELDS)
    )
    expected_empty = tuples(
        measure_columns(loads[JANUARY]).select(
            F.lit(JANUARY), "column_name", *METRIC_FIELDS
        )
    )
    assert actual[:4] == expected_empty


def test_load_skips_most_non_overlapping_state(spark, tmp_path):
    def make_load(start: int, end: int):
        return spark.range(start, end).selectExpr(
            "id", f"{4 * 10**17} + id * 1000 AS serial", "id % 7 AS kind"
        )

    profile = IncrementalProfile(spark, str(tmp_path), make_load(0, 0).schema)
    profile.apply({JANUARY: make_load(0, 300_000)})
    with counting_cost(spark) as cost:
        profile.apply({FEBRUARY: make_load(299_900, 301_000)})
    assert 0 < cost.rows_read < 200_000
    latest_df = profile.read().filter(f"load_date = '{FEBRUARY}'")
    assert tuples(latest_df.select("distinct_values_count", "median_value")) == [
        (7, 3),
        (301_000, Decimal("150549.5")),
        (301_000, 4 * 10**17 + 150_549_500),
    ]


def test_medians_stay_exact_when_distribution_shifts_between_loads(
    spark, tmp_path, as_if_huge, monkeypatch
):
    monkeypatch.setattr(incremental, "RANGES_PER_SCAN", 2)
    batches = [
        [(-5, None, Decimal(-3)), (0, None, Decimal(2**63 - 1)), (None, None, None)]
        * 2,
        [(10**15 + n, n, Decimal(2**63 + n)) for n in range(4)],
        [(10**15 + n % 9, -(2**63) + n, Decimal(-(10**25) + n % 8)) for n in range(14)],
    ]
    schema = "moving bigint, late bigint, wide decimal(38,0)"
    loads = {
        month: table(spark, schema, *rows)
        for month, rows in zip((JANUARY, FEBRUARY, MARCH), batches)
    }
    profile = IncrementalProfile(spark, str(tmp_path), loads[JANUARY].schema)
    profile.apply(loads)
    expected = []
    for month in loads:
        for name, cells in zip(
            loads[month].columns,
            zip(*(row for rows in batches[: month.month] for row in rows)),
        ):
            values = [Fraction(cell) for cell in cells if cell is not None]
            expected.append((month, name, len(set(values)), median(values or [0])))
    actual_df = profile.read().select(
        "load_date", "column_name", "distinct_values_count", "median_value"
    )
    assert tuples(actual_df) == sorted(expected)


def test_refresh_overwrites_only_days_with_new_rows(spark, tmp_path):
    initial_df = table(
        spark, "shipped date, n int", (JANUARY, 1), (FEBRUARY, 2), (None, 3)
    )
    late_df = table(
        spark, "shipped date, n int", (FEBRUARY, 4), (None, 5), (date(2024, 3, 1), 6)
    )
    daily_profiles = DailyProfiles(spark, str(tmp_path), "shipped")
    daily_profiles.build(initial_df)
    # January is removed from the table, but its profile is retained because it has no late-arriving rows.
    current_df = initial_df.filter("n > 1").union(late_df)
    for new_rows_df in (late_df, late_df, late_df.filter("false")):
        daily_profiles.refresh(current_df, new_rows_df)
        assert tuples(
            daily_profiles.read()
            .filter("column_name = 'n'")
            .select("shipped", "refreshed", "median_value")
        ) == [
            (None, True, 4),
            (JANUARY, False, 1),
            (FEBRUARY, True, 3),
            (date(2024, 3, 1), True, 6),
        ]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_export_round_trip_is_lossless(spark, tmp_path, file_format):
    strings = [
        None,
        "",
        " ",
        " a ",
        "NULL",
        '"',
        '""',
        'a,"b"',
        "\\",
        "a\\",
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
        "#x",
        "\ufeffx",
        "\U0001f4e6\t",
    ]
    floats = [None, NAN, INF, -INF, -0.0, 1e-300, 0.1]
    timestamp = datetime(2024, 11, 3, 9, 30, 0, 123456, UTC)
    rows = [
        (
            n,
            text,
            floats[n % 7],
            Decimal("-0.01"),
            timestamp,
            datetime(2024, 3, 10, 2, 30),
            text,
        )
        for n, text in enumerate(strings)
    ]
    schema = "id int, first string, x double, price decimal(9,2), instant timestamp, wall timestamp_ntz, last string"
    source_df = table(spark, schema, *rows, rows[1], (None,) * 7)
    write_export(source_df, str(tmp_path / "export"), file_format)
    restored_df = read_export(
        spark,
        str(tmp_path / "export"),
        file_format,
        source_df.schema,
        str(tmp_path / "quarantine"),
    )
    assert sorted(map(repr, collect_dicts(restored_df))) == sorted(
        map(repr, collect_dicts(source_df))
    )


# The malformed records are synthetic test data.
@pytest.mark.parametrize(
    "file_format, sound, damaged",
    [
        ("csv", ["id,name", "1,a"], ["one,b", "2", "3,c,surplus"]),
        (
            "json",
            ['{"id":1,"name":"a"}'],
            ['{"id":"one"}', '{"id":2,"name":', "plain text"],
        ),
    ],
)
def test_malformed_records_are_quarantined(
    spark, tmp_path, file_format, sound, damaged
):
    (tmp_path / "delivery").write_text("\n".join(sound + damaged) + "\n")
    schema = table(spark, "id int, name string").schema
    quarantine_path = str(tmp_path / "quarantine")
    for _ in range(2):
        assert tuples(
            read_export(
                spark, str(tmp_path / "delivery"), file_format, schema, quarantine_path
            )
        ) == [(1, "a")]
        assert sorted(
            row["record"].strip()
            for row in collect_dicts(
                get_quarantine_table(spark, quarantine_path).read()
            )
        ) == sorted(damaged)


def test_export_profiles_match_source_and_count_rejected_records(spark, tmp_path):
    source_df = make_mixed_type_df(spark).drop("tags", "blob")
    export_dirs = {
        file_format: str(tmp_path / file_format) for file_format in ("csv", "json")
    }
    for file_format, export_dir in export_dirs.items():
        write_export(source_df, export_dir, file_format)
    (tmp_path / "json" / "damaged.json").write_text('{"id":"made up for the test"}\n')
    profiles_df = profile_exports(
        spark, export_dirs, source_df.schema, str(tmp_path / "quarantine")
    )
    expected = tuples(measure_columns(source_df).select("column_name", *METRIC_FIELDS))
    actual = tuples(
        profiles_df.select("file_format", "n_rejected", "column_name", *METRIC_FIELDS)
    )
    assert actual == [
        (*outcome, *row) for outcome in (("csv", 0), ("json", 1)) for row in expected
    ]
