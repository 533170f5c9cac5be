"""Tests for profile comparison and scoring, including which checks each kind of change fails."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from table_parity.operators import compare, reports, strict
from table_parity.operators.profile import ProfileRequest, profile_tables
from table_parity.operators.summary import score_profiles, summarize_tables
from table_parity.plans.freight import read_table
from table_parity.refs import TableRef
from table_parity.runtime import checkpointed
from table_parity.schemas import COMPARED_FIELDS
from table_parity.workflows.reconcile import reconcile_frames
from tests.samples import (
    NOON,
    collect_by_key,
    make_mixed_type_df,
    profiles,
    collect_dicts,
    make_profile_row,
    tuples,
    make_unfinished_row,
)

PROD_TABLE = "PROD_DB.S.T"
COUNT_AND_HASH_FIELDS = {"total_tbl_row_count", "distinct_values_count", "hash_agg"}


def make_cell_update(column: str, row_id: int, value: str):
    return lambda df: df.withColumn(
        column, F.expr(f"IF(id = {row_id}, {value}, {column})")
    )


# Case name -> (transform applied to the QA table, expected failed checks by column, expected scores).
CHANGE_CASES = {
    "none": (lambda df: df.orderBy(F.desc("id")), {}, ["100"]),
    "a greater maximum": (
        make_cell_update("qty", 5, "60"),
        {"qty": {"maximum_value", "average_value", "hash_agg"}},
        ["96.703297"],
    ),
    "a lost value": (
        make_cell_update("qty", 2, "NULL"),
        {"qty": {"null_count", "null_count_percent", "average_value", "hash_agg"}},
        ["95.604396"],
    ),
    "noise": (make_cell_update("score", 1, "1.0002D"), {}, ["100"]),
    "noise in an extreme": (
        make_cell_update("score", 4, "0.0001D"),
        {"score": {"minimum_value"}},
        ["98.901099"],
    ),
    "zero for NaN": (
        make_cell_update("score", 3, "0D"),
        {"score": {"maximum_value"}},
        ["98.901099"],
    ),
    "swapped values": (
        lambda df: make_cell_update("qty", 1, "50")(
            make_cell_update("qty", 5, "10")(df)
        ),
        {},
        ["100"],
    ),
    "moved columns": (
        lambda df: df.select("qty", "id", *df.columns[2:]),
        {"id": {"ordinal_position"}, "qty": {"ordinal_position"}},
        ["97.802198"],
    ),
    "a wider integer": (
        lambda df: df.withColumn("qty", F.col("qty").cast("bigint")),
        {},
        ["100"],
    ),
    "a date as text": (
        lambda df: df.withColumn("day", F.col("day").cast("string")),
        {"day": {"data_type"}},
        ["98.901099"],
    ),
    "not nullable": (
        lambda df: df.withColumn("id", F.coalesce("id", F.lit(0))),
        {"id": {"is_nullable"}},
        ["98.901099"],
    ),
    "a default": (
        lambda df: df.withMetadata("qty", {"CURRENT_DEFAULT": "0"}),
        {"qty": {"column_default"}},
        ["98.901099"],
    ),
    "an extra column": (
        lambda df: df.withColumn("extra", F.col("id")),
        {"extra": COUNT_AND_HASH_FIELDS},
        ["76.923077", "100"],
    ),
    "a dropped column": (lambda df: df.drop("day"), {}, ["100"]),
}


@pytest.fixture(scope="module")
def changed_profiles(spark):
    """Return profiles with one run per change, each pairing the modified table with the original."""
    source_df = make_mixed_type_df(spark)
    qa_dfs = [transform(source_df) for transform, *_ in CHANGE_CASES.values()] + [
        source_df.union(source_df),
        source_df.filter("false"),
    ]
    requests = [
        ProfileRequest(df, TableRef.parse("QA_DB.S.T"), run_id=run_id)
        for run_id, df in enumerate(qa_dfs)
    ]
    profiles_df = checkpointed(
        profile_tables(
            [*requests, ProfileRequest(source_df, TableRef.parse(PROD_TABLE))]
        )
    )
    exploded_run_id = F.explode(
        F.expr(f"IF(run_id IS NULL, sequence(0L, {len(qa_dfs) - 1}), array(run_id))")
    )
    return checkpointed(profiles_df.withColumn("run_id", exploded_run_id))


def get_failed_tests(comparison_df) -> dict[str, set[str]]:
    failures = {}
    for row in collect_dicts(comparison_df):
        failed_fields = {
            field for field in COMPARED_FIELDS if row[f"{field}_test"] != " "
        }
        assert row["num_measures_failed"] == len(failed_fields)
        if failed_fields:
            failures[row["column_name"]] = failed_fields
    return failures


@pytest.mark.parametrize("run_id, change", list(enumerate(CHANGE_CASES)))
def test_change_fails_only_expected_checks(changed_profiles, run_id, change):
    _, expected_failures, expected_scores = CHANGE_CASES[change]
    comparison_df = reports.filter_by_run(
        compare.compare_columns(changed_profiles), run_id
    )
    assert get_failed_tests(comparison_df) == expected_failures
    assert tuples(summarize_tables(comparison_df).select("percent_passed")) == [
        (Decimal(score),) for score in expected_scores
    ]


def test_scores_duplicated_and_empty_tables(changed_profiles):
    scores = collect_by_key(
        score_profiles(changed_profiles).filter(F.col("run_id") >= len(CHANGE_CASES)),
        "run_id",
    )
    assert [
        (row["num_measures_failed"], row["percent_passed"])
        for _, row in sorted(scores.items())
    ] == [
        (27, Decimal("70.329670")),
        (62, -1),
    ]


def test_two_column_edits_to_sample_orders_fail_five_measures(spark, data_dir):
    orders_df = read_table(spark, data_dir, "orders")
    edits = {
        "o_totalprice": F.expr("o_totalprice + IF(o_orderkey % 100 = 0, 1, 0)"),
        "o_orderpriority": F.expr("IF(o_orderkey % 50 = 0, NULL, o_orderpriority)"),
    }
    run = reconcile_frames(orders_df.withColumns(edits), orders_df, "PUBLIC.ORDERS")
    assert get_failed_tests(run.comparison) == {
        "o_totalprice": {"average_value", "hash_agg"},
        "o_orderpriority": {"null_count", "null_count_percent", "hash_agg"},
    }
    assert tuples(run.summary.select("num_measures_checked", "percent_passed")) == [
        (78, Decimal("93.589744"))
    ]


def test_every_check_can_fail_and_reports_both_values(spark):
    prod_overrides = dict(
        column_default="1",
        ordinal_position=2,
        is_nullable="NO",
        data_type="FLOAT",
        minimum_value="1.0",
        maximum_value="",
        average_value=Decimal("4"),
        median_value=Decimal("0.0000004"),
        total_tbl_row_count=11,
        distinct_values_count=6,
        distinct_values_percent=Decimal("0.5"),
        null_count=1,
        null_count_percent=Decimal("1e-10"),
        hash_agg="18",
    )
    profiles_df = profiles(
        spark,
        make_profile_row(column_default="0"),
        make_profile_row(path=PROD_TABLE, column="a", **prod_overrides),
    )
    row = collect_dicts(compare.compare_columns(profiles_df))[0]
    assert (row["num_measures_failed"], row["maximum_value_test"]) == (14, "9 <> ")
    assert row["null_count_percent_test"] == "0.0000000000 <> 0.0000000001"
    assert [row[name] for name in compare.VARIANCE_COLUMNS.values()] == [
        -25,
        0,
        Decimal("-33.333333"),
    ]
    assert collect_dicts(score_profiles(profiles_df))[0]["percent_passed"] == Decimal(
        "-7.692308"
    )


def test_nulls_pass_unless_prod_field_has_sentinel_value(spark):
    profiles_df = profiles(
        spark,
        make_profile_row(column="ALONE", column_default="0"),
        make_profile_row(column="PROD_UNFINISHED"),
        make_unfinished_row(path=PROD_TABLE, column="PROD_UNFINISHED"),
        make_unfinished_row(column="QA_UNFINISHED"),
        make_profile_row(path=PROD_TABLE, column="QA_UNFINISHED", column_default="0"),
    )
    comparison_df = compare.compare_columns(profiles_df)
    assert get_failed_tests(comparison_df) == {
        "ALONE": {*COUNT_AND_HASH_FIELDS, "column_default"},
        "PROD_UNFINISHED": COUNT_AND_HASH_FIELDS,
    }
    unmatched_row = collect_by_key(comparison_df, "column_name")["ALONE"]
    assert (
        unmatched_row["hash_agg_test"],
        unmatched_row["total_tbl_row_count_test"],
    ) == ("17 <> MISSING", "10 <> -1")


def test_is_active_filter_applies_only_to_qa_and_requires_exact_yes(spark):
    rows = [
        make_profile_row(column=str(flag), is_active=flag)
        for flag in ("YES", "NO", "Yes ", None)
    ]
    profiles_df = profiles(
        spark, *rows, make_profile_row(path=PROD_TABLE, column="YES", is_active="NO")
    )
    assert tuples(
        compare.compare_columns(profiles_df).select("column_name", "prod_table_name")
    ) == [("YES", "T")]


def test_duplicate_rows_fan_out_equally_in_comparison_and_scoring(spark):
    profiles_df = profiles(
        spark,
        *[make_profile_row()] * 3,
        *[make_profile_row(path=PROD_TABLE, hash_agg="18")] * 4,
        *[make_profile_row(column="B")] * 2,
    )
    comparison_df = compare.compare_columns(profiles_df)
    assert comparison_df.count() == 14
    assert tuples(score_profiles(profiles_df)) == tuples(
        summarize_tables(comparison_df)
    )


def test_scores_trillion_pairs_without_materializing_them(spark):
    profiles_df = profiles(
        spark, make_profile_row(), make_profile_row(path=PROD_TABLE)
    ).withColumn("copy", F.expr("explode(sequence(1, 1000000))"))
    assert (
        collect_dicts(score_profiles(profiles_df.drop("copy")))[0][
            "num_columns_checked"
        ]
        == 10**12
    )


def test_tables_in_same_run_cross_join_without_extra_join_key(spark):
    profiles_df = profiles(
        spark,
        *[
            make_profile_row(path=f"{side}.S.{name}")
            for side in ("QA_DB", "PROD_DB")
            for name in "TU"
        ],
    )
    assert compare.compare_columns(profiles_df).count() == 4
    per_table_df = compare.compare_columns(profiles_df, also_on=["table_name"])
    assert tuples(per_table_df.select("qa_table_name", "prod_table_name")) == [
        ("T", "T"),
        ("U", "U"),
    ]


def test_identifies_qa_side_by_database_prefix_or_suffix(spark):
    profiles_df = profiles(
        spark,
        make_profile_row(path="NEW.S.T"),
        make_profile_row(path="DB.S.QA_T"),
        make_profile_row(path="DB.S.T_QA"),
        make_profile_row(path="DB.S.TXQA"),
    )
    rules = {
        "T": compare.in_database("NEW"),
        "QA_T": compare.with_table_prefix("QA_"),
        "T_QA": compare.with_table_suffix("_QA"),
    }
    for qa_table, rule in rules.items():
        assert (
            tuples(compare.compare_columns(profiles_df, rule).select("qa_table_name"))
            == [(qa_table,)] * 3
        )


def test_profile_lag_counts_second_boundaries_and_can_be_negative(spark):
    profiles_df = profiles(
        spark,
        make_profile_row(),
        make_profile_row(path=PROD_TABLE, update_ts=NOON - timedelta(microseconds=1)),
    )
    assert (
        collect_dicts(score_profiles(profiles_df))[0]["prod_profile_gen_time_in_secs"]
        == -1
    )


def test_strict_comparison_detects_differences_missed_by_standard_comparison(spark):
    profiles_df = profiles(
        spark,
        make_profile_row(),
        make_profile_row(path=PROD_TABLE, column_default="0"),
        make_profile_row(path=PROD_TABLE, column="DROPPED"),
        make_profile_row(column="MUTED", is_active="NO"),
        make_profile_row(path=PROD_TABLE, column="MUTED", hash_agg="18"),
        make_profile_row(path="PROD_DB.S.UNRELATED", hash_agg="19"),
        make_profile_row(2, "QA_DB.S.T_V2"),
        make_profile_row(2, PROD_TABLE, "a"),
        make_profile_row(3),
    )
    comparison_df = strict.compare_columns_strict(profiles_df)
    selected_columns = (
        "run_id",
        "prod_table_path",
        "qa_column_name",
        "prod_column_name",
        "num_measures_failed",
    )
    assert tuples(comparison_df.select(*selected_columns)) == [
        (1, PROD_TABLE, None, "DROPPED", 13),
        (1, PROD_TABLE, "A", "A", 1),
        (2, PROD_TABLE, "A", "a", 0),
        (3, None, "A", None, 13),
    ]
    assert (
        collect_by_key(strict.summarize_tables_strict(profiles_df), "run_id")[1][
            "percent_passed"
        ]
        == 50
    )


def test_reports_filter_by_run_and_are_sorted(spark):
    rows = [
        make_profile_row(run_id, column=name, update_ts=NOON + timedelta(seconds=0.25))
        for run_id in (7, 2)
        for name in "CAB"
    ]
    profiles_df = profiles(spark, *rows, make_profile_row(5, PROD_TABLE))
    comparison_df = compare.compare_columns(profiles_df)
    summary_df = summarize_tables(comparison_df)
    assert [row.run_id for row in reports.report_runs(summary_df).collect()] == [2, 7]
    assert [
        row.column_name
        for row in reports.report_failed_measures(comparison_df, 7).collect()
    ] == list("ABC")
    assert [
        row.column_name for row in reports.report_raw_profiles(profiles_df, 2).collect()
    ] == list("ABC")
    assert reports.report_raw_profiles(profiles_df, 99).isEmpty()
    assert tuples(reports.report_percent_passed(summary_df, 2)) == [
        (2, Decimal("76.923077"))
    ]
    assert tuples(reports.report_run_info(comparison_df, 7).drop("run_id")) == [
        ("DATASET NAME", "job", " "),
        ("FLOAT ROUNDING PRECISION", None, None),
        ("PROD TABLE PATH", None, None),
        ("QA TABLE PATH", "QA_DB.S.T", "2024-03-10 12:00:00.25"),
        ("TABLE FILTER", None, None),
    ]
