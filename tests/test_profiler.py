"""Tests for the profiler's entry points: argument validation, run IDs, queues and restarts."""

import json
import logging
from datetime import timedelta

import pytest

from table_parity import cli, errors
from table_parity.operators.metrics import measure_tables
from table_parity.operators.profile import filter_rows
from table_parity.plans import freight, profiling
from table_parity.runtime import run_concurrently
from table_parity.schemas import CATALOG_COLUMNS_SCHEMA, METRIC_FIELDS
from table_parity.sources.tables import Warehouse
from table_parity.workflows.profiler import ProfileCall, Profiler
from table_parity.workflows.queue import run_calls
from table_parity.workflows.reconcile import reconcile
from tests.costs import counting_cost
from tests.duck import connect
from tests.faults import Stopped, stopping_before_write_to
from tests.samples import (
    NOON,
    collect_by_key,
    make_mixed_type_df,
    profiles,
    collect_dicts,
    make_profile_row,
    table,
    tuples,
    make_unfinished_row,
)

CALLS_SCHEMA = """call_id bigint, full_table_path string, table_filter string, float_precision string,
    run_id bigint, job_name string"""
BAD_ESCAPE_FILTER = r"WHERE note LIKE '%\\d_%'"


@pytest.fixture
def profiler(spark, store):
    source_df = make_mixed_type_df(spark)
    tables = {
        "DB.S.T": source_df.select("id", "note"),
        "DB.S.U": source_df.select("score"),
        "DB.S.LISTS": source_df.select("tags"),
        "DB.S.BROKEN": source_df.selectExpr("id / 0 AS ratio"),
    }
    return Profiler(store, Warehouse(spark, tables))


@pytest.mark.parametrize(
    "call, error",
    [
        (ProfileCall(None), errors.InvalidTablePathError),
        (ProfileCall("T"), errors.InvalidTablePathError),
        (ProfileCall("DB..T"), errors.InvalidTablePathError),
        (ProfileCall("DB.S.T "), errors.TableNotFoundError),
        (ProfileCall("spark_catalog.default.missing"), errors.TableNotFoundError),
        (ProfileCall("DB.S.LISTS"), errors.NoProfilableColumnsError),
        (ProfileCall("DB.S.T", float_precision="2.5"), errors.InvalidPrecisionError),
        (ProfileCall("DB.S.T", float_precision=""), errors.InvalidPrecisionError),
        (ProfileCall("T", float_precision="six"), errors.InvalidPrecisionError),
        (ProfileCall("DB.S.T", "WHERE missing = 1"), errors.InvalidFilterError),
        (ProfileCall("DB.S.T", "WHERE note > 3"), errors.InvalidFilterError),
        (ProfileCall("DB.S.T", BAD_ESCAPE_FILTER), errors.InvalidFilterError),
    ],
)
def test_invalid_call_raises_and_writes_nothing(profiler, tmp_path, call, error):
    with pytest.raises(error):
        profiler.profile_all([ProfileCall("DB.S.U"), call])
    assert not (tmp_path / "store").exists()


@pytest.mark.parametrize(
    "text",
    [
        "WHERE",
        " ",
        "id",
        "flag extra",
        "flag) OR (flag",
        "max(id) > 1",
        "flag; DROP TABLE t",
    ],
)
def test_filter_must_be_single_predicate(spark, text):
    with pytest.raises(errors.InvalidFilterError):
        filter_rows(make_mixed_type_df(spark), text)


@pytest.mark.parametrize(
    "text, rows",
    [
        (None, 6),
        ("", 6),
        ("qty > 10", 3),
        (" where\nqty > 10 -- large", 3),
        ("WHERE(flag)", 3),
        ("note <> 'where'", 4),
    ],
)
def test_filter_keeps_matching_rows(spark, text, rows):
    assert filter_rows(make_mixed_type_df(spark), text).count() == rows


def test_profile_allocates_run_id_stores_settings_and_logs_completion(
    spark, profiler, caplog
):
    profiler.store.append(profiles(spark, make_profile_row(41)))
    with caplog.at_level(logging.INFO, "table_parity"):
        result = profiler.profile(
            "db.s.t.ignored", "WHERE note = 'm'", "6", 0, "owner's check", NOON
        )
    assert (
        result.message
        == "Data profiling completed: db.s.t.ignored, 2 columns, RUN_ID: 42"
    )
    assert result.message in caplog.messages
    columns = (
        "table_name",
        "total_tbl_row_count",
        "table_filter",
        "float_precision",
        "job_name",
        "update_ts",
        "update_date",
    )
    expected = ("T", 2, "WHERE note = 'm'", 6, "owner's check", NOON, NOON.date())
    assert tuples(profiler.store.run(42).select(*columns)) == [expected] * 2
    assert tuples(profiler.store.run(41)) == [make_profile_row(41)]


def test_concurrent_calls_allocate_unique_run_ids_and_do_not_duplicate_profiles(
    spark, profiler
):
    profiler.store.append(profiles(spark, make_profile_row(0)))
    results = run_concurrently(
        spark,
        lambda run_id: profiler.profile("DB.S.U", run_id=run_id),
        [None] * 3 + [-7] * 3,
    )
    assert sorted(result.run_id for result in results) == [-7, -7, -7, 1, 2, 3]
    assert tuples(profiler.store.read().select("run_id")) == [
        (-7,),
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_session_catalog_table_profile_includes_defaults_and_nullability(spark, store):
    spark.sql(
        "CREATE TABLE parcels (id INT, kind STRING DEFAULT 'box', size INT) USING parquet"
    )
    spark.sql("INSERT INTO parcels (id) VALUES (1)")
    catalog_df = table(
        spark,
        CATALOG_COLUMNS_SCHEMA,
        ("SPARK_CATALOG", "DEFAULT", "PARCELS", "id", 1, "0", "NO", "NUMBER"),
    )
    assert (
        Profiler(store, catalog=catalog_df)
        .profile("spark_catalog.default.parcels")
        .run_id
        == 1
    )
    assert tuples(
        store.read().select("column_name", "column_default", "is_nullable")
    ) == [
        ("id", "0", "NO"),
        ("kind", "'box'", "YES"),
        ("size", None, "YES"),
    ]


def test_restart_skips_completed_profiles(spark, profiler):
    calls = [ProfileCall(path, run_id=1, now=NOON) for path in ("DB.S.T", "DB.S.U")]
    first_attempt = profiler.profile_remaining(calls)
    next(first_attempt)
    with pytest.raises(Stopped), stopping_before_write_to("store"):
        next(first_attempt)
    assert tuples(profiler.store.read().select("table_name").distinct()) == [("T",)]

    profiler.store.append(
        profiles(spark, make_unfinished_row(1, "DB.S.U", "left over"))
    )
    without_first_table = Profiler(
        profiler.store,
        Warehouse(spark, {"DB.S.U": make_mixed_type_df(spark).select("score")}),
    )
    assert [result.path for result in without_first_table.profile_remaining(calls)] == [
        "DB.S.U"
    ]
    assert tuples(profiler.store.read().select("column_name")) == [
        ("id",),
        ("note",),
        ("score",),
    ]


def test_queue_runs_in_order_and_continues_after_invalid_calls(spark, profiler):
    profiler.store.append(profiles(spark, make_profile_row(10)))
    queue_df = table(
        spark,
        CALLS_SCHEMA,
        (7, "nowhere", None, None, 50, None),
        (1, "DB.S.T", None, None, None, None),
        (2, "DB.S.T", "WHERE id > 2", None, 5, "first"),
        (3, "DB.S.T", "WHERE id / 0 > 1", None, 5, "fails on the rows"),
        (4, "db.s.t", "WHERE id > 9", None, 5, "second"),
        (5, "DB.S.U", "", "-1", 0, None),
        (6, "DB.S.GONE", None, None, None, None),
    )
    assert tuples(run_calls(profiler, queue_df, NOON)) == [
        (1, "done", 51, 6, "Data profiling completed: DB.S.T, 2 columns, RUN_ID: 51"),
        (2, "done", 5, 4, "Data profiling completed: DB.S.T, 2 columns, RUN_ID: 5"),
        (3, "bad_filter", None, None, None),
        (4, "done", 5, 0, "Data profiling completed: db.s.t, 2 columns, RUN_ID: 5"),
        (5, "done", 52, 6, "Data profiling completed: DB.S.U, 1 columns, RUN_ID: 52"),
        (6, "not_found", None, None, None),
        (7, "bad_path", None, None, None),
    ]
    assert tuples(
        profiler.store.read().groupBy("run_id", "job_name", "float_precision").count()
    ) == [
        (5, "second", 3, 2),
        (10, "job", 3, 1),
        (51, "", 3, 2),
        (52, "", -1, 1),
    ]


def test_invalid_like_pattern_or_profiling_failure_does_not_affect_other_calls(
    spark, profiler
):
    calls = [
        ("DB.S.T", None),
        ("DB.S.T", BAD_ESCAPE_FILTER),
        ("DB.S.BROKEN", None),
        ("DB.S.U", None),
    ]
    queue_df = table(
        spark,
        CALLS_SCHEMA,
        *[(call_id, *call, None, None, None) for call_id, call in enumerate(calls)],
    )
    results_df = run_calls(profiler, queue_df, NOON).select(
        "call_id", "status", "run_id"
    )
    assert tuples(results_df) == [
        (0, "done", 1),
        (1, "bad_filter", None),
        (2, "failed", None),
        (3, "done", 2),
    ]
    assert tuples(profiler.store.read().select("run_id", "table_name").distinct()) == [
        (1, "T"),
        (2, "U"),
    ]


def test_sample_queue_reports_filtered_row_counts(spark, data_dir):
    results = collect_by_key(profiling.run_profile_calls(spark, data_dir), "call_id")
    calls = collect_by_key(
        freight.read_table(spark, data_dir, "profile_calls"), "call_id"
    )
    assert results.keys() == calls.keys()
    assert {row["status"] for row in results.values()} == {
        "done",
        "bad_precision",
        "bad_path",
        "not_found",
        "bad_filter",
    }
    for call_id, call in calls.items():
        if results[call_id]["status"] == "done":
            source_table = freight.SOURCE_TABLES[
                ".".join(call["full_table_path"].upper().split(".")[:3])
            ]
            expected = (
                connect(data_dir)
                .sql(
                    f"SELECT count(*) FROM {source_table} {call['table_filter'] or ''}"
                )
                .fetchall()
            )
            assert expected == [(results[call_id]["row_count"],)]


def test_reconcile_accepts_any_table_names_and_compares_only_stored_profiles(
    spark, store, tmp_path
):
    source_df = make_mixed_type_df(spark).select("id", "qty")
    tables = {
        "DB.NEW.A_V2": source_df,
        "DB.OLD.A": source_df,
        "DB.NEW.B": source_df.filter("id > 1"),
        "DB.OLD.B": source_df.filter("id > 1"),
    }
    pairs = [("DB.NEW.A_V2", "DB.OLD.A"), ("db.new.b", "db.old.b")]
    timestamps = {"DB.NEW.A_V2": NOON, "DB.OLD.A": NOON + timedelta(minutes=5)}
    run = reconcile(
        Profiler(store, Warehouse(spark, tables)), pairs, clock=timestamps.get
    )
    assert tuples(
        run.summary.select("prod_table_name", "num_columns_checked", "percent_passed")
    ) == [
        ("A", 2, 100),
        ("B", 2, 100),
    ]
    assert (
        collect_by_key(run.summary, "prod_table_name")["A"][
            "prod_profile_gen_time_in_secs"
        ]
        == 300
    )
    assert sorted(run.comparison.inputFiles()) == sorted(store.read().inputFiles())


def test_cli_exit_code_indicates_whether_tables_match(spark, store, tmp_path, capsys):
    table_args = []
    for database, rows in (("QA_DB", [(1, 5), (2, 7)]), ("PROD_DB", [(1, 5), (2, 6)])):
        table(spark, "id int, batch int", *rows).write.parquet(str(tmp_path / database))
        table_args += ["--table", f"{database}.S.T", str(tmp_path / database)]

    def run_cli(*args: str) -> tuple[int, list[str]]:
        return (
            cli.main(["--store", store.folder.path, *args]),
            capsys.readouterr().out.splitlines(),
        )

    exit_code, lines = run_cli("reconcile", "QA_DB.S.T", "PROD_DB.S.T", *table_args)
    assert (exit_code, json.loads(lines[1])["column_name"]) == (
        cli.EXIT_TABLES_DIFFER,
        "batch",
    )
    assert (
        run_cli(
            "reconcile", "QA_DB.S.T", "PROD_DB.S.T", "--filter", "id = 1", *table_args
        )[0]
        == 0
    )
    assert run_cli("profile", "QA_DB.S.T", *table_args) == (
        0,
        ["Data profiling completed: QA_DB.S.T, 2 columns, RUN_ID: 3"],
    )
    assert run_cli("profile", "S.T") == (cli.EXIT_REQUEST_ERROR, [])
    run_cli("mute", "batch")
    assert [
        json.loads(line)["percent_passed"] for line in run_cli("report", "1")[1]
    ] == [100]
    run_cli(
        "compact",
        str(tmp_path / "archive"),
        str(tmp_path / "quarantine"),
        "--keep",
        "1",
    )
    assert {row["run_id"] for row in collect_dicts(store.read())} == {2, 3}
    assert run_cli("publish", str(tmp_path / "dashboard")) == (0, [])


def test_row_count_requires_no_extra_scan(spark, store):
    tables = {
        f"DB.S.T{n}": spark.range(n).selectExpr("id", "string(id % 9) AS word")
        for n in (4000, 6000)
    }
    with counting_cost(spark) as cost:
        Profiler(store, Warehouse(spark, tables)).profile_all(
            ProfileCall(path, run_id=1) for path in tables
        )
    assert 10_000 <= cost.rows_read < 2.1 * 10_000


def test_large_table_plan_handles_empty_tables_nulls_and_duplicates(
    spark, store, as_if_huge
):
    rows_by_table = {
        "EMPTY": [],
        "NULLS": [(None, None)] * 5,
        "FEW": [(1, "")],
        "TWICE": [(1, "a"), (8, None), (None, "")] * 2,
    }
    tables = {
        name: table(spark, "id int, word string", *rows)
        for name, rows in rows_by_table.items()
    }
    tables_by_path = {f"DB.S.{name}": df for name, df in tables.items()}
    Profiler(store, Warehouse(spark, tables_by_path)).profile_all(
        ProfileCall(path, run_id=1) for path in tables_by_path
    )
    fields = ["table_name", "column_name", *METRIC_FIELDS]
    assert tuples(store.read().select(fields)) == tuples(
        measure_tables(tables).select(fields)
    )
    id_metrics_df = (
        store.read()
        .filter("column_name = 'id'")
        .select("table_name", "total_tbl_row_count", "median_value")
    )
    assert tuples(id_metrics_df) == [
        ("EMPTY", 0, 0),
        ("FEW", 1, 1),
        ("NULLS", 5, 0),
        ("TWICE", 6, 4.5),
    ]
