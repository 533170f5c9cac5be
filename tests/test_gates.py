"""Tests for the quality gates: signing off rebuilt tables and validating loads against a baseline profile."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from table_parity import (
    Profiler,
    ScreenedLoad,
    Warehouse,
    cli,
    read_published,
    sign_off,
)
from tests.faults import Stopped, stopping_before_write_to
from tests.samples import (
    INF,
    NAN,
    NOON,
    make_mixed_type_df,
    collect_dicts,
    table,
    tuples,
)

LOAD_SCHEMA = "id bigint, price decimal(30,8), x double, y float, seen timestamp, day date, `odd.name` string, row int"
BARCODE = 10**17 + 1
MICRO = timedelta(microseconds=1)


def test_sign_off_publishes_only_tables_that_pass_strict_comparison(
    spark, store, tmp_path
):
    source_df = make_mixed_type_df(spark).drop("score")
    target_path = str(tmp_path / "published")
    empty_df = source_df.limit(0)
    tables = {
        "DB.OLD.T": source_df,
        "DB.NEW.SAME": source_df,
        "DB.NEW.EMPTY": empty_df,
        "DB.OLD.EMPTY": empty_df,
    }
    profiler = Profiler(store, Warehouse(spark, tables))
    with pytest.raises(Stopped), stopping_before_write_to("published"):
        sign_off(profiler, "DB.NEW.SAME", "DB.OLD.T", target_path)
    with pytest.raises(LookupError):
        read_published(spark, target_path)
    assert sign_off(profiler, "DB.NEW.SAME", "DB.OLD.T", target_path).passed
    failed_result = sign_off(profiler, "DB.NEW.EMPTY", "DB.OLD.EMPTY", target_path)
    assert (
        not failed_result.passed and store.run(failed_result.run.run_id).count() == 12
    )
    assert tuples(read_published(spark, target_path)) == tuples(source_df)


def test_dropped_column_fails_reconcile_command_only_in_strict_mode(
    spark, store, tmp_path
):
    source_df = table(spark, "id int, last int", (1, 5))
    table_args = []
    output_lines = []
    for database, df in (("QA_DB", source_df.drop("last")), ("PROD_DB", source_df)):
        df.write.parquet(str(tmp_path / database))
        table_args += ["--table", f"{database}.S.T", str(tmp_path / database)]
    command = [
        "--store",
        store.folder.path,
        "reconcile",
        "QA_DB.S.T",
        "PROD_DB.S.T",
        *table_args,
    ]
    assert cli.main(command, spark, lambda _: None) == 0
    assert (
        cli.main([*command, "--strict"], spark, output_lines.append)
        == cli.EXIT_TABLES_DIFFER
    )
    summary, failure = map(json.loads, output_lines)
    assert (
        summary["num_prod_only"],
        failure["qa_column_name"],
        failure["prod_column_name"],
    ) == (1, None, "last")


def test_load_validation_checks_bounds_at_full_precision(spark, store, tmp_path):
    price = Decimal("1234567890123456789012.00000001")
    day = date(2024, 1, 1)
    reference_rows = [
        (1, -price, 0.0, 0.1, NOON, day, "a", None),
        (BARCODE, price, NAN, 0.7, NOON + MICRO, day, "b", None),
    ]
    reference_df = table(spark, LOAD_SCHEMA, *reference_rows)
    baseline = store.run(
        Profiler(store, Warehouse(spark, {"DB.S.T": reference_df}))
        .profile("DB.S.T")
        .run_id
    )
    valid_row = (2, Decimal(0), -0.0, 0.7, NOON, day, "zzz", 5)
    above_max_row = (
        BARCODE + 1,
        Decimal("1234567890123456789012.00000002"),
        INF,
        NAN,
        NOON + 2 * MICRO,
        None,
        "a",
        None,
    )
    below_min_row = (
        0,
        Decimal(0),
        -1e-300,
        0.09999999,
        NOON - MICRO,
        day - timedelta(1),
        None,
        None,
    )

    load = ScreenedLoad.screen(
        table(spark, LOAD_SCHEMA, valid_row, valid_row, above_max_row, below_min_row),
        baseline,
        str(tmp_path / "load"),
    )
    assert load.accepted.schema == reference_df.schema and tuples(
        load.accepted
    ) == tuples(table(spark, LOAD_SCHEMA, valid_row, valid_row))
    assert {
        row["row"]["id"]: dict(map(dict.values, row["issues"]))
        for row in collect_dicts(load.quarantined)
    } == {
        BARCODE
        + 1: {
            "id": "above",
            "price": "above",
            "y": "above",
            "seen": "above",
            "day": "null",
        },
        0: {
            "id": "below",
            "x": "below",
            "y": "below",
            "seen": "below",
            "day": "below",
            "odd.name": "null",
        },
    }
    for name, df in (("itself", reference_df), ("nothing", reference_df.limit(0))):
        assert ScreenedLoad.screen(
            df, baseline, str(tmp_path / name)
        ).quarantined.isEmpty()
