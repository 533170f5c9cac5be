"""Tests for the history and catalog jobs, using small profile datasets that can be verified by hand."""

from decimal import Decimal

from table_parity.operators import catalog, history, receipts
from table_parity.schemas import CATALOG_COLUMNS_SCHEMA, CATALOG_TABLES_SCHEMA
from tests.samples import profiles, make_profile_row, table, tuples, make_unfinished_row

PROD_TABLE = "PROD_DB.S.T"


def run(run_id: int, **qa_overrides) -> list[tuple]:
    """Return the QA and prod profile rows for a single-column run."""
    return [
        make_profile_row(run_id, **qa_overrides),
        make_profile_row(run_id, PROD_TABLE),
    ]


def test_failure_streak_spans_muted_runs_and_ends_at_next_pass(spark):
    hash_mismatch = {"hash_agg": "other"}
    runs = [
        run(1, **hash_mismatch),
        run(2),
        run(3, **hash_mismatch),
        run(4, is_active="NO"),
        run(5, column="a", **hash_mismatch) * 2,
    ]
    profiles_df = profiles(spark, *[row for rows in runs for row in rows])
    assert tuples(history.failure_streaks(profiles_df).drop("qa_table_path")) == [
        ("A", 1, 1, 1, 2, False),
        ("A", 3, 5, 2, None, True),
    ]
    score_delta = Decimal("-7.692308")
    assert tuples(
        history.score_trend(profiles_df).select(
            "run_id", "previous_run_id", "score_change", "best_so_far"
        )
    ) == [
        (1, None, None, 100 + score_delta),
        (2, 1, -score_delta, 100),
        (3, 2, score_delta, 100),
        (5, 3, 0, 100),
    ]


def test_drift_compares_only_profiles_with_same_settings(spark):
    latest_row = make_profile_row(
        4, null_count_percent=Decimal("1e-10"), total_tbl_row_count=None, hash_agg=None
    )
    profiles_df = profiles(
        spark,
        make_profile_row(1),
        make_profile_row(1),
        make_profile_row(2, table_filter="WHERE x"),
        make_unfinished_row(3),
        latest_row,
    )
    assert tuples(history.profile_drift(profiles_df)) == [
        ("QA_DB.S.T", "A", 4, 1, None, 0, Decimal("1e-10"), 0, True)
    ]


def test_restored_column_is_reported_as_dropped_then_added(spark):
    profiles_df = profiles(
        spark,
        make_profile_row(1),
        make_profile_row(2, column="B"),
        make_unfinished_row(3),
        make_profile_row(3, column="B", column_default="0"),
    )
    assert tuples(history.schema_change_history(profiles_df).drop("table_path")) == [
        (2, "A", "dropped", 1, "NUMBER", None),
        (2, "B", "added", 1, None, "NUMBER"),
        (3, "A", "added", 2, None, "NUMBER"),
        (3, "B", "column_default", 2, None, "0"),
    ]


def test_any_single_audit_failure_makes_run_incomparable(spark):
    invalid_rows = [
        make_profile_row(2),
        *run(3),
        make_profile_row(3),
        make_unfinished_row(4),
        make_profile_row(4, PROD_TABLE),
        *run(5, table_filter=" "),
    ]
    profiles_df = profiles(
        spark, *run(1, table_filter=None), *invalid_rows, *run(6, float_precision=6)
    )
    assert tuples(receipts.audit_runs(profiles_df)) == [
        (1, 1, 1, 0, 0, False, False, True),
        (2, 1, 0, 0, 0, False, False, False),
        (3, 1, 1, 0, 1, False, False, False),
        (4, 1, 1, 1, 0, False, False, False),
        (5, 1, 1, 0, 0, True, False, False),
        (6, 1, 1, 0, 0, False, True, False),
    ]


def test_migration_status_uses_latest_finished_run(spark):
    tables = [
        ("PROD_DB", "S", name, "BASE TABLE") for name in ("T", "ALONE", "NEW")
    ] + [("PROD_DB", "S", "V", "VIEW")]
    rows = [
        *run(1, hash_agg="other"),
        *run(2),
        make_unfinished_row(3),
        make_profile_row(3, PROD_TABLE),
        make_profile_row(4, "PROD_DB.S.ALONE"),
    ]
    status_df = catalog.migration_status(
        table(spark, CATALOG_TABLES_SCHEMA, *tables), profiles(spark, *rows)
    )
    assert tuples(status_df.drop("table_catalog", "table_schema")) == [
        ("ALONE", "not_compared", 0, None, None),
        ("NEW", "never_profiled", 0, None, None),
        ("T", "passing", 2, 2, 0),
    ]


def test_schema_diff_compares_qa_table_with_each_same_named_table(spark):
    def make_column_row(path: str, name: str, default: str | None = None) -> tuple:
        return *path.split("."), name, 1, default, "YES", "TEXT"

    catalog_rows = [
        make_column_row("QA_DB.S.T", "a"),
        make_column_row(PROD_TABLE, "A", "''"),
        make_column_row("MART_DB.S.T", "B"),
        make_column_row("QA_DB.S.UNPAIRED", "A"),
        make_column_row("PROD_DB.OTHER.T", "A"),
    ]
    diff_df = catalog.catalog_schema_diff(
        table(spark, CATALOG_COLUMNS_SCHEMA, *catalog_rows)
    )
    assert tuples(diff_df.drop("table_schema", "table_name")) == [
        ("MART_DB", "A", "only_qa", "TEXT", None),
        ("MART_DB", "B", "only_prod", None, "TEXT"),
        ("PROD_DB", "A", "column_default", None, "''"),
    ]
