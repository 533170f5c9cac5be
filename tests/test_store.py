"""Tests for the atomicity and idempotency of the profile store and the jobs that modify it."""

import json
from datetime import timedelta
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from table_parity.errors import ConcurrentWriteError, SchemaMismatchError
from table_parity.operators.summary import score_profiles
from table_parity.sources.folders import StorageDirectory
from table_parity.sources.published import MANIFEST_FILE
from table_parity.sources.store import ProfileStore
from table_parity.workflows import maintenance
from table_parity.workflows.dashboard import Dashboard
from tests.faults import Stopped, stopping_before_write_to
from tests.samples import (
    NOON,
    collect_by_key,
    make_metric_document,
    documents,
    sort_rows,
    profiles,
    make_profile_row,
    tuples,
    make_unfinished_row,
)

PROD_TABLE = "PROD_DB.S.T"


def test_setup_is_idempotent(spark, store):
    history_df = profiles(
        spark, make_profile_row(), make_profile_row(), make_profile_row(path=PROD_TABLE)
    )
    store.setup(history_df)
    store.append(profiles(spark, make_profile_row(2)))
    store.setup(history_df)
    assert tuples(store.read()) == sort_rows(
        [
            make_profile_row(),
            make_profile_row(),
            make_profile_row(path=PROD_TABLE),
            make_profile_row(2),
        ]
    )


def test_views_persist_across_sessions_and_reflect_writes_from_any_session(
    spark, store
):
    ProfileStore(spark.newSession(), store.folder.path).setup()
    assert spark.table("table_summary_vw").isEmpty()
    writer_session = spark.newSession()
    ProfileStore(writer_session, store.folder.path).append(
        profiles(writer_session, make_profile_row(4), make_profile_row(4, PROD_TABLE))
    )
    assert (
        spark.sql(
            "SELECT percent_passed FROM table_summary_vw WHERE run_id = :run",
            {"run": 4},
        ).first()[0]
        == 100
    )
    store.append(profiles(spark, make_profile_row(5000)))
    assert [
        spark.table(view).count()
        for view in ("qa_tables_vw", "prod_tables_vw", "column_compare_vw")
    ] == [2, 1, 2]
    assert tuples(spark.table("table_summary_vw")) == tuples(
        score_profiles(store.read())
    )


def test_store_does_not_update_views_owned_by_another_store(spark, store, tmp_path):
    store.setup()
    ProfileStore(spark, str(tmp_path / "other")).setup()
    store.append(profiles(spark, make_profile_row()))
    assert spark.table("data_profile").isEmpty()


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.drop("hash_agg"),
        lambda df: df.withColumn("extra", F.lit(1)),
        lambda df: df.withColumn("run_id", F.col("run_id").cast("string")),
    ],
)
def test_append_rejects_schema_mismatch(spark, store, damage):
    with pytest.raises(SchemaMismatchError):
        store.append(damage(profiles(spark, make_profile_row())))
    assert store.read().isEmpty()


def test_failed_write_leaves_store_unchanged(spark, store):
    store.append(profiles(spark, make_profile_row()))
    profiles_df = profiles(spark, *[make_profile_row(column=name) for name in "ABCDEF"])
    failing_df = profiles_df.withColumn(
        "hash_agg", F.expr("IF(column_name = 'F', raise_error('lost'), 'new')")
    )
    with pytest.raises(PySparkException):
        store.replace_profiles([(1, "QA_DB", "S", "T")], failing_df)
    assert tuples(store.read()) == [make_profile_row()]


def test_read_snapshot_is_isolated_from_later_writes(spark, store):
    store.append(profiles(spark, make_profile_row()))
    snapshot_df = store.read()
    maintenance.mute_columns(store, ["a"])
    assert tuples(snapshot_df) == [make_profile_row()]
    assert tuples(store.read()) == [make_profile_row(is_active="NO")]


def test_update_rewrites_only_affected_partitions(spark, tmp_path):
    store = ProfileStore(spark, str(tmp_path / "a folder with 100% {odd}+name"))
    store.setup(profiles(spark, make_profile_row(1)))
    original_locations = store.locations()
    store.append(
        profiles(spark, make_profile_row(2000), make_profile_row(2000, PROD_TABLE))
    )
    store.replace_profiles(
        [(2000, "QA_DB", "S", "T")], profiles(spark, make_profile_row(2000, column="B"))
    )
    assert set(original_locations) < set(store.locations())
    expected = sort_rows(
        [
            make_profile_row(1),
            make_profile_row(2000, PROD_TABLE),
            make_profile_row(2000, column="B"),
        ]
    )
    assert tuples(store.read()) == tuples(spark.table("data_profile")) == expected


def test_repeated_appends_keep_file_count_and_manifest_size_constant(
    spark, store, tmp_path
):
    sizes = set()
    for run_id in range(6):
        store.append(profiles(spark, make_profile_row(run_id)))
        sizes.add(
            (
                len(store.read().inputFiles()),
                Path(tmp_path, "store", MANIFEST_FILE).stat().st_size,
            )
        )
    assert len(sizes) == 1 and store.read().count() == 6


def test_sparse_run_ids_create_few_partitions(spark, store):
    store.append(
        profiles(spark, *[make_profile_row(run_id * 10**7) for run_id in range(40)])
    )
    assert len(store.locations()) <= 2


def test_write_conflict_raises_without_data_loss(spark, store):
    def transform_with_concurrent_append(df):
        store.append(profiles(spark, make_profile_row(2)))
        return df.filter("false")

    with pytest.raises(ConcurrentWriteError):
        store.rewrite(transform_with_concurrent_append)
    assert tuples(store.read()) == [make_profile_row(2)]


def test_publish_fails_when_source_is_missing_or_target_directory_exists(
    spark, tmp_path
):
    directory = StorageDirectory(spark, str(tmp_path))
    with pytest.raises(Py4JJavaError):
        directory.publish(directory.new_location(), "target")
    (tmp_path / "taken").mkdir()
    with pytest.raises(FileExistsError):
        directory.publish(directory.new_location(), "taken")


def test_mute_updates_only_active_flag_of_specified_qa_columns(spark, store):
    unchanged_rows = [
        make_profile_row(path=PROD_TABLE, column="LOAD_TS"),
        make_profile_row(column="LOAD_TS "),
        make_profile_row(column="B", is_active="no"),
    ]
    store.append(
        profiles(
            spark,
            *unchanged_rows,
            *[make_profile_row(column="load_ts")] * 2,
            make_profile_row(2, column="LOAD_TS", is_active=None)
        )
    )
    muted_rows = [
        *[make_profile_row(column="load_ts", is_active="NO")] * 2,
        make_profile_row(2, column="LOAD_TS", is_active="NO"),
    ]
    for _ in range(2):
        maintenance.mute_columns(store, ["Load_Ts"])
        assert tuples(store.read()) == sort_rows(unchanged_rows + muted_rows)


def test_merge_updates_only_matching_run_and_inserts_nothing(spark, store):
    def make_payload(column: str, fingerprint: str) -> str:
        return json.dumps({"TABLES": {"T": {column: [{"HASH_AGG": fingerprint}]}}})

    store.append(profiles(spark, make_profile_row(2000)))
    (other_run_location,) = store.locations()
    store.append(
        profiles(
            spark,
            make_unfinished_row(),
            make_unfinished_row(),
            make_profile_row(2),
            make_profile_row(column="B", is_active="NO"),
        )
    )
    documents_df = documents(
        spark,
        make_metric_document(
            9, make_payload("A", "older"), produced_at=NOON - timedelta(seconds=1)
        ),
        make_metric_document(2, make_payload("A", "lesser id")),
        make_metric_document(3, make_payload("A", "latest")),
        make_metric_document(4, make_payload("B", "muted")),
        make_metric_document(5, make_payload("UNKNOWN", "not inserted")),
    )
    maintenance.merge_documents(store, documents_df, NOON)
    rows_after_first_merge = tuples(store.read())
    assert tuples(
        store.read().select(
            "run_id",
            "hash_agg",
            "null_count",
            "is_active",
            "job_name",
            "float_precision",
        )
    ) == [
        (1, "latest", None, "YES", "", 3),
        (1, "latest", None, "YES", "", 3),
        (1, "muted", None, "NO", "", 3),
        (2, "17", 0, "YES", "job", 3),
        (2000, "17", 0, "YES", "job", 3),
    ]
    maintenance.merge_documents(store, documents_df, NOON)
    assert tuples(store.read()) == rows_after_first_merge
    assert other_run_location in store.locations()


def test_compaction_is_idempotent_and_loses_no_rows_when_interrupted(
    spark, store, tmp_path
):
    stores = {"store": store} | {
        name: ProfileStore(spark, str(tmp_path / name))
        for name in ("archive", "quarantine")
    }
    expired_rows = [make_profile_row(1), make_profile_row(1, PROD_TABLE)]
    incomplete_rows = [make_profile_row(9), make_unfinished_row(9, column="B")]
    retained_rows = [
        make_profile_row(2),
        make_profile_row(2, "PROD_DB.S.RARE"),
        *[
            make_profile_row(run_id, path)
            for run_id in (3, 4)
            for path in (PROD_TABLE, "QA_DB.S.T")
        ],
    ]
    store.append(
        profiles(spark, *expired_rows, *expired_rows, *incomplete_rows, *retained_rows)
    )

    with pytest.raises(Stopped), stopping_before_write_to(store.folder.path):
        maintenance.compact_store(**stores, kept_runs=2)
    assert store.read().count() == 12
    for _ in range(2):
        maintenance.compact_store(**stores, kept_runs=2)
        assert [tuples(target.read()) for target in stores.values()] == [
            sort_rows(retained_rows),
            sort_rows(expired_rows),
            sort_rows(incomplete_rows),
        ]


def test_dashboard_publish_replaces_reports_atomically(spark, tmp_path):
    dashboard = Dashboard(spark, str(tmp_path / "dashboard"))
    with pytest.raises(LookupError):
        dashboard.reports()
    dashboard.publish(
        profiles(
            spark,
            make_profile_row(),
            make_profile_row(path=PROD_TABLE),
            make_profile_row(2),
            make_profile_row(3, PROD_TABLE),
        )
    )
    with pytest.raises(Stopped), stopping_before_write_to("dashboard"):
        dashboard.publish(profiles(spark, make_profile_row(4)))
    counts = collect_by_key(dashboard.row_counts(), "run_id", "report")
    assert len(counts) == 14
    assert {name: report.count() for name, report in dashboard.reports(1).items()} == {
        name: row["n_rows"] for (run_id, name), row in counts.items() if run_id == 1
    }
    assert [counts[1, name]["n_rows"] for name in dashboard.reports()] == [
        1,
        5,
        1,
        0,
        1,
        0,
        2,
    ]
