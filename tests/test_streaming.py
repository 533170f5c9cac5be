"""Tests for streaming job state across micro-batches and recovery from mid-batch failures."""

import json
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from table_parity.operators.metrics import measure_columns
from table_parity.schemas import METRIC_DOCUMENTS_SCHEMA, PROFILE_SCHEMA
from table_parity.streaming.profiles import DailyCounts, RunningProfile
from table_parity.streaming.reconcile import OpenBreaks, SliceStatus
from table_parity.streaming.store import StreamingScorecard, MetricMerger
from tests.faults import stopping_before_write_to
from tests.samples import (
    NOON,
    make_metric_document,
    make_mixed_type_df,
    profiles,
    make_profile_row,
    table,
    tuples,
    make_unfinished_row,
)


class FileStreamSource:
    """A Parquet directory that tests append rows to and jobs read as a stream."""

    def __init__(self, spark, path, schema):
        self.spark = spark
        self.path = str(path)
        self.schema = table(spark, schema).schema
        path.mkdir()

    def add(self, *rows):
        self.add_table(table(self.spark, self.schema, *rows))

    def add_table(self, df):
        df.write.mode("append").parquet(self.path)

    @property
    def stream(self):
        return self.spark.readStream.schema(self.schema).parquet(self.path)


def run_available_batches(job, *sources, stopped_before=None):
    """Run ``job`` on all available input, first injecting a failure before the ``stopped_before`` write if given."""
    if stopped_before:
        with pytest.raises(
            StreamingQueryException, match="Stopped"
        ), stopping_before_write_to(stopped_before):
            run_available_batches(job, *sources)
    job.start(*[source.stream for source in sources]).awaitTermination()


def test_running_profile_matches_batch_profile_after_each_micro_batch(spark, tmp_path):
    input_df = make_mixed_type_df(spark)
    source = FileStreamSource(spark, tmp_path / "in", input_df.schema)
    job = RunningProfile(spark, str(tmp_path / "job"), input_df.schema)
    assert tuples(job.read()) == tuples(
        measure_columns(input_df.filter("false")).select(job.read().columns)
    )
    for batch_filter, cumulative_filter, failure_point in (
        ("id > 3", "id > 3", None),
        ("id <= 3", "true", "totals"),
    ):
        source.add_table(input_df.filter(batch_filter))
        run_available_batches(job, source, stopped_before=failure_point)
        assert tuples(job.read()) == tuples(
            measure_columns(input_df.filter(cumulative_filter)).select(
                job.read().columns
            )
        )
    job.write_batch(input_df, 1)
    assert job.read().first().total_tbl_row_count == 6


def test_late_rows_update_counts_for_their_event_date(spark, tmp_path):
    day = timedelta(days=1)
    source = FileStreamSource(
        spark, tmp_path / "in", "picked timestamp, loaded timestamp, s string"
    )
    job = DailyCounts(spark, str(tmp_path / "job"), "picked", "loaded")
    source.add((NOON, NOON + day, "a"), (NOON + timedelta(hours=12), NOON + day, "a"))
    run_available_batches(job, source)
    source.add(
        (NOON, NOON + 90 * day, "a"),
        (NOON, NOON + day + timedelta(microseconds=1), None),
        (None, NOON, "b"),
    )
    run_available_batches(job, source, stopped_before="counts")
    assert tuples(job.read().filter("column_name = 's'").drop("column_name")) == [
        (None, 1, 0, 0, 1),
        (date(2024, 3, 10), 3, 2, 1, 1),
        (date(2024, 3, 11), 1, 0, 0, 1),
    ]


def test_slice_matches_after_lagging_stream_catches_up(spark, tmp_path):
    qa, prod = (
        FileStreamSource(spark, tmp_path / side, "day int, x double")
        for side in ("qa", "prod")
    )
    job = SliceStatus(spark, str(tmp_path / "job"), qa.schema["day"])
    qa.add((1, 1.0), (None, 2.0))
    run_available_batches(job, qa, prod)
    assert tuples(job.read()) == [
        (None, 1, 0, 2, "rows_differ"),
        (1, 1, 0, 2, "rows_differ"),
    ]
    prod.add((1, 1.0001), (None, 2.5))
    run_available_batches(job, qa, prod, stopped_before="table")
    assert tuples(job.read()) == [
        (None, 1, 1, 1, "values_differ"),
        (1, 1, 1, 0, "match"),
    ]


def test_reconciliation_break_is_resolved_and_reopened(spark, tmp_path):
    qa, prod = (
        FileStreamSource(spark, tmp_path / side, "id bigint, s string")
        for side in ("qa", "prod")
    )
    job = OpenBreaks(spark, str(tmp_path / "job"), qa.schema["id"])
    original_conf = spark.conf.getAll
    qa.add((1, "a"), (2, "b"))
    run_available_batches(job, qa, prod)
    assert tuples(job.read()) == [(1, "only_qa", 1, 0), (2, "only_qa", 1, 0)]
    prod.add((1, "a"), (2, "B"))
    run_available_batches(job, qa, prod, stopped_before="table")
    assert tuples(job.read()) == [(2, "values_differ", 1, 1)]
    prod.add((1, "a"), (3, "c"))
    run_available_batches(job, qa, prod)
    assert tuples(job.read()) == [
        (1, "count_differs", 1, 2),
        (2, "values_differ", 1, 1),
        (3, "only_prod", 0, 1),
    ]
    assert spark.conf.getAll == original_conf


def test_batch_rewrites_only_affected_key_ranges(spark, tmp_path):
    schema = "id bigint, issue string, qa_rows bigint, prod_rows bigint"
    job = OpenBreaks(
        spark, str(tmp_path), table(spark, schema).schema["id"], key_range=100
    )
    job.write_batch(table(spark, schema, (1, "only_qa", 1, 0)), 0)
    original_files = job.read().inputFiles()
    job.write_batch(table(spark, schema, (500, "only_qa", 1, 0)), 1)
    assert set(original_files) < set(job.read().inputFiles())
    job.write_batch(table(spark, schema, (500, None, 1, 1)), 2)
    assert job.read().inputFiles() == original_files


def test_unmatched_scorecard_row_is_replaced_when_prod_profile_arrives(
    spark, store, tmp_path
):
    source = FileStreamSource(spark, tmp_path / "in", PROFILE_SCHEMA)
    job = StreamingScorecard(store, str(tmp_path / "job"))
    source.add(make_profile_row(1), make_profile_row(2))
    run_available_batches(job, source)
    assert tuples(job.read().select("run_id", "prod_table_name")) == [
        (1, None),
        (2, None),
    ]
    source.add(make_profile_row(1, "PROD_DB.S.T"))
    run_available_batches(job, source, stopped_before="scorecard")
    assert tuples(
        job.read().select("run_id", "prod_table_name", "num_columns_checked")
    ) == [(1, "T", 1), (2, None, 1)]
    assert store.read().count() == 3


def test_out_of_order_document_does_not_overwrite_newer_metrics(spark, store, tmp_path):
    def make_hash_document(doc_id: int, columns: str, minute: int) -> tuple:
        payload = {
            "TABLES": {"T": {column: [{"HASH_AGG": str(doc_id)}] for column in columns}}
        }
        return make_metric_document(
            doc_id, json.dumps(payload), produced_at=NOON + timedelta(minutes=minute)
        )

    store.append(
        profiles(spark, *[make_unfinished_row(column=column) for column in "ABC"])
    )
    source = FileStreamSource(spark, tmp_path / "in", METRIC_DOCUMENTS_SCHEMA)
    job = MetricMerger(store, str(tmp_path / "job"))
    truncated_document = make_metric_document(
        7, '{"TABLES":'
    )  # Synthetic malformed JSON.
    source.add(make_hash_document(2, "AB", minute=5), truncated_document)
    run_available_batches(job, source)
    rows_after_first_merge = tuples(store.read().filter("column_name = 'A'"))
    source.add(
        make_hash_document(9, "AC", minute=1),
        make_hash_document(3, "B", minute=5),
        make_hash_document(2, "AB", minute=5),
        truncated_document,
    )
    run_available_batches(job, source, stopped_before="merged")
    assert tuples(store.read().select("column_name", "hash_agg")) == [
        ("A", "2"),
        ("B", "3"),
        ("C", "9"),
    ]
    assert tuples(store.read().filter("column_name = 'A'")) == rows_after_first_merge
    assert tuples(job.quarantined()) == [truncated_document]
