"""Tests for the physical plan properties that determine whether the jobs scale to very large tables."""

import re
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from table_parity import limits, runtime
from table_parity.operators import compare, differences, locate, metrics
from table_parity.operators.cells import Sheet
from table_parity.operators.codes import encode_cells
from table_parity.operators.joins import (
    join_aggregated,
    join_lookup,
    join_prefiltered,
    join_skewed,
    sort_with_tiebreaker,
)
from table_parity.operators.pairs import pair_sheet
from table_parity.operators.profile import filter_rows
from table_parity.operators.series import with_preceding_aggregates
from table_parity.operators.totals import count_values
from table_parity.plans import drilling, freight, scoring, steps, upkeep
from table_parity.schemas import COLUMN_KEY
from table_parity.workflows import incremental
from tests.samples import profiles, make_profile_row, tuples

# The JVM does not JIT-compile methods whose bytecode exceeds this size, so they run many times slower.
JIT_LIMIT_BYTES = 8000


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def get_scanned_columns(df: DataFrame) -> list[str]:
    """Return the scanned column names, with one entry per scan that reads the column."""
    return [
        name
        for schema in re.findall(r"ReadSchema: struct(.*)", explain_plan(df))
        for name in re.findall(r"(\w+):", schema)
    ]


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition of ``df``."""
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def max_codegen_method_size(df: DataFrame) -> int:
    """Return the bytecode size, in bytes, of the largest method Spark generates for ``df``."""
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", explain_plan(df, "codegen")))
    )


@pytest.fixture
def without_adaptive_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.mark.parametrize(
    "name, scans", [("prod_shipments", 2), ("account_features", 3)]
)
def test_each_column_is_scanned_twice_regardless_of_table_width(
    spark, data_dir, name, scans
):
    metrics_df = metrics.measure_columns(freight.read_table(spark, data_dir, name))
    assert explain_plan(metrics_df).count("ReadSchema") == scans
    assert set(Counter(get_scanned_columns(metrics_df)).values()) == {2}
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", explain_plan(metrics_df))


def test_filter_is_pushed_down_to_every_scan_and_skipped_columns_are_pruned(
    spark, data_dir
):
    metrics_df = metrics.measure_columns(
        filter_rows(
            freight.read_table(spark, data_dir, "prod_shipments"),
            freight.SETTLED_FILTER,
        )
    )
    assert explain_plan(metrics_df).count(
        "LessThan(ship_date,2024-06-01)"
    ) == explain_plan(metrics_df).count("ReadSchema")
    assert not {"handling", "dest", "seal"} & set(get_scanned_columns(metrics_df))


def test_single_check_scans_only_required_columns(spark, data_dir):
    scanned = set(get_scanned_columns(steps.null_count_test(spark, data_dir)))
    assert scanned == {
        "run_id",
        "table_database",
        "table_schema",
        "table_name",
        "column_name",
        "is_active",
        "null_count",
    }


def test_count_and_context_steps_prune_unused_columns(spark, data_dir):
    assert get_scanned_columns(steps.row_count(spark, data_dir)) == []
    assert "min(" not in explain_plan(steps.null_count(spark, data_dir))
    keys = {*COLUMN_KEY, "is_active", "job_name"}
    context = {"total_tbl_row_count", "float_precision", "table_filter"}
    assert set(
        get_scanned_columns(steps.summary_profile_lag(spark, data_dir))
    ) == keys | {"update_ts"}
    assert (
        set(get_scanned_columns(steps.summary_prod_context(spark, data_dir)))
        == keys | context
    )


def test_identical_tables_do_not_shuffle_strings_or_fine_grained_ranges(
    spark, data_dir, monkeypatch
):
    shipments_df = freight.read_table(spark, data_dir, "prod_shipments")
    pair = pair_sheet(shipments_df, shipments_df)
    captured_dfs = []
    for module in (differences, locate):
        monkeypatch.setattr(
            module,
            "checkpointed",
            lambda df: captured_dfs.append(df) or runtime.checkpointed(df),
        )
    results = [
        differences.cell_differences(pair, "shipment_id", "loaded_at").where(
            "issue = 'changed'"
        ),
        differences.value_frequency_diff(pair),
        locate.mismatch_ranges(pair, "shipment_id"),
    ]
    assert [result.collect() for result in results] == [[]] * 3
    for df in captured_dfs:
        shuffle_inputs = " ".join(
            re.findall(r"\) Exchange\nInput .*", explain_plan(df))
        )
        assert shuffle_inputs and not re.search(
            rf"as_string|\b{pair.column('note').field}#", shuffle_inputs
        )
    assert ", 4096)" in explain_plan(captured_dfs[-1]) and ", 16)" not in explain_plan(
        captured_dfs[-1]
    )


def test_pairs_with_same_column_name_are_distributed_across_partitions(spark):
    session = spark.newSession()
    for name, value in (
        ("autoBroadcastJoinThreshold", "-1"),
        ("adaptive.advisoryPartitionSizeInBytes", "1g"),
    ):
        session.conf.set(f"spark.sql.{name}", value)
    base_df = profiles(
        session, make_profile_row(), make_profile_row(path="PROD_DB.S.T")
    )
    profiles_df = base_df.withColumn(
        "table_name", F.explode(F.expr("transform(sequence(1, 3000), n -> string(n))"))
    )
    for comparison_df in (
        compare.compare_columns(profiles_df),
        compare.compare_distinct(profiles_df),
    ):
        partition_sizes = [
            row["count"]
            for row in comparison_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 3000**2 and max(partition_sizes) < 0.3 * 3000**2


def test_prefiltered_join_keeps_all_matches_when_keys_exceed_broadcast_limit(
    spark, as_if_huge
):
    df = spark.range(5000).selectExpr("nullif(id, 7) AS key")
    lookup_df = df.where("key IS NULL OR key % 50 = 0")
    assert tuples(join_prefiltered(df, lookup_df, ["key"])) == tuples(lookup_df)


@pytest.mark.parametrize(
    "report",
    [scoring.report_summary, scoring.report_run_info, scoring.report_failed_measures],
)
def test_report_run_id_filter_is_pushed_down_to_both_scans(spark, data_dir, report):
    assert explain_plan(report(spark, data_dir, 77)).count("EqualTo(run_id,77)") == 2


def test_documents_are_parsed_once(spark, data_dir):
    for job in (upkeep.pivot_metric_documents, upkeep.unreadable_metric_documents):
        assert explain_plan(job(spark, data_dir)).count("parseJson") == 1


def test_top_values_are_limited_before_shuffle(spark, data_dir):
    assert re.search(
        r"row_number\(\), 20, Partial",
        explain_plan(drilling.value_frequency_diff(spark, data_dir)),
    )


def test_cell_scan_codegen_is_within_jit_limit(spark, data_dir, without_adaptive_plans):
    shipments_df = freight.read_table(spark, data_dir, "prod_shipments")
    decimal_exprs = [
        f"CAST(charge AS decimal(38,{scale})) AS d{scale}" for scale in range(12)
    ]
    for source_df in (
        shipments_df,
        shipments_df.selectExpr("weight_kg", "temp_c", *decimal_exprs),
    ):
        assert (
            max_codegen_method_size(count_values(encode_cells(Sheet.of(source_df))))
            < JIT_LIMIT_BYTES
        )


def test_frequency_range_filters_are_pushed_down_and_within_jit_limit(
    spark, tmp_path, without_adaptive_plans
):
    frequencies_df = spark.read.schema(incremental.FREQUENCIES_SCHEMA).parquet(
        str(tmp_path)
    )
    ranges = [
        Row(column_id=n, min_high=-n, max_high=n, min_low=n - 2**63, max_low=2**62 + n)
        for n in range(100)
    ]
    counts_df = count_values(incremental._filter_to_ranges(frequencies_df, ranges))
    assert "EqualTo(column_id,0)" in explain_plan(
        counts_df
    ) and f"LessThanOrEqual(low,{2**62})" in explain_plan(counts_df)
    assert max_codegen_method_size(counts_df) < JIT_LIMIT_BYTES


def test_comparison_codegen_is_within_jit_limit(
    spark, data_dir, without_adaptive_plans
):
    assert (
        max_codegen_method_size(scoring.compare_columns(spark, data_dir))
        < JIT_LIMIT_BYTES
    )


def test_salted_comparison_codegen_is_within_jit_limit(
    spark, data_dir, without_adaptive_plans, as_if_huge
):
    assert (
        max_codegen_method_size(scoring.compare_columns(spark, data_dir))
        < JIT_LIMIT_BYTES
    )


def test_large_lookup_is_salted_instead_of_broadcast(spark, as_if_huge):
    df = spark.range(400, numPartitions=4).selectExpr("IF(id < 390, NULL, id) AS key")
    lookup_df = spark.sql("SELECT explode(array(NULL, 395L)) AS key")
    joined_df = join_lookup(df, lookup_df, ["key"], limits.BROADCAST_ROWS + 1)
    assert "Broadcast" not in explain_plan(joined_df)
    assert joined_df.count() == 391
    assert max_partition_rows(joined_df) < 0.6 * 391


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_join_distributes_hot_keys_on_both_sides_and_matches_plain_join(
    spark, as_if_huge, how
):
    def make_skewed_df(name: str, hot_key: int):
        key_expr = f"CASE WHEN id % 20 > 2 THEN {hot_key} WHEN id % 100 = 0 THEN 3 WHEN id % 20 = 1 THEN id * {hot_key} END AS key"
        return (
            spark.range(800, numPartitions=16)
            .selectExpr(key_expr, f"id AS {name}")
            .union(spark.sql(f"SELECT {3 - hot_key}, -1"))
        )

    left_df = make_skewed_df("a", hot_key=1)
    right_df = make_skewed_df("b", hot_key=2)
    salted_df = join_skewed(left_df, right_df, ["key"], how)
    plain_df = left_df.join(right_df, "key", how)
    assert tuples(salted_df) == tuples(plain_df)
    assert (
        max_partition_rows(salted_df)
        < 0.3 * plain_df.count()
        < left_df.where("key = 1").count()
        <= max_partition_rows(plain_df)
    )


def test_duplicates_from_single_partition_are_distributed_deterministically(
    spark, as_if_huge
):
    duplicates_df = spark.range(800, numPartitions=1).selectExpr("id div 800 AS key")
    joined_df = join_skewed(duplicates_df, spark.range(3).toDF("key"), ["key"])
    assert max_partition_rows(joined_df) < 0.3 * 800
    assert re.search(r"Arguments: \[xxhash64\(key.* ASC", explain_plan(joined_df))


def test_aqe_splits_hot_key_when_joining_to_aggregate(spark, as_if_huge):
    session = spark.newSession()
    for name in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{name}", "10k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(40_000, numPartitions=8).selectExpr(
        "IF(id % 10 > 0, 0, id) AS key", "id"
    )
    joined_df = join_aggregated(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 40_000
    assert "skew=true" in explain_plan(joined_df)


def test_sort_distributes_duplicate_rows_across_partitions(spark, as_if_huge):
    # Spark would sort a single partition without a shuffle, so use two. Each one alone exceeds the asserted bound.
    df = spark.range(800, numPartitions=2).selectExpr("id div 790 AS key")
    assert max_partition_rows(sort_with_tiebreaker(df, "key")) < 0.3 * 800


def test_long_series_is_distributed_across_partitions(spark, as_if_huge):
    df = spark.range(1000).selectExpr(
        "IF(id < 900, NULL, id div 10) AS series", "id", "nullif(id % 3, 0) AS x"
    )
    aggregates = {"total": ("sum", "x"), "previous": ("max", "id")}
    split_df = with_preceding_aggregates(
        df, ["series"], ["id"], aggregates, longest=900
    )
    assert tuples(split_df) == tuples(
        with_preceding_aggregates(df, ["series"], ["id"], aggregates, longest=0)
    )
    assert (
        split_df.where("series IS NULL AND previous >= 0")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 2
    )


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert runtime.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_scratch_root(mock_spark)
