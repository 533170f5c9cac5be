"""Tests for the jobs that fit models to the data, evaluated on holdout rows."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_parity.operators.history import row_count_anomalies
from table_parity.operators.muting import suggest_muted_columns
from table_parity.operators.pairs import pair_sheet
from table_parity.operators.profile import filter_rows
from table_parity.operators.rules import explain_mismatches
from table_parity.plans import drilling, freight, monitoring
from tests.samples import (
    NOON,
    collect_by_key,
    profiles,
    collect_dicts,
    make_profile_row,
    tuples,
    make_unfinished_row,
)

FEATURES = ["day", "depot", "kg", "label"]


@pytest.fixture(scope="module")
def parcels(spark):
    return spark.range(30_000).selectExpr(
        "id",
        "1 AS version",
        "IF(id % 50 = 0, NULL, date_add(DATE '2024-01-01', int(pmod(hash(id, 1), 60)))) AS day",
        """get(array('north', "o'hare", 'south', 'west'), pmod(hash(id, 2), 5)) AS depot""",
        "IF(id % 40 = 0, double('NaN'), pmod(hash(id, 3), 900) / 10) AS kg",
        "string(pmod(hash(id, 4), 500)) AS label",
        "0 AS fee",
        "0 AS code",
        "0 AS noise",
    )


def test_recovers_injected_rules_without_fitting_noise(parcels):
    injected_rule = "day >= '2024-01-10' AND day < '2024-01-25' AND depot IN ('north', 'o\\'hare') AND kg >= 30"
    injected_rule += " AND NOT isnan(kg)"
    qa_df = parcels.withColumns(
        {
            "fee": F.expr(f"IF({injected_rule}, 1, 0)"),
            "code": F.expr("IF(day IS NULL, 1, 0)"),
            "noise": F.expr("IF(pmod(hash(id, 5), 20) = 0, 1, 0)"),
        }
    )
    rules = collect_by_key(
        explain_mismatches(pair_sheet(qa_df, parcels), "id", "version", FEATURES),
        "column_name",
    )
    assert rules.keys() == {"fee", "code", "noise"}
    assert sorted(rules["fee"]["rule"].split(" AND ")) == sorted(
        injected_rule.split(" AND ")
    )
    assert (rules["code"]["rule"], rules["noise"]["rule"]) == ("day IS NULL", "true")
    assert all(
        (rules[name]["holdout_precision"], rules[name]["holdout_recall"]) == (1, 1)
        for name in ("fee", "code")
    )
    assert filter_rows(parcels, rules["fee"]["rule"]).count() == rules["fee"]["n_keys"]


def test_recovers_exact_rules_for_rare_categories_narrow_ranges_single_days_and_nan(
    parcels,
):
    injected_rules = {
        "fee": "label IN ('rare')",
        "code": "pieces >= 25 AND pieces < 28",
        "noise": "isnan(kg)",
        "late": "day >= '2025-03-03' AND day < '2025-03-04'",
    }
    prod_df = parcels.withColumns(
        {
            "label": F.expr("IF(id % 1500 = 7, 'rare', label)"),
            "pieces": F.expr("pmod(hash(id, 6), 60)"),
            "day": F.expr("date_add(DATE '2024-01-01', int(pmod(hash(id, 1), 730)))"),
            "late": F.lit(0),
        }
    )
    qa_df = prod_df.withColumns(
        {name: F.expr(f"int({rule})") for name, rule in injected_rules.items()}
    )
    rules = collect_by_key(
        explain_mismatches(
            pair_sheet(qa_df, prod_df), "id", "version", [*FEATURES, "pieces"]
        ),
        "column_name",
    )
    assert {name: row["rule"] for name, row in rules.items()} == injected_rules
    assert all(
        filter_rows(prod_df, row["rule"]).count() == row["n_keys"] == row["n_differing"]
        for row in rules.values()
    )


def test_unexplained_mismatches_get_catch_all_rule(parcels):
    qa_df = parcels.withColumn(
        "fee", F.expr("IF(depot = 'north' OR id % 997 = 0, 1, 0)")
    )
    rules = collect_dicts(
        explain_mismatches(pair_sheet(qa_df, parcels), "id", "version", FEATURES)
    )
    assert [row["rule"] for row in rules] == [
        "depot IN ('north')",
        "((depot IN ('north'))) IS NOT TRUE",
    ]
    assert sum(row["n_differing"] for row in rules) == qa_df.filter("fee = 1").count()


def test_low_cardinality_rule_lists_remaining_categories_instead_of_negating(parcels):
    qa_df = parcels.withColumn("fee", F.expr("IF(depot IS NULL, 1, 0)"))
    assert tuples(
        explain_mismatches(
            pair_sheet(qa_df, parcels), "id", "version", FEATURES
        ).select("rule")
    ) == [("depot IS NULL",)]


def test_missing_keys_yield_rule_and_identical_tables_yield_none(parcels):
    qa_df = parcels.filter("day IS NULL OR day < '2024-02-20'")
    rules_df = explain_mismatches(pair_sheet(qa_df, parcels), "id", "version", FEATURES)
    assert tuples(rules_df.select("column_name", "issue", "rule", "recall")) == [
        (None, "only_prod", "day >= '2024-02-20'", 1)
    ]
    assert explain_mismatches(
        pair_sheet(parcels, parcels), "id", "version", FEATURES
    ).isEmpty()


def test_sample_table_rules_generalize_to_holdout_keys(spark, data_dir):
    rules = collect_by_key(
        drilling.explain_mismatches(spark, data_dir).filter(
            "rule_rank = 1 AND issue = 'changed'"
        ),
        "column_name",
    )
    for name in ("charge", "promised_at"):
        assert rules[name]["holdout_precision"] > 0.8
        assert rules[name]["holdout_recall"] > 0.8


def test_mute_scores_predict_muting_on_holdout_runs(spark, data_dir):
    predictions = collect_dicts(monitoring.suggest_muted_columns(spark, data_dir))
    muted_scores, active_scores = (
        np.array([row["mute_score"] for row in predictions if row["is_muted"] == label])
        for label in (True, False)
    )
    assert np.mean(np.sign(muted_scores[:, None] - active_scores) + 1) / 2 >= 0.8
    assert all(
        0 <= row["mute_score"] <= 1 and row["run_id"] % 5 == 0 for row in predictions
    )


def test_holdout_labels_do_not_leak_into_mute_scores(spark, data_dir):
    history_df = freight.read_stored_profiles(spark, data_dir)
    is_holdout = F.col("run_id") % 5 == 0
    relabelled_df = history_df.withColumn(
        "is_active", F.when(is_holdout, "NO").otherwise(F.col("is_active"))
    ).repartition(5)
    before, after = (
        tuples(suggest_muted_columns(df, is_holdout).drop("is_muted"))
        for df in (history_df, relabelled_df)
    )
    assert before == after


@pytest.mark.parametrize(
    "training", [[], [make_profile_row(1), make_profile_row(1, column="B")]]
)
def test_mute_scores_are_constant_without_both_training_classes(spark, training):
    profiles_df = profiles(
        spark,
        *training,
        make_profile_row(5),
        make_profile_row(5),
        make_profile_row(5, column="C", is_active=None),
        make_unfinished_row(5, column="D"),
    )
    predictions = collect_by_key(
        suggest_muted_columns(profiles_df, F.col("run_id") == 5), "column_name"
    )
    assert {name: row["is_muted"] for name, row in predictions.items()} == {
        "A": False,
        "C": True,
    }
    assert predictions["A"]["mute_score"] == predictions["C"]["mute_score"]


def test_row_count_trend_handles_microsecond_steps_and_identical_timestamps(spark):
    def make_series(name: str, counts: list[int], step: timedelta) -> list[tuple]:
        return [
            make_profile_row(
                run_id,
                f"DB.S.{name}",
                total_tbl_row_count=n,
                update_ts=NOON + run_id * step,
            )
            for run_id, n in enumerate(counts)
        ]

    profiles_df = profiles(
        spark,
        *make_series("FAST", [10, 20, 30, 40, 50], timedelta(microseconds=1)),
        *make_series("STILL", [100, 100, 100, 100, 150], timedelta(0)),
        *make_series("SHORT", [1, 2, 3, 4], timedelta(days=1)),
    )
    trends = collect_by_key(row_count_anomalies(profiles_df), "table_path", "run_id")
    assert len(trends) == 10
    assert (
        trends["DB.S.FAST", 3]["expected_rows"],
        trends["DB.S.FAST", 3]["rows_per_day"],
    ) == pytest.approx((40, 864e9))
    assert [
        (key, row["expected_rows"]) for key, row in trends.items() if row["is_anomaly"]
    ] == [(("DB.S.STILL", 4), 110)]
