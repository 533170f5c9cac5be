"""Tests that compare each built-in job with its reference SQL on the sample tables."""

import json

import pytest

from table_parity.operators.compare import VARIANCE_COLUMNS
from table_parity.plans import (
    drilling,
    drilling_sql,
    measuring,
    measuring_sql,
    monitoring,
    monitoring_sql,
    profiling,
    profiling_sql,
    reconciling,
    reconciling_sql,
    scoring,
    scoring_sql,
    steps,
    steps_sql,
    upkeep,
    upkeep_sql,
)
from table_parity.schemas import PROFILE_SCHEMA, COMPARED_FIELDS
from tests.duck import assert_same_rows, connect
from tests.samples import collect_dicts, tuples

EXACT_MATCH_QUERIES = {
    measuring.column_counts_extremes: measuring_sql.COUNTS_AND_EXTREMES,
    measuring.column_distinct_counts: measuring_sql.DISTINCT_COUNTS,
    measuring.column_means_medians: measuring_sql.MEANS_AND_MEDIANS,
    measuring.minimal_unique_keys: measuring_sql.MINIMAL_KEYS,
    reconciling.reconcile_tables: reconciling_sql.SHIPMENTS_SCORECARD,
    reconciling.reconcile_many_pairs: reconciling_sql.MIGRATION_SCORECARD,
    reconciling.screen_load_against_profile: reconciling_sql.UNEXPECTED_CELLS,
    scoring.compare_columns: scoring_sql.COLUMN_COMPARISON,
    scoring.summarize_tables: scoring_sql.SCORECARD,
    scoring.summarize_by_name_suffix: scoring_sql.SUFFIX_SCORECARD,
    scoring.compare_columns_strict: scoring_sql.STRICT_COMPARISON,
    scoring.summarize_tables_strict: scoring_sql.STRICT_SCORECARD,
    scoring.variances_over_tolerance: scoring_sql.MATERIAL_VARIANCES,
    scoring.report_runs: scoring_sql.RUNS,
    scoring.report_run_info: scoring_sql.RUN_INFO,
    scoring.report_percent_passed: scoring_sql.PERCENT_PASSED,
    scoring.report_failures_by_column: scoring_sql.FAILURES_BY_COLUMN,
    scoring.report_summary: scoring_sql.RUN_TOTALS,
    scoring.report_failed_measures: scoring_sql.FAILED_MEASURES,
    scoring.report_raw_profiles: scoring_sql.LARGEST_RUN,
    scoring.publish_run_dashboard: scoring_sql.DASHBOARD_ROW_COUNTS,
    upkeep.setup_profile_store: upkeep_sql.STORE_INVENTORY,
    upkeep.share_store_between_sessions: upkeep_sql.RUN_COUNTS_BY_STAGE,
    upkeep.flatten_metric_documents: upkeep_sql.FLAT_METRICS,
    upkeep.unreadable_metric_documents: upkeep_sql.UNREADABLE_DOCUMENTS,
    upkeep.pivot_metric_documents: upkeep_sql.STAGED_METRICS,
    upkeep.merge_metrics: upkeep_sql.MERGED_STORE,
    upkeep.unpivot_profiles: upkeep_sql.METRIC_ROWS,
    upkeep.profile_receipts: upkeep_sql.PROFILE_STATUSES,
    upkeep.audit_runs: upkeep_sql.RUN_AUDIT,
    upkeep.mute_columns: upkeep_sql.MUTED_SCORECARD,
    upkeep.compact_profile_store: upkeep_sql.PROFILE_DESTINATIONS_SQL,
    monitoring.discover_columns: monitoring_sql.PROFILABLE_COLUMNS,
    monitoring.catalog_schema_diff: monitoring_sql.SCHEMA_DIFFERENCES,
    monitoring.migration_status: monitoring_sql.TABLE_STATUSES,
    monitoring.score_trend: monitoring_sql.SCORE_TREND,
    monitoring.failure_rates_by_test: monitoring_sql.FAILURE_RATES,
    monitoring.failure_streaks: monitoring_sql.FAILURE_STREAKS,
    monitoring.profile_drift: monitoring_sql.PROFILE_DRIFT,
    monitoring.schema_change_history: monitoring_sql.SCHEMA_CHANGES,
    monitoring.row_count_anomalies: monitoring_sql.ROW_COUNT_ANOMALIES,
    monitoring.renamed_column_matches: monitoring_sql.RENAMED_COLUMNS,
    monitoring.copied_table_groups: monitoring_sql.TABLE_GROUPS,
    drilling.reconcile_by_day: drilling_sql.DAILY_COLUMN_MATCHES,
    drilling.reconcile_by_account: drilling_sql.ACCOUNT_FAILURES,
    drilling.whole_row_check: drilling_sql.DAILY_ROW_MATCHES,
    drilling.narrow_mismatch_ranges: drilling_sql.DIFFERING_RANGES,
    drilling.unmatched_rows: drilling_sql.UNMATCHED_ROWS,
    drilling.cell_differences: drilling_sql.DIFFERING_CELLS,
    drilling.value_frequency_diff: drilling_sql.VALUE_FREQUENCY_DIFF,
    drilling.float_precision_sweep: drilling_sql.PRECISION_SWEEP,
    drilling.distribution_distance: drilling_sql.DISTRIBUTION_DISTANCES,
    drilling.reconcile_variant_column: drilling_sql.DAILY_JSON_MATCHES,
}

FINGERPRINT_QUERIES = {
    profiling.profile_table: profiling_sql.SHIPMENTS_PROFILE,
    profiling.profile_table_filtered: profiling_sql.FILTERED_PROFILE,
    profiling.reprofile_replaces_run: profiling_sql.REPROFILED_STORE,
    profiling.profile_many_tables: profiling_sql.SCHEMA_PROFILES,
    profiling.resume_profile_run: profiling_sql.RESUMED_PROFILES,
    reconciling.reconcile_filtered_columns: reconciling_sql.SETTLED_COMPARISON,
    reconciling.reconcile_changed_schema: reconciling_sql.ACCOUNTS_COMPARISON,
    measuring.column_fingerprints: measuring_sql.FINGERPRINT_MATCHES,
    measuring.profile_wide_table: measuring_sql.WIDE_METRICS,
    measuring.profile_long_text: measuring_sql.LONG_TEXT_METRICS,
    measuring.profile_nested_fields: measuring_sql.NESTED_METRICS,
    measuring.profile_by_month: measuring_sql.MONTHLY_METRICS,
    measuring.profile_incremental: measuring_sql.CUMULATIVE_METRICS,
    measuring.refresh_late_days: measuring_sql.DAILY_METRICS,
}

PAIR_CHECK_COLUMNS = (
    *(f"{field}_test" for field in COMPARED_FIELDS),
    *VARIANCE_COLUMNS.values(),
    "num_measures_failed",
)
STEP_QUERIES = {
    steps_sql.SHIPMENTS: [steps.scan_table],
    steps_sql.PROFILABLE_SHIPMENTS: [steps.select_profilable],
    steps_sql.SETTLED_SHIPMENTS: [steps.filter_rows],
    steps_sql.NORMALIZED_FLOATS: [steps.normalize_float],
    steps_sql.FIRST_PASS_PROFILE: [
        steps.column_catalog,
        steps.row_count,
        steps.null_count,
        steps.null_ratio,
        steps.stamp_profile,
    ],
    steps_sql.NUMBER_METRICS: [
        steps.number_min_max,
        steps.number_average,
        steps.number_median,
    ],
    steps_sql.FLOAT_METRICS: [
        steps.float_min_max,
        steps.float_distinct_count,
        steps.float_distinct_ratio,
        steps.float_average,
        steps.float_median,
        steps.float_fingerprint,
    ],
    steps_sql.GENERIC_METRICS: [steps.generic_min_max],
    steps_sql.UNROUNDED_METRICS: [
        steps.distinct_count,
        steps.distinct_ratio,
        steps.column_fingerprint,
    ],
    steps_sql.PROFILES_WITHOUT_RUN_ID: [steps.profile_tables],
    steps_sql.PROFILES_WITH_RUN_ID: [steps.assign_run_id],
    steps_sql.SCORECARD_WITHOUT_CATALOG: [steps.reconcile],
    steps_sql.STORED_ROWS: [steps.store_append],
    steps_sql.DISTINCT_ROWS: [steps.pivot_metrics],
    steps_sql.QA_ROWS: [steps.qa_profiles],
    steps_sql.PROD_ROWS: [steps.prod_profiles],
    steps_sql.ACTIVE_ROWS: [steps.active_columns],
    steps_sql.ROWS_WITH_COLUMN_COUNTS: [steps.columns_per_table],
    steps_sql.MATCHED_COLUMN_PAIRS: [steps.pair_profiles],
    steps_sql.PAIR_CHECKS: [getattr(steps, name) for name in PAIR_CHECK_COLUMNS],
    scoring_sql.SCORECARD: [
        steps.summary_column_counts,
        steps.summary_measure_counts,
        steps.summary_score,
        steps.summary_profile_lag,
        steps.summary_prod_context,
    ],
}

# Jobs whose query plan depends on the input size.
SIZE_DEPENDENT_PLANS = (
    measuring.column_means_medians,
    measuring.profile_by_month,
    reconciling.reconcile_tables,
    scoring.compare_columns,
    scoring.variances_over_tolerance,
    scoring.publish_run_dashboard,
    scoring.summarize_tables_strict,
    drilling.distribution_distance,
    drilling.cell_differences,
    drilling.value_frequency_diff,
    monitoring.score_trend,
    monitoring.failure_streaks,
    monitoring.profile_drift,
    monitoring.schema_change_history,
    monitoring.copied_table_groups,
    upkeep.merge_metrics,
    upkeep.compact_profile_store,
)


@pytest.mark.parametrize("job", EXACT_MATCH_QUERIES)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_same_rows(job(spark, data_dir), EXACT_MATCH_QUERIES[job], data_dir)


@pytest.mark.parametrize("job", FINGERPRINT_QUERIES)
def test_job_matches_reference_sql_except_for_fingerprint_values(spark, data_dir, job):
    assert_same_rows(
        job(spark, data_dir), FINGERPRINT_QUERIES[job], data_dir, open_fingerprints=True
    )


@pytest.mark.parametrize(
    "step, sql",
    [
        pytest.param(step, sql, id=step.__name__)
        for sql, group in STEP_QUERIES.items()
        for step in group
    ],
)
def test_step_matches_corresponding_columns_of_reference_sql(
    spark, data_dir, step, sql
):
    computes_metrics = "data_profile" not in sql or step is steps.assign_run_id
    assert_same_rows(
        step(spark, data_dir),
        sql,
        data_dir,
        open_fingerprints=computes_metrics,
        some_fields=True,
    )


@pytest.mark.parametrize("job", SIZE_DEPENDENT_PLANS)
def test_large_table_plan_matches_reference_sql(spark, data_dir, as_if_huge, job):
    sql = EXACT_MATCH_QUERIES.get(job) or FINGERPRINT_QUERIES[job]
    assert_same_rows(
        job(spark, data_dir),
        sql,
        data_dir,
        open_fingerprints=job in FINGERPRINT_QUERIES,
    )


def test_fingerprint_steps_match_stored_fingerprints(spark, data_dir):
    fingerprints_df = steps.column_fingerprint(spark, data_dir).union(
        steps.float_fingerprint(spark, data_dir)
    )
    assert tuples(fingerprints_df) == tuples(
        profiling.profile_table(spark, data_dir).select("column_name", "hash_agg")
    )


def test_cli_prints_run_list_and_worst_run_reports_for_each_side_rule(spark, data_dir):
    output_rows = collect_dicts(scoring.dashboard_from_command_line(spark, data_dir))
    conn = connect(data_dir)
    qa_conditions = {
        "database": "table_database = 'QA_DB'",
        "suffix": "ends_with(table_name, '_QA')",
        "prefix": "starts_with(table_name, 'INVOICE_')",
    }

    def get_report_records(rule: str, report: str) -> list[dict]:
        return [
            json.loads(row["record"])
            for row in output_rows
            if (row["side_rule"], row["report"]) == (rule, report)
        ]

    for rule, is_qa in qa_conditions.items():
        scorecard = scoring_sql.scorecard_sql(
            scoring_sql.comparison(scoring_sql.column_pairs_sql(is_qa=is_qa))
        )
        select_list = (
            "run_id, sum(num_measures_failed), count(*), sum(num_columns_failed)"
        )
        runs = conn.sql(
            f"SELECT {select_list} FROM {scorecard} GROUP BY 1 ORDER BY 2 DESC, 1"
        ).fetchall()
        assert get_report_records(rule, "report_runs") == [
            {"run_id": run[0]} for run in sorted(runs)
        ]
        for worst_run_id, n_failed_measures, n_scores, n_failed_columns in runs[:1]:
            assert (
                sum(
                    row["num_measures_failed"]
                    for row in get_report_records(rule, "report_summary")
                )
                == n_failed_measures
            )
            reports = (
                "run_info",
                "percent_passed",
                "failures_by_column",
                "failed_measures",
            )
            row_counts = [
                len(get_report_records(rule, f"report_{name}")) for name in reports
            ]
            assert row_counts == [
                5 * n_scores,
                n_scores,
                n_failed_columns,
                n_failed_columns,
            ]
            stored_rows = conn.sql(
                f"SELECT run_id FROM data_profile WHERE run_id = {worst_run_id}"
            ).fetchall()
            raw_profiles = get_report_records(rule, "report_raw_profiles")
            assert [
                (row["run_id"],)
                for row in raw_profiles
                if list(row) == PROFILE_SCHEMA.names
            ] == stored_rows
