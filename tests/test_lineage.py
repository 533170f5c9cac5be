"""Tests for detecting copied tables and renamed columns."""

import random

from table_parity.operators.lineage import copied_table_groups, renamed_column_matches
from tests.samples import profiles, make_profile_row, tuples

PROD_TABLE = "PROD_DB.S.T"


def test_groups_connected_tables_across_long_chains_and_large_hubs(spark):
    table_paths = [f"DB.S.T{i:03d}" for i in range(330)]
    random.Random(5).shuffle(table_paths)
    chain = table_paths[:200]
    hub = table_paths[200:320]
    isolated = table_paths[320:]
    rows = [
        make_profile_row(1, path, f"C{offset}", hash_agg=f"{i + offset}")
        for i, path in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [
        make_profile_row(run_id, path, hash_agg="hub")
        for path in hub
        for run_id in (1, 2)
    ]
    rows += [
        make_profile_row(1, path, hash_agg="hub", total_tbl_row_count=100 + i)
        for i, path in enumerate(isolated)
    ]
    rows += [
        make_profile_row(1, path, "CONSTANT", hash_agg="same", distinct_values_count=1)
        for path in isolated
    ]
    rows += [make_profile_row(1, path, "UNKNOWN", hash_agg=None) for path in isolated]
    groups = [chain, hub, *[[path] for path in isolated]]
    expected = sorted(
        (path, min(group), len(group)) for group in groups for path in group
    )
    assert tuples(copied_table_groups(profiles(spark, *rows))) == expected


def test_unlinked_table_forms_singleton_group(spark):
    assert tuples(copied_table_groups(profiles(spark, make_profile_row()))) == [
        ("QA_DB.S.T", "QA_DB.S.T", 1)
    ]


def test_only_unmatched_columns_are_rename_candidates(spark):
    profiles_df = profiles(
        spark,
        *[make_profile_row(column="NEW", is_active="NO")] * 2,
        make_profile_row(path=PROD_TABLE, column="OLD"),
        make_profile_row(path=PROD_TABLE, column="OLD_TOO"),
        make_profile_row(column="kept"),
        make_profile_row(path=PROD_TABLE, column="KEPT"),
        make_profile_row(2, PROD_TABLE, "OTHER_RUN"),
    )
    matches_df = renamed_column_matches(profiles_df).select(
        "qa_column_name", "prod_column_name", "n_candidates"
    )
    assert tuples(matches_df) == [("NEW", "OLD", 2), ("NEW", "OLD_TOO", 2)]
