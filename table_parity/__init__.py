"""Spark-based parity checks between a rebuilt table (QA) and its production counterpart (PROD)."""

from table_parity.operators.compare import (
    compare_columns,
    in_database,
    with_table_prefix,
    with_table_suffix,
)
from table_parity.operators.metrics import measure_columns
from table_parity.operators.pairs import pair_sheet
from table_parity.operators.summary import score_profiles, summarize_tables
from table_parity.sources.published import read_published
from table_parity.sources.store import ProfileStore
from table_parity.sources.tables import Warehouse
from table_parity.workflows.dashboard import Dashboard
from table_parity.workflows.gates import ScreenedLoad, sign_off
from table_parity.workflows.profiler import ProfileCall, Profiler
from table_parity.workflows.reconcile import reconcile, reconcile_frames

__all__ = [
    "Dashboard",
    "ProfileCall",
    "ProfileStore",
    "Profiler",
    "ScreenedLoad",
    "Warehouse",
    "compare_columns",
    "in_database",
    "measure_columns",
    "pair_sheet",
    "read_published",
    "reconcile",
    "reconcile_frames",
    "score_profiles",
    "sign_off",
    "summarize_tables",
    "with_table_prefix",
    "with_table_suffix",
]
