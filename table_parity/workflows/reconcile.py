"""End-to-end reconciliation: profile QA and PROD tables in one run, then compare and score the stored profiles."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from table_parity.functions.names import table_path
from table_parity.operators.compare import compare_columns
from table_parity.operators.profile import ProfileRequest, profile_tables
from table_parity.operators.strict import (
    compare_columns_strict,
    summarize_tables_strict,
)
from table_parity.operators.summary import summarize_tables
from table_parity.refs import TableRef
from table_parity.runtime import checkpointed
from table_parity.schemas import DEFAULT_PRECISION, QA_DATABASE
from table_parity.workflows.profiler import ProfileCall, Profiler


@dataclass(frozen=True)
class Reconciliation:
    """The result of a reconciliation run. Its DataFrames read the saved profiles, never the source tables.

    The ``pair`` column of ``profiles`` identifies each table's QA/PROD pair. A ``strict`` run uses the output
    schemas of ``table_parity.operators.strict``, where a column present on only one side fails.
    """

    run_id: int
    profiles: DataFrame
    is_qa: Column | None = None
    strict: bool = False

    @property
    def comparison(self) -> DataFrame:
        if self.strict:
            return compare_columns_strict(self.profiles, self.is_qa, pair_by="pair")
        return compare_columns(self.profiles, self.is_qa, also_on=["pair"], lazy=True)

    @property
    def summary(self) -> DataFrame:
        if self.strict:
            return summarize_tables_strict(self.profiles, self.is_qa, pair_by="pair")
        return summarize_tables(self.comparison)


def reconcile_frames(
    qa_df: DataFrame,
    prod_df: DataFrame,
    table_name: str,
    table_filter: str | None = None,
    precision: int = DEFAULT_PRECISION,
    now: datetime | None = None,
    strict: bool = False,
) -> Reconciliation:
    """Reconcile two DataFrames without a store, e.g. in a notebook or test. ``table_name`` is their ``schema.table``."""
    requests = [
        ProfileRequest(
            df,
            TableRef.parse(f"{database}.{table_name}"),
            table_filter,
            precision,
            run_id=1,
            now=now,
        )
        for database, df in ((QA_DATABASE, qa_df), ("PROD_DB", prod_df))
    ]
    return Reconciliation(
        1,
        checkpointed(profile_tables(requests)).withColumn("pair", F.lit(1)),
        strict=strict,
    )


def reconcile(
    profiler: Profiler,
    pairs: Sequence[tuple[str, str]],
    table_filter: str | None = None,
    float_precision: int | str | None = None,
    run_id: int | None = None,
    job_name: str | None = None,
    clock: Callable[[str], datetime | None] = lambda path: None,
    strict: bool = False,
) -> Reconciliation:
    """Reconcile each (QA, PROD) pair of table paths in ``pairs``, all with the same settings.

    The tables may have any names and be in any databases. Columns are matched only within their
    pair. ``clock`` returns the timestamp to record for a path; by default the current time is used.
    """
    qa_paths, prod_paths = (
        [TableRef.parse(path).path for path in side_paths] for side_paths in zip(*pairs)
    )
    if len({*qa_paths, *prod_paths}) < 2 * len(pairs):
        raise ValueError("A table can take part in a run only once")
    paths = [path for pair in pairs for path in pair]
    calls = [
        ProfileCall(path, table_filter, float_precision, run_id, job_name, clock(path))
        for path in paths
    ]
    run_id = profiler.profile_all(calls)[0].run_id

    def position_in(side_paths: list[str]) -> Column:
        return F.array_position(F.lit(side_paths), F.expr(table_path()))

    profiles_df = profiler.store.run(run_id).withColumn(
        "pair", position_in(qa_paths) + position_in(prod_paths)
    )
    return Reconciliation(
        run_id, profiles_df.filter("pair > 0"), position_in(qa_paths) > 0, strict
    )
