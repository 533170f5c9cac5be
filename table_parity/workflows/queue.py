"""Process a queue table of pending profiler calls."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from itertools import count
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from table_parity.errors import CallError
from table_parity.operators.profile import ProfileRequest
from table_parity.runtime import create_local_df
from table_parity.schemas import LONG_TYPE, TEXT, build_schema
from table_parity.workflows.profiler import (
    ProfileCall,
    Profiler,
    count_rows,
    build_receipt,
)

log = logging.getLogger(__name__)

CALLS_PER_WRITE = 16
OUTCOMES_SCHEMA = build_schema(
    call_id=LONG_TYPE, status=TEXT, run_id=LONG_TYPE, row_count=LONG_TYPE, message=TEXT
)

_CALL_ERRORS = (CallError, PySparkException, Py4JJavaError)


class _AcceptedCall(NamedTuple):
    call_id: int
    row_count: int
    call: ProfileCall
    request: ProfileRequest


def run_calls(
    profiler: Profiler, queue_df: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Execute the calls in ``queue_df`` in ``call_id`` order, and return the outcome of each.

    ``queue_df`` has ``call_id``, ``full_table_path``, ``table_filter``, ``float_precision``, ``run_id``
    and ``job_name``. Each row is a command that launches Spark jobs, so rows are iterated sequentially
    on the driver. A rejected call gets the ``status`` of its error, and one whose table cannot be
    profiled gets 'failed'. Neither writes anything, consumes a run id or blocks other calls.

    A new run id is greater than any that is stored or specified in the queue, so it cannot collide with
    a later call. Consecutive calls are batched into one plan and write until a run and table repeat.
    """
    max_queued_run_id = queue_df.selectExpr("max(run_id)").first()[0]
    outcomes: list[tuple] = []
    batch: list[_AcceptedCall] = []
    for row in queue_df.orderBy("call_id").toLocalIterator():
        call = ProfileCall(
            row.full_table_path,
            row.table_filter,
            row.float_precision,
            row.run_id,
            row.job_name,
            now,
        )
        try:
            request = profiler.prepare(call)
            accepted = _AcceptedCall(row.call_id, count_rows(request), call, request)
        except _CALL_ERRORS as error:
            outcomes.append(_build_failure_row(row.call_id, error))
            continue
        if len(batch) == CALLS_PER_WRITE or (
            call.run_id and any(call.key == pending.call.key for pending in batch)
        ):
            outcomes += _store(profiler, batch, max_queued_run_id)
            batch = []
        batch.append(accepted)
    if batch:
        outcomes += _store(profiler, batch, max_queued_run_id)
    return create_local_df(queue_df.sparkSession, sorted(outcomes), OUTCOMES_SCHEMA)


def _store(
    profiler: Profiler, calls: Sequence[_AcceptedCall], max_queued_run_id: int | None
) -> list[tuple]:
    """Profile and store ``calls`` as one batch, retrying them individually on failure, and return their outcomes."""
    try:
        with profiler.store.folder.lock:
            new_run_ids = filter(
                None, count(profiler.store.next_run_id(max_queued_run_id))
            )
            requests = [
                replace(
                    accepted.request,
                    run_id=accepted.request.run_id or next(new_run_ids),
                )
                for accepted in calls
            ]
            profiler.store_profiles(requests)
    except _CALL_ERRORS as error:
        if len(calls) == 1:
            return [_build_failure_row(calls[0].call_id, error)]
        return [
            outcome
            for accepted in calls
            for outcome in _store(profiler, [accepted], max_queued_run_id)
        ]
    return [
        (
            accepted.call_id,
            "done",
            request.run_id,
            accepted.row_count,
            build_receipt(accepted.call, request).message,
        )
        for accepted, request in zip(calls, requests)
    ]


def _build_failure_row(call_id: int, error: Exception) -> tuple:
    log.warning(
        "Call %d was not carried out: %s", call_id, str(error).partition("\n")[0]
    )
    return (
        call_id,
        error.status if isinstance(error, CallError) else "failed",
        None,
        None,
        None,
    )
