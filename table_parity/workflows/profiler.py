"""Profiler entry points: validate a call, profile the table, and store the result under a run id."""

import logging
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from itertools import batched

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from table_parity.errors import InvalidFilterError, InvalidPrecisionError
from table_parity.operators.columns import get_profilable_columns
from table_parity.operators.profile import ProfileRequest, filter_rows, profile_tables
from table_parity.operators.receipts import COMPLETION_MESSAGE
from table_parity.refs import TableRef
from table_parity.runtime import checkpointed, run_concurrently
from table_parity.schemas import DEFAULT_PRECISION
from table_parity.sources.store import ProfileKey, ProfileStore
from table_parity.sources.tables import Warehouse

log = logging.getLogger(__name__)

_INTEGER_PATTERN = re.compile(r"[+-]?[0-9]{1,18}")

# SQLSTATE classes for connection, resource, file and internal Spark errors, which are never caused by a filter.
_SYSTEM_SQLSTATE_CLASSES = ("08", "53", "57", "58", "KD", "XX")


@dataclass(frozen=True)
class ProfileCall:
    """The arguments of a single profiler call.

    ``table_filter`` is a SQL predicate, with or without a leading ``WHERE``. ``float_precision`` is the
    number of decimal places that floats are rounded to (default 3). A ``run_id`` of None or 0 allocates
    a new one. ``now`` is the timestamp to record (default: the current time).
    """

    path: str | None
    table_filter: str | None = None
    float_precision: int | str | None = None
    run_id: int | None = None
    job_name: str | None = None
    now: datetime | None = None

    @property
    def key(self) -> ProfileKey:
        return (self.run_id, *TableRef.parse(self.path))


@dataclass(frozen=True)
class ProfileReceipt:
    """A summary of the profile stored by a call. ``path`` is exactly as the caller passed it."""

    path: str
    n_columns: int
    run_id: int

    @property
    def message(self) -> str:
        return COMPLETION_MESSAGE % (self.path, self.n_columns, self.run_id)


def parse_precision(precision: int | str | None) -> int:
    """Parse a float precision from an integer or a string. Return the default of 3 for None."""
    if precision is None:
        return DEFAULT_PRECISION
    if not _INTEGER_PATTERN.fullmatch(str(precision).strip()):
        raise InvalidPrecisionError(
            f"The float precision must be an integer, not {precision!r}"
        )
    return int(precision)


class Profiler:
    """Profile tables from ``warehouse`` and write the results to ``store``.

    ``catalog`` lists declared column defaults and nullability, and follows ``schemas.CATALOG_COLUMNS_SCHEMA``.
    """

    def __init__(
        self,
        store: ProfileStore,
        warehouse: Warehouse | None = None,
        catalog: DataFrame | None = None,
    ):
        self.store = store
        self.warehouse = warehouse or Warehouse(store.spark)
        self.catalog = catalog

    def profile(
        self,
        path: str,
        table_filter: str | None = None,
        float_precision: int | str | None = None,
        run_id: int | None = None,
        job_name: str | None = None,
        now: datetime | None = None,
    ) -> ProfileReceipt:
        """Profile one table, replacing its existing profile in the run. See ``ProfileCall`` for the arguments."""
        return self.profile_all(
            [ProfileCall(path, table_filter, float_precision, run_id, job_name, now)]
        )[0]

    def profile_all(self, calls: Iterable[ProfileCall]) -> list[ProfileReceipt]:
        """Execute ``calls`` as one query plan and one write. Nothing is stored if any call is rejected.

        Calls without a run id share one new run. For more than a few dozen tables, the plan grows
        unwieldy and ``profile_remaining`` is the better choice.
        """
        calls = list(calls)
        requests = [self.prepare(call) for call in calls]
        try:
            requests = self.store_profiles(requests)
        except PySparkException:
            # A filter can parse and still fail at runtime. If that is the cause, raise InvalidFilterError instead.
            for request in requests:
                count_rows(request)
            raise
        return [build_receipt(call, request) for call, request in zip(calls, requests)]

    def profile_remaining(
        self, calls: Iterable[ProfileCall], at_once: int = 1
    ) -> Iterator[ProfileReceipt]:
        """Execute the ``calls`` that have no complete profile in the store, up to ``at_once`` concurrently.

        Each profile is stored as soon as it is finished, so a long run can be interrupted at any point
        and resumed with the same calls. Every call must therefore specify a run id. Execution is lazy:
        calls run as the returned iterator is consumed.
        """
        calls = list(calls)
        if not all(call.run_id for call in calls):
            raise ValueError("A run can only be resumed under a given run id")
        completed_keys = self.store.finished_profiles({call.key for call in calls})
        for batch in batched(
            [call for call in calls if call.key not in completed_keys], at_once
        ):
            yield from run_concurrently(
                self.store.spark, lambda call: self.profile_all([call])[0], batch
            )

    def prepare(self, call: ProfileCall) -> ProfileRequest:
        """Validate ``call`` and build its request without reading any rows. Raise ``CallError`` if invalid."""
        precision = parse_precision(call.float_precision)
        table_ref = TableRef.parse(call.path)
        table_df = self.warehouse.scan_table(call.path)
        get_profilable_columns(filter_rows(table_df, call.table_filter).schema)
        return ProfileRequest(
            table_df,
            table_ref,
            call.table_filter,
            precision,
            call.run_id,
            call.job_name,
            call.now,
        )

    def store_profiles(
        self, requests: Sequence[ProfileRequest]
    ) -> list[ProfileRequest]:
        """Compute and store the profiles of prepared requests, and return the requests with their run ids set.

        Requests are deduplicated by run and table, keeping the last. Those without a run id share a new one, which
        is allocated only at write time.
        """
        latest_requests = {
            (request.run_id or 0, request.ref): request for request in requests
        }
        if not latest_requests:
            return []
        profiles_df = checkpointed(
            profile_tables(list(latest_requests.values()), self.catalog)
        )
        with self.store.folder.lock:
            if not all(request.run_id for request in requests):
                new_run_id = self.store.next_run_id(
                    *(request.run_id for request in requests)
                )
                requests = [
                    replace(request, run_id=request.run_id or new_run_id)
                    for request in requests
                ]
                profiles_df = profiles_df.withColumn(
                    "run_id", F.expr(f"coalesce(nullif(run_id, 0), {new_run_id})")
                )
            self.store.replace_profiles(
                {(request.run_id, *request.ref) for request in requests}, profiles_df
            )
        return list(requests)


def count_rows(request: ProfileRequest) -> int:
    """Count the rows that match the request's filter. Raise ``InvalidFilterError`` if it cannot be evaluated."""
    try:
        return filter_rows(request.table, request.table_filter).count()
    except PySparkException as error:
        if request.table_filter and not (error.getSqlState() or "").startswith(
            _SYSTEM_SQLSTATE_CLASSES
        ):
            raise InvalidFilterError(
                f"{request.table_filter!r} cannot be evaluated: {error}"
            ) from error
        raise


def build_receipt(call: ProfileCall, request: ProfileRequest) -> ProfileReceipt:
    """Build the receipt for a completed call and log its completion message."""
    receipt = ProfileReceipt(
        call.path, len(get_profilable_columns(request.table.schema)), request.run_id
    )
    log.info("%s", receipt.message)
    return receipt
