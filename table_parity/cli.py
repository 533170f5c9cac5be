"""The command line: ``python -m table_parity --store FOLDER COMMAND ...``."""

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from table_parity.errors import CallError
from table_parity.operators import compare, reports
from table_parity.operators.summary import summarize_tables
from table_parity.runtime import build_session
from table_parity.schemas import CATALOG_COLUMNS_SCHEMA, QA_DATABASE
from table_parity.sources.store import ProfileStore
from table_parity.sources.tables import Warehouse
from table_parity.workflows import maintenance
from table_parity.workflows.dashboard import Dashboard
from table_parity.workflows.gates import sign_off
from table_parity.workflows.profiler import ProfileCall, Profiler
from table_parity.workflows.reconcile import reconcile

EXIT_TABLES_DIFFER = 1
EXIT_REQUEST_ERROR = 2

# Left to its defaults, Spark leaves nulls out of JSON and cuts times to milliseconds.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

Printer = Callable[[str], None]


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    show: Printer = print,
) -> int:
    """Run one command and ``show`` its lines. Returns 0, ``TABLES_DIFFER`` after a failed check, or ``REFUSED``."""
    arguments = _build_parser().parse_args(argv, argparse.Namespace(show=show))
    store = ProfileStore(
        spark or SparkSession.getActiveSession() or build_session(), arguments.store
    )
    try:
        return arguments.command(store, arguments) or 0
    except CallError as error:
        print(f"{error.status}: {error}", file=sys.stderr)
        return EXIT_REQUEST_ERROR


def _profile(store: ProfileStore, arguments: argparse.Namespace) -> None:
    """Profile tables under one run."""
    calls = [
        ProfileCall(path, **_get_profile_options(arguments)) for path in arguments.paths
    ]
    for receipt in _create_profiler(store, arguments).profile_all(calls):
        arguments.show(receipt.message)


def _reconcile(store: ProfileStore, arguments: argparse.Namespace) -> int:
    """Profile a rebuilt table and its production table, and print the score and the failures."""
    profiler = _create_profiler(store, arguments)
    settings = _get_profile_options(arguments)
    if arguments.strict or arguments.publish_to:
        outcome = sign_off(
            profiler, arguments.qa, arguments.prod, arguments.publish_to, **settings
        )
        _print_rows(outcome.run.summary, arguments.show)
        _print_rows(
            outcome.run.comparison.filter("num_measures_failed > 0"), arguments.show
        )
        return 0 if outcome.passed else EXIT_TABLES_DIFFER
    run = reconcile(profiler, [(arguments.qa, arguments.prod)], **settings)
    return (
        EXIT_TABLES_DIFFER if _print_run_summary(run.comparison, arguments.show) else 0
    )


def _runs(store: ProfileStore, arguments: argparse.Namespace) -> None:
    """List the runs that have a scorecard."""
    compared = compare.filter_active_columns(
        compare.qa_profiles(store.read(), _build_qa_condition(arguments))
    )
    _print_rows(reports.report_runs(compared), arguments.show, "report_runs\t")


def _report(store: ProfileStore, arguments: argparse.Namespace) -> None:
    """Print the score and the failures of a stored run."""
    _print_run_summary(
        compare.compare_columns(
            store.run(arguments.run_id), _build_qa_condition(arguments)
        ),
        arguments.show,
    )


def _dashboard(store: ProfileStore, arguments: argparse.Namespace) -> None:
    """Print every report of a stored run. A line has the report's name, a tab and one row."""
    profiles = store.read()
    is_qa = _build_qa_condition(arguments)
    run_id = (
        reports.find_worst_run(profiles, is_qa)
        if arguments.run_id is None
        else arguments.run_id
    )
    if run_id is not None:
        for name, report in reports.build_run_reports(profiles, run_id, is_qa).items():
            _print_rows(report, arguments.show, f"{name}\t")


def _publish(store: ProfileStore, arguments: argparse.Namespace) -> None:
    """Write the dashboard's seven report tables."""
    Dashboard(store.spark, arguments.dashboard).publish(
        store.read(), _build_qa_condition(arguments)
    )


def _mute(store: ProfileStore, arguments: argparse.Namespace) -> None:
    """Take QA columns out of the scores of all runs."""
    maintenance.mute_columns(store, arguments.columns, _build_qa_condition(arguments))


def _compact(store: ProfileStore, arguments: argparse.Namespace) -> None:
    """Drop repeated rows, and move old runs and unfinished profiles out of the store."""
    archive, quarantine = (
        ProfileStore(store.spark, path)
        for path in (arguments.archive, arguments.quarantine)
    )
    maintenance.compact_store(store, archive, quarantine, arguments.keep)


def _build_qa_condition(arguments: argparse.Namespace) -> Column:
    if arguments.qa_prefix is not None:
        return compare.with_table_prefix(arguments.qa_prefix)
    if arguments.qa_suffix is not None:
        return compare.with_table_suffix(arguments.qa_suffix)
    return compare.in_database(arguments.qa_database)


def _get_profile_options(arguments: argparse.Namespace) -> dict:
    return {
        "table_filter": arguments.filter,
        "float_precision": arguments.precision,
        "run_id": arguments.run_id,
        "job_name": arguments.job,
    }


def _create_profiler(store: ProfileStore, arguments: argparse.Namespace) -> Profiler:
    catalog = (
        store.spark.read.schema(CATALOG_COLUMNS_SCHEMA).parquet(arguments.catalog)
        if arguments.catalog
        else None
    )
    return Profiler(store, Warehouse(store.spark, dict(arguments.table)), catalog)


def _print_run_summary(comparison: DataFrame, show: Printer) -> int:
    """Print a run's summary and failing columns as JSON lines, and return the number of the latter."""
    _print_rows(reports.report_summary(summarize_tables(comparison)), show)
    return _print_rows(reports.report_failed_measures(comparison), show)


def _print_rows(report: DataFrame, show: Printer, prefix: str = "") -> int:
    printed = 0
    for printed, (line,) in enumerate(
        report.select(F.to_json(F.struct("*"), _JSON_OPTIONS)).toLocalIterator(), 1
    ):
        show(prefix + line)
    return printed


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "table_parity", description="Check whether rebuilt tables match production."
    )
    parser.add_argument("--store", required=True, help="folder of the profile store")
    sides = parser.add_mutually_exclusive_group()
    sides.add_argument(
        "--qa-database", default=QA_DATABASE, help="database of the rebuilt tables"
    )
    sides.add_argument("--qa-prefix", help="start of the names of the rebuilt tables")
    sides.add_argument("--qa-suffix", help="end of the names of the rebuilt tables")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    profiling = argparse.ArgumentParser(add_help=False)
    profiling.add_argument(
        "--filter", help="SQL condition on the rows, with or without WHERE"
    )
    profiling.add_argument(
        "--precision", help="places that floats are rounded to (default 3)"
    )
    profiling.add_argument(
        "--run-id", type=int, help="run to store under (default: a new one)"
    )
    profiling.add_argument("--job", help="label of the run")
    profiling.add_argument(
        "--catalog", help="Parquet table of declared defaults and nullability"
    )
    profiling.add_argument(
        "--table",
        nargs=2,
        action="append",
        default=[],
        metavar=("PATH", "LOCATION"),
        help="read the table PATH from Parquet files instead of a catalog",
    )

    def command(function, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            function.__name__.lstrip("_"), help=function.__doc__, parents=parents
        )
        added.set_defaults(command=function)
        return added

    command(_profile, profiling).add_argument(
        "paths", nargs="+", metavar="DATABASE.SCHEMA.TABLE"
    )
    pair = command(_reconcile, profiling)
    pair.add_argument("qa", help="path of the rebuilt table")
    pair.add_argument("prod", help="path of the production table")
    pair.add_argument(
        "--strict",
        action="store_true",
        help="also fail on lost columns, null metrics and no rows",
    )
    pair.add_argument(
        "--publish-to",
        help="folder to publish the rebuilt table in if it passes strictly",
    )
    command(_runs)
    command(_report).add_argument("run_id", type=int)
    command(_dashboard).add_argument(
        "run_id", type=int, nargs="?", help="default: the one with most failed measures"
    )
    command(_publish).add_argument("dashboard", help="folder of the report tables")
    command(_mute).add_argument("columns", nargs="+")
    compact = command(_compact)
    compact.add_argument("archive", help="folder for old runs")
    compact.add_argument("quarantine", help="folder for unfinished profiles")
    compact.add_argument(
        "--keep",
        type=int,
        default=maintenance.DEFAULT_RETAINED_RUNS,
        help="runs to keep per table",
    )
    return parser
