"""Exceptions that callers can handle."""


class CallError(ValueError):
    """A profiling request was rejected before any data was written."""

    status = "refused"


class InvalidPrecisionError(CallError):
    """The float precision is not an integer."""

    status = "bad_precision"


class InvalidTablePathError(CallError):
    """The table path is not of the form ``database.schema.table``."""

    status = "bad_path"


class TableNotFoundError(CallError):
    """No table was found at the given path."""

    status = "not_found"


class InvalidFilterError(CallError):
    """The row filter is not a valid predicate for the table."""

    status = "bad_filter"


class NoProfilableColumnsError(CallError):
    """Every column in the table has a data type that is excluded from profiling."""

    status = "no_columns"


class SchemaMismatchError(ValueError):
    """The incoming rows do not match the target table's schema."""


class ConcurrentWriteError(RuntimeError):
    """Another application modified the table first. No data was lost, and the write can be retried."""
