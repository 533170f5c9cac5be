"""Fault injection: interrupt a job after its data is staged but before it is published."""

from contextlib import contextmanager
from unittest.mock import patch

from table_parity.sources.folders import StorageDirectory


class Stopped(Exception):
    """Raised by a test to simulate an interrupted job."""


@contextmanager
def stopping_before_write_to(path_suffix: str):
    """Raise ``Stopped`` instead of publishing when the directory path or target name ends with ``path_suffix``."""
    original_publish = StorageDirectory.publish

    def publish_or_raise(
        directory: StorageDirectory, staging_path: str, name: str
    ) -> None:
        if directory.path.endswith(path_suffix) or name.endswith(path_suffix):
            raise Stopped(directory.path)
        original_publish(directory, staging_path, name)

    with patch.object(StorageDirectory, "publish", publish_or_raise):
        yield
