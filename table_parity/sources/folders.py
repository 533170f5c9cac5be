"""Stage data in a hidden directory and publish it with a single rename, on any file system Spark supports."""

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LOCKS: dict[str, threading.RLock] = {}


class StorageDirectory:
    """A directory at ``path``. Threads and sessions within one application use ``lock`` to serialize writes."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._gateway = spark.sparkContext._gateway
        root = self._hadoop.Path(path)
        fs = root.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        self.path: str = fs.makeQualified(root).toString()
        self.lock = _LOCKS.setdefault(self.path, threading.RLock())
        # Use the raw file system for local or mounted paths: without checksum files, replacing a file is atomic.
        self._files = fs.getRawFileSystem() if self.path.startswith("file:") else fs

    def new_location(self, subdir: str = "_staged") -> str:
        """Return a unique path under ``subdir`` in this directory."""
        return f"{self.path}/{subdir}/{uuid.uuid4().hex}"

    def publish(self, staging_path: str, name: str) -> None:
        """Rename ``staging_path`` to ``name`` in this directory. Overwrites an existing file but raises on a directory."""
        source = self._hadoop.Path(staging_path)
        target = self._hadoop.Path(f"{self.path}/{name}")
        if self._files.isDirectory(target):
            raise FileExistsError(f"{self.path}/{name} has been published already")
        self._files.mkdirs(target.getParent())
        if not self._files.rename(source, target):
            rename_options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            rename_options[0] = self._hadoop.Options.Rename.OVERWRITE
            file_context = self._hadoop.FileContext.getFileContext(
                target.toUri(), self._files.getConf()
            )
            file_context.rename(source, target, rename_options)

    def names(self, location: str) -> list[str]:
        """List the non-hidden entry names in ``location``, or return an empty list if it does not exist."""
        path = self._hadoop.Path(location)
        entries = self._files.listStatus(path) if self._files.exists(path) else []
        return sorted(
            name
            for entry in entries
            if (name := entry.getPath().getName())[0] not in "._"
        )

    def read_text(self, name: str) -> str | None:
        """Return the contents of the small file ``name``, or None if it does not exist."""
        path = self._hadoop.Path(f"{self.path}/{name}")
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def writing(self, name: str) -> Iterator[Callable[[str], None]]:
        """Yield a function that writes text to a staging file, published as ``name`` if the block exits without error."""
        staging_path = self.new_location()
        stream = self._files.create(self._hadoop.Path(staging_path), False)
        try:
            yield lambda text: stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_path, name)
