"""Driver-side file and directory operations using the session's Hadoop file systems."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

# Archive directory for outputs replaced by a later run. Spark's readers skip it.
REPLACED = "_replaced"


class Storage:
    """A Hadoop FileSystem wrapper that uses the session's configuration and credentials."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsc.hadoopConfiguration()

    def qualify(self, path: str) -> str:
        """Return the fully qualified URI of a path, which resolves the same way on every node."""
        file_system, hadoop_path = self._locate(path)
        return file_system.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        file_system, hadoop_path = self._locate(path)
        return file_system.exists(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names of a directory, or ``[]`` if it does not exist."""
        file_system, hadoop_path = self._locate(folder)
        if not file_system.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        )

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        file_system, hadoop_path = self._locate(folder)
        return file_system.getContentSummary(hadoop_path).getLength()

    def make_folder(self, folder: str) -> None:
        """Create a directory and its parents if they do not exist."""
        file_system, hadoop_path = self._locate(folder)
        file_system.mkdirs(hadoop_path)

    def folder_until_exit(self, parent: str) -> str:
        """Create a new directory in ``parent`` that is deleted when the application exits."""
        file_system, hadoop_path = self._new_folder(parent)
        file_system.deleteOnExit(hadoop_path)
        return hadoop_path.toString()

    def removable_folder(self, parent: str) -> tuple[str, Callable[[], object]]:
        """Create a new directory in ``parent``, and return its path and a cleanup callback."""
        file_system, hadoop_path = self._new_folder(parent)
        return hadoop_path.toString(), lambda: file_system.delete(hadoop_path, True)

    def claim(self, folder: str) -> Callable[[], object] | None:
        """Create a directory and return a cleanup callback, or ``None`` if it already exists."""
        if self.exists(folder):
            return None
        self.make_folder(folder)
        file_system, hadoop_path = self._locate(folder)
        return lambda: file_system.delete(hadoop_path, True)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a new directory in ``parent`` that is deleted when the context exits."""
        folder, cleanup = self.removable_folder(parent)
        try:
            yield folder
        finally:
            cleanup()

    def create(self, path: str, content: bytes = b"") -> None:
        """Write a small file, failing if it already exists."""
        file_system, hadoop_path = self._locate(path)
        stream = file_system.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        file_system, hadoop_path = self._locate(path)
        stream = file_system.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if ``target`` already exists."""
        file_system, hadoop_path = self._locate(source)
        if self.exists(target):
            raise FileExistsError(target)
        if not file_system.rename(hadoop_path, self._path_class(target)):
            raise OSError(f"cannot rename {source} to {target}")

    def set_aside(self, path: str, root: str | None = None) -> None:
        """Move ``path``, if it exists, to the ``REPLACED`` archive in ``root`` or its own parent."""
        if self.exists(path):
            parent, _, name = self.qualify(path).rpartition("/")
            archive_dir = f"{root or parent}/{REPLACED}"
            self.make_folder(archive_dir)
            self.rename(path, self.qualify(f"{archive_dir}/{name}-{uuid.uuid4().hex}"))

    def _new_folder(self, parent: str) -> tuple[Any, Any]:
        folder = self.qualify(f"{parent}/eventlens-{uuid.uuid4().hex}")
        self.make_folder(folder)
        return self._locate(folder)

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path


def require_paths(**paths: str | None) -> None:
    """Raise ``ValueError`` if any required path is ``None`` or an empty string."""
    for name, path in paths.items():
        if not path:
            raise ValueError(f"{name} is required")
