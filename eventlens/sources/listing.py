"""Distributed file listing with glob patterns.

Spark's built-in listing collects all paths on the driver and skips empty files and names that
start with a dot or underscore. This listing stays distributed and includes those files.
"""

import ftplib
import re
from collections.abc import Iterator
from functools import cache, partial
from itertools import chain, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from eventlens.operators.keyed import union_all
from eventlens.sources.file_access import FileAccess, FtpClient
from eventlens.sources.scratch import stage
from eventlens.sources.storage import Storage
from eventlens.sources.tables import from_rows
from eventlens.sources.tasks import Row, map_partitions

FILE_SCHEMA = "file_path string, size_bytes bigint, modified_ms bigint"

_LEVELS_PER_TABLE = 2


class Glob:
    """A glob pattern for URIs.

    ``*`` matches zero or more non-slash characters, ``?`` exactly one, and a ``**`` directory
    segment any number of directories. All other characters are literal.
    """

    def __init__(self, pattern: str) -> None:
        self.root = re.match(r"[^*?]*/", pattern)[0][:-1]
        *folders, name = pattern[len(self.root) + 1 :].split("/")
        parts = [
            "(?:/[^/]*)*" if f == "**" else "/" + self._translate(f) for f in folders
        ]
        root = re.escape(self.root)
        self._file = re.compile(f"{root}{''.join(parts)}/{self._translate(name)}")
        self._folder = re.compile(
            root + "".join(f"(?:{p}" for p in parts) + ")?" * len(parts)
        )

    def matches(self, file_path: str) -> bool:
        """Return whether a file path matches the pattern."""
        return bool(self._file.fullmatch(file_path))

    def leads_through(self, folder: str) -> bool:
        """Return whether a directory could contain a matching file at any depth."""
        return bool(self._folder.fullmatch(folder))

    @staticmethod
    def _translate(segment: str) -> str:
        wildcards = {"*": "[^/]*", "?": "[^/]"}
        return "".join(
            wildcards.get(character) or re.escape(character) for character in segment
        )


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``file_path``, ``size_bytes`` and ``modified_ms`` of files matching ``pattern``."""
    uri = Storage(spark).qualify(pattern)
    return list_matches(from_rows(spark, [{"pattern": uri}], "pattern string"))


def list_matches(patterns: DataFrame, ftp_client: FtpClient = ftplib.FTP) -> DataFrame:
    """Like ``list_files`` for each URI in the ``pattern`` column, with a row per pattern and file.

    Directories are repartitioned wherever the tree branches, so no task traverses a subtree alone.
    The listing is materialized eagerly, so all consumers see the same files.
    """
    n_tasks = patterns.sparkSession.sparkContext.defaultParallelism
    schema = f"{FILE_SCHEMA}, pattern string, is_folder boolean"
    entries = patterns.select("pattern", lit(True).alias("is_folder"))
    file_dfs = []
    while not file_dfs or not entries.isEmpty():
        for level in range(_LEVELS_PER_TABLE):
            level_df = (
                entries.repartition(n_tasks, "file_path")
                if file_dfs or level
                else entries
            )
            entries = map_partitions(
                level_df, partial(_expand_folders, ftp_client), schema
            )
        entries = stage(entries, "listing")
        file_dfs.append(entries.filter(~col("is_folder")))
        entries = entries.filter("is_folder")
    return union_all(file_dfs).drop("pattern", "is_folder")


def _expand_folders(ftp_client: FtpClient, rows: Iterator[Row]) -> Iterator[Row]:
    """Expand each directory to its matches, descending while the only match is a subdirectory."""
    compile_glob = cache(Glob)

    def iter_matches(pattern: str, folder: str) -> Iterator[Row]:
        glob = compile_glob(pattern)
        for entry in files.entries(folder):
            path = f"{folder}/{entry.name}"
            if (glob.leads_through if entry.is_folder else glob.matches)(path):
                yield {**entry._asdict(), "pattern": pattern, "file_path": path}

    def expand(pattern: str, folder: str | None) -> Iterator[Row]:
        matches = iter_matches(pattern, folder or compile_glob(pattern).root)
        while len(head := list(islice(matches, 2))) == 1 and head[0]["is_folder"]:
            matches = iter_matches(pattern, head[0]["file_path"])
        return chain(head, matches)

    with FileAccess(ftp_client) as files:
        for row in rows:
            yield from (
                expand(row["pattern"], row.get("file_path"))
                if row["is_folder"]
                else [row]
            )
