"""Source backends for file transfers: live servers or a table of file contents."""

import ftplib
from collections.abc import Callable
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventlens.plans.transfer.manifest import SOURCE_KEY, parse_requests
from eventlens.sources.file_access import Consumer, FileAccess, FtpClient
from eventlens.sources.listing import list_matches
from eventlens.sources.scratch import stage
from eventlens.sources.tables import ensure_min_partitions
from eventlens.sources.tasks import Row, repartition_by_file_size

Download = Callable[[FileAccess, Row, Consumer], None]


class Servers(Protocol):
    """Interface for listing source files and making them available to copy tasks.

    ``download`` runs in those tasks. It passes the file content for one assigned row to a
    consumer and raises ``OSError`` on failure.
    """

    scheme: str
    ftp_client: FtpClient
    download: Download

    def listing(self, requests: DataFrame) -> DataFrame:
        """List ``server``, ``source_path`` and ``listed_bytes`` of at least the requested files."""

    def assign(self, sources: DataFrame) -> DataFrame:
        """Partition source rows across tasks and add any columns that ``download`` needs."""


class LiveServers:
    """Backend for FTP servers or, with another ``scheme``, any executor-accessible file system."""

    def __init__(self, scheme: str = "ftp", ftp_client: FtpClient = ftplib.FTP) -> None:
        self.scheme, self.ftp_client = scheme, ftp_client
        self.download = partial(_download_by_uri, scheme)

    def listing(self, requests: DataFrame) -> DataFrame:
        """List the files once and materialize the result, so later steps see the same snapshot."""
        valid_requests = parse_requests(requests, self.scheme).filter(
            col("pattern").isNotNull()
        )
        matches = list_matches(
            valid_requests.select(col("input_uri").alias("pattern")), self.ftp_client
        )
        files = parse_requests(
            matches.withColumnRenamed("file_path", "input_uri"), self.scheme
        )
        by_source = files.groupBy("server", col("pattern").alias("source_path"))
        return stage(
            by_source.agg(F.max("size_bytes").alias("listed_bytes")), "listing"
        )

    def assign(self, sources: DataFrame) -> DataFrame:
        """Repartition the downloads by listed file size."""
        return repartition_by_file_size(sources, col("listed_bytes"))


class TableBackedServers:
    """Backend that serves content from a table's ``file_bytes``; null marks an unreadable file."""

    scheme = "ftp"
    ftp_client = ftplib.FTP

    def __init__(self, files: DataFrame) -> None:
        self._files = files
        self.download = _download_from_row

    def listing(self, requests: DataFrame) -> DataFrame:
        """Return the metadata of all files in the table, without their content."""
        return self._files.select(*SOURCE_KEY, "listed_bytes")

    def assign(self, sources: DataFrame) -> DataFrame:
        """Join in the file content; the join needs no shuffle if ``sources`` can be broadcast."""
        contents = ensure_min_partitions(self._files.select(*SOURCE_KEY, "file_bytes"))
        return contents.join(stage(sources, "sources"), SOURCE_KEY)


def _download_by_uri(
    scheme: str, files: FileAccess, row: Row, consume: Consumer
) -> None:
    files.read(f"{scheme}://{row['server']}{row['source_path']}", consume)


def _download_from_row(files: FileAccess, row: Row, consume: Consumer) -> None:
    if row["file_bytes"] is None:
        raise FileNotFoundError(
            f"{row['server']} does not deliver {row['source_path']}"
        )
    consume(row["file_bytes"])
