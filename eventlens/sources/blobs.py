"""Export binary columns to files, and fingerprint content in either form."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, sha2

from eventlens.sources.file_access import (
    FileAccess,
    safe_join,
    compute_fingerprint,
    replacing,
)
from eventlens.sources.sinks import force_evaluation
from eventlens.sources.storage import Storage
from eventlens.sources.tables import ensure_min_partitions
from eventlens.sources.tasks import Row, map_partitions


def write_blobs_to_files(
    df: DataFrame, folder: str, path_col: str, content_col: str = "file_bytes"
) -> None:
    """Write each row's content to a file at the row's relative path under ``folder``."""
    root = Storage(df.sparkSession).qualify(folder)

    def write(rows: Iterator[Row]) -> Iterator[Row]:
        for row in rows:
            with replacing(safe_join(root, row[path_col])) as stream:
                stream.write(row[content_col])
            yield {path_col: row[path_col]}

    force_evaluation(
        map_partitions(
            ensure_min_partitions(df.select(path_col, content_col)),
            write,
            f"{path_col} string",
        )
    )


def fingerprint_files(paths: DataFrame, folder: str, path_col: str) -> DataFrame:
    """Compute ``size_bytes`` and ``sha256`` of paths under ``folder``, skipping unreadable ones."""
    root = Storage(paths.sparkSession).qualify(folder)

    def hash_files(rows: Iterator[Row]) -> Iterator[Row]:
        with FileAccess() as files:
            for row in rows:
                try:
                    fingerprint = compute_fingerprint(
                        partial(files.read, safe_join(root, row[path_col]))
                    )
                except (OSError, ValueError):
                    continue
                yield {**row, **fingerprint._asdict()}

    return map_partitions(
        paths.select(path_col),
        hash_files,
        f"{path_col} string, size_bytes bigint, sha256 string",
    )


def fingerprint_table(
    df: DataFrame, *keys: str, content_col: str = "file_bytes"
) -> DataFrame:
    """Like ``fingerprint_files``, for files in a binary column that are identified by ``keys``."""
    size = octet_length(content_col).cast("long")
    return df.select(
        *keys, size.alias("size_bytes"), sha2(content_col, 256).alias("sha256")
    )
