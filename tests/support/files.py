"""Helpers for inspecting job output files and simulating crashes mid-job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from eventlens.sources import batch_tables
from eventlens.sources.storage import Storage


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def snapshot(directory: Path) -> dict[str, bytes]:
    """Return the contents of every file under a directory, keyed by relative path."""
    files = (path for path in directory.rglob("*") if path.is_file())
    return {str(path.relative_to(directory)): path.read_bytes() for path in files}


def write_files(directory: Path, files: dict[str, bytes]) -> None:
    """Write files to their relative paths under a directory (the inverse of ``snapshot``)."""
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)


def data_files(directory: Path) -> list[Path]:
    """Return the part files under a directory, sorted by path."""
    return sorted(directory.rglob("part-*"))


def text_lines(directory: Path) -> list[str]:
    """Return the lines of all part files, asserting that every line ends in a newline."""
    *lines, remainder = (
        b"".join(map(Path.read_bytes, data_files(directory))).decode().split("\n")
    )
    assert not remainder
    return lines


@contextmanager
def stopping_before_commit(batch_id: int, table: str = "") -> Iterator[None]:
    """Raise ``SimulatedCrash`` after a batch is written to a table but before it is committed."""
    original_write = batch_tables.write_parquet

    def write_and_crash(df: DataFrame, path: str, **options: object) -> None:
        original_write(df, path, **options)
        if f"{table}/" in path and path.endswith(f"batch_id={batch_id}"):
            Path(path, "_SUCCESS").unlink()
            raise SimulatedCrash(path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(batch_tables, "write_parquet", write_and_crash)
        yield


@contextmanager
def stopping_at_rename(number: int) -> Iterator[None]:
    """Raise ``SimulatedCrash`` instead of running the rename at zero-based index ``number``."""
    original_rename = Storage.rename
    call_counter = count()

    def rename_or_crash(storage: Storage, source: str, target: str) -> None:
        if next(call_counter) == number:
            raise SimulatedCrash(source)
        original_rename(storage, source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Storage, "rename", rename_or_crash)
        yield
