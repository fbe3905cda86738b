"""Stage intermediate data on shared storage, where it survives executor loss.

All data goes into one new directory under ``spark.checkpoint.dir``, which is deleted when the
application exits.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from eventlens.sources.storage import Storage

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_roots: dict[tuple[str, str | None], str] = {}
_roots_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return (
        f"{_scope.get() or application_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a ``with`` block's scratch data on exit. Required for jobs that run indefinitely."""
    with Storage(spark).temporary_folder(application_folder(spark)) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly materialize ``rows`` to a scratch table and return that table.

    This truncates the lineage, avoids repeating side effects, and gives the planner accurate size
    statistics for choosing between a broadcast and a shuffle.
    """
    return _write_and_read_back(rows, scratch_path(rows.sparkSession, label))


class RollingStage:
    """Stages the state of each loop iteration, deleting the previous one after the write.

    With ``lasting``, the state outlives the ``scratch_scope`` in which it is written.
    """

    def __init__(self, label: str, *, lasting: bool = False) -> None:
        self._label, self._lasting = label, lasting
        self._remove_previous: Callable[[], object] = lambda: None

    def __call__(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        scope = None if self._lasting else _scope.get()
        folder, cleanup = Storage(spark).removable_folder(
            scope or application_folder(spark)
        )
        staged = _write_and_read_back(rows, f"{folder}/{self._label}")
        self._remove_previous()
        self._remove_previous = cleanup
        return staged


def stage_and_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """``stage`` the rows and count them. The count only reads the Parquet footers."""
    staged = stage(rows, label)
    return staged, staged.count()


def stage_partitioned(rows: DataFrame, partition_col: str) -> dict[int, str]:
    """Stage ``rows`` partitioned by an integer column. Return each value's path, sorted by value."""
    path = scratch_path(rows.sparkSession, partition_col)
    rows.write.partitionBy(partition_col).parquet(path)
    names = Storage(rows.sparkSession).names(path)
    values = sorted(
        int(name.partition("=")[2]) for name in names if name.startswith(partition_col)
    )
    return {value: f"{path}/{partition_col}={value}" for value in values}


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def application_folder(spark: SparkSession) -> str:
    """Return the application-scoped scratch directory, creating it on first use."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    key = (sc.applicationId, checkpoint_dir)
    with _roots_lock:
        if key not in _roots:
            parent = checkpoint_dir or f"file:{tempfile.gettempdir()}"
            _roots[key] = Storage(spark).folder_until_exit(parent)
        return _roots[key]


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
