"""Run file operations inside Spark tasks, with one row per file."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from eventlens.sources.scratch import application_folder, stage
from eventlens.sources.storage import Storage

Row = dict[str, Any]

BYTES_PER_TASK = 128 * 2**20

_FILES_PER_TASK = 1000
_ROWS_PER_BATCH = 1000
_PACKAGE = __name__.partition(".")[0]

_shipped: set[str] = set()
_shipped_lock = threading.Lock()


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[Row]], Iterable[Row]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows. Columns missing from an output row are null.

    Spark may run a task more than once, so ``func`` must be idempotent.
    """
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(func(row for batch in batches for row in batch.to_pylist()))
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def repartition_by_file_size(files: DataFrame, size_bytes: Column) -> DataFrame:
    """Repartition a file listing based on the number and total size of its files.

    The rows themselves are tiny, so Spark would pack terabytes of work into one task. They are
    staged, which also ensures that a retried task sees the same files as its first attempt.
    """
    staged = stage(files, "files")
    n_files, n_bytes = staged.select(
        count("*"), coalesce(F.sum(size_bytes), lit(0))
    ).first()
    return staged.repartition(estimate_task_count(files.sparkSession, n_files, n_bytes))


def estimate_task_count(spark: SparkSession, n_files: int, n_bytes: int) -> int:
    """Estimate the number of tasks needed for the given file count and total size."""
    parallelism = spark.sparkContext.defaultParallelism
    n_tasks = max(parallelism, n_files // _FILES_PER_TASK, n_bytes // BYTES_PER_TASK)
    return max(1, min(n_tasks, n_files))


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application, so tasks can import it."""
    sc = spark.sparkContext
    with _shipped_lock:
        if sc.applicationId in _shipped:
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
            for name, module in _iter_modules(resources.files(_PACKAGE), _PACKAGE):
                zip_file.writestr(name, module.read_bytes())
        path = f"{application_folder(spark)}/{_PACKAGE}-{uuid.uuid4().hex}.zip"
        Storage(spark).create(path, archive.getvalue())
        sc.addPyFile(path)
        _shipped.add(sc.applicationId)


def _iter_modules(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for child in folder.iterdir():
        if child.is_dir():
            yield from _iter_modules(child, f"{prefix}/{child.name}")
        elif child.name.endswith(".py"):
            yield f"{prefix}/{child.name}", child
