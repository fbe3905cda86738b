"""Plain Parquet tables with exactly-once batch writes and one directory per batch ID.

A batch is committed once Spark writes its ``_SUCCESS`` marker, so readers never see a partial batch
and a committed batch is never rewritten. Each table supports only one writer at a time.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from eventlens.sources.scratch import cached
from eventlens.sources.sinks import rebalance_by_folder, is_complete, write_parquet
from eventlens.sources.storage import Storage, require_paths
from eventlens.sources.tables import empty_dataframe


class BatchTable:
    """Base class for batch tables. Each batch directory's name ends in ``batch_id=N``."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        require_paths(path=path)
        self._spark = spark
        self._storage = Storage(spark)
        self._path = path
        self._empty = empty_dataframe(spark, schema)

    def __contains__(self, batch_id: int) -> bool:
        return batch_id in self.batch_ids

    @property
    def batch_ids(self) -> list[int]:
        """The committed batch IDs, in ascending order."""
        return sorted(int(folder.rpartition("=")[2]) for folder in self._folders())

    def _folders(self) -> list[str]:
        names = (
            name for name in self._storage.names(self._path) if "batch_id=" in name
        )
        folders = (f"{self._path}/{name}" for name in names)
        return [folder for folder in folders if is_complete(self._storage, folder)]

    def _rows_in(self, folders: Iterable[str]) -> DataFrame:
        if not (folders := list(folders)):
            return self._empty
        reader = self._spark.read.schema(self._empty.schema)
        return reader.parquet(*folders, recursiveFileLookup=True)


class AppendTable(BatchTable):
    """An append-only batch table."""

    def __contains__(self, batch_id: int) -> bool:
        return is_complete(self._storage, self._folder(batch_id))

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch unless it is already committed. Does not list other batches."""
        if batch_id not in self:
            write_parquet(rows, self._folder(batch_id))

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self._rows_in(self._folders())

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch, or return an empty DataFrame if it is not committed."""
        return self._rows_in([self._folder(batch_id)] if batch_id in self else [])

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/batch_id={batch_id}"


class KeyedTable(BatchTable):
    """A table with one row per key, hash-partitioned by key into ``buckets``.

    Each batch rewrites only the partitions it affects (copy-on-write), so reading the table is a
    plain scan. Spark's dynamic partition overwrite would rewrite them in place, exposing partial
    results to readers or after a crash. New partitions go into the batch's directory instead.

    The last ``history`` snapshots stay readable. Older directories are deleted only if this
    instance created them; ``None`` retains all. Deleting a directory also drops its batch ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        buckets: int = 16,
        history: int | None = 10,
    ) -> None:
        super().__init__(spark, path, schema)
        self._keys = list(keys)
        self._buckets = buckets
        self._history = history
        self._bucket = f"bucket_of_{buckets}"
        self._removers: dict[str, Callable[[], object]] = {}

    def upsert(
        self, changes: DataFrame, batch_id: int, expired: Column | None = None
    ) -> None:
        """Insert or replace one row per key, unless the batch is already committed.

        Existing rows that match ``expired`` are dropped from the rewritten partitions.
        """
        folders = self._folders()
        if any(folder.endswith(f"={batch_id}") for folder in folders):
            return
        version = (
            int(folders[-1].rpartition("/")[2].partition("_")[0]) + 1 if folders else 0
        )
        folder = f"{self._path}/{version:012d}_batch_id={batch_id}"
        if cleanup := self._storage.claim(folder):
            self._removers[folder] = cleanup
        with cached(changes.to(self._empty.schema)) as updates:
            retained = self._without_keys_of(updates, self._partitions(folders))
            retained = (
                retained
                if expired is None
                else retained.filter(~expired.eqNullSafe(True))
            )
            rows = rebalance_by_folder(
                self._with_bucket(retained.union(updates)), self._bucket
            )
            write_parquet(rows, folder, folders=[self._bucket])
        if self._history:
            for superseded in self._superseded([*folders, folder], self._history):
                self._removers.pop(superseded, lambda: None)()

    def read(self) -> DataFrame:
        """Read the table as of its latest committed batch."""
        return self._rows_in(self._partitions(self._folders()).values())

    def superseded_folders(self) -> list[str]:
        """Return the directories that new readers no longer need, for a retention job to expire."""
        return self._superseded(self._folders(), history=1)

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            self._bucket, pmod(xxhash64(*self._keys), lit(self._buckets))
        )

    def _without_keys_of(
        self, changes: DataFrame, partitions: dict[int, str]
    ) -> DataFrame:
        """Return the existing rows in affected partitions whose keys are not in ``changes``."""
        if not partitions:
            return self._empty
        (affected,) = self._with_bucket(changes).agg(collect_set(self._bucket)).first()
        existing = self._rows_in(
            partitions[bucket] for bucket in affected if bucket in partitions
        )
        join_condition = [existing[key].eqNullSafe(changes[key]) for key in self._keys]
        return existing.join(changes, join_condition, "left_anti")

    def _partitions(self, folders: list[str]) -> dict[int, str]:
        """Map each bucket to its most recently written partition path."""
        bucket_paths = {}
        for folder in reversed(folders):
            for name in (
                self._storage.names(folder) if len(bucket_paths) < self._buckets else ()
            ):
                column, _, bucket = name.partition("=")
                if bucket and column != self._bucket:
                    raise ValueError(f"{self._path} is partitioned by {column}")
                if bucket:
                    bucket_paths.setdefault(int(bucket), f"{folder}/{name}")
        return bucket_paths

    def _superseded(self, folders: list[str], history: int) -> list[str]:
        if len(folders) <= history:
            return []
        oldest_snapshot = self._partitions(folders[: len(folders) - history + 1])
        referenced = {
            partition.rpartition("/")[0] for partition in oldest_snapshot.values()
        }
        return [folder for folder in folders[:-history] if folder not in referenced]
