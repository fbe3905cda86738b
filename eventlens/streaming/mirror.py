"""Mirror remote files as they appear."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from eventlens.operators.keyed import aggregate_by
from eventlens.plans.transfer.copying import copy_files
from eventlens.plans.transfer.manifest import SOURCE_KEY, match_requests
from eventlens.plans.transfer.servers import TableBackedServers
from eventlens.sources.batch_tables import AppendTable, KeyedTable
from eventlens.sources.scratch import scratch_scope, stage
from eventlens.sources.storage import require_paths
from eventlens.streaming.base import StreamingJob, foreach_batch_idempotent

_PAIR_KEY = ["target_path", *SOURCE_KEY]
_PAIR_SCHEMA = "target_path string, server string, source_path string"
_TARGET_STATE_SCHEMA = (
    f"{_PAIR_SCHEMA}, modified_ms bigint, copied_bytes bigint, sha256 string"
)
_FAILURE_SCHEMA = f"{_PAIR_SCHEMA}, error string"
_FILE_COLUMNS = [*SOURCE_KEY, "modified_ms", "file_bytes"]
_RETRY_SCHEMA = (
    "server string, source_path string, modified_ms bigint, file_bytes binary"
)


class Mirror(StreamingJob):
    """Copies each requested file in a stream to its target, unless the target has a newer source.

    Sources are ordered by ``modified_ms`` (nulls first), then by server and path. A state table
    tracks each target's current source. It is updated after copying, so an interrupted batch simply
    copies the same files again. Files that fail to write are saved and retried in the next batch.
    """

    def __init__(self, requests: DataFrame, destination: str, path: str) -> None:
        super().__init__(requests.sparkSession, path)
        require_paths(destination=destination)
        self._requests = requests
        self._destination = destination
        self._holdings = KeyedTable(
            self.spark, f"{path}/targets", _TARGET_STATE_SCHEMA, ["target_path"]
        )
        self._failures = AppendTable(self.spark, f"{path}/failures", _FAILURE_SCHEMA)
        self._retries = AppendTable(self.spark, f"{path}/retries", _RETRY_SCHEMA)

    def start(self, rows: DataFrame) -> Self:
        """Start mirroring a stream of remote files with their contents in ``file_bytes``."""
        return self._run(
            "mirror", foreach_batch_idempotent(rows, self._holdings, self._mirror)
        )

    def read(self) -> DataFrame:
        """Return each target with its current source and the written file's size and SHA-256."""
        return self._holdings.read().drop("modified_ms")

    def failures(self) -> DataFrame:
        """Return the files that could not be copied."""
        return self._failures.read()

    def _mirror(self, batch_df: DataFrame, batch_id: int) -> None:
        files = batch_df.select(_FILE_COLUMNS).union(
            self._retries.read_batch(batch_id - 1)
        )
        error = when(col("file_bytes").isNull(), "the download failed").alias("error")
        listing = files.select(*SOURCE_KEY, "modified_ms", error)
        with scratch_scope(self.spark):
            matches = stage(match_requests(self._requests, listing), "matches")
            to_copy = self._winners(matches.filter(col("error").isNull()))
            results = stage(
                copy_files(to_copy, TableBackedServers(files), self._destination),
                "copies",
            )

            attempts = matches.select(*_PAIR_KEY, "error").union(
                results.select(*_PAIR_KEY, "error")
            )
            self._failures.append(attempts.dropna(subset="error").distinct(), batch_id)
            failed = results.dropna(subset="error")
            if not failed.isEmpty():
                self._retries.append(
                    files.join(failed, SOURCE_KEY, "left_semi"), batch_id
                )
            succeeded = results.filter(col("error").isNull())
            self._holdings.upsert(succeeded.drop("status", "error"), batch_id)

    def _winners(self, candidates: DataFrame) -> DataFrame:
        sort_key = struct("modified_ms", *SOURCE_KEY)
        latest_sources = aggregate_by(
            candidates, ["target_path"], F.max(sort_key).alias("newest")
        )
        current_sources = self._holdings.read().select(
            "target_path", sort_key.alias("held")
        )
        return (
            latest_sources.join(current_sources, "target_path", "left")
            .filter(col("held").isNull() | (col("newest") > col("held")))
            .select("target_path", "newest.*")
        )
