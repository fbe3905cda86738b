"""Copy the requested files in parallel.

Each file is streamed in chunks to a hidden temporary file and renamed on completion, so a failed
or interrupted copy leaves its target unchanged and retries are idempotent.
"""

import ftplib
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from eventlens.functions.paths import normalize_path
from eventlens.plans.transfer.manifest import (
    flag_conflicts,
    match_requests,
    sources_per_target,
)
from eventlens.plans.transfer.servers import Download, LiveServers, Servers
from eventlens.schemas import TRANSFER_RESULT, field_names
from eventlens.sources.blobs import fingerprint_files
from eventlens.sources.file_access import (
    FileAccess,
    FtpClient,
    safe_join,
    compute_fingerprint,
    replacing,
    split_uri,
)
from eventlens.sources.scratch import stage
from eventlens.sources.sinks import read_avro, write_avro, write_parquet
from eventlens.sources.storage import Storage, require_paths
from eventlens.sources.tables import TABLE_SCHEMAS, from_rows
from eventlens.sources.tasks import Row, map_partitions, repartition_by_file_size

_MAX_ATTEMPTS = 3
_OUTCOME_SCHEMA = "status string, copied_bytes bigint, sha256 string, error string"


def transfer_pattern(
    spark: SparkSession,
    input_pattern: str,
    output_folder: str,
    ftp_client: FtpClient = ftplib.FTP,
    *,
    resuming: bool = False,
) -> DataFrame:
    """Copy the files matching a glob pattern to a folder and write a manifest to ``_manifest``.

    The pattern is either an ``ftp://`` URI, fetched anonymously in binary mode, or a storage path.
    When ``resuming``, up-to-date targets are skipped and a log is written to ``_log`` instead.
    """
    require_paths(input_pattern=input_pattern, output_folder=output_folder)
    storage = Storage(spark)
    is_ftp = input_pattern.startswith("ftp://")
    scheme, server, pattern = split_uri(
        input_pattern if is_ftp else storage.qualify(input_pattern)
    )
    parent, _, folder_name = storage.qualify(output_folder).rpartition("/")
    request = {
        "request_id": 1,
        "input_uri": f"{scheme}://{server}{pattern}",
        "output_dir": folder_name,
    }
    requests = from_rows(spark, [request], TABLE_SCHEMAS["transfer_requests"])
    servers = LiveServers(scheme, ftp_client)
    if resuming:
        return resume(requests, servers, f"{parent}/", f"{output_folder}/_log")
    return transfer(requests, servers, f"{parent}/", f"{output_folder}/_manifest")


def transfer(
    requests: DataFrame, servers: Servers, destination: str, manifest_path: str
) -> DataFrame:
    """Copy all requested files, then write and return one result per source-target pair.

    Existing targets are overwritten. Sources that share a normalized target path are not copied
    and get the ``status`` ``conflict``. Otherwise the status is ``failed`` with an ``error``, or
    ``copied`` with the size and SHA-256 of the written file.
    """
    require_paths(destination=destination, manifest_path=manifest_path)
    pairs = stage(
        _list_matching_files(requests, servers).drop("request_id").distinct(), "pairs"
    )
    plan = flag_conflicts(pairs, normalize_path("target_path"))
    conflicts = plan.filter("conflict").withColumn("status", lit("conflict"))
    copy_results = copy_files(plan.filter(~col("conflict")), servers, destination)
    results = copy_results.unionByName(conflicts, allowMissingColumns=True)
    write_avro(
        results.select(field_names(TRANSFER_RESULT)), manifest_path, TRANSFER_RESULT
    )
    return read_avro(requests.sparkSession, manifest_path, TRANSFER_RESULT)


def resume(
    requests: DataFrame, servers: Servers, destination: str, log_path: str
) -> DataFrame:
    """Copy only missing or mismatched files, then write and return one result per requested target.

    The ``action`` is ``conflict``, ``failed``, ``copied``, ``kept`` or ``replaced``, and
    ``final_bytes`` and ``sha256`` describe the target file after the run. All targets are
    fingerprinted before any write, so a retried task reports the same result as its first attempt.
    """
    require_paths(destination=destination, log_path=log_path)
    targets = stage(
        sources_per_target(_list_matching_files(requests, servers)), "targets"
    )
    fingerprints = fingerprint_files(
        repartition_by_file_size(targets, col("listed_bytes")),
        destination,
        "target_path",
    )
    existing_targets = stage(
        fingerprints.toDF("target_path", "earlier_bytes", "earlier_sha256"), "earlier"
    )

    plan = flag_conflicts(targets, normalize_path("target_path")).join(
        existing_targets, "target_path", "left"
    )
    has_conflict = col("conflict") | (col("n_sources") > 1)
    conflicts = plan.filter(has_conflict).withColumn("status", lit("conflict"))
    copy_results = copy_files(plan.filter(~has_conflict), servers, destination)
    is_replaced = (col("status") == "copied") & col("earlier_sha256").isNotNull()
    log = copy_results.unionByName(conflicts, allowMissingColumns=True).select(
        "target_path",
        when(is_replaced, "replaced").otherwise(col("status")).alias("action"),
        coalesce("copied_bytes", "earlier_bytes").alias("final_bytes"),
        coalesce("sha256", "earlier_sha256").alias("sha256"),
        "error",
    )
    write_parquet(log, log_path)
    return requests.sparkSession.read.schema(log.schema).parquet(log_path)


def copy_files(pairs: DataFrame, servers: Servers, destination: str) -> DataFrame:
    """Lazily copy each row's source to its ``target_path`` when the result is evaluated.

    Adds ``status``, ``copied_bytes``, ``sha256`` and ``error``. A failed copy does not stop the
    others. If a row's optional ``earlier_sha256`` matches the source checksum, the write is
    skipped and the status is ``kept``.
    """
    root = Storage(pairs.sparkSession).qualify(destination)
    download = servers.download
    ftp_client = servers.ftp_client
    columns = pairs.columns

    def copy_partition(rows: Iterator[Row]) -> Iterator[Row]:
        with FileAccess(ftp_client) as files:
            for row in rows:
                outcome = _copy_with_retries(download, files, root, row)
                yield {name: row[name] for name in columns} | outcome

    return map_partitions(
        servers.assign(pairs),
        copy_partition,
        f"{pairs.schema.toDDL()}, {_OUTCOME_SCHEMA}",
    )


def _list_matching_files(requests: DataFrame, servers: Servers) -> DataFrame:
    return match_requests(requests, servers.listing(requests), servers.scheme)


def _copy_with_retries(
    download: Download, files: FileAccess, root: str, row: Row
) -> Row:
    for _ in range(_MAX_ATTEMPTS):
        try:
            return _copy_file(download, files, root, row)
        except (OSError, ValueError) as error:
            failure = {"status": "failed", "error": str(error)}
            if isinstance(error, FileNotFoundError | ValueError):
                break
    return failure


def _copy_file(download: Download, files: FileAccess, root: str, row: Row) -> Row:
    read_source = partial(download, files, row)
    target = safe_join(root, row["target_path"])
    existing_sha256 = row.get("earlier_sha256")
    if existing_sha256 and compute_fingerprint(read_source).sha256 == existing_sha256:
        return {"status": "kept"}
    with replacing(target) as stream:
        read_source(stream.write)
    fingerprint = compute_fingerprint(partial(files.read, target))
    return {
        "status": "copied",
        "copied_bytes": fingerprint.size_bytes,
        "sha256": fingerprint.sha256,
    }
