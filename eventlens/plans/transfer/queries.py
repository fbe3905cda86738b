"""Transfer jobs that use ``remote_files`` as servers and ``target_files`` as the destination."""

from pyspark.sql import DataFrame, SparkSession

from eventlens.plans.transfer.audit import audit_destination
from eventlens.plans.transfer.copying import resume, transfer
from eventlens.plans.transfer.manifest import (
    SOURCE_KEY,
    match_requests,
    plan_transfer,
    build_request_report,
)
from eventlens.plans.transfer.servers import TableBackedServers
from eventlens.sources.blobs import fingerprint_table, write_blobs_to_files
from eventlens.sources.scratch import scratch_path
from eventlens.sources.tables import read_table


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transfer_requests")


def _load_servers(spark: SparkSession, data_dir: str) -> TableBackedServers:
    return TableBackedServers(read_table(spark, data_dir, "remote_files"))


def _destination(spark: SparkSession, data_dir: str) -> str:
    destination = scratch_path(spark, "destination")
    write_blobs_to_files(
        read_table(spark, data_dir, "target_files"), destination, "target_path"
    )
    return destination


def transfer_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each request's matching files with their target paths and conflict flags."""
    requests = _requests(spark, data_dir)
    listing = _load_servers(spark, data_dir).listing(requests)
    manifest = plan_transfer(requests, listing, scratch_path(spark, "request-report"))
    return manifest.select(
        "request_id", *SOURCE_KEY, "target_path", "listed_bytes", "conflict"
    )


def transfer_request_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching files per request and identify invalid or unmatched requests."""
    requests = _requests(spark, data_dir)
    listing = _load_servers(spark, data_dir).listing(requests)
    return build_request_report(requests, match_requests(requests, listing))


def transfer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all requested files and return the saved results."""
    return transfer(
        _requests(spark, data_dir),
        _load_servers(spark, data_dir),
        _destination(spark, data_dir),
        scratch_path(spark, "manifest"),
    ).drop("error")


def transfer_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted transfer and return the saved log."""
    return resume(
        _requests(spark, data_dir),
        _load_servers(spark, data_dir),
        _destination(spark, data_dir),
        scratch_path(spark, "transfer-log"),
    ).drop("error")


def transfer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the destination for missing, truncated, mismatched or unexpected files."""
    targets = fingerprint_table(
        read_table(spark, data_dir, "target_files"), "target_path"
    )
    remote_files = read_table(spark, data_dir, "remote_files")
    return audit_destination(_requests(spark, data_dir), remote_files, targets)
