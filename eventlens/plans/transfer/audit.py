"""Reconcile a destination against the requested source files without copying them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, substring, when

from eventlens.plans.transfer.manifest import (
    SOURCE_KEY,
    match_requests,
    sources_per_target,
)
from eventlens.sources.blobs import fingerprint_table
from eventlens.sources.scratch import stage

_RESULT_COLUMNS = ["target_path", "state", "n_sources", "source_bytes", "target_bytes"]


def audit_destination(
    requests: DataFrame, remote_files: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the ``state`` and the source and target sizes of every requested or existing path.

    ``targets`` has the ``size_bytes`` and ``sha256`` of each file at the destination. A path's
    state is the first of these that applies: ``stray`` (no requested source), ``conflict``,
    ``unreadable`` (at the source), ``missing``, ``same``, ``truncated`` or ``different``.

    Size and checksum are enough to classify almost every path. Only targets shorter than their
    source are joined to the source content for a prefix comparison.
    """
    sources = _prefix_fingerprint_columns(
        fingerprint_table(remote_files, *SOURCE_KEY), "source"
    )
    state = (
        when(col("n_sources") == 0, "stray")
        .when(col("n_sources") > 1, "conflict")
        .when(col("source_bytes").isNull(), "unreadable")
        .when(col("target_bytes").isNull(), "missing")
        .when(col("target_sha256") == col("source_sha256"), "same")
        .when(col("target_bytes") == 0, "truncated")
        .when(col("target_bytes") >= col("source_bytes"), "different")
    )
    compared = (
        sources_per_target(match_requests(requests, sources))
        .join(_prefix_fingerprint_columns(targets, "target"), "target_path", "full")
        .fillna({"n_sources": 0})
        .withColumn("state", state)
    )
    paths = stage(compared, "paths")

    shorter_targets = stage(paths.filter(col("state").isNull()), "shorter")
    source_prefix = substring("file_bytes", 1, col("target_bytes").cast("int"))
    is_prefix = sha2(source_prefix, 256) == col("target_sha256")
    prefix_results = remote_files.join(shorter_targets, SOURCE_KEY).withColumn(
        "state", when(is_prefix, "truncated").otherwise("different")
    )
    return (
        paths.filter(col("state").isNotNull())
        .select(_RESULT_COLUMNS)
        .union(prefix_results.select(_RESULT_COLUMNS))
    )


def _prefix_fingerprint_columns(fingerprints: DataFrame, prefix: str) -> DataFrame:
    column_mapping = {"size_bytes": f"{prefix}_bytes", "sha256": f"{prefix}_sha256"}
    return fingerprints.withColumnsRenamed(column_mapping)
