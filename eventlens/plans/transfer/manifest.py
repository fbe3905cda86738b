"""Plan a transfer by mapping remote files to target paths, without reading file content.

A request has an ``input_uri`` like ``ftp://SERVER/PATTERN`` and an ``output_dir``. A listing has
a ``server`` and an absolute ``source_path`` per file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, regexp_extract, struct, when

from eventlens.functions import paths
from eventlens.functions.columns import ColumnOrName, as_column
from eventlens.operators.keyed import aggregate_by, join_aggregates
from eventlens.sources.scratch import stage
from eventlens.sources.sinks import write_parquet

SOURCE_KEY = ["server", "source_path"]


def plan_transfer(
    requests: DataFrame, listing: DataFrame, report_path: str
) -> DataFrame:
    """Match requests to files, write the request report to ``report_path`` and flag conflicts."""
    matches = stage(match_requests(requests, listing), "matches")
    write_parquet(build_request_report(requests, matches), report_path)
    return flag_conflicts(matches)


def parse_requests(requests: DataFrame, scheme: str = "ftp") -> DataFrame:
    """Add ``server`` and path ``pattern``; both are null for malformed URIs or other schemes."""
    uri_regex = rf"(?s)\A\Q{scheme}\E://([^/]*)(/.*)\z"

    def extract_group(group: int) -> Column:
        return when(
            col("input_uri").rlike(uri_regex),
            regexp_extract("input_uri", uri_regex, group),
        )

    return requests.withColumns(
        {"server": extract_group(1), "pattern": extract_group(2)}
    )


def match_requests(
    requests: DataFrame, listing: DataFrame, scheme: str = "ftp"
) -> DataFrame:
    """Return each listed file once per matching request, with ``request_id`` and ``target_path``.

    Files are joined to patterns on server, path depth and ancestor directory, so the glob is only
    evaluated for those candidate pairs.
    """
    patterns = parse_requests(requests, scheme).select(
        "request_id",
        "server",
        "pattern",
        "output_dir",
        paths.depth("pattern").alias("_depth"),
        paths.glob_base_dir("pattern").alias("_folder"),
    )
    files = listing.select(
        "*",
        paths.depth("source_path").alias("_depth"),
        explode(paths.ancestors("source_path")).alias("_folder"),
    )
    target_path = paths.join_path("output_dir", paths.base_name("source_path"))
    return (
        files.join(patterns, ["server", "_depth", "_folder"])
        .filter(paths.matches_glob("source_path", "pattern"))
        .select("request_id", *listing.columns, target_path.alias("target_path"))
    )


def flag_conflicts(
    matches: DataFrame, target_col: ColumnOrName = "target_path"
) -> DataFrame:
    """Add a ``conflict`` flag that is true when different sources share a ``target_col`` value."""
    source_key = struct(*SOURCE_KEY)
    with_target = matches.withColumn("_target", as_column(target_col))
    sources_differ = (F.min(source_key) != F.max(source_key)).alias("conflict")
    conflicts = aggregate_by(with_target, ["_target"], sources_differ).filter(
        "conflict"
    )
    flagged = join_aggregates(with_target, conflicts, ["_target"], "left")
    return flagged.fillna({"conflict": False}).drop("_target")


def sources_per_target(matches: DataFrame) -> DataFrame:
    """Return one row per target with ``n_sources``; source columns are null unless it is 1."""
    pairs = matches.drop("request_id").distinct()
    source_columns = pairs.drop("target_path").columns
    single_source_aggs = (
        when(count("*") == 1, F.min(name)).alias(name) for name in source_columns
    )
    return aggregate_by(
        pairs, ["target_path"], count("*").alias("n_sources"), *single_source_aggs
    )


def build_request_report(
    requests: DataFrame, matches: DataFrame, scheme: str = "ftp"
) -> DataFrame:
    """Return ``n_files`` and ``state`` (``invalid``, ``no_match`` or ``matched``) per request."""
    file_counts = matches.groupBy("request_id").agg(count("*").alias("n_files"))
    state = (
        when(col("pattern").isNull(), "invalid")
        .when(col("n_files") == 0, "no_match")
        .otherwise("matched")
    )
    return (
        parse_requests(requests, scheme)
        .join(file_counts, "request_id", "left")
        .fillna({"n_files": 0})
        .select("request_id", "input_uri", state.alias("state"), "n_files")
    )
