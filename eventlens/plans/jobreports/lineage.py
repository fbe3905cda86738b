"""Job lineage derived from the data paths that jobs read and write."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    coalesce,
    col,
    count,
    explode,
    lit,
    nullif,
    struct,
    when,
)

from eventlens.functions.times import elapsed_millis
from eventlens.operators.graph import connected_components, nearest_origins
from eventlens.operators.keyed import aggregate_by, join_aggregates, union_all
from eventlens.operators.running import along_order, cumulative
from eventlens.plans.joblogs.messages import (
    FAILED,
    REQUEST,
    SUCCEEDED,
    has_job,
    is_creation,
    is_final,
    status_events,
)
from eventlens.plans.joblogs.summary import latest_statuses
from eventlens.plans.jobreports.requests import unpack_request
from eventlens.sources.scratch import stage


def lineage_edges(messages: DataFrame) -> DataFrame:
    """Return each job's distinct (``source``, ``target``) path pairs; one side may be null."""
    creations = messages.filter(has_job() & is_creation()).select("job_id", REQUEST)
    return (
        unpack_request(creations, "input_path", "output_path")
        .select(
            "job_id",
            nullif("input_path", lit("")).alias("source"),
            nullif("output_path", lit("")).alias("target"),
        )
        .dropna(how="all", subset=["source", "target"])
        .distinct()
    )


def lineage_groups(messages: DataFrame) -> DataFrame:
    """Group jobs connected by shared paths and return each job's group ID and group size.

    The group ID is the smallest job ID in the connected component. Paths are the graph's nodes,
    and each job links its paths to its smallest path. A path read by many jobs therefore adds
    one edge per job rather than one per pair of jobs.
    """
    paths = explode(array_compact(array("source", "target"))).alias("path")
    job_paths = stage(lineage_edges(messages).select("job_id", paths), "path-uses")
    job_nodes = stage(
        aggregate_by(job_paths, ["job_id"], F.min("path").alias("node")), "job-paths"
    )
    edges = job_paths.join(job_nodes, "job_id").select(
        col("node").alias("source"), col("path").alias("target")
    )
    job_components = job_nodes.join(connected_components(edges), "node", "left").select(
        "job_id", coalesce("component", "node").alias("component")
    )
    members = stage(job_components, "members")
    groups = aggregate_by(
        members,
        ["component"],
        F.min("job_id").alias("group_id"),
        count("*").alias("group_jobs"),
    )
    return join_aggregates(members, groups, ["component"]).drop("component")


def failure_impact(messages: DataFrame) -> DataFrame:
    """Return failed output paths and all downstream paths, each with its nearest failed path.

    A path counts as failed if at least one job writing to it failed and none succeeded.
    """
    edges = stage(lineage_edges(messages).filter(col("target").isNotNull()), "flows")
    outcomes = latest_statuses(status_events(messages, "workflow_status"))
    failed_paths = (
        join_aggregates(
            edges, outcomes.filter(col("status").isin(FAILED, SUCCEEDED)), ["job_id"]
        )
        .groupBy(col("target").alias("node"))
        .agg(bool_and(col("status") == FAILED).alias("is_broken"))
        .filter("is_broken")
    )
    return nearest_origins(edges, failed_paths).select(
        col("node").alias("data_path"),
        col("hops").cast("int"),
        col("origin").alias("origin_path"),
    )


def input_freshness(runs: DataFrame) -> DataFrame:
    """Match each run that reads a path to the latest writer that ended before the run started.

    Expects the output of ``job_runs(with_request=True)``. A ``writer_outcome`` other than success
    means the input may have been incomplete, and ``age_ms`` measures its staleness; both are null
    if no writer matches. Ties on end time go to the highest job ID. This as-of join unions reads
    and writes into one timeline per path to avoid generating every reader-writer pair.
    """
    run_paths = stage(unpack_request(runs, "input_path", "output_path"), "run-paths")

    def select_accesses(
        df: DataFrame, path_col: str, time_col: str, is_write: bool
    ) -> DataFrame:
        return df.filter(col(path_col) != "").select(
            col(path_col).alias("path"),
            col(time_col).alias("at_ms"),
            lit(is_write).alias("writes"),
            "job_id",
            "outcome",
        )

    reads = select_accesses(run_paths, "input_path", "start_ms", is_write=False)
    writes = select_accesses(
        run_paths.filter(is_final("outcome")), "output_path", "end_ms", is_write=True
    )
    last_write = cumulative(
        F.max, when(col("writes"), struct("at_ms", "job_id", "outcome"))
    )
    timeline = along_order(
        union_all([reads, writes]),
        ["path"],
        ["at_ms", "writes", "job_id"],
        writer=last_write,
    )
    return timeline.filter(~col("writes")).select(
        "job_id",
        col("path").alias("input_path"),
        col("writer.job_id").alias("writer_job_id"),
        col("writer.outcome").alias("writer_outcome"),
        elapsed_millis("writer.at_ms", "at_ms").alias("age_ms"),
    )
