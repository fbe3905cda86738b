"""Rank jobs by how far their status history deviates from the baseline.

A history is a sequence of transitions (the ``step`` column): from the start to the first status,
from each status to the next different one, and from the last status to the end. Job and workflow
statuses form separate sequences. A transition's baseline is its frequency given the source status,
and the typical dwell time in that status.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    format_string,
    greatest,
    inline,
    lit,
    log,
    log1p,
    percentile_approx,
    struct,
    when,
)

from eventlens.functions.times import SECOND_MS, elapsed_millis, floor_div
from eventlens.operators.hot_keys import repartition_by_key
from eventlens.operators.keyed import aggregate_by, join_aggregates, union_all
from eventlens.operators.running import along_order, cumulative
from eventlens.plans.joblogs.messages import STATUS_KINDS
from eventlens.plans.jobreports.history import status_intervals
from eventlens.sources.scratch import stage, stage_and_count

# Smoothing pseudocount per status, so that a transition from a rare status never has probability 1.
_UNSEEN_STEPS = 5
_MIN_SPREAD = 0.25
# Stay below 128 quantile sketches per task, where Spark falls back to sort-based aggregation.
_COMMON_STEPS = 120
_SPELLS_PER_CHUNK = 1000


def rank_histories(messages: DataFrame) -> DataFrame:
    """Return one row per job with a timestamped status, with ``rank`` 1 for the most anomalous.

    A transition's surprisal, in nats, is the sum of its order and timing surprisals. ``score`` is
    a job's mean surprisal plus its maximum, minus the maximum expected by chance for that many
    transitions. ``oddest_step`` names the transition with the highest surprisal.
    """
    histories = union_all(_steps(messages, kind) for kind in STATUS_KINDS)
    transitions, n_transitions = stage_and_count(histories, "steps")
    deviation = (col("log_stay") - col("usual_log_stay")) / col("spread")
    timing_surprisal = coalesce(2 * log1p(deviation * deviation), lit(0.0))
    scored_df = _with_baselines(transitions).select(
        "job_id",
        "piece",
        "step",
        "order_surprise",
        timing_surprisal.alias("timing_surprise"),
    )
    surprisal = col("order_surprise") + col("timing_surprise")
    most_anomalous = F.max(struct(surprisal.alias("surprise"), "step"))
    score = avg(surprisal) + most_anomalous["surprise"] - log(count("*"))
    job_scores = aggregate_by(
        repartition_by_key(scored_df, ["job_id", "piece"], n_transitions),
        ["job_id"],
        count("*").alias("n_steps"),
        F.round(avg("order_surprise"), 6).alias("order_surprise"),
        F.round(avg("timing_surprise"), 6).alias("timing_surprise"),
        _format_step(most_anomalous["step"]).alias("oddest_step"),
        F.round(score, 6).alias("score"),
    )
    with_sort_key = job_scores.withColumn("negated", -col("score"))
    ranked_df = along_order(
        with_sort_key, [], ["negated", "job_id"], rank=cumulative(F.sum, lit(1))
    )
    return ranked_df.drop("negated")


def _steps(messages: DataFrame, kind: str) -> DataFrame:
    """Extract status transitions, using a null status for the start or end of a history.

    Long histories are split into chunks, numbered by ``piece``, to spread them across tasks.
    """

    def build_transition(source: Column, target: Column, dwell_ms: Column) -> Column:
        key = struct(
            lit(kind).alias("kind"), source.alias("source"), target.alias("target")
        )
        return struct(key.alias("step"), log1p(dwell_ms / SECOND_MS).alias("log_stay"))

    outgoing = build_transition(
        col("status"),
        col("next_status"),
        elapsed_millis("valid_from_ms", "valid_to_ms"),
    )
    initial = build_transition(
        lit(None).cast("string"), col("status"), lit(None).cast("long")
    )
    transitions = when(col("spell_no") == 1, array(initial, outgoing)).otherwise(
        array(outgoing)
    )
    chunk_id = floor_div("spell_no", _SPELLS_PER_CHUNK).alias("piece")
    return status_intervals(messages, kind).select(
        "job_id", chunk_id, inline(transitions)
    )


def _with_baselines(transitions: DataFrame) -> DataFrame:
    """Join each transition to its baseline statistics.

    A few common transitions make up most rows, while free-text statuses add an unbounded long tail.
    Handling the common ones separately keeps their baselines small enough to broadcast and avoids
    sorting their rows by ``step``.
    """
    counts = stage(transitions.groupBy("step").count(), "taken")
    origin_counts = counts.groupBy(_origin()).agg(F.sum("count").alias("n_departures"))
    most_common = (
        counts.orderBy(desc("count"), "step").limit(_COMMON_STEPS).select("step")
    )
    subsets = (
        transitions.join(broadcast(most_common), "step", how)
        for how in ("semi", "anti")
    )
    return union_all(
        join_aggregates(df, _compute_baselines(df, origin_counts), ["step"])
        for df in subsets
    )


def _compute_baselines(transitions: DataFrame, origin_counts: DataFrame) -> DataFrame:
    """Compute each transition's order surprisal and the median and IQR of its log dwell time.

    Quartiles are used because clock errors would distort the mean.
    """
    quartiles = percentile_approx("log_stay", [0.25, 0.5, 0.75])
    transition_stats = transitions.groupBy("step").agg(
        count("*").alias("n_taken"),
        quartiles[1].alias("usual_log_stay"),
        greatest(quartiles[2] - quartiles[0], lit(_MIN_SPREAD)).alias("spread"),
    )
    baselines = stage(transition_stats.select("*", _origin()), "norms")
    surprisal = log((col("n_departures") + _UNSEEN_STEPS) / col("n_taken"))
    return join_aggregates(baselines, origin_counts, ["origin"]).select(
        "step", "usual_log_stay", "spread", surprisal.alias("order_surprise")
    )


def _origin() -> Column:
    return struct("step.kind", "step.source").alias("origin")


def _format_step(transition: Column) -> Column:
    source = coalesce(transition["source"], lit("(beginning)"))
    target = coalesce(transition["target"], lit("(end)"))
    return format_string("%s: %s -> %s", transition["kind"], source, target)
