"""Test the physical plan properties that determine query cost at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, spark_partition_id, when

from eventlens.functions.times import MINUTE_MS
from eventlens.operators.batches import filter_pending_rows
from eventlens.operators.hot_keys import HOT_KEY_ROWS_SETTING, TASK_ROWS_SETTING
from eventlens.operators.pages import group_values
from eventlens.operators.windows import TWO_HOURS_HOURLY
from eventlens.plans.joblogs import queries as joblogs
from eventlens.plans.jobreports import queries as jobreports
from eventlens.plans.jobreports.history import status_intervals
from eventlens.plans.records import queries as records
from eventlens.plans.series import queries as series
from eventlens.plans.series.points import aggregate_window_slices
from eventlens.plans.sessions import queries as sessions
from eventlens.session import settings
from eventlens.sources.tables import read_table
from tests.support.tables import parametrize_queries

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def get_plan_operators(df, capsys):
    return re.findall(r"^\(\d+\) (\w+)", get_plan(df, capsys), re.MULTILINE)


def get_max_partition_fraction(df):
    counts = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


@parametrize_queries(
    joblogs.job_summary,
    joblogs.merge_job_summary,
    joblogs.cogroup,
    jobreports.job_lifecycle_audit,
    jobreports.job_status_history,
    jobreports.job_status_at_workflow_events,
    jobreports.noisy_jobs_approx,
    sessions.build_sessions,
    sessions.session_runs,
    sessions.session_gap_visits,
)
def test_query_uses_single_shuffle_without_hot_keys(spark, tables, capsys, query):
    with settings(spark, {HOT_KEY_ROWS_SETTING: "1000000"}):
        operators = get_plan_operators(query(spark, tables.path), capsys)
    assert operators.count("Exchange") == 1
    assert not re.search("Join|Python|Arrow|Pandas", " ".join(operators))


@parametrize_queries(
    joblogs.split_job_logs, series.sliding_windows, records.records_to_json
)
def test_row_level_queries_use_only_narrow_operators(spark, tables, capsys, query):
    operators = get_plan_operators(query(spark, tables.path), capsys)
    assert set(operators) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
        "Generate",
        "Union",
    }


def test_split_and_cogroup_scan_source_once_with_hot_key(spark, tables, capsys):
    assert (
        get_plan_operators(joblogs.split_job_logs(spark, tables.path), capsys).count(
            "Scan"
        )
        == 1
    )
    pages_df = joblogs.cogroup(spark, tables.path)
    assert "Union" in get_plan_operators(pages_df, capsys)
    assert all("/tagged-" in file for file in pages_df.inputFiles())


def test_large_window_is_counted_and_sorted_in_slices(spark, capsys):
    points_df = spark.range(300_000).select(
        (col("id") % 3600 * 1000).alias("timestamp_ms")
    )
    slices_df = aggregate_window_slices(points_df, TWO_HOURS_HOURLY)
    assert slices_df.select(F.max("n_points"), F.sum("n_points")).first() == (
        5040,
        600_000,
    )
    first_partial_agg = re.search(r"partial_(\w+)", get_plan(slices_df, capsys))
    assert first_partial_agg[1] == "count"


def test_predicate_pushdown_and_column_pruning(spark, tables, capsys):
    events_plan = get_plan(joblogs.job_status_events(spark, tables.path), capsys)
    assert (
        "ReadSchema: struct<job_id:string,job_status:string,timestamp_ms:bigint>"
        in events_plan
    )
    assert re.search(r"PushedFilters: .*IsNotNull\(job_status\)", events_plan)

    pending_df = filter_pending_rows(
        read_table(spark, tables.path, "job_messages"), [1, 2], span_ms=10
    )
    assert "GreaterThanOrEqual(received_ms,30)" in get_plan(pending_df, capsys)


def test_multiple_window_grids_share_one_scan(spark, tables, capsys):
    counts_df = series.window_counts(spark, tables.path)
    counts_df.toArrow()
    final_plan = get_plan(counts_df, capsys).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1


def test_status_intervals_distributes_hot_key_across_partitions(spark):
    messages_df = spark.range(20_000).select(
        lit("endless").alias("job_id"),
        (col("id") * MINUTE_MS).alias("timestamp_ms"),
        col("id").cast("string").alias("job_status"),
    )
    with settings(spark, NO_COALESCE_CONF):
        assert get_max_partition_fraction(status_intervals(messages_df)) < 0.4


@pytest.mark.parametrize(("n_usual", "n_hot"), [(8_000, 0), (24_000, 0), (24_000, 200)])
def test_partition_size_stays_bounded_as_job_count_grows(spark, n_usual, n_hot):
    small_job_id = floor(col("id") / 4).cast("string")
    messages_df = spark.range(n_usual + n_hot).select(
        when(col("id") < n_usual, small_job_id).otherwise("endless").alias("job_id"),
        (col("id") * MINUTE_MS).alias("timestamp_ms"),
        (col("id") % 4).cast("string").alias("job_status"),
    )
    with settings(spark, {TASK_ROWS_SETTING: "1000"}):
        partition_counts = (
            status_intervals(messages_df)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    sizes = [row["count"] for row in partition_counts]
    assert sum(sizes) == n_usual + n_hot
    assert max(sizes) < 1300


def test_group_values_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(2_000_000).select(
        lit("k").alias("key"), lit(0).alias("t")
    )
    assert (
        get_max_partition_fraction(group_values(duplicates_df, ["key"], time="t")) < 0.4
    )
