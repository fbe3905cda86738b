"""Test that windows are range-partitioned by point count without being split or reordered."""

from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, regexp_count, spark_partition_id

from eventlens.functions.times import (
    DAY_MS,
    HOUR_MS,
    parse_iso_instant,
    format_iso_instant,
)
from eventlens.operators.ranges import RANGE_COLUMN, KeyRanges, compute_key_weights
from eventlens.operators.windows import TWO_HOURS_HOURLY
from eventlens.plans.series import points as series_points
from eventlens.plans.series import queries
from eventlens.plans.series.points import format_window_points, write_window_report
from tests.support.tables import (
    assert_matches_sql,
    assert_rows,
    parametrize_queries,
    make_df,
)


def get_window_sizes_by_partition(windows_df):
    """Return the window sizes per partition, asserting that windows are globally sorted by time."""
    rows = windows_df.select(
        spark_partition_id(), "max_timestamp_ms", "n_points"
    ).collect()
    assert [row[1] for row in rows] == sorted(row[1] for row in rows)
    return [
        [row.n_points for row in group]
        for _, group in groupby(rows, lambda row: row[0])
    ]


@pytest.mark.parametrize("step_ms", [1000, 50])
def test_dense_day_is_balanced_across_all_cores(spark, step_ms):
    points_df = spark.range(0, DAY_MS, step_ms).toDF("timestamp_ms")
    partitions = get_window_sizes_by_partition(
        format_window_points(points_df, TWO_HOURS_HOURLY, ordered=True)
    )
    assert len(partitions) == spark.sparkContext.defaultParallelism
    assert max(map(sum, partitions)) <= 1.1 * 2 * DAY_MS / step_ms / len(partitions)


def test_skewed_windows_are_assigned_to_separate_partitions(spark):
    sparse_df = spark.range(-30 * DAY_MS, 30 * DAY_MS, HOUR_MS)
    burst_df = spark.range(50_000)
    points_df = sparse_df.union(burst_df).toDF("timestamp_ms")
    partitions = get_window_sizes_by_partition(
        format_window_points(points_df, TWO_HOURS_HOURLY, ordered=True)
    )
    assert max(map(sum, partitions)) < 52_000 and sum(map(len, partitions)) == 1441


@pytest.mark.parametrize(("share", "few"), [(1, 54), (10, 53), (37, 0)])
def test_multi_key_ranges_do_not_exceed_twice_target_weight(spark, share, few):
    weights = {
        -(2**63): 1,
        -5: 90,
        0: 3,
        **dict.fromkeys(range(1, 50), 2),
        50: 21,
        2**63 - 1: 75,
    }
    df = make_df(spark, zip(Counter(weights).elements()), "key bigint")
    weights_df = compute_key_weights(df, "key", 7, few)
    assert_rows(weights_df.select("rank", "key"), enumerate(sorted(weights), 1))
    ranges = KeyRanges.of(weights_df, "key", share)
    assignments = (
        ranges.deal(df)
        .select(spark_partition_id(), RANGE_COLUMN, "key")
        .distinct()
        .collect()
    )
    assert all(partition_id == range_id for partition_id, range_id, _ in assignments)
    keys_by_partition = [
        [row.key for row in group]
        for _, group in groupby(sorted(assignments), lambda row: row[0])
    ]
    assert [key for keys in keys_by_partition for key in keys] == sorted(weights)
    assert [sum(map(weights.get, keys)) for keys in keys_by_partition] == ranges.weights
    assert all(
        len(keys) == 1 or sum(map(weights.get, keys)) <= 2 * share
        for keys in keys_by_partition
    )


def test_adjacent_heavy_ranges_are_merged_up_to_limit():
    ranges = KeyRanges("key", [1, 2, 3, 4, 5, 6], [9, 9, 9, 1, 9, 9, 1])
    assert ranges.joining_heavy(5, at_most=2) == KeyRanges(
        "key", [2, 3, 4, 6], [18, 9, 1, 18, 1]
    )
    assert ranges.joining_heavy(5, at_most=1) == ranges


@pytest.mark.parametrize(("n_points", "n_shuffles"), [(9, 1), (2**20, 3)])
def test_no_shuffle_after_window_aggregation(spark, capsys, n_points, n_shuffles):
    points_df = spark.range(n_points).select((col("id") % 7).alias("timestamp_ms"))
    format_window_points(points_df, TWO_HOURS_HOURLY, ordered=True).explain()
    after_last_shuffle, *shuffles = capsys.readouterr().out.split("Exchange")
    assert "collect_list" in after_last_shuffle and len(shuffles) == n_shuffles
    assert shuffles[0].startswith(" shufflepartitionidpassthrough")


@parametrize_queries(queries.window_points, queries.window_report)
def test_windows_sorted_in_slices_match_reference_sql(
    spark, tables, monkeypatch, query
):
    monkeypatch.setattr(series_points, "_POINTS_SORTED_AT_ONCE", 0)
    assert_matches_sql(spark, tables, query)


def test_returned_lines_match_written_report(spark, tmp_path):
    timestamps = [*range(5000), -(10**15), 9 * 10**15, 10**18]
    lines_df = write_window_report(
        make_df(spark, zip(timestamps), "timestamp_ms bigint"),
        str(tmp_path),
        TWO_HOURS_HOURLY,
    )
    assert not any("/windows/" in file for file in lines_df.inputFiles())
    counts = Counter(
        (ts // HOUR_MS + hours) * HOUR_MS - 1 for ts in timestamps for hours in (1, 2)
    )
    expected = [
        (max_ts, line_no, counts[max_ts])
        for line_no, max_ts in enumerate(sorted(counts), 1)
    ]
    n_commas = regexp_count("report_line", lit(","))
    assert_rows(lines_df.withColumn("report_line", n_commas), expected)


def test_iso_instant_round_trip(spark):
    max_spark_timestamp_ms = (2**63 - 1) // 1000
    magnitudes = [
        0,
        max_spark_timestamp_ms - DAY_MS,
        max_spark_timestamp_ms,
        max_spark_timestamp_ms + 1,
        2**63 - 1,
        *(7**power for power in range(22)),
    ]
    timestamps_df = make_df(
        spark,
        [(sign * magnitude,) for magnitude in magnitudes for sign in (1, -1)],
        "t bigint",
    )
    assert_rows(
        timestamps_df.select(parse_iso_instant(format_iso_instant("t"))), timestamps_df
    )
