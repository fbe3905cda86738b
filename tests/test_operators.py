"""Test the generic operators against pure Python reference results on synthetic data."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import batched, pairwise, zip_longest
from statistics import median_low

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from eventlens.functions.times import HOUR_MS
from eventlens.operators.batches import iter_batches, filter_pending_rows
from eventlens.operators.graph import connected_components, nearest_origins
from eventlens.operators.hot_keys import HOT_KEY_ROWS_SETTING, isolate_hot_keys
from eventlens.operators.keyed import (
    key_by,
    latest_by_key,
    sum_by_record,
    drop_local_duplicates,
)
from eventlens.operators.markov import absorption_probabilities
from eventlens.operators.measures import count, max_measure, min_measure
from eventlens.operators.pages import cogroup
from eventlens.operators.quantiles import aggregate_with_median
from eventlens.operators.running import (
    over_following,
    along_order,
    along_time,
    over_preceding,
    apply_per_timeline,
    cumulative,
)
from eventlens.operators.windows import WindowGrid, aggregate_windows, sliding_windows
from eventlens.session import settings as spark_settings
from tests.support.brute_force import components, nearest
from tests.support.tables import assert_rows, make_df


def nulls_first(values):
    return [(value is not None, value) for value in values]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


@pytest.mark.parametrize(
    ("limit", "n_hot"),
    [(1000, 0), (999, 1000), (0, 3000)],
    ids=["none", "one", "too_many_to_list"],
)
def test_isolate_hot_keys_routes_each_row_to_one_branch(spark, limit, n_hot):
    df = spark.range(3000).select("id", when(col("id") >= 1000, col("id")).alias("key"))
    with spark_settings(spark, {HOT_KEY_ROWS_SETTING: str(limit)}):
        flagged_df = isolate_hot_keys(
            df,
            ["key"],
            usual=lambda branch_df: branch_df.select("id", lit(False).alias("hot")),
            hot=lambda branch_df: branch_df.select("id", lit(True).alias("hot")),
        )
    assert_rows(flagged_df, [(i, i < n_hot) for i in range(3000)])


def on_timelines(rows, keys, order, **columns):
    return apply_per_timeline(rows, keys, lambda df, along: along(df, order, **columns))


@pytest.mark.parametrize("along", [along_time, along_order, on_timelines])
def test_running_aggregates_span_slice_boundaries(spark, along):
    rng = random.Random(1)
    times = sorted(rng.sample(range(-20 * HOUR_MS, 20 * HOUR_MS, HOUR_MS // 10), 300))
    keys = [None, None, None, "", "a"]
    rows = [(rng.choice(keys), time, rng.choice([None, 1, -3])) for time in times]

    def agg_non_null(agg_fn, pairs):
        values = [value for _, value in pairs if value is not None]
        return agg_fn(values) if values else None

    expected = [
        (
            key,
            *group[i],
            agg_non_null(sum, group[: i + 1]),
            agg_non_null(sum, group[:i]),
            agg_non_null(max, group[i + 1 :]),
        )
        for key, group in group_by_key((row[0], row[1:]) for row in rows).items()
        for i in range(len(group))
    ]
    columns = {
        "a": cumulative(F.sum, "v"),
        "b": over_preceding(F.sum, "v"),
        "c": over_following(F.max, "v"),
    }
    df = make_df(spark, rows, "key string, t bigint, v bigint")
    assert_rows(along(df, ["key"], ["t"], **columns), expected)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    duration=st.integers(1, 40),
    period=st.integers(1, 12),
    rows=st.lists(
        st.tuples(st.sampled_from([None, "a"]), st.integers(-60, 60)), min_size=20
    ),
)
@example(duration=3, period=7, rows=[("a", time) for time in range(-20, 20)])
@example(duration=20, period=9, rows=[("a", time) for time in range(-40, 40)])
@example(duration=5, period=5, rows=[])
def test_windows_match_integer_arithmetic(spark, duration, period, rows):
    grid = WindowGrid(timedelta(milliseconds=duration), timedelta(milliseconds=period))
    windowed_rows = [
        (key, time, start, start + duration)
        for key, time in rows
        for start in range(time - duration + 1, time + 1)
        if start % period == 0
    ]
    df = make_df(spark, [*rows, ("untimed", None)], "key string, t bigint")
    assert_rows(sliding_windows(df, grid, "t"), windowed_rows)

    windows = group_by_key(
        ((key, start), time) for key, time, start, _ in windowed_rows
    )
    assert_rows(
        aggregate_windows(
            df,
            ["key"],
            grid,
            "t",
            n=count(),
            low=min_measure("t"),
            high=max_measure("t"),
        ),
        [
            (*window, len(times), min(times), max(times))
            for window, times in windows.items()
        ],
    )


@pytest.mark.parametrize(
    ("duration", "period"), [(0, 1), (1, 0), (-1, 1), (1, -1), (1.5, 1)]
)
def test_window_grid_requires_positive_whole_milliseconds(duration, period):
    with pytest.raises(ValueError):
        WindowGrid(timedelta(milliseconds=duration), timedelta(milliseconds=period))


@pytest.mark.parametrize("time", ["t", None])
def test_cogroup_pages_contain_each_element_once_in_order(spark, time):
    rng = random.Random(2)

    def make_random_rows(keys):
        times = [None, *range(-5 * HOUR_MS, 5 * HOUR_MS, HOUR_MS // 2)]
        return [(key, rng.choice(times), rng.choice([None, "", "x"])) for key in keys]

    left = (
        make_random_rows([None, "left only"] * 7 + ["hot"] * 200)
        + [("hot", 0, "x")] * 700
    )
    right = make_random_rows([None] * 3 + ["right only"] + ["hot"] * 10)

    def paginate(rows, key):
        return batched(
            sorted((row[1:] for row in rows if row[0] == key), key=nulls_first), 3
        )

    expected = [
        (key, i, *pages)
        for key in {row[0] for row in left + right}
        for i, pages in enumerate(
            zip_longest(paginate(left, key), paginate(right, key), fillvalue=())
        )
    ]
    schema = "key string, t bigint, text string"
    inputs = {
        "left": make_df(spark, left, schema),
        "right": make_df(spark, right, schema),
    }
    assert_rows(cogroup(inputs, ["key"], time=time, page_size=3), expected)


def test_aggregate_with_median_returns_exact_lower_median(spark):
    rng = random.Random(3)
    groups = {
        n: [rng.randrange(-3, 9) * HOUR_MS // 2 for _ in range(n)] for n in range(1, 30)
    }
    rows = [(key, span) for key, spans in groups.items() for span in (*spans, None)]
    df = make_df(spark, [*rows, (None, None)], "key int, span bigint")
    expected = [(key, median_low(spans), key + 1) for key, spans in groups.items()]
    medians_df = aggregate_with_median(df, ["key"], "span", n=count())
    assert_rows(medians_df, [*expected, (None, None, 1)])


def test_key_by_accepts_column_struct_or_literal(spark):
    df = make_df(spark, [("a", 1), (None, 2)], "name string, n int")
    assert_rows(key_by(df, "name", drop_null_keys=True), [("a", ("a", 1))])
    assert_rows(key_by(df, struct("*")).select("key.*"), df)
    assert_rows(key_by(df, lit("")), [("", ("a", 1)), ("", (None, 2))])


def test_latest_by_key_handles_minimum_timestamp(spark):
    rows = [
        ("k", -(2**63), "b"),
        ("k", -(2**63), "a"),
        ("k", None, "z"),
        ("untimed", None, "z"),
    ]
    df = make_df(spark, rows, "key string, t bigint, text string")
    assert_rows(latest_by_key(df, ["key"], "t", ["text"]), rows[:1])


def test_sum_by_record_does_not_overflow(spark):
    df = make_df(spark, [(1,)] * 10 + [(2**31 - 1,)] * 2, "n int")
    assert_rows(
        sum_by_record(df, {"sum": "n"}), [(1, 10, 10), (2**31 - 1, 2, 2**32 - 2)]
    )


def test_drop_local_duplicates_reduces_row_count_and_preserves_distinct_rows(spark):
    distinct_rows = [(None, None), ("", None), ("", 0), (None, 2**63 - 1)]
    actual = drop_local_duplicates(
        make_df(spark, distinct_rows * 1000, "text string, n bigint")
    ).collect()
    assert set(actual) == set(distinct_rows) and len(actual) < 100


def test_pending_batches_are_sorted_and_backfill_gaps(spark):
    df = spark.range(-25, 35).toDF("received_ms")
    batches = iter_batches(filter_pending_rows(df, done=[2, -1, 0], span_ms=10))
    assert [(batch_id, batch_df.count()) for batch_id, batch_df in batches] == [
        (-3, 5),
        (-2, 10),
        (1, 10),
        (3, 5),
    ]


@pytest.fixture(scope="module")
def edges():
    """Return edges forming a long path, a star, a cycle and a sparse random subgraph."""
    rng = random.Random(4)
    path = list(pairwise(rng.sample(range(100), 100)))
    star = [(100, leaf) for leaf in range(101, 200)]
    cycle = [(200, 201), (201, 202), (202, 200), (202, 202), (200, 201)]
    return (
        path + star + cycle + [tuple(rng.sample(range(300, 400), 2)) for _ in range(90)]
    )


def test_connected_components(spark, edges):
    labels_df = connected_components(make_df(spark, edges, "source int, target int"))
    nodes_by_component = group_by_key(
        (row.component, row.node) for row in labels_df.collect()
    )
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, components(edges))
    )


def test_nearest_origins(spark, edges):
    origins = [edges[0][0], 100, 202, *range(300, 320)]
    actual_df = nearest_origins(
        make_df(spark, edges, "source int, target int"),
        make_df(spark, zip(origins), "node int"),
    )
    assert_rows(actual_df, nearest(edges, origins))


def test_absorption_probabilities_match_gamblers_ruin(spark):
    def make_transition(state, step):
        absorbing_state = {0: "lost", 10: "won"}.get(state + step)
        return (
            str(state),
            None if absorbing_state else str(state + step),
            absorbing_state,
            1 if step else 10**9,
        )

    transitions = [
        make_transition(state, step) for state in range(1, 10) for step in (-1, 0, 1)
    ]
    df = make_df(
        spark,
        transitions,
        "state string, next_state string, ending string, weight bigint",
    )
    actual = sorted(absorption_probabilities(df).collect())
    assert [row[:2] for row in actual] == [
        (s, e) for s in "123456789" for e in ("lost", "won")
    ]
    expected = np.ravel([(1 - state / 10, state / 10) for state in range(1, 10)])
    assert [row.probability for row in actual] == pytest.approx(expected, abs=1e-12)
