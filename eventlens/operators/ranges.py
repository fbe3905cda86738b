"""Weighted range partitioning of ordered keys.

Spark's range partitioning balances tasks by row count. That causes skew when a small number of rows
represent very different amounts of work, such as the windows of a bursty time series.
"""

import json
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    floor,
    from_json,
    get,
    inline,
    least,
    lit,
    struct,
    try_add,
    when,
)

from eventlens.operators.running import over_following, along_time, cumulative
from eventlens.sources.scratch import stage

RANGE_COLUMN = "_range"

_CUMULATIVE_COLUMNS = "so_far", "total", "rank"


def compute_key_weights(
    df: DataFrame, key: str, slice_length: int, max_driver_keys: int = 2**16
) -> DataFrame:
    """Compute the ``weight`` (row count) and cumulative statistics of each integer ``key``.

    The statistics are the running sum ``so_far``, the grand ``total`` and the key's ``rank``.

    Up to ``max_driver_keys`` keys are summed on the driver, which saves three shuffles. Above that,
    each task only sums keys within ``slice_length`` of each other. Either way the result is
    materialized eagerly, so Spark knows its size.
    """
    weights = df.groupBy(key).agg(count("*").alias("weight"))
    collected = weights.limit(max_driver_keys + 1).toArrow().sort_by(key)
    if len(collected) <= max_driver_keys:
        running_sums = np.cumsum(collected["weight"])
        ranks = np.arange(1, len(collected) + 1)
        columns = [
            *collected.columns,
            running_sums,
            np.repeat(running_sums[-1:], len(running_sums)),
            ranks,
        ]
        return df.sparkSession.createDataFrame(
            pa.table(columns, [*weights.columns, *_CUMULATIVE_COLUMNS])
        )
    cumulative_df = along_time(
        weights,
        [],
        [key],
        slice_ms=slice_length,
        rank=cumulative(F.sum, lit(1)),
        so_far=cumulative(F.sum, "weight"),
        to_come=over_following(F.sum, "weight"),
    )
    with_total = cumulative_df.withColumn(
        "total", col("so_far") + coalesce("to_come", lit(0))
    )
    return stage(with_total.select(*weights.columns, *_CUMULATIVE_COLUMNS), "weights")


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous ranges of ``key`` and their ``weights``.

    ``cuts`` holds the inclusive lower bound of every range except the first.
    """

    key: str
    cuts: list[int]
    weights: list[int]

    @classmethod
    def of(cls, key_weights: DataFrame, key: str, weight_per_task: int) -> Self:
        """Split the output of ``compute_key_weights`` into equal-weight buckets, at least one per core.

        Each key goes to the bucket containing the midpoint of its cumulative weight, so a key that
        weighs two buckets or more gets its own range. Only keys at bucket boundaries are collected.
        """
        n_cores = key_weights.sparkSession.sparkContext.defaultParallelism
        bucket_weight = least(col("total") / n_cores, lit(weight_per_task))
        start = col("so_far") - col("weight")
        end = col("so_far")
        start_bucket, mid_bucket, end_bucket = (
            floor(pos / bucket_weight) for pos in (start, (start + end) / 2, end)
        )
        next_key = try_add(key, lit(1))
        boundaries = array(
            when(
                start_bucket < mid_bucket,
                struct(start.alias("passed"), col(key).alias("cut")),
            ),
            when(
                mid_bucket < end_bucket,
                struct(end.alias("passed"), next_key.alias("cut")),
            ),
        )
        boundary_rows = (
            key_weights.select(inline(boundaries), "total").dropna().collect()
        )
        total = max((row.total for row in boundary_rows), default=0)
        cuts = {
            row.passed: row.cut
            for row in sorted(boundary_rows)
            if 0 < row.passed < total
        }
        weights = [b - a for a, b in zip([0, *cuts], [*cuts, total], strict=True)]
        return cls(key, list(cuts.values()), weights)

    def joining_heavy(self, weight_threshold: int, at_most: int) -> Self:
        """Return a copy that merges adjacent ranges heavier than ``weight_threshold``.

        Up to ``at_most`` such ranges are merged into one, so they are processed sequentially.
        """
        cuts = []
        weights = self.weights[:1]
        n_consecutive = int(self.weights[0] > weight_threshold)
        for cut, weight in zip(self.cuts, self.weights[1:], strict=True):
            if weight > weight_threshold and n_consecutive % at_most:
                weights[-1] += weight
            else:
                cuts.append(cut)
                weights.append(weight)
            n_consecutive = n_consecutive + 1 if weight > weight_threshold else 0
        return type(self)(self.key, cuts, weights)

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition so that partition ``n`` holds range ``n``, storing ``n`` in ``RANGE_COLUMN``.

        Grouping by that column, alone or with others, needs no further shuffle.
        """
        return df.withColumn(RANGE_COLUMN, self._number()).repartitionById(
            len(self.weights), RANGE_COLUMN
        )

    def _number(self) -> Column:
        """Find each row's range index by binary search over the cut points.

        The cut points are sent to the JVM as a single JSON string, however many there are.
        """
        cuts = from_json(lit(json.dumps(self.cuts)), "array<bigint>")
        steps = [2**bit for bit in range(len(self.cuts).bit_length(), -1, -1)]

        def advance(index: Column, step: Column) -> Column:
            can_advance = get(cuts, index + step - 1) <= col(self.key)
            return when(can_advance, index + step).otherwise(index)

        return aggregate(lit(steps), lit(0), advance)
