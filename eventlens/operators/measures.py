"""Measures that can be computed as partial aggregates and merged later."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_union,
    hll_union_agg,
    least,
    xxhash64,
)

from eventlens.functions.columns import ColumnOrName


class Measure(NamedTuple):
    """A mergeable aggregate.

    ``of_rows`` computes a partial aggregate from input rows, ``merge`` aggregates many partial
    results, and ``combine`` merges two partial results that may be null.
    """

    of_rows: Column
    merge: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def count(condition: Column | None = None) -> Measure:
    """Return a measure that counts all rows, or only those matching ``condition``."""
    count_expr = F.count("*") if condition is None else count_if(condition)
    return Measure(count_expr, F.sum, _null_safe_add)


def total(value: ColumnOrName) -> Measure:
    """Return a measure for the sum of the non-null values."""
    return Measure(F.sum(value), F.sum, _null_safe_add)


def min_measure(value: ColumnOrName) -> Measure:
    """Return a measure for the minimum non-null value."""
    return Measure(F.min(value), F.min, least)


def max_measure(value: ColumnOrName) -> Measure:
    """Return a measure for the maximum non-null value."""
    return Measure(F.max(value), F.max, greatest)


def distinct_sketch(value: ColumnOrName, precision: int = 14) -> Measure:
    """Return a HyperLogLog measure with ``2**precision`` registers, for ``hll_sketch_estimate``.

    Values are hashed first, because the sketch would otherwise ignore empty strings.
    """
    return Measure(
        hll_sketch_agg(xxhash64(value), precision),
        lambda sketch: hll_union_agg(sketch, True),
        lambda a, b: coalesce(hll_union(a, b, True), a, b),
    )


def of_rows(measures: dict[str, Measure]) -> list[Column]:
    """Return the partial aggregate expressions, each aliased to its measure's name."""
    return [measure.of_rows.alias(name) for name, measure in measures.items()]


def merge_aggregates(measures: dict[str, Measure]) -> list[Column]:
    """Return the expressions that merge the partial aggregates produced by ``of_rows``."""
    return of_rows(to_merge_measures(measures))


def to_merge_measures(measures: dict[str, Measure]) -> dict[str, Measure]:
    """Adapt the measures to input that is already partially aggregated."""
    return {
        name: m._replace(of_rows=m.merge(col(name))) for name, m in measures.items()
    }


def _null_safe_add(a: Column, b: Column) -> Column:
    return coalesce(a + b, a, b)
