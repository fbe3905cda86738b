"""Character models with too many n-grams to be broadcast, which stay in a table.

Only the costs of the commonest n-grams go to the tasks, in a sorted hash array. Each text sends its
other n-grams, counted, to a join. The sums are those that a ``CharacterModel`` would give.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    log2,
    sort_array,
    struct,
    transform,
    when,
)

from eventlens.llm.batches import Columns, map_batches, mix, owners_of, row_chunks
from eventlens.llm.hash_array import HashArray
from eventlens.llm.kneser_ney import ORDER, UNIFORM, context_of, end_of, ngram_windows
from eventlens.llm.selection import first_rows
from eventlens.operators.keyed import attach
from eventlens.sources.scratch import stage

_ENTRY = ["order", "is_context", "key"]
_SHARES = "text_key string, ngram bigint, n bigint, bits array<double>"


@dataclass(frozen=True)
class StoredModels:
    """The ``weights`` of all n-grams and contexts, and for the ``head`` a row of ``head_bits``.

    Like a dictionary of models, it iterates over the names of its languages.
    """

    names: list[str]
    weights: DataFrame
    head: HashArray
    head_bits: np.ndarray

    @classmethod
    def of(cls, entries: DataFrame, max_costs: int) -> Self:
        """From the ``n``, context ``total`` and ``discount`` per ``lang``, ``order`` and ``ngram``.

        At most ``max_costs`` numbers are collected, or one per language if that is more.
        """
        n, total, discount = map(col, ("n", "total", "discount"))
        masses = entries.select(
            "lang", "order", lit(False), "ngram", (n - discount) / total
        )
        contexts = entries.groupBy("lang", "order", lit(True), context_of(col("ngram")))
        both = masses.union(contexts.agg(F.sum(discount / total)))
        weights = stage(both.toDF("lang", *_ENTRY, "weight"), "weights")
        names = sorted(row.lang for row in weights.select("lang").distinct().collect())

        counts = (
            entries.filter(col("order") == ORDER)
            .groupBy("ngram")
            .agg(F.sum(n).alias("n"))
        )
        common = first_rows(
            stage(counts, "counts"), max(max_costs // len(names), 1), -n, "ngram"
        )
        ngrams, bits = (
            column.combine_chunks() for column in _costs(common, weights).toArrow()
        )
        head = HashArray.of(
            mix(ngrams.to_numpy().view(np.uint64)), np.arange(len(ngrams))
        )
        return cls(
            names, weights, head, bits.flatten().to_numpy().reshape(-1, len(names))
        )

    def __iter__(self) -> Iterator[str]:
        return iter(self.names)

    def totals(self, texts: DataFrame) -> DataFrame:
        """Per ``text_key`` of distinct ``text``: its ``length`` and its ``bits`` by language."""
        shared = texts.sparkSession.sparkContext.broadcast((self.head, self.head_bits))

        def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for rows in row_chunks(batches):
                for ngrams, bounds in ngram_windows(rows["text"]):
                    yield from _shares(rows["text_key"], ngrams, bounds, *shared.value)

        shares = stage(map_batches(texts, divide, _SHARES), "shares")
        rare = shares.dropna(subset="ngram").drop("bits")
        costed = attach(
            rare, _costs(rare.select("ngram").distinct(), self.weights), ["ngram"]
        )
        costed = costed.withColumn(
            "bits", transform("bits", lambda bits: bits * col("n"))
        )
        sums = array(*(F.sum(col("bits")[place]) for place in range(len(self.names))))
        per_text = shares.dropna(subset="bits").unionByName(costed).groupBy("text_key")
        return per_text.agg(F.sum("n").alias("length"), sums.alias("bits"))


def _shares(
    keys: pa.Array,
    ngrams: np.ndarray,
    bounds: np.ndarray,
    head: HashArray,
    head_bits: np.ndarray,
) -> Iterator[Columns]:
    """A row per text for all its n-grams in the head, and a row for each of its other n-grams."""
    places = pa.table({"text": owners_of(bounds), "ngram": ngrams})
    counted = places.group_by(["text", "ngram"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    text, ngram, n = (
        counted[name].to_numpy() for name in ("text", "ngram", "count_all")
    )
    row = head.get(mix(ngram), -1)
    rare, n_in_head = row < 0, n * (row >= 0)
    bits = [
        np.bincount(text, n_in_head * costs[row], len(keys)) for costs in head_bits.T
    ]
    yield {
        "text_key": keys,
        "ngram": pa.nulls(len(keys)),
        "n": np.bincount(text, n_in_head, len(keys)).astype(np.int64),
        "bits": np.transpose(bits).tolist(),
    }
    yield {
        "text_key": keys.take(text[rare]),
        "ngram": ngram[rare].view(np.int64),
        "n": n[rare],
        "bits": pa.nulls(rare.sum()),
    }


def _costs(ngrams: DataFrame, weights: DataFrame) -> DataFrame:
    """Per ``ngram``, the ``bits`` of its last character in each language, by their names."""

    def entry(order: int, is_context: bool) -> Column:
        end = col("ngram") if order == ORDER else end_of(col("ngram"), order)
        fields = lit(order), lit(is_context), context_of(end) if is_context else end
        return struct(
            *(field.alias(name) for field, name in zip(fields, _ENTRY, strict=True))
        )

    def weight(order: int, is_context: bool) -> Column:
        """An unseen n-gram has no mass, and an unseen context passes all on."""
        is_own = (col("order") == order) & (col("is_context") == is_context)
        return coalesce(F.max(when(is_own, col("weight"))), lit(float(is_context)))

    orders = range(1, ORDER + 1)
    probability = lit(UNIFORM)
    for order in orders:
        probability = weight(order, False) + weight(order, True) * probability
    entries = array(*(entry(*kind) for kind in product(orders, (False, True))))
    found = ngrams.select("ngram", inline(entries)).join(weights, _ENTRY)
    costs = found.groupBy("ngram", "lang").agg((-log2(probability)).alias("bits"))
    by_name = sort_array(collect_list(struct("lang", "bits")))["bits"]
    return costs.groupBy("ngram").agg(by_name.alias("bits"))
