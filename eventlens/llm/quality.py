"""Quality filtering: two fixed rules, then an isolation forest over rule statistics.

A document fails the base rules if it has fewer than 50 words, or if more than half of them lie in
repeated windows. The forest learns what the other documents normally look like, and the labelled
ones tell from which anomaly score on a document is bad.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, when, xxhash64

from eventlens.llm.batches import Columns, binary_rows, flat_bytes, measure
from eventlens.llm.documents import valid_text
from eventlens.llm.isolation_forest import IsolationForest
from eventlens.llm.rule_statistics import count_rules
from eventlens.llm.selection import first_rows, perhaps_among
from eventlens.operators.keyed import attach
from eventlens.sources.scratch import stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_COUNTS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
# The forest's features. They are ratios, so that mere length is no anomaly.
_RATIOS = [
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_punctuation", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_repeat_words", "n_words"),
    ("n_top_word", "n_words"),
]
_FEATURE_CHUNK = 2**16
_SCORE_STEPS = 1000
_GOOD, _BAD = 1, 0


def rule_statistics(docs: DataFrame) -> DataFrame:
    """Per row: ``doc_id``, five counts of ``count_rules``, ``base_failed`` and ``features``.

    A null or empty text has counts of zero and fails. Rows are measured whole and one by one,
    whatever their ids, other columns are ignored, and an empty table gives no rows. The result is
    stored, as it is read for fitting and again for judging.
    """
    return stage(
        docs.select("doc_id", _statistics().alias("s")).select("doc_id", "s.*"), "rules"
    )


def labelled_statistics(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The ``rule_statistics`` that fitting needs: of the labelled documents, and few others."""
    ids = labels.select(col("doc_id").try_cast(docs.schema["doc_id"].dataType))
    return rule_statistics(perhaps_among(docs, ids, "doc_id"))


@dataclass(frozen=True)
class QualityModel:
    """Keeps a document that passes the base rules and scores at most ``threshold``."""

    forest: IsolationForest
    threshold: float

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        n_trees: int = 128,
        tree_rows: int = 256,
        seed: int = 0,
    ) -> Self:
        """Fit to ``rule_statistics`` and to ``labels`` with a ``quality`` of 1 or 0 per ``doc_id``.

        The forest is grown on at most ``n_trees * tree_rows`` good documents, drawn by hash; among
        all documents, junk that comes in masses would look normal. The threshold is chosen on all
        labelled documents. Null and contradictory labels are ignored. Unless there are both good
        and bad documents that pass the base rules, only those rules reject.
        """
        least, greatest = (pick(col("quality").cast("int")) for pick in (F.min, F.max))
        agreed = labels.groupBy("doc_id").agg(
            when(least == greatest, least).alias("quality")
        )
        labelled = attach(
            statistics.filter(~col("base_failed")).select("doc_id", "features"),
            agreed.filter(col("quality").isin(_GOOD, _BAD)),
            ["doc_id"],
        )
        labelled = stage(labelled, "labelled")
        good = labelled.filter(col("quality") == _GOOD)
        drawn = first_rows(
            good, n_trees * tree_rows, xxhash64(lit(seed), "doc_id", "features")
        )
        rows = _matrix(drawn.toArrow()["features"].combine_chunks())
        forest = IsolationForest.grow(rows, n_trees, tree_rows, seed)
        return cls(forest, _threshold(forest, labelled))

    def judge(self, statistics: DataFrame) -> DataFrame:
        """``rule_statistics`` with ``kept`` and the ``anomaly_score`` in place of the features."""
        scored = statistics.withColumn("anomaly_score", _score(self.forest))
        kept = ~col("base_failed") & (col("anomaly_score") <= self.threshold)
        return scored.select(
            "doc_id", *_COUNTS, "base_failed", kept.alias("kept"), "anomaly_score"
        )

    def keep_accepted(self, docs: DataFrame) -> DataFrame:
        """The rows that ``judge`` keeps, with all their columns unchanged and without a shuffle."""
        shared = docs.sparkSession.sparkContext.broadcast(self)

        def decide(texts: pa.Array) -> Columns:
            model, measured = shared.value, _measure(texts)
            scores = model.forest.scores(_matrix(measured["features"]))
            return {"kept": ~measured["base_failed"] & (scores <= model.threshold)}

        return docs.filter(measure(valid_text(), decide, "kept boolean")["kept"])


def _statistics() -> Column:
    counts = ", ".join(f"{name} bigint" for name in _COUNTS)
    return measure(
        valid_text(), _measure, f"{counts}, base_failed boolean, features binary"
    )


def _measure(texts: pa.Array) -> Columns:
    counts = count_rules(texts)
    n_words = counts["n_words"]
    ratios = np.column_stack(
        [counts[top] / np.maximum(counts[base], 1) for top, base in _RATIOS]
    )
    repetitive = 100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    return counts | {
        "base_failed": (n_words < MIN_WORDS) | repetitive,
        "features": binary_rows(ratios),
    }


def _matrix(features: pa.Array) -> np.ndarray:
    return flat_bytes(features)[0].view(np.float64).reshape(-1, len(_RATIOS))


def _score(forest: IsolationForest) -> Column:
    shared = SparkSession.active().sparkContext.broadcast(forest)

    def score(features: pa.Array) -> Columns:
        return {"score": shared.value.scores(_matrix(features))}

    return measure(col("features"), score, "score double", _FEATURE_CHUNK)["score"]


def _threshold(forest: IsolationForest, labelled: DataFrame) -> float:
    """The middle one of the scores that minimise the sum of both kinds of error rate."""
    step = ceil(_score(forest) * _SCORE_STEPS).alias("step")
    histogram = np.zeros((2, _SCORE_STEPS + 1))
    for row in (
        labelled.select("quality", step).groupBy("quality", "step").count().collect()
    ):
        histogram[row.quality, row.step] = row["count"]
    if not histogram.any(axis=1).all():
        return 1.0
    share_kept = histogram.cumsum(axis=1) / histogram.sum(axis=1, keepdims=True)
    gain = share_kept[_GOOD] - share_kept[_BAD]
    best = np.flatnonzero(gain == gain.max())
    return float(best[len(best) // 2] / _SCORE_STEPS) if gain.max() > 0 else 1.0
