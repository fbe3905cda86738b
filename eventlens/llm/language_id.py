"""Language identification using one character n-gram model per language.

Each text is assigned the language with the lowest cross-entropy (bits per character), and is
rejected if that is still unusually high for the language. The rejection threshold and the softmax
temperature are calibrated on a 10% holdout of the labelled texts, using models trained on the
rest. The final models are trained on all labelled texts.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    md5,
    median,
    pmod,
    to_json,
    xxhash64,
)

from eventlens.llm.batches import (
    Columns,
    factorize,
    map_batches,
    apply_arrow_udf,
    split_batches,
    segment_sums,
)
from eventlens.llm.documents import temp_column_name, valid_text
from eventlens.llm.kneser_ney import (
    ORDER,
    CharacterModel,
    Level,
    ngram_context,
    estimate_discount,
    ngram_suffix,
    ngram_windows,
)
from eventlens.llm.stored_models import StoredModels
from eventlens.operators.keyed import join_aggregates, union_all
from eventlens.sources.scratch import stage

UNDETERMINED = "und"

_FOLDS = 10
_COUNTS = "n", "n_others"
_TEXT_CHUNK_BYTES = 2**21
_TEMPERATURES = 2.0 ** np.arange(-1, 4.5, 0.5)
# Below this text length, cross-entropy depends more on sampling noise than on content.
_NOISY_LENGTH = 50
_TAIL_TEXTS = 10
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)

Models = dict[str, CharacterModel]


class LanguageScores(NamedTuple):
    """For each text: whether it has a letter, its cross-entropy per language, and its length."""

    has_letter: np.ndarray
    entropies: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class Calibration:
    """Median cross-entropy per language (``usual_bits``) and the ``margin`` allowed above it."""

    usual_bits: dict[str, float] = field(default_factory=dict)
    margin: float = np.inf
    temperature: float = 1.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """Predicts a document's language from its text alone.

    Texts that are null or have no letters are labelled ``und`` with score 0 and rejected. All
    other texts are assigned a trained language, even if rejected, with ties broken alphabetically.
    The rejection threshold is disabled for languages with no calibration texts, and for all
    languages if no calibration text exceeded its language's median cross-entropy. If no languages
    were trained, every text is ``und`` and only those without letters are rejected.

    Texts are scored in full regardless of length, duplicate rows are scored independently, other
    columns cannot cause name collisions, and empty input returns no rows.
    """

    models: Models | StoredModels
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        false_rejection_rate: float = 0.001,
        max_ngrams: int = 1_000_000,
    ) -> Self:
        """Train on the full ``text`` of every row with a non-null ``lang``.

        ``false_rejection_rate`` is the approximate fraction of such texts that will be rejected.
        Models with at most ``max_ngrams`` n-grams in total are broadcast and larger ones are
        joined, so that limit affects performance but not results.
        """
        labelled = docs.filter(col("lang").isNotNull()).select(
            valid_text().alias("text"),
            col("lang").cast("string"),
            (pmod(xxhash64("text"), lit(_FOLDS)) == 0).alias("set_aside"),
        )
        ngram_stats = _count_all_orders(_count_ngrams(labelled))
        final_models, calibration_models = (
            _build_models(ngram_stats, column, max_ngrams) for column in _COUNTS
        )
        return cls(
            final_models,
            _calibrate(
                calibration_models, labelled.filter("set_aside"), false_rejection_rate
            ),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` per row.

        The score is the predicted language's posterior probability among the trained languages.
        """
        prepared, prediction = self._verdicts(docs.select("doc_id", "text"))
        return prepared.select("doc_id", prediction.alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def keep_accepted(self, docs: DataFrame) -> DataFrame:
        """Filter out rejected rows, leaving all columns unchanged."""
        prepared, prediction = self._verdicts(docs)
        return prepared.filter(~prediction["rejected"]).drop(
            *prepared.columns[len(docs.columns) :]
        )

    def predict(self, texts: pa.Array) -> Columns:
        """Return the ``identify`` prediction columns for ``texts``. Requires in-memory models."""
        return _predict_languages(
            list(self.models), self.calibration, _scores_from_texts(self.models, texts)
        )

    def _verdicts(self, docs: DataFrame) -> tuple[DataFrame, Column]:
        prepared, input_col, scorer = _prepare_scoring(self.models, docs)
        broadcast_scorer = docs.sparkSession.sparkContext.broadcast(scorer)
        predict_fn = partial(_predict_languages, list(self.models), self.calibration)
        return prepared, apply_arrow_udf(
            input_col,
            lambda batch: predict_fn(broadcast_scorer.value(batch)),
            _PREDICTION_SCHEMA,
            _TEXT_CHUNK_BYTES,
        )


def cross_entropies(models: Models, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's bits per character under each model, and its length in characters."""
    bits = np.zeros((len(texts), len(models)))
    lengths = np.zeros(len(texts))
    for ngrams, offsets in ngram_windows(texts):
        codes, unique_ngrams = factorize(ngrams)
        lengths += np.diff(offsets)
        for model_index, model in enumerate(models.values()):
            neg_log_probs = -np.log2(model.probabilities(unique_ngrams.to_numpy()))
            bits[:, model_index] += segment_sums(neg_log_probs[codes], offsets)
    lengths = np.maximum(lengths, 1)
    return bits / lengths[:, None], lengths


def _prepare_scoring(
    models: Models | StoredModels, docs: DataFrame
) -> tuple[DataFrame, Column, Callable[[pa.Array], LanguageScores]]:
    """Return ``docs`` with any helper columns, the scorer's input column, and the scorer.

    If the models can be broadcast, the input column is the text itself and no shuffle is required.
    """
    if not isinstance(models, StoredModels):
        return docs, valid_text(), partial(_scores_from_texts, models)
    temp_names = [temp_column_name("total") for _ in range(3)]
    digest = md5(valid_text())
    texts = docs.select(digest.alias("text_key"), valid_text().alias("text")).distinct()
    join_key, length, bits = map(col, temp_names)
    joined = docs.join(
        stage(models.totals(texts), "totals").toDF(*temp_names),
        digest == join_key,
        "left",
    )
    values = concat(array(valid_text().rlike(r"\pL").cast("double"), length), bits)
    zeros = array_repeat(lit(0.0), len(models.names) + 2)
    return joined, to_json(coalesce(values, zeros)), _scores_from_totals


def _scores_from_texts(models: Models, texts: pa.Array) -> LanguageScores:
    return LanguageScores(_has_letter(texts), *cross_entropies(models, texts))


def _scores_from_totals(totals: pa.Array) -> LanguageScores:
    values = np.array(list(map(json.loads, totals.to_pylist())))
    lengths = np.maximum(values[:, 1], 1)
    return LanguageScores(values[:, 0] > 0, values[:, 2:] / lengths[:, None], lengths)


def _predict_languages(
    names: list[str], calibration: Calibration, evidence: LanguageScores
) -> Columns:
    has_letter, entropies, lengths = evidence
    if not names:
        return {
            "lang_pred": [UNDETERMINED] * len(lengths),
            "score": np.zeros(len(lengths)),
            "cross_entropy": pa.nulls(len(lengths)),
            "rejected": ~has_letter,
        }
    best_index = entropies.argmin(axis=1)
    bits = entropies.min(axis=1)
    median_bits = np.array([calibration.usual_bits.get(name, np.inf) for name in names])
    log_posteriors = _log_posteriors(entropies, lengths, calibration.temperature)
    exceeds_threshold = bits > median_bits[
        best_index
    ] + calibration.margin * _noise_scale(lengths)
    return {
        "lang_pred": np.where(
            has_letter, np.array(names, object)[best_index], UNDETERMINED
        ),
        "score": np.where(has_letter, np.exp(log_posteriors.max(axis=1)), 0.0),
        "cross_entropy": pa.array(bits, mask=~has_letter),
        "rejected": ~has_letter | exceeds_threshold,
    }


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _noise_scale(lengths: np.ndarray) -> np.ndarray:
    return np.sqrt(1 + _NOISY_LENGTH / lengths)


def _log_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    """Compute log posteriors. Logits scale with sqrt(length) as characters are not independent."""
    logits = -entropies * np.sqrt(lengths)[:, None] / temperature
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _count_ngrams(labelled: DataFrame) -> DataFrame:
    """Count each ``ngram`` per ``lang``, with (``n``) and without (``n_others``) the holdout."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, limit=_TEXT_CHUNK_BYTES):
            language_ids, names = factorize(batch["lang"])
            groups = 2 * language_ids + batch["set_aside"].to_numpy(
                zero_copy_only=False
            )
            for group in np.unique(groups):
                for ngrams, _ in ngram_windows(batch["text"].filter(groups == group)):
                    unique_ngrams, counts = pc.value_counts(
                        ngrams.view(np.int64)
                    ).flatten()
                    yield {
                        "lang": pa.repeat(names[group // 2], len(counts)),
                        "ngram": unique_ngrams,
                        "n": counts,
                        "n_others": (
                            np.zeros(len(counts), np.int64) if group % 2 else counts
                        ),
                    }

    partial_counts = map_batches(
        labelled,
        count_partition,
        "lang string, ngram bigint, n bigint, n_others bigint",
    )
    sums = (F.sum(name).alias(name) for name in _COUNTS)
    return stage(partial_counts.groupBy("lang", "ngram").agg(*sums), "ngrams")


def _count_all_orders(counts: DataFrame) -> DataFrame:
    """Derive n-grams of every ``order``, with context totals and discounts for both count columns.

    Lower orders use continuation counts (distinct preceding characters), not raw ``occurrences``.
    """
    levels = [counts.withColumns({"occurrences": col("n"), "order": lit(ORDER)})]
    continuation_counts = [count_if(col(name) > 0).alias(name) for name in _COUNTS]
    for order in range(ORDER - 1, 0, -1):
        by_suffix = levels[-1].groupBy(
            "lang", ngram_suffix(col("ngram"), order).alias("ngram")
        )
        level = by_suffix.agg(
            *continuation_counts, F.sum("occurrences").alias("occurrences")
        )
        levels.append(level.withColumn("order", lit(order)))
    context_window = Window.partitionBy("lang", "order", ngram_context(col("ngram")))
    totals = {f"{name}_total": F.sum(name).over(context_window) for name in _COUNTS}
    ngram_stats = stage(union_all(levels).withColumns(totals), "all-orders")

    def compute_discount(name: str) -> Column:
        once, twice = (count_if(col(name) == n) for n in (1, 2))
        return estimate_discount(once, twice).alias(f"{name}_discount")

    keys = ["lang", "order"]
    length = F.sum("occurrences").alias("length")
    return join_aggregates(
        ngram_stats,
        ngram_stats.groupBy(keys).agg(length, *map(compute_discount, _COUNTS)),
        keys,
    )


def _build_models(
    ngram_stats: DataFrame, count_col: str, max_ngrams: int
) -> Models | StoredModels:
    """Build per-language models from one of the two count columns of ``_count_all_orders``."""
    statistics = (
        col(f"{count_col}_{name}").alias(name) for name in ("total", "discount")
    )
    observed = ngram_stats.filter(col(count_col) > 0).select(
        "lang", "order", "ngram", col(count_col).alias("n"), *statistics
    )
    if observed.count() > max_ngrams:
        return StoredModels.of(observed, max_ngrams)
    counts, models = observed.toArrow(), {}
    for name in sorted(counts["lang"].unique().to_pylist()):
        language_counts = counts.filter(pc.field("lang") == name)
        levels = (_build_level(language_counts, order) for order in range(1, ORDER + 1))
        models[name] = CharacterModel.from_levels(levels)
    return models


def _build_level(counts: pa.Table, order: int) -> Level:
    rows = counts.filter(pc.field("order") == order)
    statistics = (rows[name].to_numpy() for name in ("n", "total", "discount"))
    return Level(rows["ngram"].to_numpy().view(np.uint64), *statistics)


def _calibrate(
    models: Models | StoredModels, holdout: DataFrame, false_rejection_rate: float
) -> Calibration:
    """Calibrate the rejection threshold and temperature on the holdout set.

    Cross-entropies are rounded so that exact quantiles can be computed from a small histogram.
    """
    if not models:
        return Calibration()
    names = list(models)
    prepared, input_col, scorer = _prepare_scoring(
        models, holdout.filter(col("lang").isin(names))
    )
    broadcast_scorer = holdout.sparkSession.sparkContext.broadcast(scorer)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, "source", _TEXT_CHUNK_BYTES):
            has_letter, entropies, lengths = broadcast_scorer.value(batch["source"])
            rows, entropies, lengths = (
                batch.filter(has_letter),
                entropies[has_letter],
                lengths[has_letter],
            )
            label_indices = (
                np.arange(len(rows)),
                pc.index_in(rows["lang"], pa.array(names)).to_numpy(),
            )
            losses = [
                -_log_posteriors(entropies, lengths, t)[label_indices]
                for t in _TEMPERATURES
            ]
            yield {
                "lang": rows["lang"],
                "bits": entropies[label_indices].round(2),
                "spread": _noise_scale(lengths),
                "losses": list(np.column_stack(losses)),
            }

    schema = "lang string, bits double, spread double, losses array<double>"
    inputs = prepared.select("lang", input_col.alias("source"))
    scored = stage(map_batches(inputs, score_partition, schema), "scored")
    medians = stage(
        scored.groupBy("lang").agg(median("bits").alias("usual")), "usual-bits"
    )
    residual = F.round((col("bits") - col("usual")) / col("spread"), 2)
    total_losses = (F.sum(col("losses")[i]) for i in range(len(_TEMPERATURES)))
    residual_stats = (
        scored.join(medians, "lang").groupBy(residual).agg(count("*"), *total_losses)
    )
    histogram = np.array(sorted(residual_stats.collect()))
    if not len(histogram):
        return Calibration()
    margin = _estimate_margin(histogram[:, 0], histogram[:, 1], false_rejection_rate)
    temperature = float(_TEMPERATURES[histogram[:, 2:].sum(axis=0).argmin()])
    return Calibration(dict(medians.collect()), margin, temperature)


def _estimate_margin(
    residuals: np.ndarray, n_texts: np.ndarray, rejection_rate: float
) -> float:
    """Estimate the residual that a fraction ``rejection_rate`` of new texts will exceed.

    ``residuals`` must be in ascending order. With enough texts, this is the empirical quantile.
    With fewer, that quantile would depend on just one or two texts, so it is extrapolated from an
    exponential tail fitted to the ``_TAIL_TEXTS`` largest residuals. Smaller samples make the
    tail's scale less certain and so produce a wider margin.
    """
    if rejection_rate <= 0 or residuals[-1] <= 0:
        return np.inf
    total = n_texts.sum()
    max_rejections = rejection_rate * total
    n_above = total - n_texts.cumsum()
    tail_index = np.argmax(n_above <= max(max_rejections, min(_TAIL_TEXTS, total / 2)))
    threshold = residuals[tail_index]
    n_tail = n_above[tail_index]
    if n_tail <= max_rejections:
        return float(threshold)
    total_excess = np.maximum(residuals - threshold, 0) @ n_texts
    return float(
        threshold + total_excess * ((n_tail / max_rejections) ** (1 / n_tail) - 1)
    )
