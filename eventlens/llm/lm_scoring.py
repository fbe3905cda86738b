"""Score documents by masked pseudo-log-likelihood.

Each word is masked in turn and predicted from its left and right context, and the resulting
log-probabilities are summed (Salazar et al., "Masked language model scoring", ACL 2020).

The model is trained on the corpus itself for one epoch, split into phases. In each phase, every
task trains a local replica of the network, and a shuffle averages the weights slice by slice
(McDonald, Hall and Mann, "Distributed training strategies for the structured perceptron", 2010).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    try_divide,
    xxhash64,
)

from eventlens.llm.batches import (
    Columns,
    sizes_to_offsets,
    map_batches,
    apply_arrow_udf,
    split_batches,
    segment_sums,
)
from eventlens.llm.documents import valid_text
from eventlens.llm.vocabulary import (
    N_INPUTS,
    TEXT_CHUNK,
    VocabularyEntries,
    Vocabulary,
    rare_word_gains,
    word_counts,
)
from eventlens.llm.window_network import WindowNetwork
from eventlens.llm.words import Words
from eventlens.sources.scratch import stage

_TOKENS_PER_STEP = 1024
_NUM_SLICES = 256
_WEIGHTED_SLICE_SCHEMA = "slice int, n_tokens bigint, sums binary"
_TOTALS_SCHEMA = "n_tokens bigint, subtotal double, unknown array<struct<word string, occurrences int>>"


@dataclass(frozen=True)
class MaskedModel:
    """Masked language model. Tokens are split on ASCII whitespace and keep case and punctuation."""

    vocabulary: Vocabulary
    network: WindowNetwork
    rare_words: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        vocabulary_size: int = 2**18,
        n_phases: int = 4,
        learning_rate: float = 0.02,
        seed: int = 0,
    ) -> Self:
        """Build the vocabulary and train the network on the full ``text`` of every row.

        Each phase uses twice as many rows as the previous one, so replicas are averaged most often
        early on, while their weights still change quickly. The weights depend on the partitioning.
        Counts for ``vocabulary_size`` words are broadcast and the rest are joined, so that
        parameter affects performance but not the scores.
        """
        texts = docs.select(valid_text().alias("text"))
        counts = word_counts(texts)
        vocabulary = Vocabulary.from_counts(counts, vocabulary_size)
        vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
        network = WindowNetwork.untrained(N_INPUTS, vocabulary.cell_counts, seed)
        hash_bucket = pmod(xxhash64("text"), lit(2**n_phases - 1)) + 1
        for phase in range(n_phases):
            phase_texts = texts.filter(shiftright(hash_bucket, phase) == 1)
            network = _train_phase(
                phase_texts, vocabulary_bc, network, learning_rate / 2**phase
            )
        return cls(vocabulary, network, rare_word_gains(counts, vocabulary_bc))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity`` per row.

        A text that is null or has no words gets 0 tokens, a log-likelihood of 0 and a null
        perplexity. Rows are scored independently and without truncation, regardless of their ids.
        Empty input returns no rows.
        """
        model_bc = docs.sparkSession.sparkContext.broadcast(
            (self.vocabulary, self.network)
        )

        def score_batch(texts: pa.Array) -> Columns:
            (vocabulary, network), words = model_bc.value, Words.of(texts)
            entries = vocabulary.look_up(words.distinct)
            return {
                "n_tokens": np.diff(words.bounds),
                "subtotal": segment_sums(
                    _log_probabilities(network, words, entries), words.bounds
                ),
                "unknown": _count_occurrences(words, ~entries.known),
            }

        totals = apply_arrow_udf(valid_text(), score_batch, _TOTALS_SCHEMA, TEXT_CHUNK)
        subtotals = docs.select("doc_id", totals.alias("totals")).select(
            "doc_id", "totals.*"
        )
        # Ids may be null or duplicated, so add a surrogate key; staging keeps it stable.
        subtotals = stage(
            subtotals.withColumn("row", monotonically_increasing_id()), "subtotals"
        )
        rare_occurrences = subtotals.select("row", inline("unknown")).join(
            self.rare_words, "word"
        )
        gains = rare_occurrences.groupBy("row").agg(
            F.sum(col("occurrences") * col("gain")).alias("gain")
        )
        log_likelihood = col("subtotal") + coalesce("gain", lit(0.0))
        scored = subtotals.join(gains, "row", "left").select(
            "doc_id", "n_tokens", log_likelihood.alias("pseudo_log_likelihood")
        )
        mean_log_likelihood = try_divide("pseudo_log_likelihood", "n_tokens")
        return scored.withColumn("pseudo_perplexity", exp(-mean_log_likelihood))

    def log_probabilities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's log-probability given its context, and each text's word offsets.

        Driver only: this runs a Spark job to look up the rare words in the texts.
        """
        words = Words.of(texts)
        entries = self.vocabulary.look_up(words.distinct)
        oov_codes = np.flatnonzero(~entries.known)
        oov_words = pa.table(
            {"word": words.distinct.take(oov_codes), "code": oov_codes}
        )
        matched = self.rare_words.join(
            self.rare_words.sparkSession.createDataFrame(oov_words), "word"
        )
        gains = matched.select("code", "gain").toArrow()
        entries.log_shares[gains["code"].to_numpy()] += gains["gain"].to_numpy()
        return _log_probabilities(self.network, words, entries), words.bounds


def _log_probabilities(
    network: WindowNetwork, words: Words, entries: VocabularyEntries
) -> np.ndarray:
    contexts = network.contexts(entries.inputs[words.codes], words.bounds)
    cells = entries.cells[words.codes]
    log_probs = entries.log_shares[words.codes]
    for start in range(0, len(log_probs), _TOKENS_PER_STEP):
        minibatch = slice(start, start + _TOKENS_PER_STEP)
        log_probs[minibatch] += network.log_probabilities(
            contexts[minibatch], cells[minibatch]
        )
    return log_probs


def _count_occurrences(words: Words, word_mask: np.ndarray) -> pa.Array:
    """Return a list per text of the distinct words selected by ``word_mask``, with their counts."""
    positions = np.flatnonzero(word_mask[words.codes])
    n_distinct = len(word_mask)
    keys, counts = np.unique(
        words.owners[positions] * n_distinct + words.codes[positions],
        return_counts=True,
    )
    text_indices, codes = np.divmod(keys, n_distinct)
    items = pa.StructArray.from_arrays(
        [words.distinct.take(codes), counts], ["word", "occurrences"]
    )
    offsets = sizes_to_offsets(
        np.bincount(text_indices, minlength=len(words.bounds) - 1)
    )
    return pa.LargeListArray.from_arrays(offsets, items)


def _train_phase(
    texts: DataFrame,
    vocabulary_bc: Broadcast,
    network: WindowNetwork,
    learning_rate: float,
) -> WindowNetwork:
    """Train one replica per task and return their average, weighted by token count."""

    def iter_minibatches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in split_batches(batches, limit=TEXT_CHUNK):
            words = Words.of(chunk["text"])
            entries = vocabulary_bc.value.look_up(words.distinct)
            contexts = network.contexts(entries.inputs[words.codes], words.bounds)
            cells, stride = entries.cells[words.codes], -(
                -len(contexts) // _TOKENS_PER_STEP
            )
            # Use a stride so that every minibatch samples across all texts in the chunk.
            yield from (
                (contexts[k::stride].copy(), cells[k::stride]) for k in range(stride)
            )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        replica, n_tokens = network.trained(iter_minibatches(batches), learning_rate)
        sums = np.array_split(
            replica.weights.astype(np.float64) * n_tokens, _NUM_SLICES
        )
        yield _slice_columns(
            dict(enumerate(sums)), dict.fromkeys(range(_NUM_SLICES), n_tokens)
        )

    slices = map_batches(texts, train_partition, _WEIGHTED_SLICE_SCHEMA).filter(
        col("n_tokens") > 0
    )
    totals = sorted(
        map_batches(
            slices.repartition("slice"), _sum_slices, _WEIGHTED_SLICE_SCHEMA
        ).collect()
    )
    if not totals:
        return network
    means = [np.frombuffer(row.sums) / row.n_tokens for row in totals]
    return replace(network, weights=np.concatenate(means, dtype=np.float32))


def _sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    sums = defaultdict(float)
    n_tokens = defaultdict(int)
    for row in (row for batch in batches for row in batch.to_pylist()):
        sums[row["slice"]] += np.frombuffer(row["sums"])
        n_tokens[row["slice"]] += row["n_tokens"]
    yield _slice_columns(sums, n_tokens)


def _slice_columns(sums: dict[int, np.ndarray], n_tokens: dict[int, int]) -> Columns:
    return {
        "slice": list(sums),
        "n_tokens": [n_tokens[slice_id] for slice_id in sums],
        "sums": [values.tobytes() for values in sums.values()],
    }
