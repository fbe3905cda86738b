import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from eventlens.llm.bin_evolution import Island
from eventlens.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    split_documents,
    pack_pieces,
)
from eventlens.llm.queries import WORD_TOKENIZER, packed_sequences
from eventlens.llm.tokenizer import ID_TYPE, BatchTokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support.tables import to_multiset, make_df


def validate_and_count_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def make_triplet_sizes(n_bins, capacity=1000):
    """Return sizes that fill bins exactly in triplets, a packing best-fit decreasing misses."""
    rng = np.random.default_rng(1)
    large = rng.integers(380, 490, n_bins)
    small = rng.integers(250, 255, n_bins)
    return np.sort(np.concatenate([large, small, capacity - large - small]))[::-1]


def test_packs_all_pieces_into_minimum_number_of_sequences(spark, corpus, corpus_texts):
    tokenizer = BatchTokenizer.load(WORD_TOKENIZER).library
    expected = []
    for doc_id, text in corpus_texts:
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], ID_TYPE
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            piece = token_ids[start : start + 2048]
            expected.append((doc_id, piece_index, start, len(piece), zlib.crc32(piece)))
    rows = packed_sequences(spark, corpus).collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(expected)
    assert validate_and_count_sequences(rows, 2048) == math.ceil(
        sum(row.length for row in rows) / 2048
    )


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=40), st.integers(0, 99))
def test_crossover_assigns_each_item_once_within_bin_capacity(sizes, seed):
    island = Island(
        np.array(sorted(sizes, reverse=True)), 20, np.random.default_rng(seed)
    )
    parents = [np.arange(len(sizes)), *island.founders(2)]
    for receiver in parents:
        for donor in parents:
            child = island.crossover(receiver, donor)
            loads = island.loads(child)
            assert child.min() == 0 and loads.sum() == sum(sizes)
            assert 0 < loads.min() <= loads.max() <= 20


def test_genetic_algorithm_outperforms_best_fit_decreasing(spark):
    sizes = make_triplet_sizes(40)
    (best_fit_assignment,) = Island(sizes, 1000, np.random.default_rng(0)).founders(1)
    pieces_df = make_df(spark, [(int(size),) for size in sizes], "length bigint")
    n_sequences = validate_and_count_sequences(
        pack_pieces(pieces_df, 1000).collect(), 1000
    )
    assert n_sequences <= 42 < best_fit_assignment.max()


def test_sharded_packing_handles_duplicate_rows_and_column_name_collisions(spark):
    pieces_df = make_documents_df(spark, [(1, "same")] * 300).withColumn(
        "length", lit(3)
    )
    packed_df = pack_pieces(
        pieces_df, 10, EvolutionConfig(shard_pieces=50, epochs=2, generations=5)
    )
    rows = packed_df.collect()
    assert sorted(packed_df.columns) == sorted(pieces_df.columns)
    assert len(rows) == 300 and {row.shard for row in rows} == {"mine"}
    assert 100 <= validate_and_count_sequences(rows, 10) < 100 + 6


def test_rejects_piece_exceeding_sequence_capacity(spark):
    with pytest.raises(Exception, match="must be from 1 to 10"):
        pack_pieces(make_df(spark, [(11,)], "length bigint"), 10).collect()


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    pieces_df = split_documents(
        make_documents_df(spark, EDGE_CASE_ROWS),
        BatchTokenizer.load(WORD_TOKENIZER),
        64,
        0,
    )
    packed_df = pack_pieces(pieces_df, 64)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.ids
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
