"""Pack tokenized documents into fixed-length training sequences, minimising their number.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling", 2024). Pieces are randomly assigned to shards, so each shard is a representative sample
of the corpus and wastes less than one sequence if packed perfectly. Each shard is packed by an
island-model evolutionary algorithm with one task per island. Between epochs, each island's best
packing migrates to the next island in a ring topology.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    concat,
    desc,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from eventlens.llm.batches import (
    Columns,
    segments_to_binary,
    sizes_to_offsets,
    map_batches,
    offsets_to_segment_ids,
    split_batches,
)
from eventlens.llm.bin_evolution import Island
from eventlens.llm.documents import select_id_and_text, temp_column_name
from eventlens.llm.tokenizer import TEXT_CHUNK, BatchTokenizer
from eventlens.session import get_shuffle_partitions
from eventlens.sources.scratch import stage, stage_and_count
from eventlens.sources.tasks import ship_package

_POPULATION_SCHEMA = (
    "shard bigint, island bigint, sizes array<bigint>, bins array<bigint>, cost double"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Evolutionary search settings. An island stops early once its packing is provably optimal."""

    shard_pieces: int = 16_384
    islands: int = 4
    population: int = 6
    epochs: int = 3
    generations: int = 60
    seed: int = 0


def split_documents(
    docs: DataFrame, tokenizer: BatchTokenizer, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start`` (offset in the document), ``length`` and ``ids`` per
    piece. ``eos_token_id`` is appended to each document, so a null or empty text yields a single
    one-token piece. All but the last piece of a document have exactly ``capacity`` tokens. Every
    row is processed, regardless of its ``doc_id``.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in split_batches(batches, limit=TEXT_CHUNK):
            token_ids, doc_offsets = tokenizer_bc.value.encode(
                chunk["text"], eos_token_id
            )
            first_piece = sizes_to_offsets(-(-np.diff(doc_offsets) // capacity))
            doc_indices = offsets_to_segment_ids(first_piece)
            piece_indices = np.arange(len(doc_indices)) - first_piece[doc_indices]
            piece_offsets = np.append(
                doc_offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            yield {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices,
                "start": piece_indices * capacity,
                "length": np.diff(piece_offsets),
                "ids": segments_to_binary(token_ids, piece_offsets),
            }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(select_id_and_text(docs), tokenize_and_split, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences have no gaps and at most ``capacity`` tokens. A ``length`` outside 1 to ``capacity``
    raises an error. Existing ``sequence_id`` and ``offset`` columns are replaced, and all others
    pass through. Duplicate rows are packed like any others, and empty input returns no rows. The
    search uses only the piece lengths.
    """
    row_id_col = temp_column_name("row")
    indexed = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, monotonically_increasing_id()
    )
    indexed, n_pieces = stage_and_count(indexed, "pieces")
    n_shards = max(1, math.ceil(n_pieces / config.shard_pieces))
    length_error = raise_error(f"the length of a piece must be from 1 to {capacity}")
    size = when(col("length").between(1, capacity), col("length")).otherwise(
        length_error
    )
    item = struct(size.cast("long").alias("size"), col(row_id_col).alias("row"))
    by_shard = indexed.groupBy(pmod(xxhash64(row_id_col), lit(n_shards)).alias("shard"))
    shards = stage(
        by_shard.agg(sort_array(collect_list(item), False).alias("items")), "shards"
    )

    packed = shards.join(
        _find_best_packings(shards, n_shards, capacity, config), "shard"
    )
    binned_items = packed.select("shard", inline(arrays_zip("items", "bins")))
    cumulative_size = F.sum("items.size").over(
        Window.partitionBy("shard", "bins").orderBy(desc("items"))
    )
    assignments = binned_items.select(
        col("items.row").alias(row_id_col),
        (col("bins") * n_shards + col("shard")).alias("sequence_id"),
        (cumulative_size - col("items.size")).alias("offset"),
    )
    return indexed.join(assignments, row_id_col).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and collect the pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _find_best_packings(
    shards: DataFrame, n_shards: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return the ``bins`` of the lowest-cost packing across all islands for each ``shard``."""
    spark = shards.sparkSession
    ship_package(spark)
    n_partitions = min(n_shards * config.islands, get_shuffle_partitions(spark))
    population = shards.select(
        "shard",
        explode(sequence(lit(0), lit(config.islands - 1))).alias("island"),
        col("items.size").alias("sizes"),
    )
    for epoch in range(config.epochs):
        islands = population.repartition(n_partitions, "shard", "island")
        population = _run_epoch(islands, epoch, capacity, config)
    best_packing = F.min(struct("cost", "bins"))["bins"].alias("bins")
    return population.groupBy("shard").agg(best_packing)


def _run_epoch(
    population: DataFrame, epoch: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Evolve each island and migrate a copy of its best packing to the next island."""

    def evolve_island(key: tuple, members: pa.Table) -> pa.Table:
        shard_id, island_id = (part.as_py() for part in key)
        sizes = members["sizes"][0].values.to_numpy()
        rng = np.random.default_rng([config.seed, shard_id, island_id, epoch])
        island = Island(sizes, capacity, rng)
        if epoch == 0:
            parents = island.founders(config.population)
        else:
            candidates = [packing.values.to_numpy() for packing in members["bins"]]
            candidates.sort(
                key=lambda packing: (island.cost(packing), packing.tobytes())
            )
            parents = candidates[: config.population]
        survivors = island.evolve(parents, config.generations)
        packings = [*survivors, survivors[0]]
        return pa.table(
            {
                "shard": [shard_id] * len(packings),
                "island": [island_id] * len(survivors)
                + [(island_id + 1) % config.islands],
                "sizes": [sizes] * len(packings),
                "bins": packings,
                "cost": [island.cost(packing) for packing in packings],
            }
        )

    return population.groupBy("shard", "island").applyInArrow(
        evolve_island, _POPULATION_SCHEMA
    )
