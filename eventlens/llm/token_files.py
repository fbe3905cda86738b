"""Read and write corpus token ids as entropy-coded binary files that support parallel decoding.

Directory layout:

``frequencies.bin``
    The corpus-wide frequency table shared by all blocks: a ``u32`` per token id, then a CRC-32.
``blocks/*.rans``
    Concatenated blocks of whole documents. File names sort in document order.
``checkpoints/``
    Parquet index with one row per block: ``file``, ``offset``, ``size``, ``first_doc_id``, and
    ``start``, the block's token offset in the corpus. It is written last, and only the blocks it
    lists are read.

Block format (little-endian): the magic bytes ``RANS``; four ``u32`` counts (documents, non-null
document ids, lanes, words); an ``i64`` per document id; a ``u32`` length per document; a ``u64``
state per lane; the ``u32`` words; and a CRC-32 of the preceding bytes. Blocks decode independently.
"""

import math
import struct
import zlib
from collections.abc import Iterator
from itertools import chain, count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    spark_partition_id,
    xxhash64,
)

from eventlens.llm.batches import (
    Columns,
    segments_to_binary,
    sizes_to_offsets,
    map_batches,
    split_batches,
)
from eventlens.llm.documents import select_id_and_text
from eventlens.llm.rans import STATE_TYPE, WORD_TYPE, FrequencyTable
from eventlens.llm.tokenizer import ID_TYPE, TEXT_CHUNK, BatchTokenizer
from eventlens.session import settings
from eventlens.sources.file_access import safe_join, open_seekable, replacing
from eventlens.sources.scratch import stage
from eventlens.sources.storage import Storage
from eventlens.sources.tasks import BYTES_PER_TASK

_MAGIC = b"RANS"
_HEADER = struct.Struct("<4s4I")
_CHECKSUM = struct.Struct("<I")
_SECTION_TYPES = np.dtype("<i8"), np.dtype("<u4"), STATE_TYPE, WORD_TYPE

# Each staged block is a single row of a few megabytes, so keep Parquet batches and row groups small.
_WIDE_ROW_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.parquet.columnarReaderBatchSize": "4",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


class Block(NamedTuple):
    """Consecutive tokenized documents. Null-id documents come last and are not in ``doc_ids``."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer: BatchTokenizer,
    end_id: int,
    block_text_bytes: int = TEXT_CHUNK,
) -> None:
    """Write each document's token ids followed by ``end_id``, in ascending ``doc_id`` order.

    Null or empty text produces only ``end_id``. Null document ids sort last, and rows with
    duplicate ids are all written, ordered by text hash. A text longer than ``block_text_bytes``
    gets its own block. Empty input produces no blocks. ``output_dir`` must not already exist.
    """
    spark = docs.sparkSession
    storage = Storage(spark)
    output_dir = storage.qualify(output_dir)
    if storage.exists(output_dir):
        raise FileExistsError(output_dir)
    n_symbols = max(tokenizer.library.get_vocab_size(), end_id + 1)
    with settings(spark, _WIDE_ROW_SETTINGS):
        raw_blocks = stage(
            _tokenize_into_blocks(docs, tokenizer, end_id, n_symbols, block_text_bytes),
            "ids",
        )
        table = FrequencyTable.from_counts(_count_token_ids(raw_blocks, n_symbols))
        storage.create(
            f"{output_dir}/frequencies.bin",
            _append_checksum(table.frequencies.astype("<u4").data),
        )
        block_metadata = stage(
            _write_blocks(raw_blocks, table, n_symbols, f"{output_dir}/blocks"),
            "blocks",
        )
    _with_start_offsets(block_metadata).write.parquet(f"{output_dir}/checkpoints")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids``.

    Each task decodes one partition of the checkpoints. A corrupt block or frequency table fails
    the job.
    """
    input_dir = Storage(spark).qualify(input_dir)
    with open_seekable(f"{input_dir}/frequencies.bin") as stream:
        frequencies = np.frombuffer(_verify_checksum(stream.read()), "<u4").astype(
            np.uint64
        )
    table_broadcast = spark.sparkContext.broadcast(FrequencyTable(frequencies))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for checkpoint in (row for batch in batches for row in batch.to_pylist()):
            with open_seekable(
                safe_join(f"{input_dir}/blocks", checkpoint["file"])
            ) as file:
                content = file.read_at(checkpoint["size"], checkpoint["offset"])
            block = decode_block(content, table_broadcast.value)
            offsets = sizes_to_offsets(block.lengths)
            null_doc_ids = [None] * (len(block.lengths) - len(block.doc_ids))
            yield {
                "doc_id": block.doc_ids.tolist() + null_doc_ids,
                "start": checkpoint["start"] + offsets[:-1],
                "n_tokens": block.lengths,
                "ids": segments_to_binary(block.ids, offsets),
            }

    checkpoints = spark.read.parquet(f"{input_dir}/checkpoints")
    (n_bytes,) = checkpoints.select(coalesce(F.sum("size"), lit(0))).first()
    n_partitions = max(
        2 * spark.sparkContext.defaultParallelism, math.ceil(n_bytes / BYTES_PER_TASK)
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(checkpoints.repartition(n_partitions), decode_partition, schema)


def encode_block(block: Block, table: FrequencyTable) -> bytes:
    """Serialize a block to its rANS-encoded storage format."""
    states, words = table.encode(block.ids)
    header = _HEADER.pack(
        _MAGIC, len(block.lengths), len(block.doc_ids), len(states), len(words)
    )
    sections = zip(
        (block.doc_ids, block.lengths, states, words), _SECTION_TYPES, strict=True
    )
    return _append_checksum(
        header
        + b"".join(section.astype(dtype).tobytes() for section, dtype in sections)
    )


def decode_block(content: bytes, table: FrequencyTable) -> Block:
    """Validate and deserialize a block produced by ``encode_block``."""
    body = _verify_checksum(content)
    magic, n_docs, n_doc_ids, n_lanes, n_words = _HEADER.unpack_from(body)
    if magic != _MAGIC:
        raise ValueError("not a block of token ids")
    sections, offset = [], _HEADER.size
    for n_items, dtype in zip(
        (n_doc_ids, n_docs, n_lanes, n_words), _SECTION_TYPES, strict=True
    ):
        sections.append(np.frombuffer(body, dtype, n_items, offset))
        offset += n_items * dtype.itemsize
    doc_ids, lengths, states, words = sections
    return Block(
        doc_ids,
        lengths,
        table.decode(states, words, int(lengths.sum())).astype(ID_TYPE),
    )


def _append_checksum(body: bytes | memoryview) -> bytes:
    return bytes(body) + _CHECKSUM.pack(zlib.crc32(body))


def _verify_checksum(content: bytes) -> bytes:
    body = content[: -_CHECKSUM.size]
    if _CHECKSUM.pack(zlib.crc32(body)) != content[-_CHECKSUM.size :]:
        raise ValueError("a token file does not match its checksum")
    return body


def _tokenize_into_blocks(
    docs: DataFrame,
    tokenizer: BatchTokenizer,
    end_id: int,
    n_symbols: int,
    block_text_bytes: int,
) -> DataFrame:
    """Sort and tokenize documents into blocks, numbered within each range partition (``part``)."""
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block_number, batch in enumerate(
            split_batches(batches, limit=block_text_bytes)
        ):
            ids, offsets = tokenizer_broadcast.value.encode(batch["text"], end_id)
            yield {
                "part": [TaskContext.get().partitionId()],
                "number": [block_number],
                "doc_ids": [batch["doc_id"].drop_null().to_numpy()],
                "lengths": [np.diff(offsets)],
                "ids": [ids.astype(_staging_dtype(n_symbols)).tobytes()],
            }

    # Tiebreakers let range partitioning split a skewed doc_id, even when the texts are identical.
    tiebreakers = {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
    sorted_docs = (
        select_id_and_text(docs)
        .withColumns(tiebreakers)
        .orderBy(asc_nulls_last("doc_id"), *tiebreakers)
    )
    schema = (
        "part int, number int, doc_ids array<bigint>, lengths array<bigint>, ids binary"
    )
    return map_batches(sorted_docs.drop(*tiebreakers), tokenize_partition, schema)


def _staging_dtype(n_symbols: int) -> np.dtype:
    return np.min_scalar_type(n_symbols - 1)


def _count_token_ids(raw_blocks: DataFrame, n_symbols: int) -> np.ndarray:
    """Count occurrences of each token id. The driver collects at most one row per id."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_counts = np.zeros(n_symbols, np.int64)
        for block in (value for batch in batches for value in batch["ids"]):
            ids = np.frombuffer(block.as_buffer(), _staging_dtype(n_symbols))
            partition_counts += np.bincount(ids, minlength=n_symbols)
        yield {
            "id": np.flatnonzero(partition_counts),
            "n": partition_counts[partition_counts > 0],
        }

    partial_counts = map_batches(
        raw_blocks.select("ids"), count_partition, "id bigint, n bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_symbols, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _write_blocks(
    raw_blocks: DataFrame, table: FrequencyTable, n_symbols: int, output_dir: str
) -> DataFrame:
    """Write one file per run of consecutive blocks in a partition and return the block metadata.

    Task retries are idempotent: a file's name and content depend only on its blocks, and each
    file is written atomically.
    """
    table_broadcast = raw_blocks.sparkSession.sparkContext.broadcast(table)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in batch.to_pylist())
        row_counter = count()
        for _, run in groupby(
            rows, lambda row: (row["part"], row["number"] - next(row_counter))
        ):
            first_row = next(run)
            file_name = f"{first_row['part']:07d}-{first_row['number']:07d}.rans"
            metadata_rows = []
            with replacing(safe_join(output_dir, file_name)) as file:
                for row in chain([first_row], run):
                    ids = np.frombuffer(row["ids"], _staging_dtype(n_symbols))
                    block = Block(
                        np.array(row["doc_ids"], np.int64),
                        np.array(row["lengths"]),
                        ids,
                    )
                    offset, first_doc_id = file.tell(), next(iter(row["doc_ids"]), None)
                    size = file.write(encode_block(block, table_broadcast.value))
                    metadata_rows.append(
                        (file_name, offset, size, first_doc_id, len(ids))
                    )
            yield dict(
                zip(
                    column_names,
                    map(list, zip(*metadata_rows, strict=True)),
                    strict=True,
                )
            )

    column_names = "file", "offset", "size", "first_doc_id", "n_tokens"
    schema = (
        "file string, offset bigint, size bigint, first_doc_id bigint, n_tokens bigint"
    )
    return map_batches(raw_blocks, write_partition, schema)


def _with_start_offsets(blocks: DataFrame) -> DataFrame:
    """Add each block's ``start`` token offset using cumulative sums within and across files."""
    file_totals = blocks.groupBy("file").agg(F.sum("n_tokens").alias("in_file"))
    file_start = F.sum("in_file").over(Window.orderBy("file")) - col("in_file")
    running_total = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("offset"))
    file_offsets = file_totals.select("file", file_start.alias("start"))
    block_start = col("start") + running_total - col("n_tokens")
    return blocks.join(file_offsets, "file").withColumn("start", block_start)
