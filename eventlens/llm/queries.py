"""Queries that run the corpus operators with production settings on a directory of tables.

When an operator's output is as large as the corpus, its query returns digests instead.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    every,
    length,
    lit,
    sha2,
    size,
    try_sum,
    when,
)

from eventlens.functions.columns import join_with_commas
from eventlens.llm.byte_bpe import encode_texts
from eventlens.llm.chosen_paths import PathSearch
from eventlens.llm.clustering import Clustering, VectorIndex, to_fixed_point
from eventlens.llm.exact_dedup import find_exact_duplicates
from eventlens.llm.html_extraction import ArticleExtractor
from eventlens.llm.language_id import LanguageIdentifier
from eventlens.llm.line_dedup import drop_shared_lines
from eventlens.llm.lm_scoring import MaskedModel
from eventlens.llm.near_dedup import find_near_duplicates
from eventlens.llm.packing import split_documents, pack_pieces
from eventlens.llm.quality import QualityModel, compute_rule_statistics
from eventlens.llm.substring_dedup import remove_duplicate_substrings
from eventlens.llm.tables import read_corpus_table
from eventlens.llm.token_files import read_token_files, write_token_files
from eventlens.llm.tokenizer import BatchTokenizer
from eventlens.sources.scratch import scratch_path
from eventlens.sources.tables import ensure_min_partitions

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 0
SEQUENCE_LENGTH = 2048


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, excluding the ``held_out`` third from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = LanguageIdentifier.fit(docs.filter(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), *predictions.columns[1:]
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring whitespace."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by at least 85% Jaccard similarity on three-word shingles."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), width=3, search=PathSearch(percent=85)
    )


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the corpus."""
    docs = _read_documents(spark, data_dir)
    return MaskedModel.fit(docs).score(docs)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the quality filter."""
    statistics = compute_rule_statistics(_read_documents(spark, data_dir))
    labels = read_corpus_table(spark, data_dir, "labels")
    return QualityModel.fit(statistics, labels).judge(statistics)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``sequence_layout`` of all documents."""
    return sequence_layout(_read_documents(spark, data_dir))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE, decode it, and return digests of both results."""
    tokenizer = BatchTokenizer.load(BYTE_TOKENIZER, specials_as_text=True)
    return encode_texts(
        _read_documents(spark, data_dir), tokenizer, decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document and return a digest of the remaining text."""
    cleaned = drop_shared_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to entropy-coded token files, then read back and checksum each document."""
    output_dir = scratch_path(spark, "token-files")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs, output_dir, BatchTokenizer.load(BYTE_TOKENIZER), EOS_TOKEN_ID
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page, removing boilerplate."""
    pages = ensure_min_partitions(read_corpus_table(spark, data_dir, "pages"))
    return ArticleExtractor.fit(pages).extract(pages)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings duplicated anywhere in the corpus and summarise each document."""
    return remove_duplicate_substrings(
        _read_documents(spark, data_dir), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of eight clusters and report per-cluster and total inertia."""
    vectors = to_fixed_point(
        read_corpus_table(spark, data_dir, "embeddings"), dimensions=64
    )
    clustering = Clustering.fit(VectorIndex.build(vectors), k=8, rounds=10, seed=3)
    assignments = clustering.assign()
    global_window = Window.partitionBy(lit(0))
    all_non_null = every(col("inertia").isNotNull()).over(global_window)
    cluster_stats = clustering.describe(assignments).select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        when(all_non_null, try_sum("inertia").over(global_window)).alias("inertia"),
        sha2(join_with_commas("centroid"), 256).alias("centroid_sha256"),
    )
    joined = assignments.join(broadcast(cluster_stats), "cluster")
    return joined.select(*assignments.columns, *cluster_stats.columns[1:])


def sequence_layout(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences and a CRC of its token ids."""
    pieces = split_documents(
        docs, BatchTokenizer.load(WORD_TOKENIZER), SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))
