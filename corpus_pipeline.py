"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the table directory. All stages
but the last only filter rows and preserve the input columns; the last uses only the id and text.
The first stage drops null and empty texts, and the third removes duplicate rows. Every stage
evaluates long texts in full, and the last splits them into chunks. Empty input produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm.exact_dedup import drop_exact_duplicates
from eventlens.llm.language_id import LanguageIdentifier
from eventlens.llm.near_dedup import drop_near_duplicates
from eventlens.llm.quality import QualityModel, compute_labelled_statistics
from eventlens.llm.queries import sequence_layout
from eventlens.llm.tables import read_corpus_table
from eventlens.sources.scratch import stage
from eventlens.sources.tables import ensure_min_partitions


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop those matching no language."""
    docs = ensure_min_partitions(docs)
    return LanguageIdentifier.fit(docs).keep_accepted(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or as anomalous as those labelled bad."""
    docs = ensure_min_partitions(docs)
    labels = read_corpus_table(spark, sf_dir, "labels")
    return QualityModel.fit(
        compute_labelled_statistics(docs, labels), labels
    ).keep_accepted(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into training sequences."""
    return sequence_layout(ensure_min_partitions(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir), name)
    return docs
