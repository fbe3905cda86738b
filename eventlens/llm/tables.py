"""Corpus tables, each stored as ``NAME.parquet`` in a single directory.

``documents``
    ``doc_id``, ``text``, ``lang`` (if known), and any additional columns.
``embeddings``
    ``vec_id`` and ``embedding``, an array of floats.
``labels``
    ``doc_id`` and a ``quality`` label of 1 (good) or 0 (bad), for a subset of the documents.
``pages``
    ``page_id``, ``url`` and raw ``html``.
"""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, inferring the schema from its Parquet files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
