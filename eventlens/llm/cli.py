"""Command-line interface for the corpus operators.

Each command reads a Parquet ``--input`` and writes to a new ``--output`` path. Commands that return
documents can be chained: the output of one is the input of the next.
"""

import argparse
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm.byte_bpe import decode_ids, encode_texts
from eventlens.llm.chosen_paths import PathSearch
from eventlens.llm.clustering import Clustering, VectorIndex, to_fixed_point
from eventlens.llm.exact_dedup import drop_exact_duplicates
from eventlens.llm.html_extraction import ArticleExtractor
from eventlens.llm.language_id import LanguageIdentifier
from eventlens.llm.line_dedup import drop_shared_lines
from eventlens.llm.lm_scoring import MaskedModel
from eventlens.llm.near_dedup import drop_near_duplicates
from eventlens.llm.packing import assemble_sequences, split_documents, pack_pieces
from eventlens.llm.quality import QualityModel, compute_labelled_statistics
from eventlens.llm.spelling import count_words, group_variants, extract_words
from eventlens.llm.substring_dedup import remove_duplicate_substrings
from eventlens.llm.token_files import write_token_files
from eventlens.llm.tokenizer import BatchTokenizer
from eventlens.session import build_session
from eventlens.sources.storage import Storage
from eventlens.sources.tables import ensure_min_partitions

Options = argparse.Namespace
Command = Callable[[DataFrame, Options], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, failing fast if the output path already exists."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if Storage(spark).exists(options.output):
        raise SystemExit(f"{options.output} exists; name a new folder")
    result = options.run(spark.read.parquet(options.input), options)
    if result is not None:
        result.write.parquet(options.output)


def _extract(pages: DataFrame, options: Options) -> DataFrame:
    """Extract the main text of each web page as a document."""
    pages = ensure_min_partitions(pages)
    return (
        ArticleExtractor.fit(pages)
        .extract(pages)
        .withColumnRenamed("page_id", "doc_id")
    )


def _filter_languages(docs: DataFrame, options: Options) -> DataFrame:
    """Keep documents that match one of the labelled languages."""
    labelled_docs = docs.sparkSession.read.parquet(options.learn_from or options.input)
    return LanguageIdentifier.fit(ensure_min_partitions(labelled_docs)).keep_accepted(
        ensure_min_partitions(docs)
    )


def _filter_quality(docs: DataFrame, options: Options) -> DataFrame:
    """Drop documents that are too short, too repetitive or anomalous."""
    docs, labels = ensure_min_partitions(docs), docs.sparkSession.read.parquet(
        options.labels
    )
    return QualityModel.fit(
        compute_labelled_statistics(docs, labels), labels
    ).keep_accepted(docs)


def _dedup_exact(docs: DataFrame, options: Options) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def _dedup_near(docs: DataFrame, options: Options) -> DataFrame:
    """Keep one document per cluster of near-duplicates, based on word shingle similarity."""
    return drop_near_duplicates(
        ensure_min_partitions(docs), options.words, PathSearch(options.percent)
    )


def _dedup_lines(docs: DataFrame, options: Options) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the first document that contains it."""
    return drop_shared_lines(docs, options.min_documents)


def _dedup_passages(docs: DataFrame, options: Options) -> DataFrame:
    """Remove all occurrences of long duplicated passages."""
    return remove_duplicate_substrings(
        ensure_min_partitions(docs), options.min_bytes
    ).drop("kept")


def _group_spellings(docs: DataFrame, options: Options) -> DataFrame:
    """Map each rare spelling to a much more frequent one at edit distance 1."""
    words = extract_words(ensure_min_partitions(docs), options.min_length)
    return group_variants(
        count_words(words, options.min_length, options.min_count), options.ratio
    )


def _cluster(embeddings: DataFrame, options: Options) -> DataFrame:
    """Assign each embedding to its nearest k-means centroid."""
    index = VectorIndex.build(to_fixed_point(embeddings, options.dimensions))
    return Clustering.fit(
        index, options.clusters, options.rounds, options.seed
    ).assign()


def _score(docs: DataFrame, options: Options) -> DataFrame:
    """Score each document with a masked language model fitted on the corpus."""
    docs = ensure_min_partitions(docs)
    return MaskedModel.fit(docs).score(docs)


def _encode(docs: DataFrame, options: Options) -> DataFrame:
    """Encode each text as byte-level BPE token ids with their offsets."""
    return encode_texts(ensure_min_partitions(docs), _load_tokenizer(options))


def _decode(tokens: DataFrame, options: Options) -> DataFrame:
    """Decode the output of the encode command back into text."""
    return decode_ids(ensure_min_partitions(tokens), _load_tokenizer(options))


def _pack(docs: DataFrame, options: Options) -> DataFrame:
    """Tokenize the documents and bin-pack them into training sequences."""
    pieces = split_documents(
        ensure_min_partitions(docs),
        _load_tokenizer(options),
        options.length,
        options.end_id,
    )
    return assemble_sequences(pack_pieces(pieces, options.length))


def _write_tokens(docs: DataFrame, options: Options) -> None:
    """Write the token ids of all documents, in order, as entropy-coded binary files."""
    write_token_files(docs, options.output, _load_tokenizer(options), options.end_id)


def _load_tokenizer(options: Options) -> BatchTokenizer:
    """Load the tokenizer, treating literal special tokens as text so they cannot end a document."""
    path = options.tokenizer
    return BatchTokenizer.load(path.name, str(path.parent), specials_as_text=True)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=__package__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, **defaults: int
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("--input", required=True)
        subparser.add_argument("--output", required=True)
        for option, value in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag, type=int, default=value, help=f"default: {value}"
            )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("extract", _extract)
    add_command("filter-languages", _filter_languages).add_argument(
        "--learn-from", help="a table of text and lang; default: the input"
    )
    add_command("filter-quality", _filter_quality).add_argument(
        "--labels", required=True, help="a table of doc_id and a quality of 1 or 0"
    )
    add_command("dedup-exact", _dedup_exact)
    add_command("dedup-near", _dedup_near, words=5, percent=80)
    add_command("dedup-lines", _dedup_lines, min_documents=2)
    add_command("dedup-passages", _dedup_passages, min_bytes=200)
    add_command("group-spellings", _group_spellings, min_length=6, min_count=5, ratio=5)
    add_command("cluster", _cluster, dimensions=64, clusters=8, rounds=10, seed=0)
    add_command("score", _score)
    codec_parsers = [add_command("encode", _encode), add_command("decode", _decode)]
    sequence_parsers = [
        add_command("pack", _pack, length=2048),
        add_command("write-tokens", _write_tokens),
    ]
    for subparser in codec_parsers + sequence_parsers:
        subparser.add_argument(
            "--tokenizer", type=Path, required=True, help="a tokenizer's JSON file"
        )
    for subparser in sequence_parsers:
        subparser.add_argument(
            "--end-id", type=int, required=True, help="the id after each document"
        )
    return parser
