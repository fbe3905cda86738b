"""Exact substring deduplication of a corpus, using a depth-limited radix sort of its suffixes.

Suffixes are sorted by their first ``min_bytes`` bytes only, so the groups that remain tied are
exactly the duplicate windows (Lee et al., "Deduplicating training data makes language models
better", ACL 2022). The most significant digit is a suffix's anchor (its minimizer), and Spark runs
that pass: consecutive suffixes with the same anchor are shuffled as one run of text, or *stretch*,
and text with a unique anchor is not shuffled. Tasks run the remaining passes over the bytes.

To limit skew, no task receives an anchor with more than ``crowd`` runs. Runs with such hot anchors
are deduplicated, then split again by wider anchors and finally by whole windows. Hashes are used
only to group suffixes; equality is checked on the bytes. Texts without duplicates skip the shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    get,
    inline,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from eventlens.functions.columns import let
from eventlens.llm.batches import (
    Columns,
    sizes_to_offsets,
    byte_sizes,
    flatten_bytes,
    map_batches,
    apply_arrow_udf,
    offsets_to_segment_ids,
    segment_sums,
    slices_by_size,
)
from eventlens.llm.documents import row_key, text_or_empty
from eventlens.llm.selection import bloom_filter_rows, split_by_bloom_filter
from eventlens.llm.suffix_sort import find_duplicate_groups, find_suffix_runs
from eventlens.operators.keyed import aggregate_by, union_all
from eventlens.sources.scratch import stage

_SUFFIXES_PER_SEGMENT = 2**16
_CHUNK_BYTES = 2**18
_POSITION_COLUMNS = ["row", "start"]
_SUFFIX_RUNS_SCHEMA = "stretches array<struct<anchor bigint, skip int, size int>>"


def remove_duplicate_substrings(
    docs_df: DataFrame, min_bytes: int = 200, crowd: int = 1024
) -> DataFrame:
    """Remove every occurrence of each duplicate substring of at least ``min_bytes`` bytes.

    Returns, per input row, ``doc_id``, ``n_bytes``, the ``removed`` spans, the ``kept`` bytes and
    their decoded ``text``. A byte of the UTF-8 text is removed if it lies in a window of
    ``min_bytes`` bytes that also occurs elsewhere, in the same document or another. Spans are
    maximal, half-open ``[start, end)`` ranges. In ``text``, partially removed characters become
    U+FFFD. ``crowd`` is the skew threshold; it affects performance but not the result.

    Null is treated as empty, and texts shorter than ``min_bytes`` are kept intact. Long texts are
    searched in overlapping segments. Rows are compared regardless of their IDs, so a repeated row
    counts as a duplicate. Other columns are ignored, and empty input yields no rows.
    """
    if min_bytes < 1 or crowd < 1:
        raise ValueError("min_bytes and crowd must be positive")
    texts_df = docs_df.select(
        row_key().alias("row"), text_or_empty().cast("binary").alias("content")
    )
    spans_df = stage(
        _merge_spans(
            _find_duplicate_spans(_pieces(texts_df, min_bytes), min_bytes, crowd)
        ),
        "spans",
    )
    candidates_df, unchanged_df = split_by_bloom_filter(
        texts_df, spans_df, "row.doc_id"
    )
    annotated_df = union_all(
        [candidates_df.join(spans_df.hint("shuffle_hash"), "row", "left"), unchanged_df]
    )
    removed = coalesce("removed", array())
    deduplicated_df = annotated_df.select(
        "row.doc_id",
        length("content").cast("long").alias("n_bytes"),
        removed.alias("removed"),
        _remove_spans(col("content"), removed).alias("kept"),
    )
    return deduplicated_df.withColumn(
        "text", make_valid_utf8(col("kept").cast("string"))
    )


def _pieces(texts: DataFrame, depth: int) -> DataFrame:
    """Split texts into segments with ``start`` offsets, so each window is in exactly one segment."""
    starts = sequence(lit(0), length("content") - depth, lit(_SUFFIXES_PER_SEGMENT))
    ends = transform(starts, lambda start: start + (_SUFFIXES_PER_SEGMENT + depth - 1))
    segments = posexplode(_extract_slices(col("content"), starts, ends)).alias(
        "number", "content"
    )
    segments_df = texts.filter(length("content") >= depth).select("row", segments)
    return segments_df.select(
        "row", (col("number") * _SUFFIXES_PER_SEGMENT).alias("start"), "content"
    )


def _find_duplicate_spans(segments_df: DataFrame, depth: int, crowd: int) -> DataFrame:
    """Return (``row``, ``start``, ``end``) spans that together cover all duplicate windows."""
    unsorted_dfs, duplicate_span_dfs = [], []
    for width in sorted({-(-depth // 4), -(-depth * 3 // 4), depth}):
        runs_df = stage(_find_candidate_runs(segments_df, depth, width), "stretches")
        unsorted_dfs.append(runs_df.filter(col("n_stretches") <= crowd))
        skewed_df = runs_df.filter(col("n_stretches") > crowd)
        if skewed_df.isEmpty():
            break
        first = F.min(struct(*_POSITION_COLUMNS)).alias("first")
        n_copies = count("*").alias("copies")
        distinct_df = stage(
            aggregate_by(skewed_df, ["content"], first, n_copies), "distinct"
        )
        duplicates_df = skewed_df.join(
            distinct_df.filter(col("copies") > 1), "content", "left_semi"
        )
        duplicate_span_dfs.append(
            duplicates_df.select(
                *_POSITION_COLUMNS, (col("start") + length("content")).alias("end")
            )
        )
        segments_df = distinct_df.select("first.*", "content")
    else:
        # Distinct runs now share an anchor only if they repeat a single byte, so there are few.
        unsorted_dfs.append(_find_candidate_runs(segments_df, depth, depth))
    return union_all(
        [_sorted_in_tasks(union_all(unsorted_dfs), depth), *duplicate_span_dfs]
    )


def _find_candidate_runs(segments_df: DataFrame, depth: int, width: int) -> DataFrame:
    """Return runs that may contain a duplicate, with their ``anchor`` and its number of runs."""

    def split_into_runs(contents: pa.Array) -> Columns:
        data, offsets = flatten_bytes(contents)
        starts, sizes, anchors = find_suffix_runs(data, offsets, depth, width)
        run_offsets = np.searchsorted(starts, offsets)
        fields = [
            anchors.view(np.int64),
            starts - offsets[offsets_to_segment_ids(run_offsets)],
            sizes,
        ]
        runs = pa.StructArray.from_arrays(fields, ["anchor", "skip", "size"])
        return {"stretches": pa.LargeListArray.from_arrays(run_offsets, runs)}

    runs_col = apply_arrow_udf(
        col("content"), split_into_runs, _SUFFIX_RUNS_SCHEMA, _CHUNK_BYTES
    )["stretches"]
    metadata_df = stage(
        segments_df.select(*_POSITION_COLUMNS, runs_col.alias("stretches")), "outlines"
    )
    runs_df = metadata_df.select(*_POSITION_COLUMNS, inline("stretches"))
    counts_df = runs_df.groupBy("anchor").agg(count("*").alias("n_stretches"))
    shared_anchors_df = stage(counts_df.filter(col("n_stretches") > 1), "anchors")

    matched_df = bloom_filter_rows(runs_df, shared_anchors_df, "anchor").join(
        shared_anchors_df.hint("shuffle_hash"), "anchor"
    )
    run_metadata = struct("anchor", "n_stretches", "skip", "size")
    candidates_df = stage(
        matched_df.groupBy(_POSITION_COLUMNS).agg(
            collect_set(run_metadata).alias("stretches")
        ),
        "wanted",
    )
    with_content_df = bloom_filter_rows(segments_df, candidates_df, "row").join(
        candidates_df.hint("shuffle_hash"), _POSITION_COLUMNS
    )
    return with_content_df.select("*", inline("stretches")).select(
        "anchor",
        "n_stretches",
        "row",
        (col("start") + col("skip")).alias("start"),
        substring("content", col("skip") + 1, col("size") + depth - 1).alias("content"),
    )


def _sorted_in_tasks(stretches: DataFrame, depth: int) -> DataFrame:
    """Partition runs by anchor and sort each bucket's suffixes to find duplicate spans."""

    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for buckets in (batch["members"] for batch in batches):
            sizes = byte_sizes(buckets.flatten().field("content"))
            for chunk in slices_by_size(
                segment_sums(sizes, sizes_to_offsets(buckets.value_lengths())),
                _CHUNK_BYTES,
            ):
                yield _find_duplicate_runs(buckets[chunk], depth)

    members = collect_list(struct(*_POSITION_COLUMNS, "content")).alias("members")
    buckets_df = (
        stretches.repartition("anchor").groupBy("anchor").agg(members).select("members")
    )
    return map_batches(
        buckets_df,
        sort_buckets,
        f"{stretches.select(_POSITION_COLUMNS).schema.toDDL()}, end int",
    )


def _find_duplicate_runs(buckets: pa.ListArray, depth: int) -> Columns:
    row_keys, starts, contents = buckets.flatten().flatten()
    data, offsets = flatten_bytes(contents)
    run_ids = offsets_to_segment_ids(sizes_to_offsets(np.diff(offsets) - depth + 1))
    suffixes = np.arange(len(run_ids)) + (depth - 1) * run_ids
    bucket_ids = offsets_to_segment_ids(sizes_to_offsets(buckets.value_lengths()))[
        run_ids
    ]

    is_duplicate = np.zeros(len(data) + 1, bool)
    is_duplicate[find_duplicate_groups(data, suffixes, bucket_ids, depth)[0]] = True
    continues_span = is_duplicate & np.roll(is_duplicate, 1)
    continues_span[offsets] = False
    first_idx = np.flatnonzero(is_duplicate & ~continues_span)
    last_idx = np.flatnonzero(is_duplicate & ~np.roll(continues_span, -1))
    span_run_ids = np.searchsorted(offsets, first_idx, "right") - 1
    shift = starts.to_numpy()[span_run_ids] - offsets[span_run_ids]
    return {
        "row": row_keys.take(span_run_ids),
        "start": first_idx + shift,
        "end": last_idx + shift + depth,
    }


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into a ``removed`` array for each ``row``.

    With starts and ends sorted separately, gaps are exactly where a start exceeds the previous end.
    """
    spans = collect_set(struct("start", "end"))
    endpoints = (
        sort_array(spans[field]).alias(f"{field}s") for field in ("start", "end")
    )
    starts = F.filter(
        "starts", lambda start, i: (i == 0) | (get("ends", i - 1) < start)
    )
    ends = F.filter(
        "ends", lambda end, i: coalesce(end < get("starts", i + 1), lit(True))
    )
    merged = zip_with(
        starts, ends, lambda a, b: struct(a.alias("start"), b.alias("end"))
    )
    return (
        spans_df.groupBy("row").agg(*endpoints).select("row", merged.alias("removed"))
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Remove ``spans`` from the binary ``content``.

    ``concat_ws`` only joins strings, but the cast is safe because Spark does not validate the bytes.
    """
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(content))
    return concat_ws(
        "", _extract_slices(content, starts, ends).cast("array<string>")
    ).cast("binary")


def _extract_slices(content: Column, starts: Column, ends: Column) -> Column:
    """Return the ``[start, end)`` slices of ``content``.

    Each reference to a binary column copies the whole value, so it is bound once for all slices.
    """

    def slice_value(value: Column) -> Column:
        return zip_with(starts, ends, lambda a, b: substring(value, a + 1, b - a))

    return let(content, slice_value)
