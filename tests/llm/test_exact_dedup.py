import re
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from eventlens.llm.exact_dedup import (
    build_directory,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from eventlens.llm.queries import exact_duplicate_groups
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_prose, stated
from tests.support.tables import assert_rows, make_df


def test_duplicate_groups_match_sql_reference(spark, corpus):
    groups_df = exact_duplicate_groups(spark, corpus)
    assert_rows(groups_df, stated(corpus, "exact_duplicate_groups"))
    assert not re.search(
        "Python|Arrow|RDD", groups_df._jdf.queryExecution().executedPlan().toString()
    )


def test_duplicate_groups_match_python_reference(spark, corpus, corpus_texts):
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(
        corpus_texts, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text).encode()].append(doc_id)
    expected = [
        (doc_id, ids[0], len(ids), not rank, sha256(text).hexdigest())
        for text, ids in ids_by_text.items()
        for rank, doc_id in enumerate(ids)
    ]
    assert_rows(exact_duplicate_groups(spark, corpus), expected)


def test_normalization_only_collapses_ascii_whitespace(spark):
    rows = [
        (5, "a b"),
        (3, "a \t\r\nb"),
        (4, "a b "),
        (6, "A b"),
        (7, "a\u00a0b"),
        (None, "a\nb"),
    ]
    rows += [(9, None), (8, ""), (10, "\n")]
    assert_rows(
        find_exact_duplicates(make_documents_df(spark, rows)).drop("text_sha256"),
        [
            (3, 3, 3, True),
            (5, 3, 3, False),
            (None, 3, 3, False),
            (8, 8, 2, True),
            (9, 8, 2, False),
        ]
        + [(doc_id, doc_id, 1, True) for doc_id in (4, 6, 7, 10)],
    )


def test_hash_collisions_are_resolved_by_chaining(spark, corpus, tmp_path):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    groups_df = find_exact_duplicates(
        docs_df, index_path=str(tmp_path / "index"), hash_bits=3
    )
    assert_rows(groups_df, stated(corpus, "exact_duplicate_groups"))
    assert (
        spark.read.parquet(str(tmp_path / "index")).select(F.max("link")).first()[0]
        > 10
    )


def test_hot_key_is_distributed_across_owners(spark, tmp_path):
    rows = [(i, generate_prose(0 if i % 4 else i, 20)) for i in range(1, 801)]
    groups_df = find_exact_duplicates(
        make_documents_df(spark, rows), index_path=str(tmp_path / "index")
    )
    hot_key_df = (
        groups_df.filter("group_size > 1")
        .groupBy("keep_id", "group_size", "kept")
        .count()
    )
    assert_rows(hot_key_df, [(1, 600, True, 1), (1, 600, False, 599)])
    owner_counts_df = (
        spark.read.parquet(str(tmp_path / "index")).groupBy("owner").count()
    )
    assert owner_counts_df.select(F.max("count")).first()[0] < 300


def test_directory_doubling_splits_only_overflowing_buckets(spark):
    dense = range(0, 2**58, 2**50)
    sparse = range(2**61, 2**62, 2**59)
    entries_df = make_df(
        spark, [(key, "") for key in (*dense, *sparse)], "key long, text string"
    )
    directory = build_directory(entries_df, bucket_bytes=2**20)
    slots_per_bucket = dict(directory.slots.groupBy("bucket").count().collect())
    assert directory.depth == 7 and sum(slots_per_bucket.values()) == 2**7
    assert [slots_per_bucket[bucket] for bucket in range(9)] == [1] * 8 + [8]


def test_deduplication_keeps_one_unchanged_row_per_text(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    duplicates = {(901, ""), (None, None), (None, "A row that is there twice.")}
    assert deduped_df.columns == docs_df.columns
    assert_rows(deduped_df, make_documents_df(spark, set(EDGE_CASE_ROWS) - duplicates))
