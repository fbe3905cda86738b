from hashlib import sha256

from eventlens.llm.line_dedup import drop_shared_lines
from eventlens.llm.queries import shared_line_removal
from tests.llm.corpus import make_documents_df, stated
from tests.support.tables import assert_rows


def test_line_deduplication_matches_sql_reference(spark, corpus):
    assert_rows(
        shared_line_removal(spark, corpus), stated(corpus, "shared_line_removal")
    )


def test_line_deduplication_matches_python_reference(spark, corpus, corpus_texts):
    min_id_by_line, expected = {}, []
    for doc_id, text in sorted(
        corpus_texts, key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines = text.encode().split(b"\n")
        retained_lines = []
        for line in lines:
            key = line.strip().lower().decode()
            if len(key) < 10 or min_id_by_line.setdefault(key, doc_id) == doc_id:
                retained_lines.append(line)
        digest = sha256(b"\n".join(retained_lines)).hexdigest()
        expected.append((doc_id, len(lines), len(lines) - len(retained_lines), digest))
    assert_rows(shared_line_removal(spark, corpus), expected)


def test_keeps_shared_line_only_in_document_with_smallest_id(spark):
    rows = [
        (2, "\tALL rights kept \r\nnine char\nown line of two\n\nÉlan of a line"),
        (1, "All rights kept\nnine char\nAll rights kept\nélan of a line"),
        (3, "all rights kept"),
        (3, "all rights kept"),
        (None, "ten chars!\nall rights kept\n"),
        (4, "ten chars!\nrepeated within\nrepeated within"),
        (5, None),
        (6, ""),
    ]
    assert_rows(
        drop_shared_lines(make_documents_df(spark, rows)),
        [
            (2, "nine char\nown line of two\n\nÉlan of a line", 5, 1),
            (1, rows[1][1], 4, 0),
            (3, "", 1, 1),
            (3, "", 1, 1),
            (None, "", 3, 2),
            (4, rows[5][1], 3, 0),
            (5, "", 1, 0),
            (6, "", 1, 0),
        ],
    )


def test_threshold_counts_documents_not_occurrences(spark):
    in_two = "in two documents"
    in_three = "in three documents"
    rows = [
        (1, f"{in_two}\n{in_three}"),
        (2, f"{in_two}\n{in_three}\n{in_two}"),
        (2, in_two),
        (3, in_three),
    ]
    deduped_df = drop_shared_lines(make_documents_df(spark, rows), min_documents=3)
    assert_rows(
        deduped_df.select("doc_id", "n_dropped"), [(1, 0), (2, 1), (2, 0), (3, 1)]
    )


def test_drops_many_shared_lines_from_large_document(spark):
    lines = [f"line number {number}" for number in range(100_000)]
    rows = [(1, "\n".join(lines[::2])), (2, "\n".join(lines))]
    deduped_df = drop_shared_lines(make_documents_df(spark, rows)).filter("doc_id = 2")
    assert_rows(deduped_df, [(2, "\n".join(lines[1::2]), 100_000, 50_000)])
