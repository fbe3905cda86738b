from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS

# Synthetic test data. Columns omitted from a row are null.
_EDGE_CASE_TABLE_ROWS = {
    "documents": [{"doc_id": doc_id, "text": text} for doc_id, text in EDGE_CASE_ROWS],
    "embeddings": [{}, {"vec_id": 900, "embedding": []}],
    "labels": [{}, {"quality": 0}, {"doc_id": 907}, {"doc_id": 907, "quality": 1}] * 2,
    "pages": [{}, {"page_id": 900}, {"page_id": 900, "html": ""}, {"html": "<p"}],
}


@pytest.fixture(scope="session")
def corpus(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the smallest sample corpus plus edge-case rows."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, edge_case_rows in _EDGE_CASE_TABLE_ROWS.items():
        table = pq.read_table(samples / "sf0.001" / f"{name}.parquet")
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
        )
        pq.write_table(combined, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="session")
def empty_corpus(samples: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing empty tables with the corpus schemas."""
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in _EDGE_CASE_TABLE_ROWS:
        schema = pq.read_schema(samples / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="session")
def corpus_texts(corpus: str) -> list[tuple[int | None, str]]:
    """Return the ``(doc_id, text)`` pairs in ``corpus``, with null texts as empty strings."""
    rows = pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    return [(row["doc_id"], row["text"] or "") for row in rows]
