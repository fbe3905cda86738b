import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventlens.llm.cli import main
from eventlens.llm.token_files import read_token_files
from tests.llm.corpus import generate_prose

# Synthetic test data.
NOTICE = "All rights are reserved."
TEXTS = {
    1: f"{generate_prose(1, 200)}\n{NOTICE}",
    2: f"{generate_prose(1, 200)}  {NOTICE}",
    3: f"{generate_prose(1, 200)} More.",
    4: f"{generate_prose(2, 200)} <|endoftext|> é\n{NOTICE}",
    5: "Too short.",
    6: "1234 5678",
}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a chainable CLI runner that returns the command name, also its output directory."""
    table = {
        "doc_id": list(TEXTS),
        "text": list(TEXTS.values()),
        "lang": ["en"] * len(TEXTS),
    }
    pq.write_table(pa.table(table), tmp_path / "documents")

    def run_command(name, source, *options):
        main(
            [
                name,
                "--input",
                str(tmp_path / source),
                "--output",
                f"{tmp_path}/{name}",
                *options,
            ]
        )
        return name

    return run_command


def read_texts(path):
    return {row["doc_id"]: row["text"] for row in pq.read_table(path).to_pylist()}


def test_filter_commands_can_be_chained(run, tmp_path):
    pq.write_table(pa.table({"doc_id": [1], "quality": [1]}), tmp_path / "labels")
    steps = [
        ("filter-languages", [], {1, 2, 3, 4, 5}),
        ("filter-quality", ["--labels", f"{tmp_path}/labels"], {1, 2, 3, 4}),
        ("dedup-exact", [], {1, 3, 4}),
        ("dedup-near", [], {1, 4}),
        ("dedup-lines", [], {1, 4}),
    ]
    output = "documents"
    for name, options, expected_ids in steps:
        output = run(name, output, *options)
        assert set(read_texts(tmp_path / output)) == expected_ids
    assert read_texts(tmp_path / output) == {
        1: TEXTS[1],
        4: TEXTS[4].removesuffix(f"\n{NOTICE}"),
    }
    scores = pq.read_table(tmp_path / run("score", output))
    assert sorted(scores["n_tokens"].to_pylist()) == [202, 204]


def test_all_token_formats_preserve_full_corpus(spark, run, tmp_path):
    tokenizer_args = ["--tokenizer", f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"]
    encoded = run("encode", "documents", *tokenizer_args)
    assert read_texts(tmp_path / run("decode", encoded, *tokenizer_args)) == TEXTS

    eos = (50256).to_bytes(4, "little")
    options = [*tokenizer_args, "--end-id", "50256"]
    ids = {
        row["doc_id"]: row["ids"] + eos
        for row in pq.read_table(tmp_path / encoded).to_pylist()
    }
    stored_df = read_token_files(
        spark, str(tmp_path / run("write-tokens", "documents", *options))
    )
    assert dict(stored_df.select("doc_id", "ids").collect()) == ids

    packed = pq.read_table(
        tmp_path / run("pack", "documents", *options, "--length", "128")
    )
    sizes = [len(sequence) for sequence in packed["ids"].to_pylist()]
    assert max(sizes) == 4 * 128 and sum(sizes) == sum(map(len, ids.values()))


def test_extract_converts_pages_to_documents(run, corpus, tmp_path):
    extracted = pq.read_table(tmp_path / run("extract", f"{corpus}/pages.parquet"))
    assert extracted.column_names == ["doc_id", "url", "text", "n_chars"]
    assert len(extracted) == pq.read_metadata(f"{corpus}/pages.parquet").num_rows


def test_dedup_passages_group_spellings_and_cluster_commands(run, corpus, tmp_path):
    deduped = read_texts(
        tmp_path / run("dedup-passages", "documents", "--min-bytes", "100")
    )
    assert deduped == TEXTS | {1: f"\n{NOTICE}", 2: f" {NOTICE}", 3: "More."}
    words = pq.read_table(
        tmp_path / run("group-spellings", "documents", "--min-count", "3")
    )
    assert "reserved" in words["root"].to_pylist()
    options = "--clusters", "3", "--rounds", "1"
    clustered = pq.read_table(
        tmp_path / run("cluster", f"{corpus}/embeddings.parquet", *options)
    )
    assert set(clustered["cluster"].to_pylist()) == {0, 1, 2}


def test_rejects_existing_output_path(run, tmp_path):
    (tmp_path / "dedup-exact").mkdir()
    with pytest.raises(SystemExit, match="exists"):
        run("dedup-exact", "documents")
