"""Small test corpora. All text defined here is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from eventlens.plain_sql import plain_sql
from tests.support.tables import make_df

# Names the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    "key slot bucket owner link kept keep_id text_sha256 row hash salt position line lost ids "
    "length start piece offset sequence_id shard size part number origin score lang_pred rejected "
    "n_words quality set_id node label signature component_id n_tokens rank"
).split()


def generate_prose(
    seed: int, n_words: int, syllables: str = "th er an on in st ou ble ing ed"
) -> str:
    """Generate sentences of synthetic words, with a line break roughly every 40 words."""
    rng = random.Random(seed)
    parts = syllables.split()
    words = []
    starts_sentence = True
    for _ in range(n_words):
        word = "".join(rng.choices(parts, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [32, 3, 4, 1])[0]
        words.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(words).strip()


EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r "),
    (903, "12345 !!! ---"),
    (904, "one"),
    (
        905,
        "Ünï çödé 日本語のテキスト 🙂🙂 e\u0301 ΣΑΣ İ \u00a0 x\u2003y\x00z\u0085 \ufeff",
    ),
    (906, "it's  <|endoftext|> they'll\r\n\n  <|startoftext|>x 3.14 a-b"),
    (907, generate_prose(1, 60_000)),
    (908, "x" * 20_000),
    (909, "A row that is there twice."),
    (909, "A row that is there twice."),
    (910, "Two texts under one id."),
    (910, "Another text under the same id."),
    (None, "A text without an id."),
    (None, "A row that is there twice."),
    (None, None),
    (-(2**63), "The least id there is."),
    (2**63 - 1, "The greatest id there is."),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, ``extra_schema`` and name-collision columns."""
    df = make_df(
        spark,
        rows,
        ", ".join(filter(None, ["doc_id bigint, text string", extra_schema])),
    )
    return df.repartition(3).withColumns({name: lit("mine") for name in CLASHING_NAMES})


def sample_rows(
    samples: Path, table: str, *columns: str, scale: str = "sf0.001"
) -> list[tuple]:
    """Read the given columns of a sample table as a list of row tuples."""
    rows = pq.read_table(
        samples / scale / f"{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def stated(corpus_dir: str, query_name: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the documents in ``corpus_dir``."""
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    return connection.sql(plain_sql(query_name)).to_arrow_table()
