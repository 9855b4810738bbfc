"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from boxsieve.frames import create_local_df

#: Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = """block shard keys counts size band rank root label head start end starts ends tokens
    words shape place key kept score spans trusted token_ids decoded digest payload original host
    path rule verdict own anchor item_id component_id fingerprint mask group bucket vector cluster
    previous expiry distance phrase count word row pattern n_tokens round_trips""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "Éa ÉA éa b   c\x1cd \x85",
    "nul\0byte 😀 漢字かな é é İstanbul ǅ",
    "same same same same same same same same same same same same",
    "a line\na line\n\n\na line \n a line\r\na line\r",
    "x" * 5000,
]


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate deterministic pseudo-random text made of lower-case alphabetic words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "bakelitorz")
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words)).translate(
        digits_to_letters
    )


def make_near_duplicates(text: str, n_copies: int, n_changes: int) -> list[str]:
    """Return copies of ``text``, each with unique words at ``n_changes`` random positions."""
    rng, copies = random.Random(0), []
    for copy_index in range(n_copies):
        words = text.split(" ")
        for pos in rng.sample(range(len(words)), n_changes):
            words[pos] = generate_text(copy_index * len(words) + pos, 1, 10**9)
        copies.append(" ".join(words))
    return copies


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_clashing_columns(df):
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def documents(spark, rows, n_partitions: int = 3):
    """Build a DataFrame from ``(doc_id, text)`` rows, plus columns that must not affect results."""
    df = create_local_df(spark, rows, "doc_id long, text string")
    return with_clashing_columns(df.coalesce(n_partitions))


def row_multiset(df, *columns: str) -> Counter:
    """Collect a DataFrame's rows into a multiset for order-independent comparison."""
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def table_rows(tables, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{tables.folder}/{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def run_reference_sql(tables, statement: str) -> Counter:
    """Run a DuckDB query on the documents, pages and embeddings tables; return a row multiset."""
    connection = duckdb.connect()
    for name in "documents", "pages", "embeddings":
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{tables.folder}/{name}.parquet'"
        )
    return Counter(connection.execute(statement).fetchall())


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
