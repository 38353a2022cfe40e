"""Synthetic documents and helpers for testing the corpus operators."""

import random
import re

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.rows import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "  padded\ttext \n",
    "12 345 !?",
    "no break wide\u0085next \x00 zero \x1c",
    "Çà et là, ÉTÉ straße İstanbul ΟΔΟΣ é",
    "汉字没有空格 🙂🙂",
    "x" * 20_000,
]
# Names that collide with columns the operators create.
CONFLICTING_COLUMNS = [
    "shard",
    "bucket",
    "row",
    "others",
    "content",
    "length",
    "score",
    "label",
    "chunk",
    "offset",
    "a.b",
]


def prose(
    seed: int, words: int, syllables: str = "ba ne ki lo mu ra te so vi du"
) -> str:
    """Generate a text of random synthetic words that differs for each seed."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(words)
    )


def generate_cjk_texts(n_texts: int, n_chars: int = 1000) -> list[str]:
    """Generate synthetic texts by sampling from 3,000 Chinese characters with a Zipf distribution."""
    ranks = range(1, 3001)
    chars = random.Random(0).choices(
        [chr(0x4E00 + n) for n in ranks], [1 / n for n in ranks], k=n_texts * n_chars
    )
    return [
        "".join(chars[start : start + n_chars])
        for start in range(0, len(chars), n_chars)
    ]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, "doc_id bigint, text string", list(rows))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("kept") for name in [*CONFLICTING_COLUMNS, *extra_columns]}
    )


def query_duckdb(data_dir: str, table_name: str, query: str) -> list[tuple]:
    """Run a DuckDB query against one Parquet table in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM read_parquet('{data_dir}/{table_name}.parquet')"
        )
        return connection.execute(query).fetchall()
