"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from blotter.sql import statement
from tests.support import assert_same_rows, make_df_from_tuples

_SYLLABLES = "ka lo mi ne su ta ri bo de fu ga hé ni or an el ix um pa ße".split()

# Column names that the operators use internally, plus one that requires quoting.
CLASHING_NAMES = """
    row id tie bytes removed kept score fingerprint component secrets ids start length offset count
    host path rule verdict label draw probability n_words n_tokens counts rank block a.b
""".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", ",", ".", ".\n"]) for word in words
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two  WORDS",
    "it's They'll 12345 x²\u00a0 y\u2003 z\u3000\u3000 \x1c \x85 \x00 end  ",
    "İstanbul ΟΔΟΣ J\u030c e\u0301 ﬁn 漢字かな 🧬👩‍👩‍👧 ▁low▁ <s></s><unk> <|endoftext|> <|ENDOFTEXT|>",
    "o" * 3000,
    " " * 300 + "x" + "\n" * 40,
    "la di da " * 80,
    "same line\n\nsame line\n \n \nsame line \nother",
    generate_text(0, 60_000),
]


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows, including null IDs, duplicate IDs and an exact duplicate row."""
    duplicate_row = (100, generate_text(1, 80))
    bad_id_rows = [
        (None, generate_text(2, 70)),
        (None, None),
        (101, generate_text(3, 60)),
        (101, generate_text(4, 60)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        duplicate_row,
        duplicate_row,
        *bad_id_rows,
        (-7, generate_text(5, 55)),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_clashing_columns(
        make_df_from_tuples(spark, "doc_id long, text string", *rows)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def read_ids_and_texts(data_dir: str) -> list[tuple]:
    table = pq.read_table(Path(data_dir, "documents.parquet"))
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query_name: str) -> None:
    with duckdb.connect() as connection:
        for table in ("embeddings", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(statement(query_name))
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())
