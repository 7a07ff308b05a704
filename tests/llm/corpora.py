"""Test data and helpers for the corpus operators."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunerank.operators.relational import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "It's   they'll've 'S !'s\n\n\nx  y　 z  ",
    "a<|endoftext|>b  <|endoftext|><|endoftext|>'s <|endoftext",
    "Ünïcödé é Привет こんにちは 👩‍👩‍👧 ٣٤٥ ½ \x00\x1c\x85",
    "same text",
    "same text",
    "z" * 70_000,
    "many different words, 123 times; " * 9_000,
]

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "key",
        "row",
        "doc",
        "node",
        "size",
        "score",
        "label",
        "spans",
        "copies",
        "count",
        "bucket",
    ),
    *("threshold", "language", "target", "words", "start", "leading", "col", "a.b c"),
)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame, adding ``extra_schema`` and columns that collide with internal names."""
    return with_conflicting_columns(
        create_small_df(
            spark,
            rows,
            f"doc_id long, text string{extra_schema and ', '}{extra_schema}",
        )
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def read_table_tuples(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def create_data_dir(data_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]
