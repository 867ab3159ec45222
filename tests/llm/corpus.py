"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_arrow_table, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
WORDS = [
    "".join(parts)
    for parts in product(
        ["b", "dr", "k", "l", "ñ", "s", "th"], ["a", "é", "i", "ou"], "mnrtxz"
    )
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "document row text_key size node label leader score strength accepted rank length piece offset sequence_id shard "
    "slot group host path rule verdict trust words template hash place item_id matches edits n_tokens part payload "
    "count"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=num_words))


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "one"),
    (5, "ONE"),
    (6, "É İ ß \N{NO-BREAK SPACE}x\x1c y\x00z \N{GRINNING FACE}"),
    (7, generate_text(7, 60)),
    (7, generate_text(7, 60)),
    (8, generate_text(8, 40)),
    (8, generate_text(9, 40)),
    (None, generate_text(10, 30)),
    (None, None),
    (-11, generate_text(11, 60_000)),
]


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add dummy columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {
            name: lit("other")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))


def write_tables(output_dir: Path, **tables: tuple[str, list[tuple]]) -> str:
    for name, (schema, rows) in tables.items():
        pq.write_table(make_arrow_table(schema, rows), output_dir / f"{name}.parquet")
    return str(output_dir)
