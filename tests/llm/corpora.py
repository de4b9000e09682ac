"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that collide with those the jobs use internally.
CONFLICTING_COLUMNS = [
    "size",
    "shard",
    "fingerprint",
    "document_key",
    "document",
    "score",
    "toxic",
    "secrets",
    "span",
    "band",
    "position",
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


# Covers nulls in each column; empty, blank, very long and duplicate texts; a duplicate row; and extreme IDs.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n", None),
    (4, generate_text(4, 120), "b"),
    (4, generate_text(4, 120), "b"),
    (5, generate_text(4, 120), None),
    (None, generate_text(6, 80), "a"),
    (-7, "Ünï code ☃ 𝒳", "é"),
    (2**62, generate_text(8, 60_000) + " " + generate_text(4, 120), "b"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) or (doc_id, text, source) rows, with extra columns."""
    docs = spark.createDataFrame(
        [(*row, "a")[:3] for row in rows], "doc_id long, text string, source string"
    )
    return docs.coalesce(3).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )
