"""Helpers for building small synthetic corpora for the text operator tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "İstanbul ΟΔΟΣ straße é    x",
    "数据 管道。🙂 \x00 \x1c",
)


def make_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate deterministic text from synthetic words that do not resemble English words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "qxzjvkwyfg")
    word_ids = (rng.randrange(vocab_size) for _ in range(n_words))
    return " ".join(f"e{word_id}".translate(digits_to_letters) for word_id in word_ids)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with new, distinct words."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{seed}at{index}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text` with multiple partitions."""
    return make_df(spark, "doc_id bigint, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with an operator's internal names, plus a dotted name."""
    return df.withColumns({name: F.lit("own") for name in (*names, "derived", "a.b")})


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by `id_col`, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
