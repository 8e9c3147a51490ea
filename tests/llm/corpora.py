"""Helpers for building small test corpora. All text in these tests is synthetic."""

from __future__ import annotations

import os
import re
from collections import Counter
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_key salt key count size row identity use score log_ratio spans item_ids n_words n_hit text_key finding "
    "verdict line place kept bucket node shard part section block target taken column_0"
).split()

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def random_text(rng: Random, n_words: int, vocab_size: int = 60) -> str:
    """Generate text from a small vocabulary, with mixed case, accents, punctuation and whitespace."""
    stems = ("ka", "Lo", "mié", "Éu", "n\U0001f600")
    words = (
        f"{stems[word_id % 5]}{word_id // 5}"
        for word_id in rng.choices(range(vocab_size), k=n_words)
    )
    return "".join(
        word + rng.choices([" ", "\n", "\t ", ", "], [30, 2, 1, 1])[0] for word in words
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blank and very long texts, duplicate IDs and exact duplicates."""
    rng = Random(first_id)
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "one",
        "ONE",
        "a\u00a0b\u2028c\x00d",
        "x" * 70_000,
        random_text(rng, 30_000, 5000),
    ]
    duplicate_row = (first_id + 20, random_text(rng, 12))
    same_id_rows = [
        (first_id + 21, random_text(rng, 9)),
        (first_id + 21, random_text(rng, 9)),
    ]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        (None, random_text(rng, 15)),
        (None, None),
        (-5, "b"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal column names."""
    return (
        spark.createDataFrame(rows, schema)
        .coalesce(3)
        .withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})
    )


def to_multiset(rows: DataFrame | list[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
