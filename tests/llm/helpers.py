"""Made-up documents for the tests of the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, path string, seed long"


def prose(seed: int, words: int) -> str:
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(("ka", "lo", "mi", "ren", "tas", "vu", "do", "shi")) for _ in range(3)) for _ in range(words))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A table of (doc_id, text[, lang]) with further columns, some named like the operators' own."""
    full = [(doc_id, text, *(rest or ["en"]), "made up", len(text or ""), "x", 1) for doc_id, text, *rest in rows]
    return spark.createDataFrame(full, DOCUMENTS)
