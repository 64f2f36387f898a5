"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes (spark, docs, source_dir) and works on all documents that the
stage before kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm import decontamination, exact_duplicates, language, near_duplicates, sentencepiece
from branchwise.llm.queries import piece_model, table
from branchwise.llm.selection import kept_once, without
from branchwise.session import stored


def known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that resemble no language of the corpus; fill in a missing ``lang``."""
    found = language.identified(docs, language.train(docs)).where("accepted")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the newest document of each text."""
    return kept_once(docs, exact_duplicates.exact_duplicates(*exact_duplicates.halves(docs)))


def dissimilar_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return kept_once(docs, near_duplicates.near_duplicates(docs))


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without(docs, decontamination.contaminated(docs, table(spark, source_dir, "benchmark")))


def token_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The piece ids of each document and the text that they decode to, in parts for giant ones."""
    model = piece_model()
    return sentencepiece.decoded(sentencepiece.encoded(docs, model), model)


STAGES = [
    ("language", known_languages),
    ("exact_duplicates", distinct_texts),
    ("near_duplicates", dissimilar_texts),
    ("decontamination", unseen_benchmarks),
    ("encoding", token_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored before the next reads it."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
