"""Jobs over a folder of corpus tables, each taking (spark, source_dir).

The tables are Parquet: ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic) and ``benchmark`` (item_id, text).  Every
job reads its whole tables.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm import (
    decontamination,
    exact_duplicates,
    fill_in_middle,
    filter_audit,
    language,
    licenses,
    near_duplicates,
    packing,
    passages,
    personal_data,
    secrets,
    sentencepiece,
    toxicity,
)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of several folds, dealt by the CRC-32 of its id; without an id it does."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(True))


def piece_model(path: str | None = None) -> bytes:
    """A byte-pair model file; by default the one in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


def byte_tokenizer(path: str | None = None) -> str:
    """The JSON of a byte-level tokenizer; by default the one in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text()


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every license notice in every document."""
    return licenses.license_notices(table(spark, source_dir, "documents"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return decontamination.contaminated(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's toxicity, learned from two of three folds of the labelled documents."""
    documents, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    scores = toxicity.scored(documents, toxicity.train(documents, labels.where(~in_fold(3, 1))))
    return scores.select("doc_id", in_fold(3, 1).alias("held_out"), "score", "predicted")


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document the newest one with the same text; the newer half of the ids is matched against the older."""
    return exact_duplicates.exact_duplicates(*exact_duplicates.halves(table(spark, source_dir, "documents")))


def shared_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words and more that an earlier document has as well."""
    return passages.repeated_passages(table(spark, source_dir, "documents"))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document the group of documents that share at least 85 % of their five-word shingles."""
    return near_duplicates.near_duplicates(table(spark, source_dir, "documents"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """The personal data in every document; the field is trained on a sample of the same documents."""
    documents = table(spark, source_dir, "documents")
    return personal_data.personal_data(documents, personal_data.train(documents))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's piece ids, and the text that they decode to."""
    model = piece_model()
    return sentencepiece.decoded(sentencepiece.encoded(table(spark, source_dir, "documents"), model), model)


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secrets in every document; the character models are trained on a sample of the same documents."""
    documents = table(spark, source_dir, "documents")
    return secrets.secrets(documents, secrets.train(secrets.labelled_words(documents)))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's language, learned from four of five folds of the labelled documents."""
    documents = table(spark, source_dir, "documents").withColumn("held_out", in_fold(5, 0))
    model = language.train(documents.where("not held_out"))
    found = language.identified(documents.select("doc_id", "text", "held_out"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def rearranged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document rearranged for fill-in-the-middle training, and of the text restored from it."""
    found = fill_in_middle.rearranged(table(spark, source_dir, "documents"))
    restored = fill_in_middle.restored(F.col("form"), F.col("output"))
    digests = [F.sha2(text, 256).alias(f"{name}_sha256") for name, text in (("output", F.col("output")), ("restored", restored))]
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def filter_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each quality filter removes from each source, in every order of the filters."""
    return filter_audit.audited(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    found = packing.packed(table(spark, source_dir, "documents"), byte_tokenizer())
    return found.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
