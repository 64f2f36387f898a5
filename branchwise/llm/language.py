"""The language of each document by its nearest centroid.

A text is a vector of hashed character n-grams with TF-IDF weights, scaled to
length one.  Each language has several centroids, found by clustering its
training texts, and a text takes the language of the centroid with the highest
cosine.  A text that is much further from every centroid than training texts of
like length are is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.llm.batches import sliced

GRAM_SIZES = (1, 2, 3)
DIMENSION_BITS = 12
#: Characters counted at once, which bounds the memory that a long text needs.
PIECE_CHARS = 1 << 18
CENTROIDS = 4
#: A text must reach this share of a low quantile of the cosines of the training texts nearest in length.
LEAST_SHARE, LOW_QUANTILE, LIKE_TEXTS = 0.4, 0.05, 40
#: Lengths are told apart by the powers of two in their number of different n-grams.
LENGTHS = DIMENSION_BITS + 1
UNKNOWN = "und"


@cache
def alphabet() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.array([chr(code).isalpha() for code in range(0x110000)])


def gram_counts(text: str | None) -> np.ndarray:
    """How often each hashed n-gram occurs in the whole text; all zero for a text without a letter.

    Case is ignored, and everything between two words counts as one gap.
    """
    counts = np.zeros(1 << DIMENSION_BITS)
    for at in range(0, len(text or ""), PIECE_CHARS):
        codes = np.frombuffer(text[at : at + PIECE_CHARS].lower().encode("utf-32-le", "replace"), np.uint32)
        codes = np.concatenate([[0], np.where(alphabet()[codes], codes, 0), [0]]).astype(np.uint32)
        codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
        if len(codes) < 3:
            continue
        for size in GRAM_SIZES:
            grams = np.full(len(codes) - size + 1, size, np.uint32)
            for offset in range(size):
                grams = grams * np.uint32(0x01000193) + codes[offset : offset + len(grams)]
            grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - DIMENSION_BITS)
            counts += np.bincount(grams, minlength=len(counts))
    return counts


def unit(vectors: np.ndarray) -> np.ndarray:
    """The rows scaled to length one; zero rows stay zero."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def clustered(vectors: np.ndarray, count: int, steps: int = 10) -> np.ndarray:
    """Centroids of unit vectors by spherical k-means, started from vectors far from each other."""
    centroids = unit(vectors.mean(axis=0, keepdims=True))
    while len(centroids) < min(count, len(vectors)):
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]])
    for _ in range(steps):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        means = [vectors[nearest == k].mean(axis=0) if (nearest == k).any() else centroids[k] for k in range(len(centroids))]
        centroids = unit(np.array(means))
    return centroids


@dataclass
class LanguageModel:
    """Centroids with their languages, the n-grams' weights and the lowest cosine accepted for each length."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return unit(np.log1p(counts, dtype=np.float32) * self.weights)

    def nearest(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Language, cosine and whether the text is accepted."""
        results = []
        for text in texts:
            counts = gram_counts(text)
            if not self.languages or not counts.any():
                results.append((UNKNOWN, 0.0, False))
                continue
            cosines = self.centroids @ self.vectors(counts[None])[0]
            best = int(cosines.argmax())
            score = min(1.0, max(0.0, float(cosines[best])))
            accepted = score >= self.floors[int(np.log2(np.count_nonzero(counts)))]
            results.append((self.languages[best], score, bool(accepted)))
        return results


def train(examples: DataFrame, most_rows: int = 1600) -> LanguageModel:
    """Fit the centroids to examples (text, lang).

    ``most_rows`` bounds the texts used, spread evenly over the languages; they
    are drawn by a hash of the text, so a repeated run draws the same ones.
    Rows without a language or a letter are no examples.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            counts = [gram_counts(text).astype(np.float32).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(counts, pa.binary())], ["lang", "counts"])

    usable = examples.where("lang is not null and text is not null").select("text", "lang")
    rows = {lang: count for lang, count in usable.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, count in rows.items():
        share = F.when(F.col("lang") == lang, F.lit(most_rows / len(rows) / count)).otherwise(share)
    drawn = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003).limit(2 * most_rows)
    found = [(lang, np.frombuffer(c, np.float32)) for lang, c in drawn.mapInArrow(counted, "lang string, counts binary").collect()]
    found = sorted(((lang, c) for lang, c in found if c.any()), key=lambda row: (row[0], row[1].tobytes()))
    if not found:
        return LanguageModel(np.ones(1 << DIMENSION_BITS), np.empty((0, 1 << DIMENSION_BITS)), [], np.zeros(LENGTHS))
    counts = np.array([c for _, c in found])
    model = LanguageModel(np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1, np.empty(0), [], np.zeros(LENGTHS))
    vectors = model.vectors(counts)
    labels = np.array([lang for lang, _ in found])
    centroids = {lang: clustered(vectors[labels == lang], CENTROIDS) for lang in np.unique(labels).tolist()}
    model.centroids = np.vstack(list(centroids.values())).astype(np.float32)
    model.languages = [lang for lang, own in centroids.items() for _ in own]
    cosines, lengths = (vectors @ model.centroids.T).max(axis=1), np.log2(np.count_nonzero(counts, axis=1))
    like = [np.argsort(np.abs(lengths - length - 0.5), kind="stable")[:LIKE_TEXTS] for length in range(LENGTHS)]
    model.floors = np.array([LEAST_SHARE * np.quantile(cosines[texts], LOW_QUANTILE) for texts in like])
    return model


def identified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score (the cosine, 0 to 1) and accepted to every document row.

    A missing text or one without a letter is ``und`` with score 0 and is not
    accepted; so is every text when the model had no examples.  Repeated rows
    get equal results.  Columns of these names are replaced, others stay.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = model.nearest(batch.column("text").to_pylist())
            columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "lang_pred", "score", "accepted"])

    rows = documents.drop("lang_pred", "score", "accepted")
    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
    return rows.mapInArrow(predict, f"{fields}, lang_pred string, score double, accepted boolean")
