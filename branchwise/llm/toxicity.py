"""Toxicity scores from averaged subword embeddings.

A word's vector is the mean of the embeddings of its character n-grams, a
passage's the mean of its words', and a linear softmax turns it into a
probability.  Embeddings and softmax are trained together.  A misspelt word
shares most n-grams with the word it stands for, so it scores alike.

A document is as toxic as its most toxic passage: a few words decide, however
long the text around them is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.llm.words import BYTE_VALUES, pieces, texts_of

GRAM_SIZES = (3, 4, 5, 6)
BUCKET_BITS = 17
WIDTH = 8
PASSAGE_WORDS = 8
#: The score from which a document counts as toxic.
THRESHOLD = 0.7


def word_grams(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams of a text's words, where each word's begin, and how many words there are.

    The white space around a word is part of its first and last n-grams.
    """
    values = np.concatenate([[0], BYTE_VALUES[np.frombuffer(text, np.uint8)], [0]]).astype(np.uint64)
    solid = values != 0
    starts = np.flatnonzero(solid[1:] & ~solid[:-1])
    buckets, owners = [], []
    word = np.cumsum(np.concatenate([solid[1:] & ~solid[:-1], [False]])) - 1
    for size in GRAM_SIZES:
        count = len(values) - size + 1
        if count <= 0:
            continue
        whole, total = np.ones(count, bool), np.full(count, size, np.uint64)
        for offset in range(size):
            total = total * np.uint64(0x9E3779B97F4A7C15) + values[offset : offset + count]
            if 0 < offset < size - 1:
                whole &= solid[offset : offset + count]
        at = np.flatnonzero(whole)
        buckets.append((total[at] * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - BUCKET_BITS))
        owners.append(word[at])
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    buckets, owners = np.concatenate(buckets).astype(np.int32), np.concatenate(owners).astype(np.int32)
    return buckets, owners, np.bincount(owners, minlength=len(starts))


def passage_means(words: np.ndarray) -> np.ndarray:
    """The mean over each run of PASSAGE_WORDS values; over all when there are fewer."""
    size = min(PASSAGE_WORDS, len(words))
    total = np.concatenate([[0.0], np.cumsum(words)])
    return (total[size:] - total[:-size]) / size


@dataclass
class ToxicityModel:
    """The softmax applied to each n-gram's embedding, and its offset."""

    weights: np.ndarray
    offset: float

    def score(self, text: bytes) -> float:
        """The probability that the most toxic passage of a text is toxic."""
        highest, words = -np.inf, np.empty(0)
        for _, piece in pieces(text):
            buckets, owners, counts = word_grams(piece)
            own = np.bincount(owners, self.weights[buckets], len(counts)) / np.maximum(counts, 1)
            words = np.concatenate([words[1 - PASSAGE_WORDS :], own])
            if len(words) >= PASSAGE_WORDS:
                highest = max(highest, passage_means(words).max())
        if highest == -np.inf and len(words):
            highest = words.mean()
        return float(1 / (1 + np.exp(-np.clip(self.offset + (0 if highest == -np.inf else highest), -30, 30))))


def fit(texts: list[bytes], labels: np.ndarray, epochs: int = 14, rate: float = 0.5, seed: int = 5) -> ToxicityModel:
    """Train embeddings and softmax by AdaGrad on one passage of each text per epoch.

    The first epochs draw the passages, later ones take the currently most
    toxic passage of each text, which is what a text is judged by.  Without a
    text that has words, every text scores one half.
    """
    random = np.random.default_rng(seed)
    known = [(word_grams(text), label) for text, label in zip(texts, labels.tolist(), strict=True)]
    known = [(grams, label) for grams, label in known if len(grams[2])]
    if not known:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS), 0.0)
    embeddings = random.normal(0, 0.1, (1 << BUCKET_BITS, WIDTH)).astype(np.float32)
    direction, offset = random.normal(0, 0.1, WIDTH), 0.0
    squares, direction_squares, offset_squares = np.full(1 << BUCKET_BITS, 1e-6), np.full(WIDTH, 1e-6), 1e-6
    for epoch in range(epochs):
        weights = embeddings @ direction
        for number in random.permutation(len(known)).tolist():
            (buckets, owners, counts), label = known[number]
            places = max(1, len(counts) - PASSAGE_WORDS + 1)
            if epoch < epochs // 2:
                first = int(random.integers(places))
            else:
                first = int(passage_means(np.bincount(owners, weights[buckets], len(counts)) / np.maximum(counts, 1)).argmax())
            inside = np.flatnonzero((owners >= first) & (owners < first + PASSAGE_WORDS))
            grams, shares = buckets[inside], 1 / counts[owners[inside]] / min(PASSAGE_WORDS, len(counts))
            vector = shares @ embeddings[grams]
            error = 1 / (1 + np.exp(-np.clip(vector @ direction + offset, -30, 30))) - label
            step = error * shares
            np.add.at(squares, grams, step**2)
            change = (rate * step / np.sqrt(squares[grams]))[:, None] * direction
            direction_squares += (error * vector) ** 2
            offset_squares += error**2
            direction = direction - rate * 0.2 * error * vector / np.sqrt(direction_squares)
            offset -= rate * 0.2 * error / np.sqrt(offset_squares)
            np.add.at(embeddings, grams, -change.astype(np.float32))
    return ToxicityModel(embeddings @ direction, offset)


def train(documents: DataFrame, labels: DataFrame, most_rows: int = 2500) -> ToxicityModel:
    """Fit a model to documents (doc_id, text) with labels (doc_id, toxic).

    About ``most_rows`` labelled documents are used, half of each label where
    there are enough; a hash of the doc_id draws them.  Without any example
    every text scores one half.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    rows = dict(known.groupBy("toxic").count().collect())
    share = F.lit(0.0)
    for label, count in rows.items():
        share = F.when(F.col("toxic") == label, F.lit(most_rows / 2 / count)).otherwise(share)
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003).limit(2 * most_rows)
    found = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id").limit(2 * most_rows)
    examples = sorted((doc_id, text.encode(), toxic) for doc_id, text, toxic in found.collect())
    return fit([text for _, text, _ in examples], np.array([toxic for _, _, toxic in examples], float))


def scored(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from THRESHOLD on) of every document row.

    A missing, empty or blank text gets the score of a passage without any
    signal.  Repeated rows get equal results and other columns are ignored.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.score(text) for text in texts_of(batch)], float)
            predicted = pa.array((scores >= THRESHOLD).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores), predicted], ["doc_id", "score", "predicted"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, "doc_id long, score double, predicted int")
