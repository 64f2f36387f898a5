"""Personal data in documents: fixed forms, and what a skip-chain CRF adds to them.

E-mail and IP addresses, card and phone numbers have fixed forms.  The same
number is often written again in another way, or run together with another
one, so that its form fails.  All tokens that could be personal data form a
conditional random field per document: neighbours share potentials, and so do
distant tokens with the same characters.  Message passing carries the labels
of the fixed forms to the tokens that repeat them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.llm.batches import sliced

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SIGN = re.compile(r"[0-9@]")
#: What the field labels: words with an at sign and runs of digits, with the marks inside them.
TOKEN = re.compile(r"(?<!\S)[^\s@]*+@\S+|\+?[0-9](?:[().-]{0,2}[0-9])*")

ROUNDS = 6
LEAST_BELIEF = 0.9
FEATURES = 64
Span = tuple[int, int, int]


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(number: str) -> bool:
    doubled = [int(d) * (1 + at % 2) for at, d in enumerate(reversed(number))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def is_byte(number: str) -> bool:
    """Whether decimal digits, however many zeros they start with, are at most 255."""
    significant = number.lstrip("0")
    return len(significant) <= 3 and int(significant or 0) <= 255


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses found from their at signs, so that long words cost no more than short ones."""
    done = 0
    for domain in DOMAIN.finditer(text):
        start = domain.start()
        while start > done and text[start - 1] in LOCAL_CHARS:
            start -= 1
        if start < domain.start():
            done = domain.end()
            yield start, done


def base_spans(text: str) -> list[Span]:
    """start, kind and end of everything that has a fixed form, ordered by start and kind."""
    if not SIGN.search(text):
        return []
    found = [(start, 0, end) for start, end in emails(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(is_byte(part) for part in m[0].split("."))]
    for match in CARD.finditer(text):
        number = digits(match[0])
        if 12 <= len(number) <= 19 and passes_luhn(number):
            found.append((match.start(), 2, match.end()))
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return sorted(found)


def features(text: str, start: int, end: int) -> list[int]:
    """What a token looks like and what stands before it, as places in a vector of FEATURES."""
    token = text[start:end]
    count = len(digits(token))
    marks = [28 + at for at, mark in enumerate("@.-()+") if mark in token]
    word_before = text[max(0, start - 12) : start].split()[-1:]
    context = 40 + int.from_bytes(sha256("".join(word_before).lower().encode()).digest()[:2], "big") % 24
    return [0, 1 + min(count, 24), *marks, *([34] if 12 <= count <= 19 and passes_luhn(digits(token)) else []), context]


@dataclass
class Field:
    """Tokens of one text with the labels that fixed forms give them, and the links between them."""

    spans: list[tuple[int, int]]
    labels: np.ndarray
    looks: np.ndarray
    links: np.ndarray
    repeats: np.ndarray


def field_of(text: str, base: list[Span]) -> Field:
    """Link neighbouring tokens, and all tokens with the same characters to one of them, with a label if any has one.

    Labels are 0 outside fixed forms.
    """
    spans = [match.span() for match in TOKEN.finditer(text)]
    labels, looks = np.zeros(len(spans), int), np.zeros((len(spans), FEATURES))
    links, same = [], {}
    ahead, near = iter([*base, (len(text), 0, 0)]), []
    upcoming = next(ahead)
    for at, (start, end) in enumerate(spans):
        looks[at, features(text, start, end)] = 1
        while upcoming[0] < end:
            near.append(upcoming)
            upcoming = next(ahead)
        near = [span for span in near if span[2] > start]
        labels[at] = near[0][1] + 1 if near else 0
        key = text[start:end].lower() if "@" in text[start:end] else digits(text[start:end])
        if at:
            links.append((at - 1, at))
        if len(key) >= 6:
            same.setdefault(key, []).append(at)
    repeats = [0] * len(links)
    for places in same.values():
        hub = next((at for at in places if labels[at]), places[0])
        links += [(min(hub, at), max(hub, at)) for at in places if at != hub]
    repeats += [1] * (len(links) - len(repeats))
    return Field(spans, labels, looks, np.array(links, int).reshape(-1, 2), np.array(repeats, int))


def log_shares(scores: np.ndarray) -> np.ndarray:
    """The scores as log probabilities along the last axis."""
    top = scores.max(axis=-1, keepdims=True)
    return scores - top - np.log(np.exp(scores - top).sum(axis=-1, keepdims=True))


@dataclass
class TokenModel:
    """Weights of the looks, and log potentials of neighbouring and of repeated tokens."""

    looks: np.ndarray
    pairs: np.ndarray

    def beliefs(self, field: Field) -> np.ndarray:
        """Log probabilities of each token's labels after message passing; fixed forms keep theirs."""
        own = log_shares(field.looks @ self.looks)
        known = field.labels > 0
        own[known] = np.where(np.arange(len(KINDS) + 1) == field.labels[known, None], 0.0, -30.0)
        source, target = np.concatenate([field.links, field.links[:, ::-1]]).T
        potentials = np.concatenate([self.pairs[field.repeats], self.pairs[field.repeats].transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(field.links))
        messages = np.zeros((len(source), len(KINDS) + 1))
        for _ in range(ROUNDS):
            total = own.copy()
            np.add.at(total, target, messages)
            sent = (total[source] - messages[back])[:, :, None] + potentials
            top = sent.max(axis=1)
            messages = log_shares(top + np.log(np.exp(sent - top[:, None]).sum(axis=1)))
        total = own.copy()
        np.add.at(total, target, messages)
        return log_shares(total)


def fit(fields: list[Field], steps: int = 200, rate: float = 2.0) -> TokenModel:
    """Train each potential by itself: a softmax for the looks, smoothed label pair ratios for the links."""
    size = len(KINDS) + 1
    looks = np.vstack([np.zeros((1, FEATURES)), *(field.looks for field in fields)])
    labels = np.concatenate([[0], *(field.labels for field in fields)])
    weights = np.zeros((FEATURES, size))
    for _ in range(steps):
        error = np.exp(log_shares(looks @ weights)) - np.eye(size)[labels]
        weights -= rate * looks.T @ error / len(looks) + 1e-4 * weights
    counts = np.ones((2, size, size)) * 0.5
    for field in fields:
        for (a, b), repeat in zip(field.links.tolist(), field.repeats.tolist(), strict=True):
            counts[repeat, field.labels[a], field.labels[b]] += 1
    counts += counts.transpose(0, 2, 1)
    shares = counts / counts.sum(axis=(1, 2), keepdims=True)
    return TokenModel(weights, np.log(shares / (shares.sum(axis=2, keepdims=True) * shares.sum(axis=1, keepdims=True))))


def train(documents: DataFrame, most_rows: int = 2000, most_chars: int = 50_000) -> TokenModel:
    """Fit the field to about ``most_rows`` documents with digits or at signs, drawn by a hash of their text.

    Texts of more than ``most_chars`` characters are no examples, so the
    examples fit into memory.
    """
    signs = documents.where(F.col("text").rlike("[0-9@]") & (F.length("text") <= most_chars)).select("text")
    share = most_rows / max(signs.count(), 1)
    drawn = signs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003).limit(2 * most_rows)
    return fit([field_of(text, base_spans(text)) for text in sorted(row[0] for row in drawn.collect())])


def added_spans(text: str, base: list[Span], model: TokenModel) -> list[Span]:
    """Tokens outside the fixed forms that the field is sure about."""
    if not SIGN.search(text):
        return []
    field = field_of(text, base)
    if (field.labels > 0).all():
        return []
    beliefs = np.exp(model.beliefs(field))
    sure = (field.labels == 0) & (beliefs[:, 1:].max(axis=1) >= LEAST_BELIEF)
    return [(field.spans[at][0], int(beliefs[at, 1:].argmax()), field.spans[at][1]) for at in np.flatnonzero(sure)]


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def personal_data(documents: DataFrame, model: TokenModel) -> DataFrame:
    """Count and place the personal data in every document.

    Returns doc_id, the number of spans of each fixed form (n_email, n_ip,
    n_card, n_phone), the SHA-256 digest of those spans, and all spans with
    those that the field adds, as ``kind:start:end`` in code points.

    A missing or empty text has no spans.  Repeated rows get equal results and
    other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            base = [base_spans(text) for text in texts]
            spans = [written(own + added_spans(text, own, model)) for text, own in zip(texts, base, strict=True)]
            counts = [pa.array([sum(k == kind for _, k, _ in own) for own in base], pa.int64()) for kind in range(len(KINDS))]
            digests = pa.array([sha256(written(own).encode()).hexdigest() for own in base], pa.string())
            names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, digests, pa.array(spans, pa.string())], names)

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, {counts}, base_sha256 string, spans string")
