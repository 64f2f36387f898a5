"""Hashes of the words and word runs of a text, computed with numpy.

A word is a run of bytes other than the ASCII white space characters; A-Z
count as a-z.  Two words or runs of words are equal when their 64-bit hashes
are.  Texts are UTF-8 bytes, so accented letters are never split from words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: Bytes hashed at once; a longer text is cut at white space, so memory stays bounded.
PIECE_BYTES = 1 << 18

STEP = 0x9E3779B97F4A7C15
STEP_INVERSE = pow(STEP, -1, 1 << 64)


def byte_values() -> np.ndarray:
    """A fixed random value for each byte: zero for white space, equal for A-Z and a-z."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[[9, 10, 11, 12, 13, 32]] = 0
    return values


BYTE_VALUES = byte_values()
_powers = {STEP: np.ones(1, np.uint64), STEP_INVERSE: np.ones(1, np.uint64)}


def powers(base: int, count: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64; kept for the next call."""
    if len(_powers[base]) < count:
        factors = np.full(max(count, PIECE_BYTES), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:count]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def pieces(text: bytes) -> Iterator[tuple[int, bytes]]:
    """The text in order, cut at white space into pieces of about PIECE_BYTES, with their offsets."""
    at = 0
    while len(text) - at > PIECE_BYTES:
        space = WHITE_SPACE.search(text, at + PIECE_BYTES)
        if not space:
            break
        yield at, text[at : space.start()]
        at = space.start()
    yield at, text[at:]


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, first byte and end byte of every word of a text, in order."""
    found = []
    for at, piece in pieces(text):
        values = BYTE_VALUES[np.frombuffer(piece, np.uint8)]
        edges = np.flatnonzero(np.diff(values != 0, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        if len(starts):
            sums = np.add.reduceat(values * powers(STEP, len(values)), starts)
            found.append((mixed(sums * powers(STEP_INVERSE, len(values))[starts]), starts + at, ends + at))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(column) for column in zip(*found, strict=True)) if len(found) > 1 else found[0]


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of that many words; of the whole sequence when it is shorter."""
    length = min(length, len(words))
    if not length:
        return words
    count = len(words) - length + 1
    total = np.zeros(count, np.uint64)
    for offset in range(length):
        total = total * np.uint64(STEP) + words[offset : offset + count]
    return mixed(total)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of an Arrow batch as UTF-8 bytes; a missing text is empty."""
    return [text or b"" for text in batch.column(column).cast(pa.binary()).to_pylist()]
