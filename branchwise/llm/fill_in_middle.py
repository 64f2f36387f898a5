"""Fill-in-the-middle examples: a document's middle part is moved to its end.

A text is cut between tokens (a run of ASCII letters, or any other single
character) into prefix, middle and suffix, and a mark stands before each part.
Training on such texts teaches a model to fill gaps.

The places of all tokens are kept in a learned index: straight lines that
follow the places closely, and one byte per token for what its place differs
from the line by.  A cut's place is predicted by its line and corrected by
that byte, so it is exact.  The index of a text of any length takes about a
byte per token.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.llm.batches import sliced
from branchwise.llm.words import texts_of

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = tuple(mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

#: Furthest that a token may lie from its line; what it differs by then fits a signed byte.
MOST_ERROR = 127
#: Bytes whose tokens are fitted at once.
PIECE_BYTES = 1 << 20

LETTER = np.zeros(256, bool)
LETTER[ord("A") : ord("Z") + 1] = LETTER[ord("a") : ord("z") + 1] = True


def token_places(text: bytes) -> Iterator[np.ndarray]:
    """The first byte of every token of a UTF-8 text, in order and in pieces."""
    values = np.frombuffer(text, np.uint8)
    in_word = False
    for at in range(0, len(values), PIECE_BYTES):
        piece = values[at : at + PIECE_BYTES]
        letter = LETTER[piece]
        follows = np.empty_like(letter)
        follows[0], follows[1:] = in_word, letter[:-1]
        in_word = letter[-1]
        first_byte = (piece & 0xC0) != 0x80
        yield np.flatnonzero(first_byte & ~(letter & follows)) + at


class TokenIndex:
    """The place of every token of a text: lines over stretches of tokens, and what each token differs by."""

    def __init__(self, text: bytes):
        self.size = len(text)
        self.count = 0
        lines: list[tuple[int, float, float]] = []
        errors: list[np.ndarray] = []
        for places in token_places(text):
            for line, differences in fitted(places, self.count):
                lines.append(line)
                errors.append(differences)
            self.count += len(places)
        self.firsts = np.array([line[0] for line in lines])
        self.lines = lines
        self.errors = np.concatenate(errors) if errors else np.empty(0, np.int8)

    def place(self, rank: int) -> int:
        """The first byte of the token of that rank, counted from 0; the end of the text after the last token."""
        if rank == self.count:
            return self.size
        first, start, slope = self.lines[int(np.searchsorted(self.firsts, rank, "right")) - 1]
        return int(np.floor(start + slope * (rank - first))) + int(self.errors[rank])


def fitted(places: np.ndarray, rank: int) -> Iterator[tuple[tuple[int, float, float], np.ndarray]]:
    """Lines (first rank, its predicted place, slope) and differences of consecutive tokens, the first of that rank.

    A stretch that no line follows closely enough is halved.
    """
    waiting = [(0, len(places))]
    while waiting:
        start, end = waiting.pop()
        if start == end:
            continue
        part = places[start:end]
        steps = np.arange(end - start)
        slope = float(part[-1] - part[0]) / max(end - start - 1, 1)
        apart = part - np.floor(part[0] + slope * steps)
        lowest, highest = apart.min(), apart.max()
        if highest - lowest > 2 * MOST_ERROR:
            half = (start + end) // 2
            waiting += [(half, end), (start, half)]
            continue
        base = float(part[0] + (lowest + highest) // 2)
        yield (rank + start, base, slope), (part - np.floor(base + slope * steps)).astype(np.int8)


def draws(seed: int, doc_id: int | None) -> tuple[int, ...]:
    """Four random numbers below 2 ** 32, the same ones for the same document and seed."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return struct.unpack(">4I", digest[:16])


def characters(text: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def rearranged(documents: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Rearrange every document (doc_id, text) for fill-in-the-middle training.

    Returns doc_id, n (tokens), form, output (the rearranged text) and the
    characters of its prefix and middle.  ``plain_percent`` of the documents
    keep their text (form ``plain``), as do empty texts and texts that hold a
    mark.  Of the others, ``suffix_first_percent`` start with the suffix
    (``spm``), the rest with the prefix (``psm``).  Cuts and forms are drawn by
    the document's id, so a repeated run gives the same result.

    A missing text counts as empty.  Repeated rows give equal results, rows
    without an id draw alike, an empty table gives none, and other columns are
    ignored.
    """

    def example(doc_id: int | None, text: bytes) -> tuple:
        index = TokenIndex(text)
        first, second, third, fourth = draws(seed, doc_id)
        if not text or any(mark in text for mark in MARKS) or third % 100 >= 100 - plain_percent:
            return doc_id, index.count, PLAIN, text, None, None
        start, end = (index.place(rank) for rank in sorted((first % (index.count + 1), second % (index.count + 1))))
        prefix, middle, suffix = text[:start], text[start:end], text[end:]
        parts = [MARKS[0], prefix, MARKS[1], suffix]
        form = PREFIX_FIRST
        if fourth % 100 < suffix_first_percent:
            parts = [MARKS[1], suffix, MARKS[0], prefix]
            form = SUFFIX_FIRST
        return doc_id, index.count, form, b"".join([*parts, MARKS[2], middle]), characters(prefix), characters(middle)

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        names = ["doc_id", "n", "form", "output", "prefix_chars", "middle_chars"]
        for batch in sliced(batches):
            rows = [example(*row) for row in zip(batch.column("doc_id").to_pylist(), texts_of(batch), strict=True)]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            columns[3] = columns[3].cast(pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, n long, form string, output string, prefix_chars long, middle_chars long"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(rearrange, schema)


def restored(form: Column, output: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(F.substr(output, F.lit(len(PREFIX) + 1)), f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == PLAIN, output)
        .when(form == PREFIX_FIRST, F.concat(parts[0], parts[2], parts[1]))
        .when(form == SUFFIX_FIRST, F.concat(parts[1], parts[2], parts[0]))
    )
