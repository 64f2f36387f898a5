"""Packing tokenized documents into training sequences of one length with little padding.

Each task keeps a few open windows.  A document's tokens go to the window where
they leave least room; when none has room for them, the fullest window is
filled up with their first part and closed.  The windows still open at the end
of all tasks are laid end to end, many tasks' at a time, and cut anew.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from branchwise.llm.batches import sliced
from branchwise.session import stored

END_ID = 1
LENGTH = 2048
OPEN_WINDOWS = 16
#: Tasks whose open windows are merged together.
MERGED_TASKS = 64
#: Units whose ids a Python worker remembers.
REMEMBERED = 500_000
ID_BYTES = 4
#: A sequence's number is that of its task or merged group, shifted by these bits, plus its place there.
TASK_BITS = 32
MERGED = 1 << 30

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LATIN = r"A-Za-zÀ-ÖØ-öø-ÿ"
#: Parts of a text that byte-level tokenizers never merge across: white space with the word or the other characters after it.
UNIT = re.compile(rf"[{SPACE}]*[{LATIN}]++(?![^\x00-\x7f])|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
NAMES = [column.split()[0] for column in PIECES.split(", ")]
Piece = tuple[int | None, int, int, bytes, int, int, int]


class UnitIds(dict):
    """The ids of each unit as little-endian 32-bit numbers, remembered up to a bound."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, unit: str) -> bytes:
        ids = [token.id for part, _ in self.split(unit) for token in self.tokenizer.model.tokenize(part)]
        if len(self) >= REMEMBERED:
            self.clear()
        self[unit] = packed_ids = np.array(ids, "<u4").tobytes()
        return packed_ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, UNIT.findall(text)))


@lru_cache(maxsize=1)
def unit_ids(tokenizer: str) -> UnitIds:
    """One memory per Python worker."""
    return UnitIds(tokenizer)


class Window:
    """A sequence that is being filled."""

    def __init__(self, sequence_id: int, length: int):
        self.sequence_id, self.free, self.length = sequence_id, length, length
        self.pieces: list[Piece] = []

    def add(self, doc_id: int | None, ids: bytes, start: int, length: int) -> None:
        part = ids[start * ID_BYTES : (start + length) * ID_BYTES]
        self.pieces.append((doc_id, start, length, part, len(ids) // ID_BYTES, self.sequence_id, self.length - self.free))
        self.free -= length


class Packer:
    """The open windows of one task."""

    def __init__(self, first_id: int, length: int, most_open: int):
        self.next_id, self.length, self.most_open = first_id, length, most_open
        self.open: list[Window] = []

    def opened(self) -> Window:
        window = Window(self.next_id, self.length)
        self.next_id += 1
        return window

    def place(self, doc_id: int | None, ids: bytes) -> Iterator[Piece]:
        """Place a document; returns the pieces of the sequences that it fills."""
        start, count = 0, len(ids) // ID_BYTES
        while start < count:
            rest = min(count - start, self.length)
            roomy = [window for window in self.open if window.free >= rest]
            if rest < self.length and roomy:
                window = min(roomy, key=lambda window: window.free)
            elif rest == self.length or len(self.open) < self.most_open:
                window = self.opened()
                self.open.append(window)
            else:
                window = min(self.open, key=lambda window: window.free)
            length = min(rest, window.free)
            window.add(doc_id, ids, start, length)
            start += length
            if not window.free:
                self.open.remove(window)
                yield from window.pieces


def lengths(tokens: int, length: int) -> Iterator[int]:
    """Sequence lengths that hold so many tokens without padding: full ones, then falling powers of two."""
    while tokens:
        size = length if tokens >= length else 1 << (tokens.bit_length() - 1)
        yield size
        tokens -= size


def recut(pieces: list[Piece], first_id: int, length: int) -> Iterator[Piece]:
    """Lay pieces end to end and cut them into full sequences and shorter ones of a power of two."""
    sizes = lengths(sum(piece[2] for piece in pieces), length)
    sequence_id, size, offset = first_id - 1, 0, 0
    for doc_id, start, count, ids, doc_tokens, *_ in pieces:
        taken = 0
        while taken < count:
            if offset == size:
                sequence_id, size, offset = sequence_id + 1, next(sizes), 0
            part = min(count - taken, size - offset)
            yield doc_id, start + taken, part, ids[taken * ID_BYTES : (taken + part) * ID_BYTES], doc_tokens, sequence_id, offset
            taken += part
            offset += part


def packed(documents: DataFrame, tokenizer: str, length: int = LENGTH, most_open: int = OPEN_WINDOWS) -> DataFrame:
    """Pack the tokens of every document (doc_id, text) into sequences of ``length`` tokens.

    ``tokenizer`` is the JSON of a byte-level tokenizer; names of its special
    tokens in a text are ordinary text.  Each document ends with ``END_ID``.

    Returns one row per piece of a document: doc_id, start (tokens of its
    document before it), length, ids (little-endian unsigned 32-bit numbers),
    doc_tokens, sequence_id and offset (its place in the sequence).  Every
    token lies in one piece, and the pieces of a sequence leave no gaps.  All
    sequences are full, but for a few that hold a smaller power of two.

    A missing text counts as empty and gives its end token.  Repeated rows are
    packed each, an empty table gives no rows, and other columns are ignored.
    """
    schema = pa.schema([(name, pa.binary() if name == "ids" else pa.int64()) for name in NAMES])

    def batch_of(pieces: list[Piece], **more: pa.Array) -> pa.RecordBatch:
        columns = list(zip(*pieces, strict=True)) or [[]] * len(NAMES)
        arrays = [pa.array(column, field.type) for column, field in zip(columns, schema, strict=True)]
        return pa.RecordBatch.from_arrays([*arrays, *more.values()], [*NAMES, *more])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = unit_ids(tokenizer)
        packer = Packer(TaskContext.get().partitionId() << TASK_BITS, length, most_open)
        end = np.array([END_ID], "<u4").tobytes()

        def marked(pieces: list[Piece], is_open: bool) -> pa.RecordBatch:
            return batch_of(pieces, is_open=pa.array([is_open] * len(pieces), pa.bool_()))

        for batch in sliced(batches):
            rows = zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)
            yield marked([piece for doc_id, text in rows for piece in packer.place(doc_id, own.encode(text or "") + end)], False)
        yield marked([piece for window in packer.open for piece in window.pieces], True)

    def merge(table: pa.Table) -> pa.Table:
        rows = table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        group = rows.column("sequence_id")[0].as_py() // (MERGED_TASKS << TASK_BITS)
        pieces = list(zip(*(rows.column(name).to_pylist() for name in NAMES), strict=True))
        return pa.Table.from_batches([batch_of(list(recut(pieces, (MERGED + group) << TASK_BITS, length)))])

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    placed = stored(texts.mapInArrow(pack, f"{PIECES}, is_open boolean"), "packed")
    group = F.shiftright("sequence_id", TASK_BITS + MERGED_TASKS.bit_length() - 1)
    merged = placed.where("is_open").select(*NAMES).groupBy(group.alias("task_group")).applyInArrow(merge, PIECES)
    return placed.where("not is_open").select(*NAMES).union(merged)
