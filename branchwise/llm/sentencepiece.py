"""SentencePiece encoding and decoding of whole documents of any length.

The vocabulary is a byte-pair model: neighbouring pieces are merged by rank.
A sequence of pieces is the encoding of its text exactly when each two
neighbours, joined and encoded alone, come out as the same two pieces.  So the
encoding is the best path through all pieces that match the text, where two
neighbours weigh 0 if they stay apart and minus infinity if they would merge.

A giant document is cut into chunks.  At a border some piece ends or lies
across it; which one is known only from the whole text.  Each chunk therefore
yields a matrix with the weight of the best path from every piece possible at
its first border to every piece possible at its last.  The matrices' max-plus
products tell the pieces at all borders, and then each chunk is encoded by
itself.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from branchwise.session import stored

SPACE = "▁"
#: Latin letters; in the models used here nothing but a letter follows a letter within a piece.
LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
OTHERS = f"[^{SPACE}\n{LETTERS}]"
#: No piece reaches from one unit into the next.
UNITS = re.compile(f"{SPACE}*{OTHERS}*[{LETTERS}]+|{SPACE}*{OTHERS}+|{SPACE}+|\n")
CROSSING = re.compile(f"[^{SPACE}]{SPACE}|[{LETTERS}][^{LETTERS}]|\n")
#: Documents of more characters are cut into chunks of that size.
CHUNK_CHARS = 1 << 18
REMEMBERED_UNITS = 300_000
REMEMBERED_PAIRS = 300_000
#: Documents encoded at once, so that a worker never holds all texts of a large Arrow batch as strings.
ENCODED_ROWS = 500
#: Ids decoded at once; every byte of their text takes some dozens of bytes of memory meanwhile.
DECODED_IDS = 1 << 18
IMPOSSIBLE = -np.inf

#: A border piece: its characters before and after the border.
Border = tuple[int, int]


class Encoder(dict):
    """Maps units of text to their piece ids as int32 bytes, and remembers the units seen last."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        everything = range(processor.vocab_size())
        special = {i for i in everything if processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)}
        self.ids = {processor.id_to_piece(i): i for i in everything if i not in special}
        self.ranks = {piece: -processor.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, self.byte_ids)):
            raise ValueError("the model must have a piece for each byte")
        if any(map(CROSSING.search, self.ids)):
            raise ValueError("the model must have no piece with a line feed, a space inside or a letter before another character")
        self.prefixes = {piece[:size]: False for piece in self.ids for size in range(1, len(piece))} | dict.fromkeys(self.ids, True)
        self.longest = max(map(len, self.ids))
        surfaces = [b""] * len(everything)
        for piece, i in self.ids.items():
            surfaces[i] = piece.replace(SPACE, " ").encode()
        for byte, i in enumerate(self.byte_ids):
            surfaces[i] = bytes([byte])
        self.surface = np.frombuffer(b"".join(surfaces), np.uint8)
        self.sizes = np.array([len(surface) for surface in surfaces])
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.apart = lru_cache(REMEMBERED_PAIRS)(self.apart)
        self.older: dict[str, bytes] = {}

    def apart(self, left: str, right: str) -> bool:
        """Whether byte-pair merging of the two pieces' characters gives the same two pieces."""
        symbols, border, rank = [*left, *right], len(left) - 1, self.ranks.get
        ranks = [rank(a + b, np.inf) for a, b in zip(symbols, symbols[1:], strict=False)]
        while (best := min(ranks)) < np.inf:
            at = ranks.index(best)
            if at == border:
                return False
            border -= at < border
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank(symbols[at - 1] + symbols[at], np.inf)
            if at < len(ranks):
                ranks[at] = rank(symbols[at] + symbols[at + 1], np.inf)
        return len(symbols) == 2

    def pieces_ending(self, text: str, end: int) -> Iterator[str]:
        """Pieces that match the text up to there, longest first; a character always counts as one."""
        for start in range(max(0, end - self.longest), end):
            piece = text[start:end]
            if piece in self.ids or start == end - 1:
                yield piece

    def best_path(self, unit: str) -> list[str]:
        """The unit's pieces.

        At each place at most one piece can end a possible path, so the first
        path to reach the end is the only one.  Long pieces are tried first.
        """
        prefixes, apart, size = self.prefixes, self.apart, len(unit)
        last, tries, end = {0: ""}, [], 0
        while end < size:
            for stop in range(end + 1, size + 1):
                known = prefixes.get(unit[end:stop])
                if known or stop == end + 1:
                    tries.append((end, stop))
                if known is None:
                    break
            while True:
                start, end = tries.pop()
                if end not in last and (not start or apart(last[start], unit[start:end])):
                    last[end] = unit[start:end]
                    break
        path = []
        while end:
            path.append(last[end])
            end -= len(last[end])
        return path[::-1]

    def __missing__(self, unit: str) -> bytes:
        packed = self.older.get(unit)
        if packed is None:
            ids = []
            for piece in self.best_path(unit):
                ids += [self.ids[piece]] if piece in self.ids else [self.byte_ids[byte] for byte in piece.encode()]
            packed = array("i", ids).tobytes()
        if len(self) >= REMEMBERED_UNITS:
            self.older = dict(self)
            self.clear()
        if len(unit) <= 4 * self.longest:
            self[unit] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a text whose spaces are marked, as int32 bytes."""
        return b"".join(map(self.__getitem__, UNITS.findall(text)))

    def decode(self, ids: pa.ListArray, first: np.ndarray) -> pa.Array:
        """The texts of lists of ids; ``first`` marks lists that start with the space put before a text."""
        bounds = ids.offsets.to_numpy()
        values = ids.values.to_numpy()[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        begins, sizes = self.begins[values], self.sizes[values]
        leading = bounds[:-1][first & (np.diff(bounds) > 0)]
        begins[leading] += 1
        sizes[leading] -= 1
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + sizes, sizes)
        offsets = np.concatenate([[0], ends])[bounds]
        return pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(offsets), pa.py_buffer(self.surface[places])).cast(pa.string())

    def border_pieces(self, before: str, after: str) -> list[Border]:
        """Every piece that ends at a border or lies across it; at the start of a text there is none but the start."""
        if not before:
            return [(0, 0)]
        reach = [(a, z) for a in range(1, self.longest + 1) for z in range(self.longest - a + 1)]
        return [
            (a, z)
            for a, z in reach
            if a <= len(before) and z <= len(after) and ((a, z) == (1, 0) or before[len(before) - a :] + after[:z] in self.ids)
        ]

    def transfer(self, before: str, chunk: str, after: str) -> np.ndarray:
        """Weights of the best paths from each piece at the chunk's first border to each at its last."""
        text, first, last = before + chunk + after, len(before), len(before) + len(chunk)
        entries, exits = self.border_pieces(before, chunk), self.border_pieces(before + chunk, after)
        ending: dict[int, dict[str, np.ndarray]] = {}
        for row, (a, z) in zip(np.where(np.eye(len(entries)), 0, IMPOSSIBLE), entries, strict=True):
            ending.setdefault(first + z, {})[text[first - a : first + z]] = row
        for end in range(first + 1, min(len(text), last + self.longest) + 1):
            for piece in self.pieces_ending(text, end):
                start = end - len(piece)
                if not first <= start < last:
                    continue
                ways = [row for left, row in ending.get(start, {}).items() if not left or self.apart(left, piece)]
                if ways:
                    here = ending.setdefault(end, {})
                    here[piece] = np.max([*ways, here.get(piece, ways[0])], axis=0)
            ending.pop(end - self.longest - 1, None)
        nowhere = np.full(len(entries), IMPOSSIBLE)
        return np.array([ending.get(last + z, {}).get(text[last - a : last + z], nowhere) for a, z in exits]).T


@lru_cache(maxsize=1)
def encoder(model: bytes) -> Encoder:
    """One encoder per Python worker, with what it remembers."""
    return Encoder(model)


def joined(weights: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """The max-plus product: the best way over any middle border piece."""
    return (weights[:, :, None] + matrix[None]).max(axis=1)


def border_cuts(matrices: list[np.ndarray]) -> list[int]:
    """Which of its last border's pieces each chunk's text really has, from the chunks' matrices in order."""
    before = [np.zeros((1, 1)), *accumulate(matrices, joined)]
    chosen = [int(before[-1][0].argmax())]
    for reached, matrix in zip(before[-2:0:-1], matrices[:0:-1], strict=True):
        chosen.append(int((reached[0] + matrix[:, chosen[-1]]).argmax()))
    return chosen[::-1]


def ids_array(packed: list[bytes]) -> pa.Array:
    """int32 bytes of several texts as an Arrow array of lists."""
    ends = np.cumsum([0, *(len(ids) // 4 for ids in packed)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about DECODED_IDS ids."""
    begins = batch.column("ids").offsets.to_numpy()[:-1]
    starts = np.unique((begins - begins[:1]) // DECODED_IDS, return_index=True)[1].tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def marked(text: str | None) -> str:
    """The text as the vocabulary has it: spaces are visible and one stands before the first word."""
    return SPACE + text.replace(" ", SPACE) if text else ""


def whole_documents(documents: DataFrame, model: bytes) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, ENCODED_ROWS) for whole in batches for at in range(0, whole.num_rows, ENCODED_ROWS)):
            packed = [encoder(model).encode(marked(text)) for text in batch.column("text").to_pylist()]
            parts = pa.array(np.zeros(len(packed), np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), parts, ids_array(packed)], ["doc_id", "part", "ids"])

    return documents.mapInArrow(encode, "doc_id long, part int, ids array<int>")


def giant_documents(documents: DataFrame, model: bytes, chunk_chars: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reach = encoder(model).longest
        for batch in batches:
            for row in batch.to_pylist():
                text = marked(row.pop("text"))
                for part, at in enumerate(range(0, len(text), chunk_chars)):
                    end = at + chunk_chars
                    texts = {"before": text[max(0, at - reach) : at], "chunk": text[at:end], "after": text[end : end + reach]}
                    yield pa.RecordBatch.from_pylist([row | {"part": part} | texts], pa.schema(kinds))

    def transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix = encoder(model).transfer(row["before"], row["chunk"], row["after"])
                found = {"row": row["row"], "part": row["part"], "exits": matrix.shape[1], "matrix": matrix.tobytes()}
                yield pa.RecordBatch.from_pylist([found], pa.schema(weights))

    def combine(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda row: row["part"])
        chosen = border_cuts([np.frombuffer(row["matrix"]).reshape(-1, row["exits"]) for row in rows])
        ends = [{"row": row["row"], "part": row["part"], "entry": e, "exit": x} for row, e, x in zip(rows, [0, *chosen], chosen, strict=False)]
        return pa.Table.from_pylist(ends, pa.schema([("row", pa.int64()), *((name, pa.int32()) for name in ("part", "entry", "exit"))]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for batch in batches:
            packed = []
            for row in batch.to_pylist():
                text = row["chunk"] + row["after"]
                start = own.border_pieces(row["before"], text)[row["entry"]][1]
                end = len(row["chunk"]) + own.border_pieces(row["before"] + row["chunk"], row["after"])[row["exit"]][1]
                packed.append(own.encode(text[start:end]))
            yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "part"]).columns, ids_array(packed)], ["doc_id", "part", "ids"])

    kinds = [("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int32()), *((n, pa.string()) for n in ("before", "chunk", "after"))]
    weights = [("row", pa.int64()), ("part", pa.int32()), ("exits", pa.int32()), ("matrix", pa.binary())]
    numbered = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    chunks = stored(numbered.mapInArrow(cut, "row long, doc_id long, part int, before string, chunk string, after string"), "chunks")
    # A chunk costs far more work than its size tells, so the number of tasks is set.
    dealt = chunks.repartition(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), "row", "part")
    borders = (
        dealt.mapInArrow(transfers, "row long, part int, exits int, matrix binary")
        .groupBy("row")
        .applyInArrow(combine, "row long, part int, entry int, exit int")
    )
    return dealt.join(borders, ["row", "part"]).mapInArrow(encode, "doc_id long, part int, ids array<int>")


def encoded(documents: DataFrame, model: bytes, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """The piece ids of every document, equal to what the SentencePiece library gives for the whole text.

    ``model`` is the content of a byte-pair model file with byte fallback and
    no text normalisation.  Returns doc_id, part and ids; a document of more
    than ``chunk_chars`` characters has several parts, whose ids follow each
    other in the order of part.

    A missing or empty text has one part without ids.  Repeated rows give
    repeated parts, an empty table gives none, and other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    giant = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    return whole_documents(texts.where(~giant), model).union(giant_documents(texts.where(giant), model, chunk_chars))


def decoded(tokens: DataFrame, model: bytes) -> DataFrame:
    """Add the text of each part (doc_id, part, ids); a document's parts joined in order are its text.

    A space-like mark (U+2581) in the original comes back as a space.

    The parts are stored before they are decoded.  Otherwise each task would
    hold two Python workers at once, one that encodes and one that decodes, and
    both would come to remember units of text.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for batch in (part for whole in batches for part in slices(whole)):
            texts = own.decode(batch.column("ids"), batch.column("part").to_numpy() == 0)
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text"])

    return stored(tokens.select("doc_id", "part", "ids"), "ids").mapInArrow(decode, "doc_id long, part int, ids array<int>, text string")
