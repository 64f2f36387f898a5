"""Passages that repeat across documents, exactly or with small changes.

Every run of five words (seed) that several documents have ties each of them
to the first one, so a passage shared by many documents gives each one tie and
not one for every pair.  The parts of a passage may have occurred earlier in
different documents; longer runs of seeds, up to a whole passage, are
therefore tied to their own first documents as well.  Seeds that follow each
other in both documents are chained, gaps cost points, and a Fenwick tree
finds the best chain to extend.  The two passages that a chain spans are
aligned word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.llm.alignment import patience
from branchwise.llm.batches import sliced
from branchwise.llm.words import STEP, mixed, run_hashes, texts_of, word_hashes
from branchwise.session import stored

SEED_WORDS = 5
SHORTEST_PASSAGE = 50
#: Words of the longer runs that are tied to their first document as well.
LONGER_RUNS = (12, 25, SHORTEST_PASSAGE)
#: Words by which a passage may go on before its first and after its last seed.
MARGIN = 17
#: Bytes of text whose seeds are compared at once, and seeds that are dealt out at once.
BUCKET_BYTES = 1 << 22
DEALT_SEEDS = 1 << 20
#: Cost of a word that a chain skips on either side; a seed is worth SEED_WORDS.
GAP_COST = 0.1
LEAST_SHARED = 0.8
#: A passage in one document and its place in an earlier one, in words.
SPANS = [(name, pa.int64() if name.endswith("id") else pa.int32()) for name in ("doc_id", "start", "end", "source_id", "source_start", "source_end")]
#: Bits of a run's hash that are compared within a bucket; runs that agree by chance are told apart when words are aligned.
RUN_BITS = 48
#: Runs of words and ties between documents; many of them are packed into each row.
RUNS = "bucket int, runs binary, ids binary, places binary, words binary"
TIED = ("ids", "places", "source_ids", "source_places", "words")
TIES = "part int, " + ", ".join(f"{name} binary" for name in TIED)


class HighestBefore:
    """A Fenwick tree: the best (score, anchor) among all places up to a given one."""

    def __init__(self, size: int):
        self.best = [(float("-inf"), -1)] * (size + 1)

    def add(self, place: int, entry: tuple[float, int]) -> None:
        place += 1
        while place < len(self.best):
            self.best[place] = max(self.best[place], entry)
            place += place & -place

    def up_to(self, place: int) -> tuple[float, int]:
        found = (float("-inf"), -1)
        while place > 0:
            found = max(found, self.best[place])
            place -= place & -place
        return found


def chains(anchors: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """Best chains of anchors (place, source place) as first and last place on both sides.

    A chain's score is the worth of its anchors less the cost of the words
    between them; an anchor that no chain reaches with a gain starts its own.
    """
    anchors = sorted(set(anchors))
    ranks = {place: rank for rank, place in enumerate(sorted({y for _, y in anchors}))}
    tree = HighestBefore(len(ranks))
    scores, before, waiting = [], [], []
    for at, (x, y) in enumerate(anchors):
        while waiting and anchors[waiting[0]][0] < x:
            i = waiting.pop(0)
            tree.add(ranks[anchors[i][1]], (scores[i] + GAP_COST * sum(anchors[i]), i))
        reached, previous = tree.up_to(ranks[y])
        gain = reached - GAP_COST * (x + y)
        scores.append(SEED_WORDS + max(0.0, gain))
        before.append(previous if gain > 0 else -1)
        waiting.append(at)
    found, used = [], [False] * len(anchors)
    for end in sorted(range(len(anchors)), key=lambda at: -scores[at]):
        at, first = end, -1
        while at >= 0 and not used[at]:
            used[at], first = True, at
            at = before[at]
        if first >= 0:
            found.append((anchors[first][0], anchors[end][0], anchors[first][1], anchors[end][1]))
    return found


def packed(targets: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, list[list[bytes]]]:
    """The targets that occur, and for each column the values of each of them in order, as bytes.

    Values are kept as distances from the column's lowest one, in no more bytes than the farthest needs.
    """
    order = np.argsort(targets, kind="stable")
    present, starts = np.unique(targets[order], return_index=True)
    found = []
    for values in columns:
        lowest = values.min().astype("<u8")
        distances = values[order].astype("<u8") - lowest
        width = max(1, (int(distances.max()).bit_length() + 7) // 8)
        low_bytes = np.ascontiguousarray(distances.view(np.uint8).reshape(-1, 8)[:, :width])
        found.append([bytes([width]) + lowest.tobytes() + part.tobytes() for part in np.split(low_bytes, starts[1:])])
    return present, found


def unpacked(column: pa.ChunkedArray) -> np.ndarray:
    """The values of all rows of a packed column."""
    found = []
    for row in column.to_pylist():
        low_bytes = np.frombuffer(row, np.uint8, offset=9).reshape(-1, row[0])
        distances = np.zeros((len(low_bytes), 8), np.uint8)
        distances[:, : row[0]] = low_bytes
        found.append(distances.view("<u8").ravel() + np.frombuffer(row, "<u8", 1, 1))
    return np.concatenate(found).view(np.int64)


def packed_table(name: str, targets: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Table:
    """Packed columns with a row for each target, which the column of that name holds."""
    if not len(targets):
        return pa.table([pa.array([], pa.int32()), *(pa.array([], pa.binary()) for _ in columns)], [name, *columns])
    present, found = packed(targets, list(columns.values()))
    return pa.table([pa.array(present, pa.int32()), *(pa.array(rows, pa.binary()) for rows in found)], [name, *columns])


def dealt(found: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]], buckets: int) -> Iterator[pa.RecordBatch]:
    """Runs of words with their documents, places and numbers of words, packed and dealt to buckets by their hash."""

    def together(held: list[tuple]) -> list[pa.RecordBatch]:
        runs, *others = map(np.concatenate, zip(*held, strict=True))
        columns = dict(zip(("runs", "ids", "places", "words"), (runs >> np.uint64(64 - RUN_BITS), *others), strict=True))
        return packed_table("bucket", (runs % np.uint64(buckets)).astype(np.int32), columns).to_batches()

    held, count = [], 0
    for columns in found:
        held.append(columns)
        count += len(columns[0])
        if count >= DEALT_SEEDS:
            yield from together(held)
            held, count = [], 0
    if held:
        yield from together(held)


def dealt_seeds(documents: DataFrame, buckets: int) -> DataFrame:
    """All seeds of the documents that are long enough to hold a passage."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in sliced(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch), strict=True):
                words = word_hashes(text)[0]
                if len(words) >= SHORTEST_PASSAGE * LEAST_SHARED:
                    runs = run_hashes(words, SEED_WORDS)
                    yield runs, np.full(len(runs), doc_id), np.arange(len(runs)), np.full(len(runs), SEED_WORDS, np.int8)

    return documents.select("doc_id", "text").mapInArrow(lambda batches: dealt(seeds(batches), buckets), RUNS)


def tied(runs: DataFrame, parts: int, sources: bool) -> DataFrame:
    """Ties of the runs that several documents have to the first of them, packed and dealt to parts by document.

    The first document's own places are listed as well if ``sources`` is set.
    Ties that continue each other are joined: each gives a place, the place in
    the source and the number of words from there on that are equal.
    """

    def compare(table: pa.Table) -> pa.Table:
        hashes, ids, places, words = (unpacked(table[name]) for name in ("runs", "ids", "places", "words"))
        order = np.argsort(hashes)
        equal = np.diff(hashes[order]) == 0
        order = order[np.append(equal, False) | np.insert(equal, 0, False)]
        order = order[np.lexsort((places[order], ids[order], hashes[order]))]
        hashes, ids, places, words = hashes[order], ids[order], places[order], words[order]
        starts = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
        counts = np.diff(np.append(starts, len(hashes)))
        first = np.repeat(starts, counts)
        wanted = ids[first] != (ids[np.repeat(starts + counts - 1, counts)] if sources else ids)
        columns = dict(zip(TIED, (c[wanted] for c in (ids, places, ids[first], places[first], words)), strict=True))
        return packed_table("part", (mixed(columns["ids"].view(np.uint64)) % np.uint64(parts)).astype(np.int32), columns)

    def join(table: pa.Table) -> pa.Table:
        ids, places, source_ids, source_places, words = (unpacked(table[name]) for name in TIED)
        shifts = source_places - places
        order = np.lexsort((places, shifts, source_ids, ids))
        ids, places, source_ids, shifts, words = (c[order] for c in (ids, places, source_ids, shifts, words))
        line = np.cumsum(np.append(False, (np.diff(ids) != 0) | (np.diff(source_ids) != 0) | (np.diff(shifts) != 0))) << 32
        ends = np.maximum.accumulate(line + places + words)
        begins = np.flatnonzero(np.append(True, (line + places)[1:] > ends[:-1] - SEED_WORDS + 1))
        words = (ends - line)[np.append(begins[1:], len(ends)) - 1] - places[begins]
        columns = dict(zip(TIED, (ids[begins], places[begins], source_ids[begins], (places + shifts)[begins], words), strict=True))
        return packed_table("part", np.full(len(begins), table["part"][0].as_py()), columns)

    return runs.groupBy("bucket").applyInArrow(compare, TIES).groupBy("part").applyInArrow(join, TIES)


def longer_runs(ties: DataFrame, buckets: int) -> DataFrame:
    """The longer runs that consist of shared seeds only.

    A run whose seeds follow each other in one source as well is left out in
    every document that has it: its seeds already tie it to that source.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for at in range(batch.num_rows):
                ids, places, source_ids, source_places, words = (unpacked(batch.column(name).slice(at, 1)) for name in TIED)
                order = np.lexsort((places, ids))
                counts = words[order] - SEED_WORDS + 1
                tie = np.repeat(order, counts)
                step = np.arange(len(tie)) - np.repeat(np.cumsum(counts) - counts, counts)
                ids, places = ids[tie], places[tie] + step
                # A seed is known by its first place.
                seeds = mixed(source_ids[tie].view(np.uint64) * np.uint64(STEP) + (source_places[tie] + step).view(np.uint64))
                for length in LONGER_RUNS:
                    count = length - SEED_WORDS + 1
                    begin = np.arange(len(tie) - count + 1)
                    last = begin + count - 1
                    begin = begin[(ids[last] == ids[begin]) & (places[last] - places[begin] == count - 1) & (tie[last] != tie[begin])]
                    if len(begin):
                        yield run_hashes(seeds, count)[begin], ids[begin], places[begin], np.full(len(begin), length, np.int8)

    return ties.mapInArrow(lambda batches: dealt(runs(batches), buckets), RUNS)


def anchors_of(places: np.ndarray, source_places: np.ndarray, words: np.ndarray) -> list[tuple[int, int]]:
    """The ties to one source as seeds: of an unbroken stretch its first, its last and every fifth between them."""
    shift = source_places.astype(np.int64) - places
    start = (shift << 32) + places
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate((start + words - SEED_WORDS)[order])
    begins = np.flatnonzero(np.append(True, start[1:] > end[:-1] + 1))
    start, end = start[begins], end[np.append(begins[1:], len(end)) - 1]
    counts = (end - start) // SEED_WORDS + 1
    steps = SEED_WORDS * (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))
    found = np.unique(np.concatenate([np.repeat(start, counts) + steps, end]))
    x = found & 0xFFFFFFFF
    return list(zip(x.tolist(), (x + (found >> 32)).tolist(), strict=True))


def chained(ties: DataFrame) -> DataFrame:
    """Chains long enough for a passage, from packed ties to earlier documents."""

    def chain(table: pa.Table) -> pa.Table:
        columns = [unpacked(table[name]) for name in TIED]
        earlier = columns[2] < columns[0]
        ids, places, source_ids, source_places, words = (c[earlier] for c in columns)
        order = np.lexsort((places, source_ids, ids))
        ids, places, source_ids, source_places, words = (c[order] for c in (ids, places, source_ids, source_places, words))
        starts = np.flatnonzero(np.append(True, (np.diff(ids) != 0) | (np.diff(source_ids) != 0))[: len(ids)])
        ends = np.append(starts[1:], len(ids))
        reach = np.maximum.reduceat(places + words, starts) - places[starts] if len(starts) else starts
        rows = []
        for start, end in zip(*(c[reach + 2 * MARGIN >= SHORTEST_PASSAGE].tolist() for c in (starts, ends)), strict=True):
            own = slice(start, end)
            rows += [
                (ids[start], max(0, a - MARGIN), b + SEED_WORDS + MARGIN, source_ids[start], max(0, c - MARGIN), d + SEED_WORDS + MARGIN)
                for a, b, c, d in chains(anchors_of(places[own], source_places[own], words[own]))
                if b - a + 2 * MARGIN + SEED_WORDS >= SHORTEST_PASSAGE
            ]
        found = np.array(rows, np.int64).reshape(-1, len(SPANS))
        return pa.table([pa.array(values, kind) for values, (_, kind) in zip(found.T, SPANS, strict=True)], pa.schema(SPANS))

    schema = "doc_id long, start int, end int, source_id long, source_start int, source_end int"
    return ties.groupBy("part").applyInArrow(chain, schema)


def cut_out(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The word hashes of the wanted spans (doc_id, spans of number, source, start and end)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, spans in zip(texts_of(batch), batch.column("spans").to_pylist(), strict=True):
                words = word_hashes(text)[0]
                rows = [{"number": s["number"], "source": s["source"], "words": words[s["start"] : s["end"]].tobytes()} for s in spans]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("number", pa.int64()), ("source", pa.bool_()), ("words", pa.binary())]))

    return documents.join(wanted, "doc_id").select("text", "spans").mapInArrow(cut, "number long, source boolean, words binary")


def dense(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The aligned words without stray ones at the ends, so that enough of the words between them are equal."""
    first, last = 0, len(pairs) - 1
    while first < last:
        (a, c), (b, d) = pairs[first], pairs[last]
        if last - first + 1 >= LEAST_SHARED * (max(b - a, d - c) + 1):
            break
        (e, g), (f, h) = pairs[first + 1], pairs[last - 1]
        if max(e - a, g - c) > max(b - f, d - h):
            first += 1
        else:
            last -= 1
    return pairs[first : last + 1]


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages of at least 50 words that an earlier document (by doc_id) has as well.

    Returns doc_id, start and end of the passage in words, source_id, the
    earlier document, source_start and source_end, and shared, the share of
    the longer side's words that are equal in order (at least 0.8).  Words are
    compared without the case of A-Z.

    Missing, blank and shorter texts have no passages.  Rows without a doc_id
    are left out and repeated rows count once; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    shared = stored(tied(dealt_seeds(texts, buckets), buckets, sources=True), "seeds")
    longer = tied(longer_runs(shared, buckets), buckets, sources=False)
    # Packed ties are few bytes but much work, so they are spread by their number of parts.
    found_chains = chained(shared.union(longer).repartition(buckets, "part"))
    numbered = stored(found_chains.withColumn("number", F.monotonically_increasing_id()), "chains")
    own = numbered.selectExpr("doc_id", "struct(number, false as source, start, end) as span")
    other = numbered.selectExpr("source_id as doc_id", "struct(number, true as source, source_start as start, source_end as end) as span")
    blocks = own.union(other).groupBy("doc_id", F.pmod("span.number", F.lit(64)).alias("block")).agg(F.collect_list("span").alias("spans"))
    words = cut_out(texts, blocks.drop("block"))
    sides = words.groupBy("number").agg(
        F.max(F.when(~F.col("source"), F.col("words"))).alias("own"), F.max(F.when(F.col("source"), F.col("words"))).alias("other")
    )

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                pairs = dense(patience(np.frombuffer(row.pop("own"), np.uint64).tolist(), np.frombuffer(row.pop("other"), np.uint64).tolist()))
                if not pairs:
                    continue
                (a, c), (b, d) = pairs[0], pairs[-1]
                length = max(b - a, d - c) + 1
                if length >= SHORTEST_PASSAGE and len(pairs) >= LEAST_SHARED * length:
                    start, other_start = row["start"], row["source_start"]
                    ends = {"start": start + a, "end": start + b + 1, "source_start": other_start + c, "source_end": other_start + d + 1}
                    rows.append(row | ends | {"shared": len(pairs) / length})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([*SPANS, ("shared", pa.float64())]))

    schema = "doc_id long, start int, end int, source_id long, source_start int, source_end int, shared double"
    return numbered.join(sides, "number").drop("number").mapInArrow(align, schema).distinct()
