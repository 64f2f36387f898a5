"""Documents that contain benchmark items, found by greedy string tiling.

A document and an item are compared when they share a run of five words.  The
longest common runs that are still free on both sides become tiles, again and
again, until no free run of five words is shared; runs of any length are
compared by rolling hashes.  The tiles' share of the
item's words is its coverage.  Tiles may lie in any order, so an item whose
sentences were moved around is found as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.llm.batches import sliced
from branchwise.llm.words import STEP, STEP_INVERSE, powers, run_hashes, texts_of, word_hashes
from branchwise.session import stored

SHORTEST_TILE = 5
#: Benchmark text that travels to the tasks at once; a larger benchmark takes several passes.
BLOCK_BYTES = 16 << 20
SIEVE_BITS = 22
CONTAMINATED = "doc_id long, item_id long, coverage double, tiles long"


class Runs:
    """Hashes of runs of any length in a sequence of words, and which of its words are free."""

    def __init__(self, words: np.ndarray):
        self.free = np.ones(len(words), bool)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(STEP, len(words)), dtype=np.uint64)])

    def hashes(self, places: np.ndarray, size: int) -> np.ndarray:
        """A run's hash is the same wherever the run stands."""
        return (self.sums[places + size] - self.sums[places]) * powers(STEP_INVERSE, len(self.sums))[places]

    def free_places(self, places: np.ndarray, size: int) -> np.ndarray:
        """Those of the places where a run of that size fits and is free as a whole."""
        taken = np.concatenate([[0], np.cumsum(~self.free)])
        places = places[places + size <= len(self.free)]
        return places[taken[places + size] == taken[places]]


def tile(text: Runs, item: Runs, places: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (text place, item place, words); ``places`` are those of the shortest runs that both share.

    Longest tiles come first and none overlap on either side.  Equally long
    ones are taken in the order of the text, each at the first place of the
    item that is still free.  Only places are held, never pairs of them, so
    repetitive texts need no more memory than others.
    """
    everywhere = np.arange(len(item.free))

    def shared(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Places of free runs of that size and their hashes: in the text, if the item has them too, and in the item."""
        there = item.free_places(everywhere, size)
        known = item.hashes(there, size)
        here = text.free_places(places, size)
        hashes = text.hashes(here, size)
        both = np.isin(hashes, known)
        return here[both], hashes[both], there, known

    breaks = np.flatnonzero(np.diff(places, prepend=-2, append=-2) != 1)
    most = min(len(item.free), int(np.diff(breaks).max(initial=0)) + shortest - 1)
    tiles = []
    while most >= shortest:
        low, size = shortest - 1, most
        while low < most:
            if len(shared(size)[0]):
                low = size
            else:
                most = size - 1
            size = (low + most + 1) // 2
        if low < shortest:
            break
        here, hashes, there, known = shared(low)
        waiting: dict[int, list[int]] = {}
        for place, run in zip(there[::-1].tolist(), known[::-1].tolist(), strict=True):
            waiting.setdefault(run, []).append(place)
        for place, run in zip(here.tolist(), hashes.tolist(), strict=True):
            # No tile is shorter than this one, so a run that is free at both ends is free.
            if not (text.free[place] and text.free[place + low - 1]):
                continue
            spots = waiting[run]
            while spots and not (item.free[spots[-1]] and item.free[spots[-1] + low - 1]):
                spots.pop()
            if spots:
                text.free[place : place + low] = item.free[spots[-1] : spots[-1] + low] = False
                tiles.append((place, spots[-1], low))
        most = low - 1
    return tiles


class Items:
    """A block of benchmark items, indexed by the hashes of their shortest runs."""

    def __init__(self, rows: list[tuple[int, bytes]]):
        known = [(item_id, word_hashes(text)[0]) for item_id, text in rows]
        self.items = [(item_id, words) for item_id, words in known if len(words)]
        #: For each length of the shortest runs: their hashes, a sieve for them, and the item of each.
        self.indexes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for shortest in range(1, SHORTEST_TILE + 1):
            own = [(n, np.unique(run_hashes(words, shortest))) for n, (_, words) in enumerate(self.items) if min(len(words), SHORTEST_TILE) == shortest]
            if own:
                hashes = np.concatenate([runs for _, runs in own])
                order = np.argsort(hashes, kind="stable")
                sieve = np.zeros(1 << SIEVE_BITS, bool)
                sieve[hashes >> np.uint64(64 - SIEVE_BITS)] = True
                self.indexes[shortest] = hashes[order], sieve, np.repeat([n for n, _ in own], [len(runs) for _, runs in own])[order]

    def covered(self, text: bytes) -> Iterator[tuple[int, float, int]]:
        """item_id, coverage and number of tiles of every item that shares a run with the text."""
        words = word_hashes(text)[0]
        for shortest, (known, sieve, owners) in self.indexes.items():
            if len(words) < shortest:
                continue
            runs = run_hashes(words, shortest)
            places = np.flatnonzero(sieve[runs >> np.uint64(64 - SIEVE_BITS)])
            found, which = np.unique(runs[places], return_inverse=True)
            begin, end = np.searchsorted(known, found, "left"), np.searchsorted(known, found, "right")
            holders: dict[int, list[int]] = {}
            for run in np.flatnonzero(begin < end).tolist():
                for owner in owners[begin[run] : end[run]].tolist():
                    holders.setdefault(owner, []).append(run)
            for owner, shared in sorted(holders.items()):
                item_id, item = self.items[owner]
                own = places[np.isin(which, shared)]
                first = int(own[0])
                tiles = tile(Runs(words[first : int(own[-1]) + shortest]), Runs(item), own - first, shortest)
                yield item_id, sum(size for _, _, size in tiles) / len(item), len(tiles)


def blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark's items in blocks of bounded size; items without text are left out."""
    rows, held = [], 0
    for row in benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").toLocalIterator():
        rows.append((row[0], row[1].encode()))
        held += len(rows[-1][1])
        if held >= BLOCK_BYTES:
            yield Items(rows)
            rows, held = [], 0
    if rows:
        yield Items(rows)


def contaminated(documents: DataFrame, benchmark: DataFrame, coverage: float = 0.7) -> DataFrame:
    """Documents that hold at least that share of a benchmark item's words in common runs.

    Returns one row per document row and item found: doc_id, item_id, coverage
    and tiles.  Words are compared without the case of A-Z.

    Missing and blank texts hold nothing, and blank items are held by none.  An
    item of fewer than five words must occur as a whole.  Repeated document or item rows give
    repeated results; an empty table on either side gives none.  Columns other
    than the ids and texts are ignored.
    """

    def found(items: Items) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in sliced(batches):
                rows = [
                    {"doc_id": doc_id, "item_id": item_id, "coverage": share, "tiles": tiles}
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch), strict=True)
                    for item_id, share, tiles in items.covered(text)
                    if share >= coverage
                ]
                kinds = [("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int64())]
                yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

        return texts.mapInArrow(search, CONTAMINATED)

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    results = [stored(found(items), "contaminated") for items in blocks(benchmark)]
    return reduce(DataFrame.union, results) if results else documents.sparkSession.createDataFrame([], CONTAMINATED)
