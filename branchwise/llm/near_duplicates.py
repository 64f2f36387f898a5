"""Near-duplicate documents by an LSH forest, completed by an exact join on rare shingles.

A document is the set of its distinct five-word shingles.  Its MinHash
signature is cut into several paths; each path gives one sorted order of all
documents (one tree of the forest).  Documents that share many shingles share
long prefixes and stand next to each other, however crowded the region is: a
sparse one is told apart by its first value, a crowded one by deeper ones.
Neighbours with the longest common prefix are candidates.

That finds nearly every group.  In a region of very many similar documents a
link may still be missed, so all documents of different groups that could be
linked are compared as well.  When all sets are sorted by the same order, two
sets that overlap enough must share one of their first shingles, and enough
shingles must be left after it.  Rare shingles come first, so a line that
thousands of documents have in common brings hardly any of them together.

A candidate pair becomes a link only after its full shingle sets were compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.llm.batches import sliced
from branchwise.llm.components import connected_components
from branchwise.llm.words import run_hashes, texts_of, word_hashes
from branchwise.session import stored

SHINGLE_WORDS = 5
#: Counters that the shingles of all documents share, and the parts in which tasks add them up.
#: They only decide how many candidates there are, never which links are found.
COUNTERS = 1 << 18
COUNTER_PARTS = 16
#: Documents with the same shingle are compared in blocks of about this many.
BLOCK_ROWS = 2000

TREES = 10
DEPTH = 8
#: Following rows of an order that a document may be compared with.
REACH = 2
#: A neighbour that agrees in fewer of the DEPTH values is no candidate.
LEAST_AGREEING = 4
#: Bits of the short outline of every shingle set, and least bits of its full outline.
SHORT_BITS = 256
OUTLINE_BITS = 1024

_random = np.random.default_rng(11)
FLIPS = _random.integers(0, 1 << 63, TREES * DEPTH, dtype=np.uint64)[:, None]
FACTORS = (_random.integers(0, 1 << 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1))[:, None]


def shingle_set(text: bytes) -> np.ndarray:
    """The distinct shingle hashes of a text, ascending; none for a text without words."""
    return np.unique(run_hashes(word_hashes(text)[0], SHINGLE_WORDS))


def paths(shingles: np.ndarray) -> list[bytes]:
    """One path per tree: the smallest values of the set under DEPTH random orders, as sortable bytes."""
    lowest = np.full(TREES * DEPTH, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        lowest = np.minimum(lowest, ((shingles[at : at + 2048] ^ FLIPS) * FACTORS).min(axis=1))
    return [tree.tobytes() for tree in (lowest >> np.uint64(48)).astype(">u2").reshape(TREES, DEPTH)]


def outline(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Bits that each shingle flips once: two sets differ by at least as many shingles as their outlines by bits."""
    places = (shingles % np.uint64(bits)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=bits) % 2 == 1).view(np.int64)


def full_outline(shingles: np.ndarray) -> bytes:
    """An outline of at least two bits a shingle, so that it tells large sets apart as well as small ones."""
    return outline(shingles, max(OUTLINE_BITS, 1 << (2 * len(shingles)).bit_length())).tobytes()


def bits_apart(left: bytes, right: bytes) -> int:
    """By how many bits two full outlines differ; the longer one is folded to the length of the other."""
    short, long = sorted((np.frombuffer(side, np.uint64) for side in (left, right)), key=len)
    return int(np.bitwise_count(short ^ np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)).sum())


def counter_of(shingles: np.ndarray) -> np.ndarray:
    """The counter of each shingle."""
    return (shingles % np.uint64(COUNTERS)).astype(np.int64)


def shingle_counts(documents: DataFrame) -> np.ndarray:
    """How many shingles of all documents fall on each counter; those of a common shingle stand out."""
    size = COUNTERS // COUNTER_PARTS

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS, np.int64)
        for batch in sliced(batches):
            for text in texts_of(batch):
                np.add.at(totals, counter_of(shingle_set(text)), 1)
        parts = [part.tobytes() for part in totals.reshape(COUNTER_PARTS, size)]
        yield pa.RecordBatch.from_arrays([pa.array(range(COUNTER_PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])

    def added(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for counts in batch.column("counts").to_pylist():
                total += np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    sums = documents.select("text").mapInArrow(counted, schema).groupBy("part").applyInArrow(added, schema)
    found = np.zeros((COUNTER_PARTS, size), np.int64)
    for part, counts in sums.collect():
        found[part] = np.frombuffer(counts, np.int64)
    return found.reshape(-1)


def rarest(shingles: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles of a set, rare ones first: any set that overlaps by ``percent`` has one of them."""
    least_shared = -(-percent * len(shingles) // 100)
    order = np.argsort(counts[counter_of(shingles)], kind="stable")
    return shingles[order[: len(shingles) - least_shared + 1]]


def signatures(documents: DataFrame, percent: int) -> DataFrame:
    """doc_id, n_shingles, a digest and two outlines of the shingle set, its paths and its rarest shingles in order."""
    counts = shingle_counts(documents)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            sets = [shingle_set(text) for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([full_outline(s) for s in sets], pa.binary()),
                    pa.array([outline(s, SHORT_BITS) for s in sets], pa.list_(pa.int64())),
                    pa.array([paths(s) if len(s) else None for s in sets], pa.list_(pa.binary())),
                    pa.array([rarest(s, counts, percent).view(np.int64) for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_digest", "outline", "short_outline", "paths", "rarest"],
            )

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    outlines = "outline binary, short_outline array<long>"
    return rows.mapInArrow(signed, f"doc_id long, n_shingles long, set_digest binary, {outlines}, paths array<binary>, rarest array<long>")


def neighbours(groups: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs (a, b) of sets (doc_id, n_shingles, paths) that stand next to each other in an order.

    The orders are dealt to tasks by range, so a crowded region is shared by
    many tasks.  A pair that a task border cuts in one order is found in the
    others.
    """

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            ids, sizes, trees = (batch.column(name).to_numpy() for name in ("doc_id", "n_shingles", "tree"))
            rows = [ids, sizes, trees, np.frombuffer(b"".join(batch.column("path").to_pylist()), ">u2").reshape(-1, DEPTH)]
            if last:
                rows = [np.concatenate(pair) for pair in zip(last, rows, strict=True)]
            fresh = len(rows[0]) - len(ids)
            last = [column[-REACH:] for column in rows]
            ids, sizes, trees, values = rows
            for offset in range(1, min(REACH, len(ids) - 1) + 1):
                left, right = slice(None, -offset), slice(offset, None)
                small, large = np.minimum(sizes[left], sizes[right]), np.maximum(sizes[left], sizes[right])
                fits = (trees[left] == trees[right]) & (values[left, 0] == values[right, 0]) & (100 * small >= percent * large)
                fits &= (values[left] == values[right]).sum(axis=1) >= LEAST_AGREEING
                at = np.flatnonzero(fits)
                at = at[at + offset >= fresh]
                a, b = ids[at], ids[at + offset]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    orders = groups.select("doc_id", "n_shingles", F.posexplode("paths").alias("tree", "path"))
    dealt = orders.repartitionByRange("tree", "path").sortWithinPartitions("tree", "path", "doc_id")
    return dealt.mapInArrow(paired, "a long, b long").distinct()


def plausible(pairs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full outlines do not rule out that their sets overlap enough."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            ends = (batch.column(f"outline_{end}").to_pylist() for end in "ab")
            apart = np.array([bits_apart(left, right) for left, right in zip(*ends, strict=True)], np.int64)
            fits = apart * (100 + percent) <= batch.column("total").to_numpy() * (100 - percent)
            yield batch.select(["a", "b"]).filter(pa.array(fits))

    left, right = (groups.select(F.col("doc_id").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in ("n_shingles", "outline")]) for end in "ab")
    total = (F.col("n_shingles_a") + F.col("n_shingles_b")).alias("total")
    return pairs.join(left, "a").join(right, "b").select("a", "b", total, "outline_a", "outline_b").mapInArrow(near, "a long, b long")


def may_be_near(outline: Column, other: Column, size: Column, other_size: Column, percent: int) -> Column:
    """Whether two short outlines leave it possible that their sets overlap enough."""
    flips = F.zip_with(outline, other, lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    apart = F.aggregate(flips, F.lit(0), lambda total, count: total + count)
    return apart * (100 + percent) <= (size + other_size) * (100 - percent)


def can_overlap(rest: Column, other_rest: Column, size: Column, other_size: Column, percent: int) -> Column:
    """Whether two sets can overlap enough when a shingle is the first they share and so many are left from it on."""
    return F.least(rest, other_rest) * (100 + percent) >= (size + other_size) * percent


def shared_shingles(groups: DataFrame) -> DataFrame:
    """The rarest shingles that several sets (doc_id, n_shingles, component, rarest) have.

    ``rest`` is the number of the set's shingles from this one on.  Shingles
    that only sets of one component have are left out.
    """
    rows = groups.select("doc_id", "n_shingles", "component", F.posexplode("rarest").alias("place", "shingle"))
    counts = rows.groupBy("shingle").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks")
    rest = (F.col("n_shingles") - F.col("place")).alias("rest")
    return rows.join(counts.where("low < high").select("shingle", blocks), "shingle").select("shingle", "doc_id", "n_shingles", "component", rest, "blocks")


def across(groups: DataFrame, percent: int) -> DataFrame:
    """All candidate pairs (a, b) of sets whose components differ.

    A shingle that many sets have is dealt out in pairs of blocks, so no task
    gets all of its pairs.
    """
    outlines = groups.select("doc_id", F.col("short_outline").alias("outline"))
    rows = shared_shingles(groups).join(outlines, "doc_id").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    rows = stored(rows, "shared")
    left = rows.withColumn("other", F.explode(F.sequence("block", F.col("blocks") - 1))).alias("l")
    right = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "block"))).alias("r")
    met = (F.col("l.shingle") == F.col("r.shingle")) & (F.col("l.block") == F.col("r.other")) & (F.col("l.other") == F.col("r.block"))
    new = (F.col("l.component") != F.col("r.component")) & ((F.col("l.block") < F.col("r.block")) | (F.col("l.doc_id") < F.col("r.doc_id")))
    sizes = F.col("l.n_shingles"), F.col("r.n_shingles")
    fits = can_overlap(F.col("l.rest"), F.col("r.rest"), *sizes, percent) & may_be_near(F.col("l.outline"), F.col("r.outline"), *sizes, percent)
    return left.join(right, met & new & fits).select(F.least("l.doc_id", "r.doc_id").alias("a"), F.greatest("l.doc_id", "r.doc_id").alias("b")).distinct()


def confirmed(pairs: DataFrame, documents: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets overlap by at least that percentage of their union."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            shingles = [shingle_set(text).tobytes() for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shingles, pa.binary())], ["doc_id", "shingles"])

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            keep = []
            for left, right in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist(), strict=True):
                a, b = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi")
    compared = stored(texts.dropDuplicates(["doc_id"]).mapInArrow(sets, "doc_id long, shingles binary"), "shingles")
    return (
        pairs.join(compared.toDF("a", "left"), "a")
        .join(compared.toDF("b", "right"), "b")
        .mapInArrow(similar, "a long, b long")
    )


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Returns one row per document row: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links) and kept (whether that is its own).
    Documents with equal sets are compared once, through the smallest doc_id
    among them, so thousands of copies cost one comparison.  The forest's
    neighbours are compared first, and then all candidates that those links
    left apart, so no link is lost.

    A missing or blank text has no shingles and is linked with nothing; a
    text of fewer than five words is one shingle.  A row without a doc_id
    joins a group only through an equal set.  Repeated rows get equal results.
    Other columns are ignored.
    """
    signed = stored(signatures(documents, percent), "signatures")
    firsts = [F.first(name).alias(name) for name in ("n_shingles", "outline", "short_outline", "paths", "rarest")]
    groups = stored(signed.where("n_shingles > 0").groupBy("set_digest").agg(F.min("doc_id").alias("doc_id"), *firsts), "groups")
    sets = groups.where("doc_id is not null")
    tried = stored(plausible(neighbours(sets, percent), sets, percent), "pairs")
    links = stored(confirmed(tried, documents, percent), "links")
    components = connected_components(links).toDF("doc_id", "component")
    labelled = sets.join(components, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    missed = plausible(across(labelled, percent), sets, percent).join(tried, ["a", "b"], "left_anti")
    reached = connected_components(links.union(confirmed(stored(missed, "pairs"), documents, percent)))
    groups = groups.select("set_digest", F.col("doc_id").alias("representative"))
    labels = groups.join(reached, groups.representative == reached.node, "left").select(
        "set_digest", F.coalesce("component", "representative").alias("component_id")
    )
    alone = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    grouped = signed.where("n_shingles > 0").join(labels, "set_digest").select("doc_id", "n_shingles", "component_id")
    return grouped.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
