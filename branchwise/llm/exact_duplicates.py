"""Exact duplicates among new documents and a history of known ones.

The digests of both tables are spread over shards, as many as their rows need.
The history's distinct text digests in each shard get a minimal perfect hash:
every known digest has a slot of its own and no slot is empty.  A slot holds the
full digest and the document that stays for it.  A new digest is a repeat only if all 32 bytes equal those in its slot;
the others form groups of their own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.llm.words import mixed
from branchwise.session import stored

SHARD_DIGESTS = 20_000
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
INDEX = "shard long, levels array<binary>, digests binary, winners array<long>, sizes array<long>"


def text_digests(documents: DataFrame) -> DataFrame:
    """doc_id and the SHA-256 digest of each text with A-Z lower-cased; a missing text is empty."""
    text = F.translate(F.coalesce("text", F.lit("")), CAPITALS, CAPITALS.lower())
    return documents.select(F.col("doc_id").cast("long"), F.unhex(F.sha2(text, 256)).alias("digest"))


def digest_groups(digests: DataFrame) -> DataFrame:
    """digest, winner (its largest doc_id) and size (its rows), combined before they are shuffled."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias("winner"), F.count("*").alias("size"))


def slots_at(level: int, size: int, digests: np.ndarray) -> np.ndarray:
    """Where each digest (a row of four 64-bit words) falls among the slots of a level."""
    return (mixed(digests[:, level % 4] + np.uint64(level)) % np.uint64(size)).astype(np.int64)


def perfect_hash(digests: np.ndarray) -> list[np.ndarray]:
    """Levels of flags; a digest belongs to the first level where it is alone in its place."""
    levels = []
    while len(digests):
        size = 8 * math.ceil(len(digests) * 1.5 / 8)
        places = slots_at(len(levels), size, digests)
        alone = np.bincount(places, minlength=size) == 1
        levels.append(alone)
        digests = digests[~alone[places]]
    return levels


def slots(levels: list[np.ndarray], digests: np.ndarray) -> np.ndarray:
    """The slot of each digest, -1 where no level has one; a strange digest may get any slot."""
    found = np.full(len(digests), -1)
    waiting, before = np.arange(len(digests)), 0
    for number, alone in enumerate(levels):
        places = slots_at(number, len(alone), digests[waiting])
        here = alone[places]
        found[waiting[here]] = before + (np.cumsum(alone) - 1)[places[here]]
        before += int(alone.sum())
        waiting = waiting[~here]
    return found


def digest_words(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 4)


def sharded(groups: DataFrame, shards: int) -> DataFrame:
    return groups.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))


def digest_index(groups: DataFrame, shards: int) -> DataFrame:
    """One row per shard with its perfect hash and, in slot order, digests, winners and sizes."""

    def index(key: tuple, table: pa.Table) -> pa.Table:
        digests = digest_words(table["digest"])
        levels = perfect_hash(digests)
        order = np.argsort(slots(levels, digests))
        row = {
            "shard": key[0].as_py(),
            "levels": [np.packbits(alone).tobytes() for alone in levels],
            "digests": digests[order].tobytes(),
            "winners": table["winner"].take(pa.array(order)).to_pylist(),
            "sizes": table["size"].take(pa.array(order)).to_pylist(),
        }
        return pa.Table.from_pylist([row], arrow_schema(row))

    return sharded(groups, shards).groupBy("shard").applyInArrow(index, INDEX)


def arrow_schema(row: dict) -> pa.Schema:
    kinds = {"levels": pa.list_(pa.binary()), "digests": pa.binary(), "winners": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64())}
    return pa.schema([(name, kinds.get(name, pa.int64())) for name in row])


def looked_up(groups: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """The winner and size of every digest, known or new, after new groups met the index."""

    def merge(known: pa.Table, new: pa.Table) -> pa.Table:
        digests = digest_words(new["digest"])
        if not known.num_rows:
            return new.select(["digest", "winner", "size"])
        row = known.to_pylist()[0]
        levels = [np.unpackbits(np.frombuffer(level, np.uint8)).astype(bool) for level in row["levels"]]
        held = np.frombuffer(row["digests"], np.uint64).reshape(-1, 4)
        place = slots(levels, digests)
        member = (place >= 0) & (held[place] == digests).all(axis=1)
        winners, sizes = row["winners"], row["sizes"]
        for at, slot in zip(np.flatnonzero(member).tolist(), place[member].tolist(), strict=True):
            ids = [i for i in (winners[slot], new["winner"][at].as_py()) if i is not None]
            winners[slot] = max(ids, default=None)
            sizes[slot] += new["size"][at].as_py()
        schema = pa.schema([("digest", pa.binary()), ("winner", pa.int64()), ("size", pa.int64())])
        updated = pa.table([[d.tobytes() for d in held], winners, sizes], schema=schema)
        strange = new.select(["digest", "winner", "size"]).filter(pa.array(~member)).cast(schema)
        return pa.concat_tables([updated, strange])

    return (
        index.groupBy("shard")
        .cogroup(sharded(groups, shards).groupBy("shard"))
        .applyInArrow(merge, "digest binary, winner long, size long")
    )


def exact_duplicates(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Group the documents of both tables whose texts are equal but for the case of A-Z.

    Returns one row per document row of either table: doc_id, keep_id (the
    largest doc_id of its group, which stays), group_size, kept and
    text_sha256 (of the lower-cased text).

    A missing text equals an empty one.  Rows without a doc_id stay only if no
    row of their group has one; repeated rows share one result.  Either table
    may be empty, and other columns are ignored.
    """
    digests = stored(text_digests(history).withColumn("known", F.lit(True)).union(
        text_digests(arrivals).withColumn("known", F.lit(False))), "digests")
    shards = max(1, math.ceil(digests.count() / SHARD_DIGESTS))
    index = digest_index(digest_groups(digests.where("known")), shards)
    verdicts = looked_up(digest_groups(digests.where("not known")), index, shards)
    return digests.join(verdicts, "digest").select(
        "doc_id",
        F.col("winner").alias("keep_id"),
        F.col("size").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("winner")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def halves(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A table's older and newer documents, parted at the middle of its doc_id range."""
    middle = documents.agg((F.min("doc_id") / 2 + F.max("doc_id") / 2).cast("long")).first()[0]
    newer = F.coalesce(F.col("doc_id") > F.lit(middle), F.lit(False))
    return documents.where(~newer), documents.where(newer)
