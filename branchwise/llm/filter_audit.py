"""What each quality filter removes, in every order in which the filters could run.

Each document is reduced to the set of filters that it fails, and equal sets
are counted.  Everything else follows from those few counts: how many
documents a filter removes after others have run, how many it alone removes,
and its fair share (Shapley value) of all removals.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchwise.functions.joins import spread_join

WORD_GAP = r"[\x20\x09-\x0D]+"
#: The filter that fails documents whose text an earlier one has; it needs the whole table.
REPEATED = "E"
#: Rows of one text that a single task compares.
SHARE_ROWS = 10_000


def text_filters(text: Column) -> dict[str, Column]:
    """Per filter, whether a text fails it: too short, repetitive, upper-case, or with odd symbols."""
    words = F.array_remove(F.split(text, WORD_GAP), "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)).cast("long") < 50 * F.size(words).cast("long"),
        "C": 100 * capitals.cast("long") > 2 * F.length(text).cast("long"),
        "D": text.rlike(r"[#$%&*|]"),
    }


def repeated_ids(documents: DataFrame) -> DataFrame:
    """The doc_id of every document whose text a document with a smaller doc_id has.

    Only texts whose hash occurs again are compared.  The first document of
    each text stands for all of them, and the rows of a very common text are
    dealt to as many tasks as they need.
    """
    texts = documents.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    hashed = texts.withColumn("hash", F.xxhash64("text"))
    counts = hashed.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("rows")).where("rows > 1")
    shares = F.ceil(F.col("rows") / SHARE_ROWS).cast("int")
    shared = spread_join(hashed, counts.select("hash", "first_id", shares.alias("shares")), ["hash"], "doc_id")
    firsts = shared.groupBy("hash", "text").agg(F.min("doc_id").alias("earlier_id"), F.max("shares").alias("shares"))
    earlier = firsts.select("hash", "text", "earlier_id", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    later = shared.where("doc_id > first_id").withColumn("share", F.pmod(F.hash("doc_id"), F.col("shares")))
    same = (later["hash"] == earlier["hash"]) & (later["share"] == earlier["share"]) & (later["text"] == earlier["text"])
    return later.join(earlier, same & (earlier["earlier_id"] < later["doc_id"]), "left_semi").select("doc_id")


def failure_sets(documents: DataFrame, labels: DataFrame, bits: dict[str, int]) -> DataFrame:
    """Count the documents of each part, set of failed filters and label: part, fails, good, toxic, documents.

    ``fails`` holds the ``bits`` of the failed filters.  Ids found by the
    separate searches are joined in one grouping by doc_id.
    """
    present, good, toxic = (1 << (len(bits) + place) for place in range(3))
    text = F.coalesce("text", F.lit(""))
    failed = sum((F.when(fails, bits[name]).otherwise(0) for name, fails in text_filters(text).items()), F.lit(present))
    judged = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), failed.alias("found"))
    nowhere = F.lit(None).cast("string").alias("part")
    marks = F.when(F.col("quality") == 1, good).otherwise(0) + F.when(F.col("toxic") == 1, toxic).otherwise(0)
    findings = (
        judged.where("doc_id is not null")
        .union(repeated_ids(documents).select("doc_id", nowhere, F.lit(bits[REPEATED])))
        .union(labels.where("doc_id is not null").select("doc_id", nowhere, marks))
    )
    together = findings.groupBy("doc_id").agg(F.max("part").alias("part"), F.bit_or("found").alias("found"))
    every = together.where(F.col("found").bitwiseAND(present) != 0).union(judged.where("doc_id is null")).select("part", "found")
    return (
        every.groupBy("part", "found")
        .agg(F.count("*").alias("documents"))
        .select(
            "part",
            F.col("found").bitwiseAND(present - 1).alias("fails"),
            (F.col("found").bitwiseAND(good) != 0).alias("good"),
            (F.col("found").bitwiseAND(toxic) != 0).alias("toxic"),
            "documents",
        )
    )


def steps(bits: dict[str, int]) -> list[tuple[str, int, int, int]]:
    """Every step of every order of the filters: order, step from 1, the filter's bit and those of the filters before it."""
    return [
        ("".join(order), step + 1, bits[name], sum(bits[before] for before in order[:step]))
        for order in permutations(bits)
        for step, name in enumerate(order)
    ]


def audited(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit five filters over documents (doc_id, text, source) and labels (doc_id, quality, toxic).

    A document fails A with under 200 words, B with under half of its words
    distinct, C with over 2 % capital letters, D with any of ``#$%&*|``, and E
    with a text that a smaller doc_id has.

    Returns one row per source (``part``), order of the filters and step: the
    documents kept after the step, removed by it, redundant (failing its
    filter but removed before), failing its filter alone, good or toxic ones
    removed, and the filter's removals summed over all orders (``shapley``).

    A missing source or text counts as empty.  Rows that share a doc_id count
    as one document that fails what any of them fails.  Each row without a
    doc_id is a document of its own without labels, never a repeat.  An empty
    table gives no rows, and other columns are ignored.
    """
    bits = {name: 1 << place for place, name in enumerate("ABCD" + REPEATED)}
    planned = steps(bits)
    # The outcome of a step depends only on its filter and on which filters ran before, in whatever order.
    pairs = F.array(*(F.struct(F.lit(own).alias("own"), F.lit(before).alias("before")) for own, before in sorted({row[2:] for row in planned})))
    counted = failure_sets(documents, labels, bits).select("*", F.explode(pairs).alias("pair")).select("*", "pair.*")
    fails, own, before, count = (F.col(name) for name in ("fails", "own", "before", "documents"))
    hit, spared = fails.bitwiseAND(own) != 0, fails.bitwiseAND(before) == 0

    def total(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, count).otherwise(0)).alias(name)

    outcomes = counted.groupBy("part", "own", "before").agg(
        total(spared & ~hit, "kept"),
        total(spared & hit, "removed"),
        total(~spared & hit, "redundant"),
        total(fails == own, "unique_fails"),
        total(spared & hit & F.col("good"), "good_lost"),
        total(spared & hit & F.col("toxic"), "toxic_lost"),
    )
    orders = documents.sparkSession.createDataFrame(planned, "filter_order string, step int, own int, before int")
    share = F.sum("removed").over(Window.partitionBy("part", "own")).alias("shapley")
    # 600 rows, whatever the input.
    found = outcomes.join(F.broadcast(orders), ["own", "before"])
    return found.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", share)
