"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of the links (a, b) with the smallest node it can reach.

    Returns node and component.  Each round first ties the larger neighbours
    of a node to its smallest neighbour, then ties the node itself and its
    smaller neighbours to it, until every node hangs on its component's
    smallest node.  The links stay in tables throughout, and a round writes at
    most as many as it read; the number of rounds grows with the logarithm of
    the longest path.  A link with a missing end or of a node to itself is
    ignored.
    """
    ends = links.where("a <> b")
    tree = stored(ends.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")).distinct(), "links")
    state = fingerprint(tree)
    while True:
        both = tree.union(tree.select("parent", "node"))
        lowest = both.groupBy("node").agg(F.min("parent").alias("lowest"))
        larger = (
            both.join(lowest, "node")
            .where("parent > node")
            .select(F.col("parent").alias("node"), F.least("node", "lowest").alias("parent"))
            .distinct()
        )
        larger = stored(larger, "links")
        lowest = larger.groupBy("node").agg(F.min("parent").alias("lowest"))
        smaller = larger.join(lowest, "node").where("parent <> lowest").select(F.col("parent").alias("node"), "lowest")
        tree = stored(smaller.union(lowest).distinct().toDF("node", "parent"), "links")
        before, state = state, fingerprint(tree)
        if state == before:
            roots = tree.select(F.col("parent").alias("node"), "parent").distinct()
            return tree.union(roots).toDF("node", "component")


def fingerprint(links: DataFrame) -> tuple:
    """Changes when the set of links does."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "parent"))).first())
