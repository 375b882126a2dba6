"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelens.session import BROADCAST_MAX_ROWS, checkpoint_root

# At most this many nodes are busy: those with over one in MOST_BUSY of all links, and FEW at least.
MOST_BUSY, FEW = 100_000, 1000


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select("b", "a"))


def _to_least(links: DataFrame) -> DataFrame:
    """Each ``a`` with the smallest node among itself and its partners ``b``, and how many these are."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"), F.count("*").alias("n"))


def _with_least(links: DataFrame, least: DataFrame, total: int) -> DataFrame:
    """``links``, of which there are ``total``, with the ``least`` node beside each ``a``.

    Up to a million nodes are broadcast. Of more, only the busy ones are, whose number is bounded: their
    links stay where they are, so that no task collects all links of a node.
    """
    if least.count() <= BROADCAST_MAX_ROWS:
        return links.join(F.broadcast(least.drop("n")), "a")
    limit = max(FEW, total // MOST_BUSY)
    busy = F.broadcast(least.where(F.col("n") > limit).drop("n"))
    others = least.where(F.col("n") <= limit).drop("n")
    return links.join(busy, "a").union(links.join(busy, "a", "left_anti").join(others, "a"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with a link to another.

    ``links`` has columns ``a`` and ``b``. Each round hands every node's larger partners, then
    its smaller ones, to the smallest of them, until only stars are left; the number of rounds
    grows with the logarithm of the number of nodes. Every round is checkpointed in the shared
    checkpoint folder, so a lost executor costs one round. Links with a null are ignored.
    """
    checkpoint_root(links.sparkSession)
    stars = links.toDF("a", "b").where("a != b").distinct().checkpoint()
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct()
            )
        before = state
        both = _both_ways(stars)
        down = _with_least(both, _to_least(both).checkpoint(), 2 * state[0]).where("b > a")
        down = down.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct().checkpoint()
        least = _to_least(down).checkpoint()
        moved = _with_least(down, least, state[0]).where("b != least").select("b", "least")
        stars = moved.union(least.drop("n")).toDF("a", "b").distinct().checkpoint()
