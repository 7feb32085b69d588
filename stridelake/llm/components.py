"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.session import Scratch

PARTS = 8


def _with_lowest(pairs: DataFrame) -> DataFrame:
    """Attach to each pair the lowest neighbour of its ``node``.

    The lowest neighbours are repeated for ``PARTS`` parts of every node's
    pairs, so the pairs of a hub spread over several tasks.
    """
    lowest = pairs.groupBy("node").agg(F.min("other").alias("low"))
    lowest = lowest.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    part = F.pmod(F.xxhash64("other"), F.lit(PARTS)).cast("int")
    return pairs.withColumn("part", part).join(lowest, ["node", "part"])


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Map every linked node to the lowest node it can reach.

    ``links`` has the columns ``a`` and ``b``; links with a null end or from
    a node to itself are ignored. Returns ``node`` and ``component`` for the
    linked nodes, the lowest ones included. Each round joins every node's
    larger neighbours, then its smaller ones, to the lowest neighbour, and
    is written to ``scratch``; the number of rounds grows with the logarithm
    of the longest chain.
    """
    stars = links.selectExpr("greatest(a, b) AS node", "least(a, b) AS other").where("a IS NOT NULL AND b IS NOT NULL AND a != b")
    stars = scratch.save(stars.distinct(), "stars0")
    state, rounds = None, 0
    while True:
        both = stars.unionByName(stars.selectExpr("other AS node", "node AS other"))
        large = _with_lowest(both).where("other > node").selectExpr("other AS node", "least(low, node) AS other").distinct()
        small = _with_lowest(large)
        small = small.select(F.explode(F.expr("array(struct(node, low AS other), struct(other AS node, low AS other))")).alias("s"))
        rounds += 1
        new = scratch.save(small.select("s.*").where("node != other").distinct(), f"stars{rounds}")
        now = new.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, other))")).first()
        scratch.drop(f"stars{rounds - 1}")
        stars = new
        if now == state:
            break
        state = now
    return stars.selectExpr("node", "other AS component").unionByName(
        stars.selectExpr("other AS node", "other AS component").distinct()
    )
