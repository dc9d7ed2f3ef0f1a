"""Connected components of a link table, by alternating star contractions on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import stored


def _point_to_least(links: DataFrame) -> DataFrame:
    """Attach the least neighbour ``low`` (itself included) to every link's start."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(least, "a").withColumn("low", F.least("a", "low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node of ``links`` (integer columns ``a`` and ``b``) but
    the least of its component, which is the component's name.

    Each round hangs the larger neighbours of a node, then the smaller ones, below its least neighbour. A
    component becomes a star in a number of rounds that grows with the logarithm of its size. A node with
    very many links costs no more than its links: only their minimum is gathered. Null ends, self links
    and repeated links are ignored.
    """
    clean = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now = stored(clean, "links")
    state = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _point_to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _point_to_least(large)
        below = small.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        now = stored(below.where("a <> b").distinct(), "links")
        before, state = state, now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
