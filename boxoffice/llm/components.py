"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.tables import keep


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the undirected graph in the first two columns of ``links``.

    Returns ``node`` and ``root``, the smallest node of its component, for every node that is
    not itself a root; nodes without a link are absent. Each round hangs larger neighbours,
    then smaller ones, on a node's smallest neighbour, so paths shrink by a power of their
    length and the edge table never grows. Rounds end when the table stops changing.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    stars = keep(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                 .filter("node > root").distinct())
    before = None
    while (now := _fingerprint(stars)) != before:
        before = now
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low"))
        larger = (both.join(least, "node").filter("root > node")
                  .select(F.col("root").alias("node"), F.least("node", "low").alias("root")).distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = (larger.join(least, "node").filter("root > low")
                   .select(F.col("root").alias("node"), F.col("low").alias("root")))
        stars = keep(smaller.unionByName(least.withColumnRenamed("low", "root")).distinct())
    return stars


def _fingerprint(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
