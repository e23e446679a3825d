"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsim.session import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a, b``), where
    ``root`` is the smallest node that can be reached.

    Alternating stars: every node tells its larger, then its smaller neighbours
    of the smallest node it knows, until nothing changes. The number of rounds
    grows with the logarithm of the longest path. Minima are aggregated before
    they are joined back, so a node with very many links stays spread over
    tasks. Each round ends in a checkpoint, which cuts the lineage and survives
    lost executors.
    """
    work_root(links.sparkSession)  # sets the checkpoint folder where it is unset
    stars = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .distinct().checkpoint()
    known = None
    while True:
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = (both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionAll(low.where("low < a").select("a", F.col("low").alias("b")))
                 .where("a != b").distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        stars = (large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionAll(low.select("a", F.col("low").alias("b")))
                 .where("a != b").distinct().checkpoint())
        state = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"),
                          F.sum(F.expr("xxhash64(b, a) % 1000003"))).first()
        if state == known:
            break
        known = state
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionAll(stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
