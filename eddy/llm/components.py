"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.session import work_dir


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has the columns ``a`` and ``b`` of one comparable type, in any direction, with
    repeats and self-links allowed; links with a null end are ignored.  Returns ``node`` and
    ``component`` for every linked node but the smallest of its group, which names the group.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest neighbour, then its smaller ones.  A group's links shrink to a star around its
    smallest node in a number of rounds that grows with the logarithm of its size.  No step
    gathers the neighbours of a node: a hot node costs an aggregation and a join that Spark can
    split.  Each round ends in a reliable checkpoint, so a lost executor repeats one round only.
    """
    spark = links.sparkSession
    work_dir(spark)
    edges = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint())
    before = None
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        edges = (large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v")))
                 .distinct().checkpoint())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003), F.countDistinct("u")).first()
        if state == before and state[0] == state[2]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
