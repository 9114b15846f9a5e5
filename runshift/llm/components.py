"""Connected components of a link table.

Large-star and small-star steps alternate: the first links every larger neighbour of a node
to the smallest node in its neighbourhood, the second does the same for the smaller ones.
Components end as stars around their smallest node after a number of rounds that grows
with the logarithm of their size. Links stay in Spark throughout, one checkpoint a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runshift.llm.staging import checkpointed


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(
        "a", F.least("a", "m").alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    others = links.join(least, "a").where("b != m").select(F.col("b").alias("a"),
                                                           F.col("m").alias("b"))
    return others.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every linked node but the smallest
    of each component.

    ``links`` has two BIGINT columns, in any order and with repeats; links of a node to
    itself and links with a NULL end are ignored.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = checkpointed(links.where(a != b).select(F.greatest(a, b).alias("a"),
                                                    F.least(a, b).alias("b")).distinct())
    state = None
    while True:
        # A large star has b < a in every row, so it is the small star's input as it is.
        links = checkpointed(_small_star(_large_star(links)))
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
