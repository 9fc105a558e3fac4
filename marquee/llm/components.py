"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node that it reaches: node and root.

    ``links`` has the columns a and b.  Each round first hangs a node's larger
    neighbours under its smallest neighbour, then its smaller ones.  Links only ever
    move towards the smallest node, and their number doesn't grow, so hot nodes stay
    cheap; the number of rounds grows with the logarithm of the longest path.  Rounds
    are cut off by reliable checkpoints."""
    checkpoint_root(links.sparkSession)
    stars = (links.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
             .where("low < high").distinct().checkpoint())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("root")).unionAll(
                stars.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
        before = state
        both = stars.selectExpr("low as node", "high as other").unionAll(stars.selectExpr("high as node", "low as other"))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        larger = both.where("other > node").join(least, "node").selectExpr("low", "other as high").distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("root"))
        smaller = larger.join(least, "high").where("low != root").selectExpr("root as low", "low as high")
        stars = smaller.unionAll(least.selectExpr("root as low", "high")).distinct().checkpoint()
