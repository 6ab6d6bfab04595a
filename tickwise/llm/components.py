"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import materialize, work_path


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it can reach) for every node of ``links``,
    whose columns ``a`` and ``b`` are the ends of each link.

    Rounds of two steps turn each component into a star around its smallest node: nodes hand
    their larger, then their smaller neighbours to the smallest one they know. Each round is a
    written table; only its row count and checksum come to the driver.
    """
    spark = links.sparkSession
    stars = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = materialize(stars, work_path(spark, "links"))
    seen = None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        stars = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        nearest = stars.groupBy("a").agg(F.min("b").alias("low"))
        stars = (stars.join(nearest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(nearest)
                 .where("a != b").distinct())
        stars = materialize(stars, work_path(spark, "components"))
        state = tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == seen:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
