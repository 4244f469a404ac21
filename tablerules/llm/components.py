"""Connected components of a graph given as links, found by rounds of star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablerules.llm.common import keep


def connect(links: DataFrame) -> DataFrame:
    """``id`` and ``class``, the smallest id it is connected to, for every end of a link
    (``a``, ``b``).

    Each round ties the neighbours of every node to the smallest of them, first the larger
    ones and then the smaller ones, until every component is a star around its smallest
    node. The number of rounds grows with the logarithm of the size of a component.
    """
    spark = links.sparkSession
    stars = keep(spark, links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "stars")
    seen = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(keep(spark, least, "least"), "a").select(
            F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = large.withColumn("m", F.min("b").over(Window.partitionBy("a")))
        stars = keep(spark, small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                     .unionByName(small.select("a", F.col("m").alias("b")))
                     .where("a <> b").distinct(), "stars")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("class"))
        seen = state
