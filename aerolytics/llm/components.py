"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolytics.session import scratch_path


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links
    (columns ``a`` and ``b``).

    Large-star and small-star steps take turns: each links the neighbours of a
    node to the smallest one around, until only stars are left.  The number of
    turns grows with the logarithm of the longest path.  Links are written after
    each turn, so a lost executor costs one turn at most.
    """
    spark = links.sparkSession
    largest, smallest = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = links.filter("a != b").select(largest, smallest)
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        links = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = links.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
        path = scratch_path(spark, "links")
        links.select("link.*").filter("a != b").distinct().write.parquet(path)
        links = spark.read.parquet(path)
        ends = F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")), F.struct(F.col("b").alias("node"), F.lit(0).alias("up"))))
        ends = links.select(ends.alias("end")).groupBy("end.node").agg(F.sum("end.up").alias("up"), F.min("end.up").alias("least"))
        # only stars are left once each node has either one link up or none
        if ends.filter("up > 1 OR up = 1 AND least = 0").isEmpty():
            break
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
