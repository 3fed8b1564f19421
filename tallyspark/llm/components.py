"""Connected components of a large graph, as joins and groupings in rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def connected_components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """``links`` (a long, b long) to (node, component): the smallest node that each one reaches.

    Every round links each node's larger neighbours to its smallest one, then its smaller neighbours likewise,
    until nothing changes; that takes about the logarithm of the longest path. Each round's links are
    written below ``folder``, so a lost executor never costs more than one round.
    """
    a, b = F.col("a"), F.col("b")
    now = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    number, before = 0, None
    while True:
        now.write.parquet(f"{folder}/round-{number}")
        now = spark.read.parquet(f"{folder}/round-{number}")
        state = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return now.groupBy(a.alias("node")).agg(F.min("b").alias("component")).unionByName(
                now.select(b.alias("node"), b.alias("component")).distinct())
        both = now.unionByName(now.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("m").alias("b")).where(a != b).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(b.alias("a"), F.col("m").alias("b")))).alias("e"))
        now, before, number = small.select("e.*").where(a != b).distinct(), state, number + 1
