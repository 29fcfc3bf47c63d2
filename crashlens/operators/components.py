"""Connected groups of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.session import run_dir


def connected_groups(links: DataFrame) -> DataFrame:
    """Every ``node`` of the links (``a``, ``b``) with the smallest node that it is connected to, as ``root``.

    Each round points the neighbours of a node at the smallest node around it,
    first the larger ones and then the smaller ones.  So long chains shrink
    by a factor each round, and no round has more links than the last.  Rounds
    are written as tables, so a lost executor repeats one round at most.
    """
    spark = links.sparkSession

    def stored(rows: DataFrame) -> DataFrame:
        rows.write.parquet(path := run_dir(spark, "links"))
        return spark.read.schema(rows.schema).parquet(path)

    def facts(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    def smallest(rows: DataFrame) -> DataFrame:
        """Every node ``a`` with the smallest of itself and its neighbours ``b``."""
        return rows.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))

    # Links lead from the larger node to the smaller one.
    down = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now = stored(links.where(F.col("a") != F.col("b")).select(*down).distinct())
    before = None
    while (state := facts(now)) != before:
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(smallest(both), "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = stored(larger.distinct())
        low = smallest(larger)
        smaller = larger.join(low, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = stored(smaller.unionByName(low.select("a", F.col("low").alias("b"))).distinct())
    roots = now.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
