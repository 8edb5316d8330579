"""Connected components of a link table by alternating star operations."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _with_least(links: DataFrame) -> DataFrame:
    """``links`` (``node``, ``other``) with the least node among each node and its others."""
    least = links.groupBy("node").agg(F.min("other").alias("_other"))
    return links.join(least.select("node", F.least("node", "_other").alias("least")), "node")


def _all_settled(stars: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none itself."""
    ends = stars.select("node", F.lit(1).alias("out"), F.lit(0).alias("head")).union(
        stars.select("other", F.lit(0), F.lit(1))
    )
    nodes = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("head").alias("head"))
    return nodes.where("out + head > 1").count() == 0


def connected_components(spark: SparkSession, links: DataFrame, node: str, other: str, folder: str) -> DataFrame:
    """``node`` and ``component``, the least node of its component, for all nodes of ``links``.

    Each round links every node's larger neighbours and then its smaller ones
    to the least of them, until every node points to its component.  Rounds are
    written to ``folder``; the links never meet in one place.
    """
    ends = links.select(F.col(node).alias("a"), F.col(other).alias("b")).where("a != b")
    stars = ends.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    for turn in count():
        both = stars.union(stars.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _with_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = _with_least(large.distinct())
        small = small.where("other != least").select(F.col("other").alias("node"), F.col("least").alias("other")).union(
            small.select("node", F.col("least").alias("other"))
        ).distinct()
        small.write.parquet(f"{folder}/{turn}")
        stars = spark.read.parquet(f"{folder}/{turn}")
        if _all_settled(stars):
            break
    least = stars.select("other").distinct()
    return stars.select("node", F.col("other").alias("component")).union(least.select("other", "other"))
