"""Connected components of links between rows, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtier.session import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every node in the undirected ``links`` (a, b); the root is the smallest node.

    Each round ties every node's larger neighbours, then its smaller ones, to the
    smallest node that it sees (the large-star and small-star steps).  Smallest
    neighbours are aggregated and joined back, so that a node with very many
    links is never gathered in one place.  Rounds end when no link changes; their
    number grows with the logarithm of the longest chain.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def digest(frame: DataFrame) -> tuple:
        return tuple(frame.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # A link always stands as (larger node, smaller node).
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, known, turn = written(edges, "links"), None, 0
    while known != (state := digest(edges)):
        known, turn = state, turn + 1
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = written(small.union(least.select("a", "m")).where("a <> b").distinct(), f"round-{turn}")
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select("b", "b").distinct())
