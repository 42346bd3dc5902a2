"""Connected components of a link table, with every step as joins and partial aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node of its component for every node that has a link: columns node and component.

    ``links`` has two long columns, a and b; direction, repeats and self-links
    do not matter.  Each round re-hangs every node's larger, then its smaller
    neighbours on the smallest one, which ends in one star per component after
    a number of rounds that grows with the logarithm of the component's size.
    Neighbour lists are never gathered: a node with millions of links is
    aggregated partially and joined.
    """
    checkpoint_root(links.sparkSession)
    a, b = links.columns[:2]
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct().checkpoint()
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        larger = (both.where("v > u").join(least, "u")
                  .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u")
        edges = (smaller.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(smaller.select("u", F.col("m").alias("v"))).distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
