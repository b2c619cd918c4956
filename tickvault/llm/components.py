"""Connected components of a link table, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node it reaches.

    Returns ``(node, component)``. Every round points each node's neighbours
    at the smallest node around it, first the larger neighbours, then the
    smaller ones, until nothing moves; the number of rounds grows with the
    logarithm of the longest chain. Neighbourhood minima are aggregates joined
    back, so a node with very many links is never gathered into one task.
    Rows with a null on either side are ignored; a node linked only with
    itself is its own component.
    """
    checkpoint_root(links.sparkSession)
    given = links.select(F.col("a").cast("long"), F.col("b").cast("long")).dropna()
    edges = (given.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    alone = edges.filter("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    stars, before = edges.filter("a <> b"), None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.filter("b > a").join(low, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b").distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        stars = (small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", F.col("low").alias("b")))
                 .filter("a <> b").distinct().checkpoint())
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    found = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return found.union(roots).union(alone).groupBy("node").agg(F.min("component").alias("component"))
