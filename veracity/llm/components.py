"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veracity.session import shared_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Rows (node, component) for every node that has a link; component is its smallest node.

    A large-star step links each node's larger neighbours to its smallest neighbour, a small-star
    step does the same with its smaller ones. Both keep components whole, and they end in stars.
    A node with very many links is joined, never gathered. Links with a null end are ignored.
    """
    shared_root(links.sparkSession)
    links = (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where("u > v and v is not null").distinct().checkpoint())
    before = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1000003)).first()
        if mark == before:
            break
        before = mark
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u > v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")),
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("x")).select("x.u", "x.v")
        links = small.where("u > v").distinct().checkpoint()
    return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(links.select("v", "v")).distinct())
