"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugecast.operators.materialize import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (a, b): the smallest id that it reaches.

    Union-find by joins: in each round every id links its larger neighbours, then
    its smaller ones, to the smallest neighbour, until each component is a star
    around its smallest id.  Rounds grow with the logarithm of a component's width.
    Links between equal ids or with a null are ignored.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = now
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        nearest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(nearest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        links = materialize(smaller.where("a <> b").distinct())
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
