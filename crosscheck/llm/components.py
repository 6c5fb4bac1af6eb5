"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosscheck.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component, the smallest node it is connected to, for every node of an edge.

    ``edges`` has long columns a and b; loops, repeats and NULL ends are
    harmless. Alternates large-star and small-star steps (Kiveris et al.,
    2014) until every node points at its component's smallest. Neighbourhood
    minima are written before they are joined, so that adaptive execution can
    split the join at a node with very many edges.
    """
    pairs = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("a IS NOT NULL AND b IS NOT NULL AND u > v")
    now, before = materialize(pairs.distinct(), "edges"), None
    while (state := _state(now)) != before:
        before = state
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = materialize(both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")), "neighbourhoods")
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = materialize(large.distinct(), "edges")
        lowest = materialize(large.groupBy("u").agg(F.min("v").alias("m")), "neighbourhoods")
        small = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = materialize(small.unionByName(lowest.withColumnRenamed("m", "v")).distinct(), "edges")
    members = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
