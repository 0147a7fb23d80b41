"""Connected components of large graphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewatch.llm.tables import saved


def _state(edges: DataFrame) -> tuple:
    mark = F.xxhash64("u", "v").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(mark)).first())


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: node, component (its smallest node).

    ``links`` has long columns ``a`` and ``b``.  Alternates between hanging a
    node's larger neighbours and its smaller ones onto the smallest, until
    every component is a star.  Only two numbers per round reach the driver,
    and a node with many neighbours is aggregated before it is joined.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = saved(edges, "component-links")
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lower = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lower, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        edges = saved(small.select("e.u", F.col("e.m").alias("v")).where("u <> v").distinct(), "component-links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
