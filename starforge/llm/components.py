"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import work_root


def _to_smallest(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Link each neighbour v of a node u to the smallest node around u."""
    smallest = neighbours.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Smallest node that each node can reach.

    ``edges`` has two columns of whole numbers, the ends of undirected links;
    rows with a null end, loops and repeated links change nothing. Returns node
    and component, one row for each node that has a link to another.

    Every pass links the larger neighbours of each node, then the smaller ones,
    to the smallest node around it, until all links point to the smallest node
    of their component. That takes a number of passes that grows with the
    logarithm of the longest chain, and never holds more links than the input.
    """
    work_root(spark)
    a, b = edges.columns[:2]
    links = (
        edges.select(F.greatest(a, b).cast("long").alias("u"), F.least(a, b).cast("long").alias("v"))
        .where(f"`{a}` is not null and `{b}` is not null and u > v")
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _to_smallest(both.where("v > u"), both).where("u > v").distinct()
        smaller = _to_smallest(larger, larger)
        own = larger.groupBy("u").agg(F.min("v").alias("v"))
        links = smaller.union(own).where("u > v").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    root = links.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(root)
