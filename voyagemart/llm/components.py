"""Connected components by alternating large-star and small-star steps.

Each step links every node to the smallest node that it sees: large-star moves a node's larger
neighbours there, small-star moves its smaller ones. The number of links never grows and the
graph turns into stars whose centres are the components' smallest nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voyagemart.session import materialise_counted, reliable_checkpoint


def _smallest(links: DataFrame) -> DataFrame:
    # Stored, so that the join after it can split a node that holds many of the links.
    return reliable_checkpoint(links.groupBy("node").agg(F.min("other").alias("least")))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    least = _smallest(both).withColumn("least", F.least("node", "least"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` run from the larger node to the smaller one."""
    least = _smallest(links)
    moved = links.join(least, "node").where("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.unionByName(least.withColumnRenamed("least", "other"))


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b) between ids: each linked node with its component's smallest node, as
    columns node and component. Smallest nodes themselves and nodes without links have no row;
    loops and nulls are ignored."""
    links = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    state = F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
    links, count, seen = materialise_counted(links, state=state)
    while count:
        links, count, now = materialise_counted(_small_star(_large_star(links)).distinct(), state=state)
        if now == seen:
            break
        seen = now
    return links.select("node", F.col("other").alias("component"))
