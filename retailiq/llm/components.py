"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailiq.llm.storage import Workspace


def connected_components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """One row (node, component) per node of `links(a, b)`; a component is named by its smallest node.

    Alternates large-star and small-star steps: every node links its larger,
    then its smaller neighbours to the smallest one it knows, until all links
    are stars. That takes a logarithmic number of rounds, each a partial minimum
    and a join, and never gathers a component in one place.
    """
    edges = work.save(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), f"{name}-0"
    )
    mark = None
    for k in range(1, 100):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = work.save(small.where("a <> b").distinct(), f"{name}-{k}")
        work.drop(f"{name}-{k - 1}")
        last, mark = mark, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == last:
            break
    else:
        raise RuntimeError("the components haven't settled after 99 rounds")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
