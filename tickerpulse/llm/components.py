"""Connected components of an edge table, with Spark joins and sums only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.store import saved


def connected(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges (a, b)``, where the
    component is its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest neighbour, then its smaller ones.  Each round
    is a partial aggregate and a join; the number of rounds grows with the
    logarithm of the longest path (Kiveris et al., 2014)."""
    links = saved(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links"
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.groupBy("a").agg(F.min("b").alias("b")).selectExpr("a AS node", "b AS component").unionByName(
                links.selectExpr("b AS node", "b AS component").distinct()
            )
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").selectExpr("b AS a", "least AS b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").selectExpr("b AS a", "least AS b").where("a <> b")
        links = saved(smaller.unionByName(least.selectExpr("a", "least AS b")).distinct(), "links")
