"""Connected components of large graphs: by star contraction, or for trees by pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.llm.store import keep


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row (node, root) for each node of ``links``, root being the smallest node reachable from it.

    Each round points neighbours at the smallest node next to them, first
    larger ones, then smaller ones, until every component is a star. The
    rounds grow with the logarithm of the longest path; each is written to
    the shared checkpoint folder. Links with a null end and from a node to
    itself are ignored; repeated links and an empty table are fine.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        (F.col(a) != F.col(b)) & F.col(a).isNotNull() & F.col(b).isNotNull()
    )
    edges = keep(edges.distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select("v", "v").distinct()
            )
        seen = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(least, "u")
        small = joined.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = keep(small.union(least.select("u", "m")).distinct(), "links")


def tree_roots(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row (node, root) for each ``a`` of ``links`` with the end of its way along the links.

    Each ``a`` has one link only, and no way leads back to its start. Each
    round doubles the length of the ways already followed, at the cost of one
    join, and is written to the shared checkpoint folder. An empty table is fine.
    """
    ways = keep(links.select(F.col(a).alias("node"), F.col(b).alias("root")), "ways")
    while True:
        further = ways.select(F.col("node").alias("root"), F.col("root").alias("top"))
        longer = ways.select("node", "root").join(further, "root", "left")
        ways = keep(longer.select("node", F.coalesce("top", "root").alias("root"), F.col("top").isNotNull().alias("moved")), "ways")
        if ways.where("moved").isEmpty():
            return ways.select("node", "root")
