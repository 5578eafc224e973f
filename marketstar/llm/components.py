"""Connected components of a distributed graph, by alternating large-star and small-star
steps: every step hangs each node's neighbours on the smallest one, until all edges point
at their component's smallest node. Nothing is collected; nodes of any degree are fine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.llm.scratch import stored


def _hang_on_smallest(pairs: DataFrame, keep_own: bool) -> DataFrame:
    """Each node u's neighbours v, and u itself if asked, as edges to u's smallest neighbour."""
    least = pairs.groupBy(F.col("u").alias("of")).agg(F.min("v").alias("m"))
    least = least.select("of", F.least("of", "m").alias("m"))
    out = (pairs.join(least, F.col("u") == F.col("of"))
           .select(F.col("v").alias("u"), F.col("m").alias("v")))
    if keep_own:
        out = out.unionByName(least.select(F.col("of").alias("u"), F.col("m").alias("v")))
    return out.filter("u <> v").distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node that some edge joins to a smaller one; roots are the
    smallest nodes of their components and have no row. Edges with a null end don't count."""
    edges = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                   .filter(f"{a} is not null and {b} is not null and u <> v").distinct(), "edges")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy(F.col("u").alias("of")).agg(F.min("v").alias("m"))
        large = (both.filter("v > u").join(least, F.col("u") == F.col("of"))
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        edges = stored(_hang_on_smallest(large, keep_own=True), "edges")
