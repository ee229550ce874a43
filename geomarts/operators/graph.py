"""Connected components of an undirected graph, as repeated DataFrame joins.

The alternating large-star / small-star method (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) rewires edges towards the
smallest id of each component and reaches a forest of stars in a number of
rounds logarithmic in the graph size. Each round is two aggregates and two
equi-joins; no task gathers a component. The edges of one centre share a join
key: minima are written before they are joined, so both sides of each join are
plain shuffles and adaptive execution can split a centre's edges over tasks.
Edges and minima are checkpointed to the shared checkpoint folder, which cuts
lineage and lets a lost executor's work be recovered from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.sources.sinks import work_root


def _large_star(e: DataFrame) -> DataFrame:
    """Connect the larger neighbours of every node to its smallest neighbour, or to itself if that is smaller."""
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    mins = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")).checkpoint()
    larger = both.where(F.col("b") > F.col("a"))
    return larger.join(mins, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where(F.col("a") != F.col("b")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Connect the smaller neighbours of every node, and the node, to the smallest of them; every edge has a > b."""
    mins = e.groupBy("a").agg(F.min("b").alias("m")).checkpoint()
    moved = e.join(mins, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(mins.select("a", F.col("m").alias("b"))).where(F.col("a") != F.col("b")).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """Whether every node is either a centre or a leaf of one centre."""
    ends = e.select(F.col("a").alias("n"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")).unionByName(
        e.select(F.col("b").alias("n"), F.lit(0).alias("leaf"), F.lit(1).alias("centre"))
    )
    roles = ends.groupBy("n").agg(F.sum("leaf").alias("leaf"), F.max("centre").alias("centre"))
    return roles.where(F.col("leaf") + F.col("centre") > 1).isEmpty()


def component_labels(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """node and component_id, the smallest node id reachable, for every node on an edge.

    ``edges`` has columns ``src`` and ``dst``; NULLs and self-loops are ignored.
    """
    work_root(edges.sparkSession)
    e = (
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
        .distinct()
        .checkpoint()
    )
    for _ in range(max_rounds):
        if _is_star_forest(e):
            break
        e = _small_star(_large_star(e).checkpoint()).checkpoint()
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    return e.select(F.col("a").alias("node"), F.col("b").alias("component_id")).unionByName(
        e.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct()
    )


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """user_id, component_id (the smallest id of the component) and component_size for every user on some edge."""
    labels = component_labels(edges, max_rounds)
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select(F.col("node").alias("user_id"), "component_id", "component_size")
