"""Connected components of a large graph with DataFrame joins.

The alternating large-star / small-star algorithm (Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond", SoCC 2014) converges in O(log^2 n) rounds and never gathers a
component or a node's neighbourhood in one place: every round is a
min-aggregation per node plus a join of edges with those minima, in which
adaptive execution can split the edges of a hub node.  Each round's edge set is checkpointed to the shared
checkpoint folder to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coastharm.operators.joins import null_safe_left_join


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    d = _both_directions(edges)
    mins = d.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    out = d.where(F.col("b") > F.col("a"))
    out = null_safe_left_join(out, mins, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return out.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    d = _both_directions(edges).where(F.col("b") < F.col("a"))
    mins = d.groupBy("a").agg(F.min("b").alias("m"))
    j = null_safe_left_join(d, mins, "a")
    out = j.where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
        mins.select("a", F.col("m").alias("b"))
    )
    return out.distinct()


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Map every node of an undirected edge list (columns a, b) to its least node.

    Returns (node, component).  Self-loops and repeated edges are allowed.
    """
    e = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    e = e.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(e)).checkpoint()
        # Edges are distinct, so equal counts and no new edge mean equal sets.
        same = nxt.count() == e.count() and nxt.join(e, ["a", "b"], "left_anti").isEmpty()
        e = nxt
        if same:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # After convergence every component is a star around its least node:
    # edges (member, centre) with centre < member.
    members = e.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = e.select(F.col("b").alias("node"), F.col("b").alias("component"))
    isolated = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node")))
    isolated = isolated.where(F.col("node").isNotNull()).distinct().withColumn("component", F.col("node"))
    nodes = members.unionByName(centres).unionByName(isolated)
    return nodes.groupBy("node").agg(F.min("component").alias("component"))
