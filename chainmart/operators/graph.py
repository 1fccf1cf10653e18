"""Iterative graph algorithms over edge lists, as repeated joins and aggregations.

Each round is a distributed join of the edges with the current per-node state and a
grouped aggregation; state is checkpointed to the shared folder between rounds so
lineage stays short and a lost executor only reruns the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmart.sources.tables import checkpoint


def graph_nodes(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct nodes of an edge list (both endpoints)."""
    return edges.select(F.explode(F.array(F.col(src), F.col(dst))).alias("node")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) with component = smallest node of its undirected component.

    Each round hangs every node's larger neighbours, then its smaller ones, below the
    smallest node it knows of, so trees flatten and even a long chain takes a number of
    rounds that grows with the logarithm of its length. Ends only when a round changes no
    edge; then each edge leads from a node to its component.
    """
    up, down = F.greatest("src", "dst"), F.least("src", "dst")
    edges = checkpoint(edges.select("src", "dst").distinct())  # read twice below
    nodes = graph_nodes(edges)
    links = checkpoint(edges.where("src != dst").select(up.alias("src"), down.alias("dst")).distinct())
    state = links.select(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
    while state[0]:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        lowest = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("_low"))
        hung = both.where("dst > src").join(lowest, "src").select(F.col("dst").alias("src"), F.col("_low").alias("dst"))
        hung = hung.unionByName(lowest.where("_low < src").select("src", F.col("_low").alias("dst"))).distinct()
        lowest = hung.groupBy("src").agg(F.min("dst").alias("_low"))
        moved = hung.join(lowest, "src").where("dst > _low").select(F.col("dst").alias("src"), F.col("_low").alias("dst"))
        links = checkpoint(moved.unionByName(lowest.select("src", F.col("_low").alias("dst"))).distinct())
        before, state = state, links.select(
            F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))
        ).first()
        if before == state:
            break
    labels = links.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def pagerank(
    edges: DataFrame,
    nodes: DataFrame | None = None,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_rounds: int = 500,
    check_every: int = 10,
) -> DataFrame:
    """(node, rank) of a weighted directed graph (columns src, dst, weight; no self-pairs).

    rank(v) = (1 - d) / N + d * (sum over u->v of rank(u) * w(u,v) / out(u) + dangling / N),
    iterated from the uniform vector until the L1 change is below ``tol``. Ranks sum to 1.
    The rank vector is checkpointed every round, so each round reads a stored vector.
    ``nodes`` (column ``node``) may add nodes that have no edges; they count in N.
    """
    nodes = checkpoint((graph_nodes(edges) if nodes is None else nodes.select("node")).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    trans = checkpoint(
        edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("_p"))
    )
    has_out = out_w.select(F.col("src").alias("node"), F.lit(True).alias("_flag"))
    ranks = checkpoint(
        nodes.join(has_out, "node", "left").select(
            "node", F.col("_flag").isNotNull().alias("_has_out"), F.lit(1.0 / n).alias("rank")
        )
    )
    for i in range(1, max_rounds + 1):
        dangling = ranks.where(~F.col("_has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        contrib = (
            trans.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("_p")).alias("_in"))
        )
        new = checkpoint(
            ranks.select("node", "_has_out", F.col("rank").alias("_old"))
            .join(contrib, "node", "left")
            .select(
                "node",
                "_has_out",
                "_old",
                (
                    F.lit((1.0 - damping) / n)
                    + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + dangling / F.lit(float(n)))
                ).alias("rank"),
            )
        )
        ranks = new.drop("_old")
        if i % check_every == 0:
            delta = new.agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0]
            if delta is not None and delta < tol:
                break
    else:
        raise RuntimeError(f"ranks still change by more than {tol} after {max_rounds} rounds")
    return ranks.select("node", "rank")


def reachable_within(edges: DataFrame, sources: DataFrame, max_hops: int) -> DataFrame:
    """(node, hops): nodes reachable from ``sources`` (column ``node``) in 0..max_hops
    directed edges (columns src, dst), with the fewest hops."""
    visited = checkpoint(sources.select("node").distinct().select("node", F.lit(0).alias("hops")))
    frontier = visited.select("node")
    for hop in range(1, max_hops + 1):
        reached = edges.join(frontier.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node")).distinct()
        fresh = checkpoint(reached.join(visited, "node", "left_anti"))
        visited = checkpoint(visited.unionByName(fresh.select("node", F.lit(hop).alias("hops"))))
        frontier = fresh
    return visited


def earliest_arrivals(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """(node, at): when each node is first reached along edges (src, dst, at) in order of time.

    ``sources`` (node, at) are reached from outside; a node that is reached at a time passes on
    along its edges of strictly later times. Goes on until no arrival gets earlier. When a
    node's arrival moves forward, only its edges between the new and the old time are followed,
    so over all rounds each edge is followed once.
    """
    edges = checkpoint(edges.select("src", "dst", "at").distinct())
    state = checkpoint(
        sources.groupBy("node").agg(F.min("at").alias("at")).select("*", F.lit(None).cast(sources.schema["at"].dataType).alias("was"), F.lit(True).alias("moved"))
    )
    while not state.where("moved").isEmpty():
        moved = state.where("moved").select(F.col("node").alias("src"), F.col("at").alias("since"), "was")
        arrivals = (
            edges.join(moved, "src")
            .where((F.col("at") > F.col("since")) & (F.col("was").isNull() | (F.col("at") <= F.col("was"))))
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("at").alias("new"))
        )
        earlier = F.col("new").isNotNull() & (F.col("at").isNull() | (F.col("new") < F.col("at")))
        state = checkpoint(
            state.select("node", "at")
            .join(arrivals, "node", "full")
            .select("node", F.least("at", "new").alias("at"), F.col("at").alias("was"), earlier.alias("moved"))
        )
    return state.select("node", "at")
