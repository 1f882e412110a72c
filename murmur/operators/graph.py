"""The @mention graph: edges, PageRank and connected components.

Iterations run as DataFrame joins and aggregations; each iteration's state
is checkpointed to the shared checkpoint folder to cut lineage, so a lost
executor recomputes at most one iteration.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.functions.text import mentions
from murmur.session import checkpoint_root


def resolvable_names(profiles: DataFrame) -> DataFrame:
    """Lower-cased screen names held by exactly one author."""
    named = profiles.filter(F.col("screen_name").isNotNull()).select(
        F.lower("screen_name").alias("name"), "user_id")
    return (named.groupBy("name").agg(F.countDistinct("user_id").alias("_n"), F.min("user_id").alias("dst"))
            .filter(F.col("_n") == 1).select("name", "dst"))


def mentioning(posts: DataFrame) -> DataFrame:
    """(id_str, poll_seq, src, names): each row's author and the accounts that it mentions, far smaller than its text."""
    return posts.select("id_str", "poll_seq", F.col("user.id_str").alias("src"), mentions(F.col("text")).alias("names"))


def mention_edges(first: DataFrame, profiles: DataFrame) -> DataFrame:
    """(src, dst, weight): distinct posts by src mentioning dst, src != dst.

    ``first`` has one row per post as :func:`mentioning` gives them.
    """
    m = first.select("id_str", "src", F.explode("names").alias("name"))
    # Posts per (author, mentioned name) first, so a name mentioned by many
    # posts reaches the name join as one row per author, not one per post.
    per_pair = m.groupBy("src", "name").agg(F.countDistinct("id_str").alias("weight"))
    resolved = per_pair.join(resolvable_names(profiles), "name")
    return (resolved.filter(F.col("src") != F.col("dst"))
            .groupBy("src", "dst").agg(F.sum("weight").cast("long").alias("weight")))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             checkpoint_every: int = 5) -> DataFrame:
    """Stationary PageRank over weighted edges; scores sum to 1.

    Teleport is uniform, out-mass is split by edge weight, and nodes without
    out-edges spread their mass uniformly.  Edges are hash-partitioned by
    source once and kept, so each iteration shuffles only the rank vector.
    One small aggregate per iteration yields both the L1 change (to stop)
    and the dangling mass for the next step.  Each rank vector is persisted
    and every few iterations checkpointed to the shared folder, so a lost
    executor recomputes only a few steps.  Damping shrinks the change each time, so it
    always falls below ``tol``.
    """
    checkpoint_root(edges.sparkSession)
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    norm = (edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
            .repartition("src").checkpoint(eager=True))
    all_nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = (all_nodes.join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("is_dangling")),
                            "node", "left")
             .select("node", F.coalesce(F.col("is_dangling"), F.lit(True)).alias("is_dangling"))
             .checkpoint(eager=True))
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    state = nodes.select("node", "is_dangling", F.lit(1.0 / n).alias("rank")).checkpoint(eager=True)
    dangling = state.filter("is_dangling").select(F.sum("rank")).first()[0] or 0.0
    previous = None
    for i in itertools.count(1):
        # Contributions along edges, plus one row per node carrying its flag
        # and previous rank, reduced in one aggregation: every node appears
        # (with or without in-edges) and the old rank is at hand for the
        # convergence test, with no further join.
        contrib = norm.join(state.select(F.col("node").alias("src"), "rank"), "src").select(
            F.col("dst").alias("node"), (F.col("rank") * F.col("p")).alias("c"),
            F.lit(0.0).alias("old"), F.lit(False).alias("is_dangling"))
        own = state.select("node", F.lit(0.0).alias("c"), F.col("rank").alias("old"), "is_dangling")
        summed = contrib.unionByName(own).groupBy("node").agg(
            F.sum("c").alias("c"), F.sum("old").alias("old"), F.bool_or("is_dangling").alias("is_dangling"))
        new = summed.select(
            "node", "is_dangling", "old",
            (F.lit((1.0 - damping) / n) + F.lit(damping) * (F.col("c") + F.lit(dangling / n))).alias("rank"))
        new = new.checkpoint(eager=True) if i % checkpoint_every == 0 else new.persist()
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                        F.sum(F.when(F.col("is_dangling"), F.col("rank"))).alias("dangling")).first()
        if previous is not None:
            previous.unpersist()
        previous, state = state, new.select("node", "is_dangling", "rank")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] is not None and stats["delta"] < tol:
            break
    result = state.select("node", "rank").checkpoint(eager=True)
    for df in (previous, new):
        if df is not None:
            df.unpersist()
    return result


def components(edges: DataFrame) -> DataFrame:
    """(node, component): component is the smallest node id it connects to.

    ``edges`` has columns src and dst; direction, repeats and self-links do
    not matter, and rows with a null end link nothing.  Each round points
    every node's larger neighbours at its smallest one, then does the same
    for the smaller neighbours, so trees flatten to stars in a number of
    rounds that grows with the logarithm of the longest chain.  It runs until
    a round changes no link.
    """
    checkpoint_root(edges.sparkSession)
    links = (edges.filter(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct())
    before = None
    while True:
        links = _point_smaller(_point_larger(links)).checkpoint(eager=True)
        after = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if after == before:
            break
        before = after
    # Every link now runs from a node to its component's smallest node.
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        links.select("v", "v")).distinct()


def _point_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node beside it."""
    both = links.select("u", "v").union(links.select("v", "u"))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.filter(F.col("v") > F.col("u")).join(lowest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _point_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(lowest, "u").filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(lowest.select("u", F.col("m").alias("v"))).distinct()
