"""Near-duplicate posts by shingle similarity.

Posts link when the Jaccard similarity of their sets of five-word shingles is 0.8 or more, and groups are
the connected components of the links.  Posts with one set count as one node.

No link is missed: with every set in one common order, rare shingles first, two sets that similar share a
shingle among the first fifth of each, so only nodes that share one of those can link.  What such a node shares with
none of the others, a link or a code of its own for instance, adds to its size but never to what two nodes have in
common.  Nodes that are equal but for that form a class: they are equally similar to any other node, so one of them is compared for
all.  A shingle shared by many classes is cut into parts that meet two at a time in separate tasks, and
each returns a spanning set of links, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.operators.graph import components
from murmur.session import checkpoint_root

SHINGLE = 5
MIN_SIMILARITY = 0.8
PART_ROWS = 1024

# Shingles are counted in this many buckets; two in one bucket only make the order of rareness less sharp.
COUNT_BUCKETS = 1 << 18


def shingles(text: Column) -> Column:
    """Hashes of a text's runs of SHINGLE words; a shorter text is one shingle, one without words has none."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)

    def runs(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - SHINGLE)
        return F.when(F.size(w) >= SHINGLE, F.transform(starts, lambda i: F.xxhash64(*[w[i + k] for k in range(SHINGLE)]))).when(
            F.size(w) > 0, F.array(F.xxhash64(F.array_join(w, " ")))).otherwise(F.array().cast("array<long>"))
    # A function's argument is computed once, so the words are found once per post.
    return F.transform(F.array(words), runs)[0]


def rare_shingles(sets: DataFrame, min_similarity: float) -> Column:
    """The rarest shingles of column ``set``, as many as it takes for two similar sets to share one."""
    buckets = F.transform("set", lambda s: F.pmod(s, F.lit(COUNT_BUCKETS)))
    found = sets.select(F.explode(buckets).alias("bucket")).groupBy("bucket").count().toPandas()
    counts = np.zeros(COUNT_BUCKETS, np.int64)
    counts[found["bucket"].to_numpy(np.int64)] = found["count"]

    @F.pandas_udf("array<long>")
    def rarest(all_sets: pd.Series) -> pd.Series:
        def first(s: np.ndarray) -> np.ndarray:
            must_share = int(np.ceil(min_similarity * len(s) - 1e-9))
            return s[np.lexsort((s, counts[s % COUNT_BUCKETS]))[:len(s) - must_share + 1]]
        return pd.Series([first(s) for s in all_sets], dtype=object)
    return rarest("set")


def spanning_links(sets: list[np.ndarray], sizes: np.ndarray, min_similarity: float) -> list[tuple[int, int]]:
    """Links that connect exactly what all pairs of similar sets would connect.

    A set may leave out what it shares with no other; ``sizes`` count that too.
    """
    held_sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(held_sizes)
    starts = ends - held_sizes
    values, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    left, found = np.ones(len(sets), bool), []
    for first in range(len(sets)):
        reached = [first] if left[first] else []
        left[first] = False
        while reached and left.any():
            at = reached.pop()
            held = np.zeros(len(values), np.int64)
            held[shingle[starts[at]:ends[at]]] = 1
            shared = np.add.reduceat(held[shingle], starts)
            close = np.flatnonzero(left & (shared / (sizes + sizes[at] - shared) >= min_similarity)).tolist()
            found += [(at, other) for other in close]
            reached += close
            left[close] = False
    return found


def alike_classes(nodes: DataFrame, min_similarity: float) -> tuple[DataFrame, DataFrame]:
    """Classes of nodes that differ only in shingles of their own, and the members of each.

    Classes are (class, key, set, size, alike): their smallest key, the shingles that they share with other nodes, rare ones
    first, the size of each member's whole set, and whether members are similar to each other.  Members are (key, class).
    Nodes that can't be similar to any other are left out.
    """
    keyed = nodes.select("key", F.explode(rare_shingles(nodes, min_similarity)).alias("shingle")).checkpoint()
    shared = keyed.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("shingle")
    met = keyed.join(shared, "shingle").select("key").distinct()
    # Most shingles are in one set only, so the sets follow later.
    held = nodes.join(met, "key").select("key", F.size("set").alias("size"), F.explode("set").alias("shingle")).checkpoint()
    common = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    ranked = held.join(common, "shingle").groupBy("key", "size").agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("ranked"))
    members = ranked.select("key", "size", F.col("ranked.shingle").alias("set")).withColumn("class", F.xxhash64("size", "set")).checkpoint()
    classes = members.groupBy("class").agg(F.min("key").alias("key"), F.first("set").alias("set"), F.first("size").alias("size"))
    alike = F.size("set") / (2 * F.col("size") - F.size("set")) >= min_similarity
    return classes.withColumn("alike", alike).checkpoint(), members.select("key", "class")


def near_links(nodes: DataFrame, min_similarity: float, part_rows: int) -> DataFrame:
    """(src, dst) links among distinct shingle sets in column ``set``, named by column ``key``."""
    classes, members = alike_classes(nodes, min_similarity)
    # What the members hold alone would come first among their rare shingles.
    first = F.size("set") - F.ceil(min_similarity * F.col("size") - 1e-9).cast("int") + 1
    keyed = classes.select("class", F.explode(F.slice("set", F.lit(1), F.greatest(first, F.lit(0)))).alias("shingle"))
    shared = keyed.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = keyed.join(shared, "shingle").join(classes, "class").withColumn("parts", F.ceil(F.col("n") / part_rows)).withColumn(
        "part", F.pmod(F.xxhash64("class"), F.col("parts")))
    paired = met.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")).select(
        "class", "set", "size", "parts", F.xxhash64("shingle", F.least("part", "other"), F.greatest("part", "other")).alias("block"))
    # Small blocks go to a function call together, large ones each by itself.
    calls = classes.count() // part_rows + 1
    dealt = paired.withColumn("call", F.when(F.col("parts") > 1, F.col("block")).otherwise(F.pmod("block", F.lit(calls)))).drop("parts")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        names, sets, sizes, pairs = rows["class"].to_numpy(), rows["set"].to_numpy(), rows["size"].to_numpy(), []
        for at in rows.groupby("block").indices.values():
            pairs += [(names[at[a]], names[at[b]]) for a, b in spanning_links([sets[i] for i in at], sizes[at], min_similarity)]
        return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    found = dealt.groupBy("call").applyInPandas(link, "a long, b long").distinct().checkpoint()
    keys = classes.select("class", "key")
    between = found.join(keys.toDF("a", "src"), "a").join(keys.toDF("b", "dst"), "b").select("src", "dst")
    # All members are similar to each member of a linked class, so they are connected even if not similar to each other.
    linked = found.select("a").union(found.select("b")).union(classes.filter("alike").select("class")).distinct().toDF("class")
    within = members.join(linked.join(keys.toDF("class", "src"), "class"), "class").select("src", F.col("key").alias("dst")).filter("src != dst")
    return between.union(within)


def group_near_duplicates(posts: DataFrame, id_col: str = "id_str", text_col: str = "text",
                          min_similarity: float = MIN_SIMILARITY, part_rows: int = PART_ROWS) -> DataFrame:
    """(id_str, group_id, group_size, similarity) for posts in groups of two or more.

    ``group_id`` is the smallest id in the group and ``similarity`` the Jaccard similarity to that post.
    """
    checkpoint_root(posts.sparkSession)
    sets = posts.select(id_col, F.array_sort(F.array_distinct(shingles(F.col(text_col)))).alias("set")).filter(
        (F.size("set") > 0) & F.col(id_col).isNotNull()).withColumn("key", F.xxhash64("set")).checkpoint()
    nodes = sets.groupBy("key").agg(
        F.first("set").alias("set"), F.min(id_col).alias("first_id"), F.count(F.lit(1)).alias("posts")).checkpoint()
    # The search for components reads the links several times.
    linked = components(near_links(nodes.select("key", "set"), min_similarity, part_rows).checkpoint())
    named = nodes.join(linked, nodes["key"] == linked["node"], "left").withColumn("component", F.coalesce("component", "key"))
    groups = named.groupBy("component").agg(
        F.min("first_id").alias("group_id"), F.sum("posts").alias("group_size"),
        F.min_by("set", "first_id").alias("_first")).filter("group_size > 1")
    similarity = F.size(F.array_intersect("set", "_first")) / F.size(F.array_union("set", "_first"))
    labels = named.join(groups, "component").select("key", "group_id", "group_size", similarity.alias("similarity"))
    return sets.join(labels, "key").select(id_col, "group_id", "group_size", "similarity")
