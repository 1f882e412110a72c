"""Near-duplicate embeddings: spherical k-means cells, then blocked cosine products inside each.

Two unit vectors of cosine c lie sqrt(2 - 2c) apart.  If their nearest centres differ, at least one of
the two lies within half that distance of the plane halfway between those centres.  So each vector also
visits every cell whose halfway plane is that near, and no link is missed.  Cells never mix labels.

Equal vectors are one node with a count.  A large cell is cut into parts that meet two at a time in
separate tasks, and each task returns counts and a spanning set of links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.operators.graph import components
from murmur.session import checkpoint_root

MIN_COSINE = 0.93

# Rows that the centres are fitted on, and passes over them.  Every vector is assigned and compared.
SAMPLE_ROWS = 50_000
ROUNDS = 6
PART_ROWS = 2048


def unit(vectors: pd.Series, width: int | None = None) -> np.ndarray:
    """Vectors as rows of length one in double precision, padded with zeros to ``width``."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of extreme numbers finite
    rows /= np.sqrt((rows * rows).sum(axis=1, keepdims=True))
    return rows if width is None else np.pad(rows[:, :width], ((0, 0), (0, max(0, width - rows.shape[1]))))


def by_width(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
    for _, rows in frame.groupby(frame["vector"].map(len)):
        yield rows


def fit_centres(nodes: DataFrame, cells: int) -> np.ndarray:
    """Unit centres fitted on a sample; each pass sums the vectors of each cell in Spark."""
    total = nodes.count()
    sample = nodes.select("vector").sample(min(1.0, SAMPLE_ROWS / max(1, total)), seed=11).checkpoint()
    width = sample.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return np.zeros((0, 1))
    starts = sample.orderBy(F.xxhash64("vector")).limit(cells).toPandas()
    centres = np.concatenate([unit(rows["vector"], width) for rows in by_width(starts)])
    for _ in range(ROUNDS):
        now = centres

        def sums(batches: Iterator[pd.DataFrame], now: np.ndarray = now) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(now)
            for batch in batches:
                for rows in by_width(batch):
                    points = unit(rows["vector"], width)
                    np.add.at(total, (points @ now.T).argmax(axis=1), points)
            yield pd.DataFrame({"cell": range(len(now)), "total": list(total)})

        added = sample.mapInPandas(sums, "cell int, total array<double>").toPandas()
        total = np.zeros_like(now)
        np.add.at(total, added["cell"].to_numpy(), np.stack(added["total"].to_numpy()))
        size = np.sqrt((total * total).sum(axis=1, keepdims=True))
        centres = np.where(size > 1e-12, total / np.maximum(size, 1e-12), now)
    return centres


def visit(nodes: DataFrame, centres: np.ndarray, min_cosine: float) -> DataFrame:
    """``nodes`` with home, the cell of the nearest centre, and cells, all those it must visit."""
    reach = math.sqrt(2 - 2 * min_cosine) / 2 + 1e-9
    apart = np.sqrt(np.maximum(((centres[:, None] - centres[None]) ** 2).sum(axis=2), 1e-18))

    @F.pandas_udf("home int, cells array<int>")
    def of(vectors: pd.Series) -> pd.DataFrame:
        homes, visits = np.zeros(len(vectors), np.int32), [None] * len(vectors)
        for _, at in pd.Series(range(len(vectors))).groupby(vectors.map(len).to_numpy()):
            near = unit(vectors.iloc[at], centres.shape[1]) @ centres.T
            home = near.argmax(axis=1)
            margin = (near[np.arange(len(at)), home][:, None] - near) / apart[home]
            homes[at] = home
            for i, row in zip(at, margin <= reach, strict=True):
                visits[i] = np.flatnonzero(row).astype(np.int32)
        return pd.DataFrame({"home": homes, "cells": visits})

    return nodes.withColumn("_visit", of("vector")).select(*nodes.columns, "_visit.*")


def compare(rows: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Links of one cell's two parts: for each node how many vectors it links to, and one linked node."""
    cell, a, b = (int(rows[k].iloc[0]) for k in ("cell", "a", "b"))
    points, nodes, copies = unit(rows["vector"]), rows["node"].to_numpy(), rows["copies"].to_numpy()
    home, part = rows["home"].to_numpy(), rows["part"].to_numpy()
    one, other = np.nonzero(points @ points.T >= min_cosine)
    here = home == cell
    counts = (one != other) & (here[one] | here[other])
    if a != b:
        counts &= part[one] != part[other]
    # A pair from two cells may meet in both.  It counts in the lower one, or where only one of them meets the other.
    visits = np.zeros((len(rows), int(max(home.max(), max(v.max() for v in rows["cells"]))) + 1), bool)
    for i, v in enumerate(rows["cells"]):
        visits[i, v] = True
    for host, guest in ((one, other), (other, one)):
        counts &= ~(here[host] & ~here[guest] & (home[guest] < cell) & visits[host, home[guest]])
    one, other = one[counts], other[counts]
    label = np.arange(len(rows))
    while True:  # the lowest row reachable over links
        lowest = label.copy()
        np.minimum.at(lowest, one, label[other])
        lowest = lowest[lowest]
        if (lowest == label).all():
            break
        label = lowest
    links = np.zeros(len(rows), np.int64)
    np.add.at(links, one, copies[other])
    linked = np.unique(one)
    return pd.DataFrame({"node": nodes[linked], "n": links[linked], "to": nodes[label][linked]})


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    min_cosine: float = MIN_COSINE, part_rows: int = PART_ROWS) -> DataFrame:
    """(id_col, n_links, component_id, kept) for each row of ``vectors``.

    Vectors with equal labels link at a cosine of ``min_cosine`` or more.  Those that are null, empty, all
    zero or hold a null or non-finite number, and those without a label, link with nothing; so do vectors of
    different lengths.  ``kept`` marks the smallest id of each group.  Repeated rows count as separate
    vectors, and a null id is never kept unless its group has no other.
    """
    checkpoint_root(vectors.sparkSession)
    usable = F.col("label").isNotNull() & F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    keyed = rows.withColumn("node", F.when(usable, F.xxhash64("label", "vector")))
    nodes = keyed.filter("node is not null").groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"),
        F.min("id").alias("first_id")).checkpoint()
    # Cells grow with the square root of the vectors, and so do the centres sent to every task.
    cells = max(1, round(math.sqrt(nodes.count()) / 16))
    placed = visit(nodes.drop("first_id"), fit_centres(nodes, cells), min_cosine).withColumn("width", F.size("vector"))
    guests = placed.withColumn("cell", F.explode("cells"))
    sizes = guests.groupBy("label", "width", "cell").agg(F.ceil(F.count(F.lit(1)) / part_rows).alias("parts"))
    parted = guests.join(sizes, ["label", "width", "cell"]).withColumn("part", F.pmod("node", "parts"))
    met = parted.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        "label", "width", "cell", "node", "vector", "copies", "home", "cells", "part",
        F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
    links = met.groupBy("label", "width", "cell", "a", "b").applyInPandas(
        lambda pdf: compare(pdf, min_cosine), "node long, n long, to long").checkpoint()
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    groups = components(links.select(F.col("node").alias("src"), F.col("to").alias("dst")))
    named = (nodes.select("node", "copies", "first_id").join(counts, "node", "left").join(groups, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = named.join(lowest, "component").select(
        "node", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return keyed.select("id", "node").join(found, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.col("id").eqNullSafe(F.coalesce("component_id", "id")).alias("kept"))
