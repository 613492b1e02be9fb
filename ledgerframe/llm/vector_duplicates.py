"""Near-duplicate vectors: exact threshold pairs by dual traversal of cover trees."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators.components import connected_components
from ledgerframe.llm.vector_search import finite, matrix
from ledgerframe.session import read_table, stored

#: Top nodes of the tree, and the most vectors of one that meet in one task.
PIVOTS, CELL = 8, 1000
#: Radii of the levels below, each half of the one above.
RADII = (1.0, 0.5, 0.25)
#: Allowance for rounding in distances.
ROUNDING = 1e-6


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = a @ b.T
    out *= -2
    out += 2
    return np.sqrt(np.maximum(out, 0, out=out), out=out)


def _levels(x: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """From coarse to fine: (centre rows, covering radius of each, its centre one level up)."""
    rows, out = np.arange(len(x)), []
    under = np.arange(len(x))  # each vector's node at the level below
    for radius in reversed(RADII):
        near = x[rows] @ x[rows].T >= 1 - radius**2 / 2
        # a node with no other in reach is its own centre
        alone = near.sum(axis=1) <= 1
        parent, centres = np.where(alone, np.cumsum(alone) - 1, -1), np.flatnonzero(alone).tolist()
        for i in np.flatnonzero(~alone).tolist():
            if parent[i] < 0:
                parent[(parent < 0) & near[i]] = len(centres)
                centres.append(i)
        if out:
            out[0] = (*out[0][:2], parent)
        under = parent[under]
        rows = rows[centres]
        away = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("nd,nd->n", x, x[rows[under]])))
        cover = np.zeros(len(rows))
        np.maximum.at(cover, under, away)
        out.insert(0, (rows, cover, np.zeros(len(rows), int)))
        if len(out) == 1:
            leaf = under
    return [*out, (np.arange(len(x)), np.zeros(len(x)), leaf)]


def linked_pairs(x: np.ndarray, y: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows (i, j) of unit vectors ``x`` and ``y`` with at least the ``cosine``.

    Both trees are descended together.  A pair of nodes is left out once its
    centres are further apart than both covering radii and the threshold, and
    nodes that are left in no pair are not compared further down.
    """
    reach = np.sqrt(2 - 2 * cosine) + ROUNDING
    levels = _levels(x)
    above = np.ones((1, 1), bool)
    for (a, ra, pa_), (b, rb, pb) in zip(levels, levels if y is x else _levels(y)):
        i, j = np.flatnonzero(above.any(axis=1)[pa_]), np.flatnonzero(above.any(axis=0)[pb])
        near = _distances(x[a[i]], y[b[j]]) <= ra[i, None] + rb[None, j] + reach
        alive = np.zeros((len(a), len(b)), bool)
        alive[np.ix_(i, j)] = near & above[np.ix_(pa_[i], pb[j])]
        above = alive
    i, j = np.nonzero(above)
    keep = np.einsum("nd,nd->n", x[i], y[j]) >= cosine
    return i[keep], j[keep]


def _roots(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """The smallest number in each number's component under the links (i, j)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def vector_duplicates(rows: DataFrame, cosine: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``rows`` (vec_id, embedding, label).

    Two vectors are linked if their labels are equal and not null and their
    cosine reaches ``cosine``.  ``component_id`` is the smallest vec_id reachable
    through links.  Vectors that are null, empty, zero, or hold null or
    non-finite components are linked with nothing, as are vectors of different
    lengths.  Equal vectors of a label are one node with a count.

    The top of the tree are ``PIVOTS`` vectors.  Each node goes to the nearest
    one, and large cells are split.  Pairs of cells that their covering radii
    don't rule out meet in tasks of bounded size, which build the lower levels.
    """
    rows = rows.withColumn("_node", F.xxhash64("label", "embedding"))
    usable = finite("embedding") & F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
    nodes = rows.filter(usable).groupBy("_node", "label", "embedding").agg(F.count("*").alias("copies"))
    nodes = nodes.select(F.col("_node").alias("node"), "label", F.size("embedding").alias("length"), "copies", F.col("embedding").cast("array<double>").alias("x"))
    norm = F.sqrt(F.aggregate("x", F.lit(0.0), lambda s, v: s + v * v))
    nodes = stored(nodes.withColumn("norm", norm), "vectors")
    lead = nodes.groupBy("length").agg(F.min_by(F.struct("x", "norm"), "node").alias("first"))
    pivots = nodes.orderBy("node").limit(PIVOTS).select("length", "x", "norm").collect()
    pivots += [r for r in lead.select("length", "first.*").collect() if r["length"] not in {p["length"] for p in pivots}]
    by_length = {n: np.array([np.array(p["x"]) / p["norm"] for p in pivots if p["length"] == n]) for n in {p["length"] for p in pivots}}

    def assign(batches):
        for batch in batches:
            length, vectors, norms = batch["length"].to_numpy(), batch["x"], batch["norm"].to_numpy()
            pivot, away = np.zeros(len(batch), np.int32), np.zeros(len(batch))
            for n in np.unique(length):
                at = np.flatnonzero(length == n)
                d = _distances(matrix(vectors.take(pa.array(at))) / norms[at, None], by_length[n])
                pivot[at], away[at] = d.argmin(axis=1), d.min(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pivot), pa.array(away)], names=[*batch.schema.names, "pivot", "away"])

    schema = "node bigint, label int, length int, copies bigint, x array<double>, norm double, pivot int, away double"
    schema = schema.replace("label int", f"label {rows.schema['label'].dataType.simpleString()}")
    placed = stored(nodes.mapInArrow(assign, schema), "placed")
    group = ["label", "length", "pivot"]
    parts = placed.groupBy(*group).agg(F.ceil(F.count("*") / CELL).alias("parts"))
    placed = placed.join(parts, group).withColumn("cell", F.struct("pivot", F.pmod("node", "parts").alias("part")))
    cells = stored(placed.groupBy("label", "length", "cell").agg(F.max("away").alias("radius")), "cells")
    apart = [
        (n, a, b, float(d)) for n, p in by_length.items() for a, row in enumerate(_distances(p, p)) for b, d in enumerate(row)
    ]
    apart = rows.sparkSession.createDataFrame(apart or [(0, 0, 0, 0.0)], "length int, pa int, pb int, apart double")
    other = cells.select("label", "length", F.col("cell").alias("other"), F.col("radius").alias("other_radius"))
    pairs = cells.join(other, ["label", "length"]).filter("cell <= other")
    pairs = pairs.withColumns({"pa": F.col("cell.pivot"), "pb": F.col("other.pivot")}).join(apart, ["length", "pa", "pb"])
    reach = float(np.sqrt(2 - 2 * cosine) + ROUNDING)
    pairs = pairs.filter(F.col("apart") <= F.col("radius") + F.col("other_radius") + reach).select("label", "length", "cell", "other")
    sides = pairs.select("*", F.explode(F.array_distinct(F.array("cell", "other"))).alias("side"))
    members = placed.select("label", "length", F.col("cell").alias("side"), "node", "copies", "x", "norm")
    met = sides.join(members, ["label", "length", "side"]).withColumn("first", F.col("side") == F.col("cell")).drop("side")

    def compare(table: pa.Table) -> pa.Table:
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        x = matrix(table["x"]) / table["norm"].to_numpy()[:, None]
        first = table["first"].to_numpy()
        a, b = np.flatnonzero(first), np.flatnonzero(~first)
        one = x[a]
        i, j = linked_pairs(one, x[b] if len(b) else one, cosine)
        i, j = a[i], (b if len(b) else a)[j]
        if not len(b):
            i, j = i[i < j], j[i < j]
        n = np.zeros(len(node), np.int64)
        np.add.at(n, i, copies[j])
        np.add.at(n, j, copies[i])
        some = np.flatnonzero(n)
        return pa.table({"node": node[some], "links": n[some], "root": node[_roots(i, j, len(node))[some]]})

    links = stored(met.groupBy("label", "length", "cell", "other").applyInArrow(compare, "node bigint, links bigint, root bigint"), "links")
    component = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    number = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.select("node", "copies").join(number, "node", "left").join(component, "node", "left")
    known = known.select("node", "copies", "links", F.coalesce("component", "node").alias("component"))
    ids = rows.select("vec_id", F.when(usable, F.col("_node")).alias("node")).join(known, "node", "left")
    least = ids.filter("component is not null").groupBy(F.col("component").alias("c")).agg(F.min("vec_id").alias("least"))
    ids = ids.join(least, F.col("component") == F.col("c"), "left").withColumn("component_id", F.coalesce("least", "vec_id"))
    return ids.select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        "component_id",
        (F.col("vec_id") == F.col("component_id")).alias("kept"),
    )


def vector_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate vectors of a data folder, within each label."""
    return vector_duplicates(read_table(spark, root, "embeddings"))
