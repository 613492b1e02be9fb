"""Exact nearest vectors by inner product, found coarse to fine from segment statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.session import read_table

#: Segments of a vector at each resolution.
RESOLUTIONS = (4, 16)
QUERY_BLOCK, ROW_BLOCK = 4096, 8192
QUERIES_AT_ONCE = 256


def matrix(vectors: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def finite(vector: str) -> Column:
    """Whether a vector is neither null nor empty and holds only finite numbers."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good & (F.size(vector) > 0), F.lit(False))


def _segments(x: np.ndarray, parts: int) -> np.ndarray:
    """Mean and deviation of each segment, each times the root of its length.

    The sum of products of two vectors' statistics is never below their inner
    product, which is the same as a lower bound of their distance.
    """
    stats = []
    for piece in np.array_split(x.astype(np.float64), min(parts, x.shape[1]), axis=1):
        root = np.sqrt(piece.shape[1])
        stats += [piece.mean(axis=1) * root, piece.std(axis=1) * root]
    return np.stack(stats, axis=1)


def _resolutions(x: np.ndarray) -> list[np.ndarray]:
    """The statistics at each resolution, and the components themselves as the finest one."""
    return [*(_segments(x, parts) for parts in RESOLUTIONS), x.astype(np.float64)]


def _dots(a: np.ndarray, i: np.ndarray, b: np.ndarray, j: np.ndarray, step: int = 1 << 16) -> np.ndarray:
    parts = [np.einsum("nd,nd->n", a[i[k : k + step]], b[j[k : k + step]]) for k in range(0, len(i), step)]
    return np.concatenate(parts) if parts else np.zeros(0, a.dtype)


def block_top(query_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query, row, score) of at least the k best rows of a block for each query, by row numbers."""
    out = []
    coarse, *finer = _resolutions(x)
    longest = np.linalg.norm(finer[-1], axis=1).max()
    for at in range(0, len(q), QUERIES_AT_ONCE):
        part = q[at : at + QUERIES_AT_ONCE]
        own = query_ids[at : at + QUERIES_AT_ONCE, None] == ids[None, :]
        part_coarse, *part_finer = _resolutions(part)
        bound = part_coarse @ coarse.T
        bound[own] = -np.inf
        some = min(k, len(x))
        first = np.argpartition(-bound, some - 1, axis=1)[:, :some]
        exact = _dots(part, np.repeat(np.arange(len(part)), some), x, first.ravel()).reshape(len(part), some).astype(np.float64)
        exact[np.take_along_axis(own, first, 1)] = -np.inf
        # the k-th best score known so far; without k of them, every row stays
        least = exact.min(axis=1) if some == k else np.full(len(part), -np.inf)
        slack = 1e-9 * (1 + np.linalg.norm(part_finer[-1], axis=1) * longest)
        alive, rows = (bound >= (least - slack)[:, None]) & ~own, np.arange(len(x))
        for a, b in zip(part_finer, finer):
            some = alive.any(axis=0)
            alive, rows = alive[:, some], rows[some]
            bound = a @ b[rows].T
            alive &= bound >= (least - slack)[:, None]
        # the last bound is the score but for rounding, so it leaves little more than the k best
        if len(rows) > k:
            bound[~alive] = -np.inf
            least = np.partition(bound, len(rows) - k, axis=1)[:, len(rows) - k]
            alive &= bound >= (least - 2 * slack)[:, None]
        i, j = np.nonzero(alive)
        j = rows[j]
        score = _dots(part, i, x, j)
        order = np.lexsort((ids[j], -score, i))
        i, j, score = i[order], j[order], score[order]
        place = np.arange(len(i)) - np.searchsorted(i, i)
        best = place < k
        out.append((i[best] + at, j[best], score[best]))
    return tuple(np.concatenate(c) for c in zip(*out))


def _numbers(n: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def nearest_vectors(rows: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the highest inner product for each query.

    Components are turned into ``floor(scale * x)`` first, so scores are exact
    integers (for components below 2**25 after scaling).  Ties go to the smaller
    vec_id.  Rows with the query's own vec_id don't count.  Vectors that are null,
    empty, or hold null or non-finite components take no part; only vectors of one
    length meet.  Queries and rows meet block by block, so memory is bounded and
    no task sees all of either.
    """
    rows = rows.filter(finite("embedding")).select(
        "vec_id",
        F.size("embedding").alias("length"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("y"),
        is_query.alias("is_query"),
    )
    counts = rows.agg(F.count("*"), F.count_if("is_query")).first()
    row_blocks, query_blocks = max(1, -(-counts[0] // ROW_BLOCK)), max(1, -(-counts[1] // QUERY_BLOCK))
    block = F.xxhash64("vec_id", "y")
    queries = rows.filter("is_query").dropDuplicates(["vec_id"]).select(
        "length",
        F.pmod(block, F.lit(query_blocks)).alias("query_block"),
        F.explode(_numbers(row_blocks)).alias("row_block"),
        "vec_id",
        "y",
    )
    others = rows.select(
        "length",
        F.explode(_numbers(query_blocks)).alias("query_block"),
        F.pmod(block, F.lit(row_blocks)).alias("row_block"),
        "vec_id",
        "y",
    )

    def search(a: pa.Table, b: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
        if not len(a) or not len(b):
            return schema.empty_table()
        query_ids, ids = a["vec_id"].to_numpy(), b["vec_id"].to_numpy()
        i, j, score = block_top(query_ids, matrix(a["y"]), ids, matrix(b["y"]), k)
        return pa.table([query_ids[i], ids[j], score], schema=schema)

    keys = ["length", "query_block", "row_block"]
    found = queries.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest rows for every fiftieth vector of a data folder."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
