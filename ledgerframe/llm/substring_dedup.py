"""Removing word sequences that occur more than once in a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.words import Words, chunks, mix, owner, words
from ledgerframe.session import read_table, stored

WINDOW = 35
#: Words in the part of a window that names its bucket; a power of two.
MINIMISER = 8
#: Buckets with more packed strings than this are dealt out window by window.
HOT = 1000
#: Equal texts are one node.
NODE = "xxhash64(text) as node"


def _super_windows(w: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first window, number of windows, minimiser) of each run of windows with the same minimiser.

    The minimiser is the first of the smallest hashes of MINIMISER words in the
    window.  Windows of a run share it at the same place of the text, so equal
    windows always lie in different runs with equal minimisers.
    """
    n = len(w.hash)
    if n < window:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    grams, k = w.hash, 1
    while k < MINIMISER:
        grams = mix(grams[:-k] * np.uint64(0x9E3779B97F4A7C15) + grams[k:])
        k *= 2
    width = window - MINIMISER + 1
    at, k = np.arange(len(grams)), 1
    while k < width:
        step = min(k, width - k)
        left, right = at[:-step], at[step:]
        at = np.where(grams[left] <= grams[right], left, right)
        k += step
    doc = owner(w.first)[: len(at)]
    whole = np.arange(len(at)) + window <= w.first[doc + 1]
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | ~whole[:-1] | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new & whole)
    ends = np.append(np.flatnonzero(new | ~whole), len(at))
    size = ends[np.searchsorted(ends, first, side="right")] - first
    return doc[first], first - w.first[doc[first]], size, grams[at[first]].view(np.int64)


def _lists(doc: np.ndarray, texts: int, *values: np.ndarray) -> list[pa.Array]:
    bounds = pa.array(np.searchsorted(doc, np.arange(texts + 1)).astype(np.int32))
    return [pa.ListArray.from_arrays(bounds, pa.array(v)) for v in values]


def _scan(docs: DataFrame, window: int) -> DataFrame:
    """Per document its word count, the digest of its words, and its runs of windows."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch.column(1)):
                w = words(texts)
                data, place = w.joined()
                digests = [
                    hashlib.sha256(data[a : max(a, b - 1)]).hexdigest()
                    for a, b in zip(place[w.first[:-1]].tolist(), place[w.first[1:]].tolist())
                ]
                doc, start, size, minimiser = _super_windows(w, window)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(texts)),
                        pa.array(np.diff(w.first)),
                        pa.array(digests),
                        batch.column(2).slice(at, len(texts)),
                        *_lists(doc, len(texts), minimiser, start.astype(np.int32), size.astype(np.int32)),
                    ],
                    names=["doc_id", "n_words", "sha256", "node", "minimiser", "start", "size"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.selectExpr("doc_id", "text", NODE).mapInArrow(
        scan,
        f"doc_id {kind}, n_words bigint, sha256 string, node bigint, minimiser array<bigint>, start array<int>, size array<int>",
    )


def _packed(texts: DataFrame, window: int) -> DataFrame:
    """The runs (minimiser, start, size) of texts as packed strings of their words."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in chunks(batch.column(1)):
                w = words(part)
                data, place = w.joined()
                out = []
                for i, (node, copies, runs) in enumerate(zip(*(batch.column(c).slice(at, len(part)).to_pylist() for c in (0, 2, 3)))):
                    for run in runs:
                        a = w.first[i] + run["start"]
                        b = a + run["size"] + window - 1
                        out.append((run["minimiser"], node, copies, run["start"], data[place[a] : place[b] - 1]))
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(("minimiser", "node", "copies", "start", "packed"), x)) for x in out],
                    pa.schema([("minimiser", pa.int64()), ("node", pa.int64()), ("copies", pa.int64()), ("start", pa.int32()), ("packed", pa.binary())]),
                )

    return texts.select("node", "text", "copies", "runs").mapInArrow(
        pack, "minimiser bigint, node bigint, copies bigint, start int, packed binary"
    )


def _windows(packed: bytes, window: int) -> list[bytes]:
    ends = [i for i, c in enumerate(packed) if c == 0x20] + [len(packed)]
    starts = [0, *[e + 1 for e in ends[:-1]]]
    return [packed[a:b] for a, b in zip(starts, ends[window - 1 :])]


def _count_buckets(packed: DataFrame, window: int) -> DataFrame:
    """(node, starts) of the windows that occur again in their bucket; ``packed`` is grouped by minimiser."""

    def repeated(bucket: list[tuple]) -> list[tuple[int, list[int]]]:
        found = sorted(
            (text, node, start + i, copies)
            for _, node, copies, start, packed in bucket
            for i, text in enumerate(_windows(packed, window))
        )
        out: dict[int, list[int]] = {}
        for i, (text, node, start, copies) in enumerate(found):
            if copies > 1 or (i and found[i - 1][0] == text) or (i + 1 < len(found) and found[i + 1][0] == text):
                out.setdefault(node, []).append(start)
        return list(out.items())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket: list[tuple] = []
        for batch in batches:
            out = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket and bucket[0][0] != row[0]:
                    out += repeated(bucket)
                    bucket = []
                bucket.append(row)
            yield _pairs(out)
        yield _pairs(repeated(bucket))

    return packed.mapInArrow(count, "node bigint, starts array<int>")


def _pairs(rows: list[tuple[int, list[int]]]) -> pa.RecordBatch:
    node, starts = zip(*rows) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(starts, pa.list_(pa.int32()))], names=["node", "starts"])


def _hot_windows(texts: DataFrame, window: int) -> DataFrame:
    """(node, start, window) with the digest of every single window of the runs."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [
                (node, copies, start + i, hashlib.blake2b(text, digest_size=16).digest())
                for _, node, copies, start, packed in zip(*(c.to_pylist() for c in batch.columns))
                for i, text in enumerate(_windows(packed, window))
            ]
            node, copies, start, digest = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(node, pa.int64()), pa.array(copies, pa.int64()), pa.array(start, pa.int32()), pa.array(digest, pa.binary())],
                names=["node", "copies", "start", "window"],
            )

    return _packed(texts, window).mapInArrow(split, "node bigint, copies bigint, start int, window binary")


def _removed(texts: DataFrame, window: int) -> DataFrame:
    """(node, n_removed, kept_sha256) of texts without the words of repeated windows.

    These are the windows at ``starts`` and those of the ``hot`` runs that aren't at ``single``.
    """

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, digests = [], []
            for i, (starts, hot, single) in enumerate(zip(*(batch.column(c).to_pylist() for c in (2, 3, 4)))):
                w = words(batch.column(1).slice(i, 1))
                at = np.zeros(len(w.start) + 1, bool)
                for run in hot:
                    at[run["start"] : run["start"] + run["size"]] = True
                at[single] = False
                at[starts] = True
                at = np.flatnonzero(at)
                cover = np.zeros(len(w.start) + 1, np.int64)
                cover[at] += 1
                cover[at + window] -= 1
                kept = np.cumsum(cover[:-1]) == 0
                removed.append(len(kept) - int(kept.sum()))
                digests.append(hashlib.sha256(w.joined(kept)[0][:-1]).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                names=["node", "n_removed", "kept_sha256"],
            )

    none = F.expr("cast(array() as array<int>)")
    return texts.select("node", "text", F.coalesce("starts", none), "hot", F.coalesce("single", none)).mapInArrow(
        remove, "node bigint, n_removed bigint, kept_sha256 string"
    )


def repeated_words(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256): each document without the words of repeated windows.

    A window is ``window`` consecutive words of one document.  It is repeated if
    its words also start anywhere else, in the same document or another one.
    ``kept_sha256`` is the digest of the words left, joined by one space.  Null
    and empty texts have no words.

    Runs of windows that share a minimiser go to the minimiser's bucket as one
    packed string, where sorted windows show which are repeated.  Only runs
    whose minimiser occurs again travel.  Equal texts are one node, and all
    their windows are repeated.  Buckets of over ``HOT`` strings are counted by
    the digests of their windows, summed before they are shuffled; only windows
    that occur once are sent back, so a passage in many texts costs no join.
    """
    rows = stored(_scan(docs, window), "windows")
    nodes = rows.groupBy("node").agg(F.first(F.arrays_zip("minimiser", "start", "size")).alias("runs"))
    runs = nodes.select("node", F.inline("runs"))
    runs = stored(runs, "runs")
    again = stored(runs.groupBy("minimiser").agg(F.count("*").alias("strings")).filter("strings > 1"), "again")
    runs = runs.join(again, "minimiser").groupBy("node").agg(
        F.collect_list(F.when(F.col("strings") <= HOT, F.struct("minimiser", "start", "size"))).alias("runs"),
        F.collect_list(F.when(F.col("strings") > HOT, F.struct("minimiser", "start", "size"))).alias("hot"),
    )
    copies = rows.groupBy("node").agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"))
    texts = stored(docs.selectExpr("doc_id", "text", NODE).join(runs.join(copies, "node"), ["doc_id", "node"]), "texts")
    packed = _packed(texts.filter(F.size("runs") > 0), window).repartition("minimiser").sortWithinPartitions("minimiser")
    found = _count_buckets(packed, window)
    starts = found.groupBy(F.col("node").alias("_a")).agg(F.flatten(F.collect_list("starts")).alias("starts"))
    hot = _hot_windows(texts.filter(F.size("hot") > 0).withColumn("runs", F.col("hot")), window)
    hot = hot.groupBy("window").agg(F.sum("copies").alias("n"), F.min(F.struct("node", "start")).alias("at")).filter("n = 1")
    single = hot.groupBy(F.col("at.node").alias("_b")).agg(F.collect_list("at.start").alias("single"))
    changed = texts.filter("copies = 1").join(starts, F.col("node") == F.col("_a"), "left")
    changed = changed.join(single, F.col("node") == F.col("_b"), "left").filter((F.size("hot") > 0) | F.col("starts").isNotNull())
    changed = _removed(changed, window).withColumnRenamed("node", "_node")
    copied = copies.filter("copies > 1").select(F.col("node").alias("_copied"))
    rows = rows.select("doc_id", "n_words", "sha256", "node").join(changed, F.col("node") == F.col("_node"), "left")
    rows = rows.join(copied, F.col("node") == F.col("_copied"), "left")
    gone = F.col("_copied").isNotNull() & (F.col("n_words") >= window)
    return rows.select(
        "doc_id",
        "n_words",
        F.when(gone, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(gone, F.sha2(F.lit("").cast("binary"), 256)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"),
    )


def repeated_words_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents of a data folder without sequences of 35 words that occur again."""
    return repeated_words(read_table(spark, root, "documents"))
