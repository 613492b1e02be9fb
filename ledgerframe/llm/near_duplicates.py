"""Near-duplicate documents: MinHash signatures joined by a multi-index Hamming search."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators.components import connected_components
from ledgerframe.llm.storage import free_name
from ledgerframe.llm.words import Words, chunks, mix, words
from ledgerframe.session import read_table, stored

#: A signature has CHUNKS chunks of CHUNK values of 16 bits.  Two signatures that
#: differ in fewer than CHUNKS * (ERRORS + 1) values agree in some chunk but for
#: ERRORS values.  At similarity 0.8 a chunk does so with probability 0.66, so one
#: pair in 40,000 right at the threshold has no such chunk, and fewer above it.
CHUNKS, CHUNK, ERRORS = 10, 6, 1
#: Bits of the parity sketch with which groups of near copies are told apart.
SKETCH_BITS = 2048
#: Bytes of text whose shingle sets are in memory at once while pairs are compared.
SET_BYTES = 1 << 17
#: Tells texts apart whose documents share an id.
TEXT_HASH = "xxhash64(text) as text_hash"
SEEDS = np.arange(1, CHUNKS * CHUNK + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95) | np.uint64(1)


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed ``size``-word shingles of each text, sorted, and where each text's begin.

    A text with fewer words has its whole word sequence as its only shingle, one without words has none.
    """
    count = np.diff(w.first)
    at = np.arange(len(w.hash)) - np.repeat(w.first[:-1], count)
    left = np.repeat(count, count) - at
    h = mix(w.hash)
    for k in range(1, size):
        later = np.zeros_like(h)
        later[: max(0, len(h) - k)] = w.hash[k:]
        later[left <= k] = 0
        h = mix(h * np.uint64(0x9E3779B97F4A7C15) + later)
    h = h[(left >= size) | (at == 0)]
    first = np.append(0, np.cumsum(np.where(count > 0, np.maximum(count - size + 1, 1), 0)))
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        h[start:end].sort()
    new = np.ones(len(h), bool)
    new[1:] = h[1:] != h[:-1]
    new[first[:-1][count > 0]] = True
    return h[new], np.append(0, np.cumsum(new))[first]


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The shingle set of each text, made for a few texts at a time."""
    for _, some in chunks(texts, SET_BYTES):
        h, first = shingles(words(some, lower=True), size)
        yield from np.split(h, first[1:-1])


def _signatures(h: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The MinHash values of each set, 16 bits each; sets must not be empty."""
    out = np.empty((len(first) - 1, len(SEEDS)), np.uint16)
    x, high = np.empty_like(h), np.empty_like(h)
    for k, seed in enumerate(SEEDS):
        np.multiply(h, seed, out=x)
        np.right_shift(x, np.uint64(32), out=high)
        x ^= high
        x *= np.uint64(0xD6E8FEB86659FD93)
        low = np.minimum.reduceat(x, first[:-1]) >> np.uint64(32)
        out[:, k] = (low ^ (low >> np.uint64(16))) & np.uint64(0xFFFF)
    return out


def _keys(signatures: np.ndarray) -> np.ndarray:
    """One key for each chunk and choice of ERRORS values left out of it."""
    values, out = signatures.reshape(-1, CHUNKS, CHUNK).astype(np.uint64), []
    for left_out in combinations(range(CHUNK), ERRORS):
        h = np.arange(CHUNKS, dtype=np.uint64) * np.uint64(1000) + np.uint64(sum((i + 1) * 7**k for k, i in enumerate(left_out)))
        for i in range(CHUNK):
            if i not in left_out:
                h = mix(h * np.uint64(0x9E3779B97F4A7C15) + values[:, :, i])
        out.append(h)
    return np.stack(out, axis=2).reshape(len(signatures), -1).view(np.int64)


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, node, keys): equal sets have an equal ``node``, null for the empty set."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch.column(1)):
                h, first = shingles(words(texts, lower=True), size)
                n = np.diff(first)
                some = np.flatnonzero(n)
                bounds = np.append(first[some], len(h))
                node = np.zeros(len(n), np.uint64)
                keys = np.zeros((0, 0), np.int64)
                if len(some):
                    node[some] = mix(np.add.reduceat(mix(h), bounds[:-1]) + n[some].astype(np.uint64))
                    keys = _keys(_signatures(h, bounds))
                ends = np.zeros(len(n) + 1, np.int32)
                ends[1:] = np.cumsum(np.where(n > 0, keys.shape[1], 0))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(texts)),
                        pa.array(n.astype(np.int64)),
                        pa.array(node.view(np.int64), mask=n == 0),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel())),
                        batch.column(2).slice(at, len(texts)),
                    ],
                    names=["doc_id", "n_shingles", "node", "keys", "text_hash"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.selectExpr("doc_id", "text", TEXT_HASH).mapInArrow(
        scan, f"doc_id {kind}, n_shingles bigint, node bigint, keys array<bigint>, text_hash bigint"
    )


def _similar(pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The (a, b) of rows (a, b, text_a, text_b) whose full shingle sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, keep = batch.column(0).to_numpy(), []
            for at, texts in chunks(batch.column(3), SET_BYTES):
                # rows with the same a follow each other, so its set is made once for all of them
                new = np.append(True, np.diff(a[at : at + len(texts)]) != 0)
                ones = _sets(batch.column(2).slice(at, len(texts)).filter(pa.array(new)), size)
                for another, two in zip(new, _sets(texts, size)):
                    one = next(ones) if another else one
                    both = len(np.intersect1d(one, two, assume_unique=True))
                    keep.append(100 * both >= percent * (len(one) + len(two) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a bigint, b bigint")


def _sketches(texts: DataFrame, size: int) -> DataFrame:
    """(node, n, bits): each text's number of shingles, and for each of SKETCH_BITS cells whether it holds an odd number."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, bits = np.zeros(len(batch), np.int64), np.zeros((len(batch), SKETCH_BITS), np.uint8)
            for i, h in enumerate(_sets(batch.column(1), size)):
                n[i] = len(h)
                bits[i] = np.bincount((mix(h) % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
            packed = pa.array(np.packbits(bits, axis=1).view(np.int64).ravel())
            lists = pa.FixedSizeListArray.from_arrays(packed, SKETCH_BITS // 64).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), lists], names=["node", "n", "bits"])

    return texts.select("node", "text").mapInArrow(sketch, "node bigint, n bigint, bits array<bigint>")


def _mixed_keys(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that share a key and have close sketches, once each.

    Each key's largest component meets the nodes outside it; nodes of one
    component never meet.  A pair is made under the first key that both share.
    Sketches never differ in more cells than their sets do in shingles, so no
    pair that is similar enough is left out.
    """
    parts = members.groupBy("key", "component").agg(F.count("*").alias("n"))
    main = parts.groupBy("key").agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("parts"))
    main = stored(main.filter("parts > 1").select("key", F.col("main.component").alias("main")), "main")
    members = stored(members.join(main, "key"), "members")
    bits = _sketches(texts.join(members.select("node").distinct(), "node", "left_semi"), size)
    about = stored(bits.join(members.groupBy("node").agg(F.collect_list("key").alias("keys")), "node"), "sketches")
    members = stored(members.join(about, "node"), "members")
    minor = members.filter("component <> main").select(
        F.col("node").alias("x"), F.col("component").alias("of"), *[F.col(c).alias(f"x_{c}") for c in ("key", "n", "bits", "keys")],
    )
    differ = (F.col("n") + F.col("x_n")) * F.lit((100 - percent) / (100 + percent)) + 1e-6
    apart = sum(F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("x_bits")[i])) for i in range(SKETCH_BITS // 64))
    once = (F.col("component") == F.col("main")) | (F.col("x") < F.col("node"))
    first = F.array_min(F.array_intersect("keys", "x_keys")) == F.col("key")
    near = (F.col("key") == F.col("x_key")) & (F.col("of") != F.col("component")) & once & (apart <= differ) & first
    return minor.join(members, near).select(F.least("x", "node").alias("a"), F.greatest("x", "node").alias("b"))


def _classes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, text_hash, n_shingles, least) of every row; ``least`` is the first id and text of its component."""
    sets = stored(shingle_sets(docs, size), "sets")
    nodes = sets.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("keys").alias("keys"))
    members = stored(nodes.select("node", F.explode("keys").alias("key")), "keys")
    centers = members.groupBy("key").agg(F.min("node").alias("a"), F.count("*").alias("n")).filter("n > 1")
    centers = stored(centers, "centers")
    shared = stored(members.join(centers, "key"), "shared")
    pairs = stored(shared.filter("a <> node").select("a", F.col("node").alias("b")).distinct(), "pairs")
    texts = _texts(docs, sets, shared.select("node").distinct())
    links = stored(_with_texts(pairs, texts, size, percent), "links")
    component = connected_components(links)
    of = shared.filter("n > 2").select("key", "node").join(component, "node", "left")
    of = of.withColumn("component", F.coalesce("component", "node"))
    more = _mixed_keys(of, texts, size, percent).join(pairs, ["a", "b"], "left_anti")
    more = stored(_with_texts(more, texts, size, percent), "links")
    if not more.isEmpty():
        component = connected_components(links.union(more))
    ids = sets.join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    row = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))
    least = ids.filter("component is not null").groupBy(F.col("component").alias("c")).agg(F.min(row).alias("least"))
    return ids.join(least, F.col("component") == F.col("c"), "left").select("doc_id", "text_hash", "n_shingles", "least")


def near_duplicates(docs: DataFrame, size: int = 2, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Two documents are linked if ``percent`` per cent of their joint distinct
    ``size``-word shingles (A-Z lower-cased) are in both.  ``component_id`` is
    the smallest doc_id reachable through links, and the document that has it is
    ``kept``.  Empty and null texts are linked with nothing.  Equal sets are one
    node from the start, so copies cost no pairs.

    The documents that share a key of the multi-index are first compared with
    the smallest of them.  Where a key then still joins different components,
    its documents are compared across these.  So every pair that shares a key is
    linked, in one component already, or compared by its sketch.  Nodes are 64-bit hashes.
    Rows with a null doc_id are linked as all others, but never give a component its id.
    """
    rows = _classes(docs, size, percent)
    root = F.coalesce("least.doc_id", "doc_id")
    kept = F.coalesce(F.col("doc_id") == root, F.lit(True))
    return rows.select("doc_id", "n_shingles", root.alias("component_id"), kept.alias("kept"))


def _texts(docs: DataFrame, sets: DataFrame, needed: DataFrame) -> DataFrame:
    """(node, text) with one text for each needed node."""
    one = sets.join(needed, "node", "left_semi").groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("of"))
    texts = docs.selectExpr("doc_id", "text", TEXT_HASH)
    same = texts["doc_id"].eqNullSafe(F.col("of.doc_id")) & (texts["text_hash"] == F.col("of.text_hash"))
    return stored(texts.join(one, same).select("node", "text").dropDuplicates(["node"]), "texts")


def _with_texts(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    second = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    first = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    return _similar(pairs.join(second, "b").join(first, "a"), size, percent)


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each near-duplicate component: the one with the smallest doc_id.

    Rows are told apart by id and text, so different texts under one id are
    judged on their own, and of rows equal in both one stays.  Empty texts and
    rows without a doc_id stay.
    """
    of_id, of_text = free_name(docs, "of_id"), free_name(docs, "of_text")
    rows = _classes(docs, size, percent).filter("doc_id is not null")
    first = F.coalesce(F.struct("doc_id", "text_hash") == F.col("least"), F.lit(True))
    rows = rows.groupBy(F.col("doc_id").alias(of_id), F.col("text_hash").alias(of_text)).agg(
        F.bool_and(first).alias("first"), F.count("*").alias("copies")
    )
    rows = stored(rows.filter("not first or copies > 1"), "dropped")
    same = (F.col("doc_id") == F.col(of_id)) & (F.xxhash64("text") == F.col(of_text))
    left = docs.join(rows, same, "left_anti")
    again = rows.filter("first").select(of_id, of_text)
    if again.isEmpty():
        return left
    once = docs.join(again, same).dropDuplicates([of_id, of_text]).select(*docs.columns)
    return left.unionByName(once)


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all documents of a data folder, on two-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"))
