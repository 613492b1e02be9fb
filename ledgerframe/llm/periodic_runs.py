"""Stretches of a text that repeat the same few words over and over."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.storage import free_name
from ledgerframe.llm.words import BASE, Words, chunks, mix, words

#: A run has at least MIN_LENGTH words and MIN_REPEATS periods.
MIN_LENGTH, MIN_REPEATS = 24, 3
#: Shorter periods are found by comparing the words at that distance.
FIRST_SCALE = 8
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _equal_stretches(ids: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the longest stretches in which words ``period`` apart are equal."""
    same = np.concatenate(([False], ids[period:] == ids[:-period], [False]))
    turns = np.flatnonzero(same[1:] != same[:-1])
    return turns[::2], turns[1::2] + period


def _least_ahead(values: np.ndarray, size: int) -> np.ndarray:
    """The least of the ``size`` values from each place on, for all places that have so many."""
    have = 1
    while have < size:
        step = min(have, size - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _synchronizing(names: np.ndarray, scale: int) -> np.ndarray:
    """Places chosen by the ``2 * scale`` words that follow, at least one in ``scale`` outside periodic regions.

    ``names`` holds the hash of the ``scale`` words from each place on, and the
    largest value for places inside periodic regions.  A place is chosen if its
    own name or the one ``scale`` later is the least of all between them.
    """
    least = _least_ahead(names, scale + 1)
    chosen = (least == names[: len(least)]) | (least == names[scale:])
    return np.flatnonzero(chosen & (least < np.iinfo(np.uint64).max))


def _proposals(at: np.ndarray, context: np.ndarray, scale: int) -> np.ndarray:
    """(place, distance) of synchronizing places with equal contexts, 2 to 4 scales apart."""
    order = np.lexsort((at, context))
    at, context = at[order], context[order]
    found, step = [np.zeros((0, 2), np.int64)], 1
    while step < len(at):
        apart = at[step:] - at[:-step]
        near = (context[step:] == context[:-step]) & (apart < 4 * scale)
        if not near.any():
            break
        wide = near & (apart >= 2 * scale)
        found.append(np.stack([at[:-step][wide], apart[wide]], axis=1))
        step += 1
    found = np.concatenate(found)
    return found[np.argsort(found[:, 0])]


def _reach(ids: np.ndarray, start: int, period: int, step: int) -> int:
    """The first place from ``start`` in direction ``step`` whose word differs from the one ``period`` later."""
    size = 64
    while True:
        end = start + step * size
        low, high = (start, min(end, len(ids) - period)) if step > 0 else (max(end, -1) + 1, start + 1)
        differ = np.flatnonzero(ids[low:high] != ids[low + period : high + period])
        if len(differ):
            return low + int(differ[0] if step > 0 else differ[-1])
        if high - low < size:
            return high if step > 0 else low - 1
        start, size = end, 2 * size


def find_runs(ids: np.ndarray, longest: int) -> np.ndarray:
    """(start, length, period) of all runs in a sequence of 64-bit word hashes, by start and period.

    Texts are laid end to end with a different hash after each; none has more
    than ``longest`` words.  Periods below ``2 * FIRST_SCALE`` come from comparing
    words at that distance.  For longer ones, each doubling of the scale chooses
    places by their context, and two places with the same context propose the
    distance between them.  Regions with a period of a third of the scale or less
    have no such places; their runs are known from the scales before.
    """
    known = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(2 * FIRST_SCALE, longest // MIN_REPEATS + 1)):
        start, end = _equal_stretches(ids, period)
        long = end - start >= max(FIRST_SCALE, MIN_REPEATS * period)
        known.append(np.stack([start[long], end[long] - start[long], np.full(long.sum(), period)], axis=1))
    names, size, scale = ids, 1, FIRST_SCALE
    while 2 * MIN_REPEATS * scale <= longest:
        while size < 2 * scale:
            names, last = mix(names[:-size] * np.uint64(BASE) + names[size:]), names
            size *= 2
        start, length, period = np.concatenate(known).T
        inside = (MIN_REPEATS * period <= scale) & (length >= scale)
        edges = np.zeros(len(last) + 1, np.int64)
        np.add.at(edges, start[inside], 1)
        np.add.at(edges, (start + length - scale + 1)[inside], -1)
        at = _synchronizing(np.where(np.cumsum(edges[:-1]) > 0, np.iinfo(np.uint64).max, last), scale)
        at = at[at < len(names)]
        runs: dict[int, list[tuple[int, int, int]]] = {}
        for place, period in _proposals(at, names[at], scale).tolist():
            of = runs.setdefault(period, [])
            if not of or place + period >= of[-1][0] + of[-1][1]:
                start, end = _reach(ids, place, period, -1) + 1, _reach(ids, place, period, 1) + period
                of.append((start, end - start, period))
        found = [run for of in runs.values() for run in of if run[1] >= MIN_REPEATS * run[2]]
        known.append(np.array(found, np.int64).reshape(-1, 3))
        scale *= 2
    runs = np.concatenate(known)
    runs = runs[runs[:, 1] >= MIN_LENGTH]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    least = np.ones(len(runs), bool)
    least[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[least]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(w: Words, gone: np.ndarray) -> pa.Array:
    """Each text's words that aren't ``gone``, joined by one space."""
    kept = ~gone
    data, ends = w.joined(kept)
    first = np.concatenate(([0], np.cumsum(kept)))[w.first]
    texts = pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(ends[first].astype(np.int64)), pa.py_buffer(data))
    return pc.ascii_rtrim(texts, characters=" ").cast(pa.string())


def _scan(texts: pa.Array) -> pa.Array:
    w = words(texts)
    count = np.diff(w.first)
    ends = mix(np.arange(1, len(count) + 1, dtype=np.uint64))
    start, length, period = find_runs(np.insert(w.hash, w.first[1:], ends), int(count.max())).T
    text = np.searchsorted(w.first[:-1] + np.arange(len(count)), start, side="right") - 1
    edges = np.zeros(len(w.start) + 1, np.int64)
    np.add.at(edges, start - text + period, 1)
    np.add.at(edges, start - text + length, -1)
    runs = pa.StructArray.from_arrays(
        [pa.array(start - text - w.first[text]), pa.array(length), pa.array(period)], names=["start", "length", "period"]
    )
    of_text = np.searchsorted(text, np.arange(len(count) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(of_text), runs), _collapsed(w, np.cumsum(edges[:-1]) > 0)], names=["runs", "text"]
    )


def _runs_and_rest(text: str) -> Column:
    """The runs of the texts in a column, and what is left of the texts without their repeats."""

    def scan(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_scan(part) for _, part in chunks(texts)])

    return F.arrow_udf(scan, f"struct<runs: {RUNS}, text: string>")(text)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with every run in ``text`` cut down to its first period.

    Runs are those of ``periodic_runs``.  A text with runs becomes its remaining
    words, joined by one space; all other texts, null included, stay as they are.
    """
    found = free_name(docs, "found")
    docs = docs.withColumn(found, _runs_and_rest("text"))
    some = (F.size(f"{found}.runs") > 0) & F.col("text").isNotNull()
    return docs.withColumn("text", F.when(some, F.col(f"{found}.text")).otherwise(F.col("text"))).drop(found)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256) for every row.

    A run is a longest stretch of words in which words ``period`` apart are
    equal, for the smallest such period, with at least 24 words and three
    periods.  ``start`` to ``exponent_milli`` describe the run with the most
    repeats (ties: the first, then the shortest period), and are null without
    runs.  The digests are of all runs, one line each, and of the words left when
    every run keeps only its first period.  Null and empty texts have no words.
    Rows are independent, so repeated rows and ids don't matter.
    """
    found = docs.select("doc_id", _runs_and_rest("text").alias("found")).select("doc_id", "found.*")
    best = F.aggregate(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))),
        F.get("runs", F.lit(0)),
        lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
