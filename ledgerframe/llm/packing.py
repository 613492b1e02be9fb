"""Packing tokenized documents into fixed-length training sequences."""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.llm.numbering import running_total
from ledgerframe.llm.words import chunks, words
from ledgerframe.session import read_table, stored

CAPACITY = 2048
END_ID = 0
TOKENIZER_FILE = "word_bpe_49k.json"
#: Distinct words a worker remembers before it starts anew.
CACHED_WORDS = 1 << 20
#: Marks that are tokens of their own beside a letter or digit.
MARKS = tuple(b".,;:!?")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Token ids of whole texts, with each distinct word encoded once.

    For byte-level tokenizers that lower-case texts and split them into words of
    letters first.  Such a word goes to the vocabulary's merges directly, any
    other through the whole tokenizer.  Words are told apart by 64-bit hashes.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _byte_letters()
        self._forget()

    def _word(self, word: str) -> list[int] | None:
        """The ids of a word of Latin letters, all of them composed; None for any other.

        A capital may have a small letter of two characters, as I with a dot has.
        """
        if not word.isalpha() or max(word) > "\u024f":
            return None
        word = word.lower()
        if not word.isalpha():
            return None
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return [t.id for t in self.tokenizer.model.tokenize(word)]

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.at, self.size, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        found = [self._word(t) for t in texts]
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i, e in zip(rest, self.tokenizer.encode_batch_fast([texts[i] for i in rest], add_special_tokens=False)):
            found[i] = e.ids
        size = np.fromiter(map(len, found), np.int64, len(found))
        new = np.fromiter(chain.from_iterable(found), np.uint32, int(size.sum()))
        at = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate((self.ids, new))
        known = np.concatenate((self.known, hashes))
        order = np.argsort(known, kind="stable")
        self.known, self.at = known[order], np.concatenate((self.at, at))[order]
        self.size = np.concatenate((self.size, size))[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after the other, and where each text's ids begin."""
        special = pc.any(pc.match_substring(texts, "<|")).as_py()  # special tokens keep their case
        w = words(texts, lower=not special, marks=MARKS)
        if len(self.known) > CACHED_WORDS:
            self._forget()
        distinct, index, inverse = np.unique(w.hash, return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = place < len(self.known)
        new[inside] = self.known[place[inside]] != distinct[inside]
        if new.any():
            data = w.data.tobytes()
            which = index[new]
            texts_new = [data[a:b].decode() for a, b in zip(w.start[which].tolist(), w.end[which].tolist())]
            self._learn(distinct[new], texts_new)
            place = np.searchsorted(self.known, distinct)
        each = place[inverse]
        size = self.size[each]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(self.at[each] - (ends - size), size) + np.arange(total)]
        return ids, np.concatenate(([0], ends))[w.first]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """The worker's encoder, which keeps its words from task to task."""
    return WordEncoder(path)


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, stretch: str | None = None) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): documents as token ids with an end id, cut where longer than ``capacity``.

    With the name of an integer column ``stretch``, its value follows as ``stretch``.
    """
    more = [F.col(stretch).cast("long").alias("stretch")] if stretch else []

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        end = np.uint32(END_ID).tobytes()
        for batch in batches:
            for at, texts in chunks(batch.column(1)):
                ids, first = encoder.encode(texts)
                rows = []
                for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    for k, start in enumerate(range(0, b - a + 1, capacity)):
                        length = min(capacity, b - a + 1 - start)
                        last = start + length == b - a + 1
                        crc = zlib.crc32(ids[a + start : a + start + length - last].tobytes())
                        rows.append((at + i, k, start, length, zlib.crc32(end, crc) if last else crc))
                doc, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
                own = [c.take(pa.array(doc)) for c in batch.columns[2:]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc)), *own],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", *["stretch"] * len(own)],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", *more).mapInArrow(
        encode, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", stretch bigint" * len(more)
    )


def two_fit_plan(counts: np.ndarray) -> pd.DataFrame:
    """How to fill sequences from ``counts[size]`` documents of each size up to the capacity.

    A sequence takes the largest size left, then again and again the largest
    that fits.  If a gap remains, its smallest document is replaced by the two
    unpacked ones that fill the gap and its place most tightly.  The same mix of
    sizes is used as often as the counts allow, so the work depends on the
    capacity and not on the number of documents.

    Returns one row for each place in a mix: documents number ``rank`` and
    following of ``size`` go to sequences ``sequence`` and following at ``offset``.
    """
    counts = counts.copy()
    capacity = len(counts) - 1
    used, rows, sequence = np.zeros_like(counts), [], 0
    sizes = np.arange(capacity + 1)
    while counts.any():
        left, mix, gap = counts.copy(), [], capacity
        while gap and (fits := np.flatnonzero(left[: gap + 1])).size:
            mix.append(int(fits[-1]))
            left[fits[-1]] -= 1
            gap -= mix[-1]
        while gap and mix:
            room = gap + mix[-1]
            fit = np.maximum.accumulate(np.where(left > 0, sizes, 0))
            first = np.flatnonzero(left[:room])
            second = fit[room - first]
            twice = (second == first) & (left[first] < 2)
            second[twice] = fit[np.maximum(first[twice] - 1, 0)]
            total = np.where(second > 0, first + second, 0)
            if not total.size or total.max() <= mix[-1]:
                break
            best = int(total.argmax())
            left[mix.pop()] += 1
            pair = sorted((int(first[best]), int(second[best])), reverse=True)
            for size in pair:
                left[size] -= 1
            mix = sorted(mix + pair, reverse=True)
            gap = capacity - sum(mix)
        times = min(int(counts[size]) // n for size, n in Counter(mix).items())
        offset = 0
        for size in mix:
            rows.append((size, int(used[size]), sequence, offset))
            used[size] += times
            counts[size] -= times
            offset += size
        sequence += times
    return pd.DataFrame(rows, columns=["size", "rank", "sequence", "offset"], dtype="int64").sort_values(["size", "rank"])


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` there.

    The plan for all sequences comes from the number of pieces of each length,
    at most ``capacity`` numbers for any corpus.  Pieces of a length are then
    numbered in parallel and take the plan's places in turn.  Null and empty
    texts are one end id each.  Repeated rows are packed like any others.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer, capacity), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        counts[length] = n
    plan = pieces.sparkSession.sparkContext.broadcast(two_fit_plan(counts))
    ranked = running_total(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], int(counts.sum()), "rank")

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        p = plan.value
        wide = np.int64(1) << 50
        at = np.searchsorted((p["size"] * wide + p["rank"]).to_numpy(), length * wide + rank, side="right") - 1
        return pd.DataFrame(
            {"sequence_id": p["sequence"].to_numpy()[at] + rank - p["rank"].to_numpy()[at], "offset": p["offset"].to_numpy()[at]}
        )

    placed = ranked.withColumn("_to", place("length", "rank"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "_to.sequence_id", "_to.offset")


def _places(lengths: DataFrame, capacity: int) -> DataFrame:
    """(stretch, length, rank, sequence, offset) for every piece, from rows (stretch, counts) with the pieces of each length."""

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stretch, pairs in zip(*(c.to_pylist() for c in batch.columns)):
                counts = np.zeros(capacity + 1, np.int64)
                for pair in pairs:
                    counts[pair["length"]] = pair["n"]
                size, rank, sequence, offset = two_fit_plan(counts).to_numpy().T
                last = np.append(size[1:] != size[:-1], True)
                times = np.where(last, counts[size], np.append(rank[1:], 0)) - rank
                row = np.repeat(np.arange(len(size)), times)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
                columns = np.full(len(row), stretch), size[row], rank[row] + nth, sequence[row] + nth, offset[row]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["stretch", "length", "rank", "sequence", "offset"])

    return lengths.select("stretch", "counts").mapInArrow(
        plan, "stretch bigint, length bigint, rank bigint, sequence bigint, offset bigint"
    )


def pack_stretches(docs: DataFrame, tokenizer: str, stretch: str, capacity: int = CAPACITY) -> DataFrame:
    """``pack_documents`` for each value of the integer column ``stretch`` on its own, sequences numbered in its order.

    So sequences read in order keep the mix of sources that the stretches have.
    A stretch is planned in one task and should hold some thousand sequences.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer, capacity, stretch), "pieces")
    lengths = pieces.groupBy("stretch", "length").agg(F.count("*").alias("n")).groupBy("stretch").agg(
        F.collect_list(F.struct("length", "n")).alias("counts"), F.sum("n").alias("pieces")
    )
    lengths = stored(lengths, "lengths")
    stretches, largest = lengths.agg(F.count("*"), F.coalesce(F.max("pieces"), F.lit(0))).first()
    places = stored(_places(lengths.repartitionByRange(max(1, stretches), "stretch"), capacity), "places")
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    first = places.groupBy("stretch").agg((F.max("sequence") + 1).alias("n"))
    first = first.select("stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    places = places.join(F.broadcast(first), "stretch").withColumn("sequence_id", F.col("first") + F.col("sequence"))
    ranked = running_total(pieces, ["stretch", "length"], ["doc_id", "piece", "ids_crc32"], largest, "rank")
    return ranked.join(places, ["stretch", "length", "rank"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def pack_documents_job(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """All documents of a data folder in sequences; the tokenizer's file defaults to one in ``TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(read_table(spark, root, "documents"), path)
