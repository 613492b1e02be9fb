"""Phrases whose words occur together far more often than apart, per language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.skew import join_counted
from ledgerframe.llm.words import BASE, Words, chunks, mix, owner, words
from ledgerframe.operators.ranking import top_k_per_group
from ledgerframe.session import read_table, stored

#: Characters that no phrase crosses, line ends included.
BREAKS = b".,;:!?\n\v\f\r"
BLANKS = b" \t"
#: Texts whose windows are counted together before they are shuffled.
CHUNK_BYTES = 4 << 20
#: Candidates ranked together before the best of a language are.
ROWS_PER_BUCKET = 50_000


def _strings(w: Words, which: np.ndarray) -> pa.Array:
    """The chosen words as an Arrow array."""
    size = w.end[which] - w.start[which]
    ends = np.cumsum(size)
    at = np.repeat(w.start[which] - ends + size, size) + np.arange(int(ends[-1]) if len(ends) else 0)
    offsets = np.concatenate(([0], ends))
    return pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(offsets), pa.py_buffer(w.data[at])).cast(pa.string())


def longest_windows(docs: DataFrame, most_words: int) -> DataFrame:
    """(lang, w1, ..., n): how often the ``most_words`` words from each word on occur, counted in part.

    Every word leads one window.  Near the end of a piece, where words are
    missing, the window is padded with empty words.
    """
    lead = [f"w{i + 1}" for i in range(most_words)]

    def windows(lang: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        w = words(texts, lower=True, separators=tuple(BREAKS + BLANKS))
        count = len(w.start)
        breaks = np.concatenate(([0], np.cumsum(np.isin(w.data, tuple(BREAKS)))))
        text = owner(w.first)
        piece = np.zeros(count, np.int64)
        piece[1:] = np.cumsum((breaks[w.start[1:]] > breaks[w.end[:-1]]) | (text[1:] > text[:-1]))
        lang = lang.dictionary_encode()
        key = mix(np.asarray(lang.indices, np.uint64)[text] + w.hash)
        full = []
        for i in range(1, most_words):
            there = np.zeros(count, bool)
            there[: max(0, count - i)] = piece[i:] == piece[: max(0, count - i)]
            later = np.where(there, np.roll(w.hash, -i), np.uint64(0))
            key = mix(key * np.uint64(BASE) + later)
            full.append(there)
        _, at, n = np.unique(key, return_index=True, return_counts=True)
        columns = [lang.dictionary.take(lang.indices.take(pa.array(text[at]))), _strings(w, at)]
        for i, there in enumerate(full, 1):
            some = there[at]
            place = pa.array(np.where(some, np.cumsum(some) - 1, 0), mask=~some)
            columns.append(_strings(w, at[some] + i).take(place).fill_null(""))
        return pa.RecordBatch.from_arrays([*columns, pa.array(n)], names=["lang", *lead, "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch.column(1), CHUNK_BYTES):
                yield windows(batch.column(0).slice(at, len(texts)), texts)

    schema = ", ".join(["lang string", *(f"{w} string" for w in lead), "n bigint"])
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(count, schema)


def _cut(text: str, mark: str) -> tuple[Column, Column]:
    """What stands before and after the last ``mark``."""
    after = F.substring_index(text, mark, -1)
    return F.left(F.col(text), F.length(text) - F.length(after) - 1), after


def phrase_counts(docs: DataFrame, most_words: int, least: int) -> DataFrame:
    """(lang, phrase, words, f) of all phrases of up to ``most_words`` words that occur ``least`` times.

    One row per language has no phrase and 0 words: its ``f`` counts all words.
    Only the longest windows are counted in the texts.  Each occurrence of a
    shorter phrase leads one of them, so its count is their sum.  Windows are
    dealt by all words but the last, which gives the first of these sums on the
    spot; ROLLUP adds those up over ever shorter prefixes.
    """
    lead = [f"w{i + 1}" for i in range(most_words)]
    # one string for each window: short rows make a small shuffle
    window = F.concat("lang", F.lit("\t"), F.concat_ws(" ", *lead))
    windows = longest_windows(docs, most_words).select(window.alias("window"), "n")
    head, last = _cut("window", " ")
    windows = windows.repartition(head).select(head.alias("head"), last.alias("last"), "n")
    longest = windows.groupBy("head", "last").agg(F.sum("n").alias("f"))
    heads = windows.groupBy("head").agg(F.sum("n").alias("f"))
    lang, words = _cut("head", "\t")
    leading = [F.split(words, " ")[i].alias(w) for i, w in enumerate(lead[:-2])]
    shorter = heads.select(lang.alias("lang"), *leading, "f").rollup("lang", *lead[:-2])
    shorter = shorter.agg(F.sum("f").alias("f"), F.grouping_id().alias("rolled"))
    shorter = shorter.select("lang", F.concat_ws(" ", *lead[:-2]).alias("phrase"), most_words - 2 - F.bit_count("rolled"), "f")

    def often(whole: Column) -> Column:
        # one condition on both, so that no filter moves below the shuffle, which all levels share
        return F.when(whole, F.col("f")) >= least

    longest = longest.filter(often(F.col("last") != ""))
    longest = longest.select(lang.alias("lang"), F.concat_ws(" ", words, "last").alias("phrase"), F.lit(most_words).alias("words"), "f")
    heads = heads.filter(often(~F.endswith("head", F.lit(" ")))).select(lang, words, F.lit(most_words - 1), "f")
    shorter = shorter.toDF("lang", "phrase", "words", "f")
    shorter = shorter.filter((F.col("words") == 0) | ((F.col("words") > 0) & often(~F.endswith("phrase", F.lit(" ")))))
    return longest.union(heads).union(shorter)


def _with_score(counts: DataFrame, total: int) -> DataFrame:
    """(lang, phrase, words, a, l, r, score) of every phrase of two or more words, at its weakest cut."""
    cuts = counts.filter("words > 1").withColumnRenamed("f", "a").withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cuts = stored(cuts.withColumn("rest", F.expr("substring_index(phrase, ' ', k - words)")), "cuts")
    first = counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    cuts = stored(join_counted(cuts, first, ["lang", "first"], "l", total), "cuts")
    cuts = join_counted(cuts, rest, ["lang", "rest"], "r", total)
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in "alr")
    cuts = cuts.withColumn("score", F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * a * a, l * r))
    weakest = cuts.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")


def _within_longer(counts: DataFrame) -> DataFrame:
    """(lang, phrase, longer): the count of the most frequent longer phrase that holds the phrase."""
    parts = F.expr(
        "flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1),"
        " i -> array_join(slice(split(phrase, ' '), i, n), ' '))))"
    )
    longer = counts.filter("words > 2").select("lang", F.explode(parts).alias("phrase"), "f")
    return longer.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))


def collocations(
    docs: DataFrame, most_words: int = 3, least: int = 10, top: int = 2000, within_percent: int = 50
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    A phrase has 2 to ``most_words`` words (A-Z lower-cased) that stand together
    ``a`` times, at least ``least``, with no punctuation or line end between
    them.  Cut in two, its parts occur ``l`` and ``r`` times on their own; the
    score is a million times a * a / (l * r), rounded down, at the cut where it
    is lowest, and the first of equal ones.  A phrase is left out if a longer one
    that holds it has at least ``within_percent`` per cent of its occurrences.  Ties in
    score go to the more frequent phrase, then to the first in byte order.

    ``n`` is the number of words in the language.  A null ``lang`` counts as
    ``und``.  Null and empty texts have no words; repeated rows all count.
    """
    counts = stored(phrase_counts(docs, most_words, least), "phrases")
    words = counts.filter("words = 0").select("lang", F.col("f").alias("n"))
    counts = counts.filter("words > 0")
    scored = _with_score(counts, words.agg(F.sum("n")).first()[0] or 0)
    left = scored.join(_within_longer(counts), ["lang", "phrase"], "left")
    left = stored(left.filter(F.coalesce(100 * F.col("longer") < within_percent * F.col("a"), F.lit(True))), "scored")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    left = left.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(1 + left.count() // ROWS_PER_BUCKET)))
    best = top_k_per_group(left, ["lang", "part"], order, top)
    best = top_k_per_group(best, ["lang"], order, top).join(words, "lang")
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of a data folder's documents."""
    return collocations(read_table(spark, root, "documents"))
