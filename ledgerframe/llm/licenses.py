"""License notices in texts, by an exact set-similarity join with templates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.words import chunks, owner, words
from ledgerframe.session import read_table, stored

#: Everything in ASCII but letters and digits separates words.
SEPARATORS = tuple(b for b in range(0x80) if not (0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A))
#: Phrases that give their label wherever their words stand one after the other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Usual notices of public licenses, by label.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "mit": "released under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "gpl-3.0": "this work is licensed under the gnu general public license version 3",
    "mpl-2.0": "subject to the terms of the mozilla public license v 2 0",
    "cc-by-nc-4.0": "licensed under cc by nc 4 0",
    "cc-by-sa-4.0": "licensed under a creative commons attribution sharealike 4 0 international license",
    "copyright": "copyright all rights reserved",
}
CONTAINMENT = 0.8
#: A block is this many words; the next one begins half a block later.
BLOCK = 64


def _hashes(texts: list[str]) -> list[np.ndarray]:
    w = words(pa.array(texts, pa.string()), True, SEPARATORS)
    return np.split(w.hash, w.first[1:-1])


def _token_counts(docs: DataFrame, tokens: np.ndarray) -> dict[int, int]:
    """How often each template token occurs in all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(tokens), np.int64)
        for batch in batches:
            for _, texts in chunks(batch.column(0)):
                h = words(texts, True, SEPARATORS).hash
                at = np.minimum(np.searchsorted(tokens, h), len(tokens) - 1)
                total += np.bincount(at[tokens[at] == h], minlength=len(tokens))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(tokens))), pa.array(total)], names=["token", "n"])

    counts = docs.select("text").mapInArrow(count, "token bigint, n bigint").groupBy("token").agg(F.sum("n"))
    return dict(counts.collect())


def _scan(docs: DataFrame, tokens: np.ndarray, prefix: np.ndarray) -> DataFrame:
    """Per document the places of PHRASES, and each block with a prefix token: its template tokens."""
    phrases = _hashes(list(PHRASES))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch.column(1)):
                w = words(texts, True, SEPARATORS)
                doc = owner(w.first)
                places = []
                for k, phrase in enumerate(phrases):
                    found = np.flatnonzero(w.hash == phrase[0])
                    found = found[found + len(phrase) <= w.first[doc[found] + 1]]
                    for i, h in enumerate(phrase[1:], 1):
                        found = found[w.hash[found + i] == h]
                    places += [(int(doc[x]), int(x - w.first[doc[x]]), k) for x in found]
                base: list[list[dict]] = [[] for _ in range(len(texts))]
                for i, place, k in sorted(places):
                    base[i].append({"place": place, "phrase": k})
                token = np.minimum(np.searchsorted(tokens, w.hash), len(tokens) - 1)
                hit = np.flatnonzero(tokens[token] == w.hash)
                inside, half = hit - w.first[doc[hit]], BLOCK // 2
                blocks: dict[tuple[int, int], set[int]] = {}
                for x, block in zip(hit[prefix[token[hit]]], inside[prefix[token[hit]]] // half):
                    for b in (int(block) - 1, int(block)):
                        if b >= 0 or block == 0:
                            blocks.setdefault((int(doc[x]), max(b, 0)), set())
                for i, b in blocks:
                    a = w.first[i] + b * half
                    near = hit[np.searchsorted(hit, a) : np.searchsorted(hit, min(a + BLOCK, w.first[i + 1]))]
                    blocks[i, b] = set(token[near].tolist())
                held: list[list[dict]] = [[] for _ in range(len(texts))]
                for (i, b), found_tokens in sorted(blocks.items()):
                    held[i].append({"block": b, "tokens": sorted(found_tokens)})
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, len(texts)),
                        pa.array(np.diff(w.first)),
                        pa.array(base, pa.list_(pa.struct([("place", pa.int64()), ("phrase", pa.int32())]))),
                        pa.array(held, pa.list_(pa.struct([("block", pa.int32()), ("tokens", pa.list_(pa.int32()))]))),
                    ],
                    names=["doc_id", "n_words", "base", "blocks"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan,
        f"doc_id {kind}, n_words bigint, base array<struct<place:bigint,phrase:int>>, "
        "blocks array<struct<block:int,tokens:array<int>>>",
    )


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None, containment: float = CONTAINMENT) -> DataFrame:
    """Per document the places of fixed phrases, the labels found, and the closest template's score.

    A template is found in a block of ``BLOCK`` words that holds at least the
    ``containment`` share of its distinct words; blocks overlap by half.  Words
    are ordered by their count in all texts, rarest first.  A block can only
    reach the share if it holds one of the template's first words (the prefix),
    enough template words at all (length), and enough after the first word they
    share (position); the exact share is computed for what is left.

    ``score`` is the highest share of a found template, 1 with a phrase, else 0.
    Null and empty texts have no words and no labels.
    """
    templates = templates or TEMPLATES
    sets = [np.unique(h) for h in _hashes(list(templates.values()))]
    tokens = np.unique(np.concatenate(sets))
    counts = _token_counts(docs, tokens)
    order = np.argsort([counts.get(i, 0) for i in range(len(tokens))], kind="stable")
    rank = np.argsort(order)
    rows, prefix = [], np.zeros(len(tokens), bool)
    for label, s in zip(templates, sets):
        ids = sorted(np.searchsorted(tokens, s).tolist(), key=lambda t: rank[t])
        need = int(np.ceil(containment * len(ids) - 1e-9))
        first = ids[: len(ids) - need + 1]
        prefix[first] = True
        rows += [(t, place, label, need, ids) for place, t in enumerate(first)]
    spark = docs.sparkSession
    scanned = stored(
        _scan(docs, tokens, prefix).withColumn("row", F.monotonically_increasing_id()), "blocks"
    )
    starts = spark.createDataFrame(rows, "token int, place int, label string, need int, words array<int>")
    blocks = scanned.select("row", F.explode("blocks").alias("b")).select("row", "b.block", "b.tokens", F.explode("b.tokens").alias("token"))
    pairs = blocks.join(F.broadcast(starts), "token")
    pairs = pairs.filter((F.size("tokens") >= F.col("need")) & (F.size("words") - F.col("place") >= F.col("need")))
    share = F.size(F.array_intersect("words", "tokens"))
    found = pairs.withColumn("share", share).filter("share >= need").groupBy(F.col("row").alias("_row")).agg(
        F.collect_set("label").alias("found"), F.max(F.col("share") / F.size("words")).alias("score")
    )
    names = F.array(*[F.lit(x) for x in PHRASES.values()])
    base = F.array_distinct(F.transform("base", lambda x: F.element_at(names, x["phrase"] + 1)))
    none = F.expr("cast(array() as array<string>)")
    joined = scanned.withColumn("labels", base).join(found, F.col("row") == F.col("_row"), "left")
    places = F.transform("base", lambda x: x["place"])
    return joined.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort("labels"), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("labels", F.coalesce("found", none))), ",").alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"),
    )


def find_licenses_job(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents of a data folder."""
    return find_licenses(read_table(spark, root, "documents"))
