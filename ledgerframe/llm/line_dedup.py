"""Lines that many documents share, such as menus and notices, removed from all of them."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.skew import join_counted
from ledgerframe.llm.storage import free_name
from ledgerframe.session import read_table, stored

#: Stripped from both ends of a line before lines are compared.
BLANKS = b" \t\n\v\f\r"
#: Tells texts apart whose documents share an id.
TEXT_HASH = "xxhash64(text) as text_hash"


def line_keys(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """(doc_id, text_hash, key, places): each different line of a document once, with all its places.

    ``key`` is a 128-bit digest of the line without blanks at its ends and with
    A-Z lower-cased.  Lines of fewer than ``min_length`` characters are left out.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                places = defaultdict(list)
                for place, line in enumerate((batch.column(1)[row].as_py() or "").encode().split(b"\n")):
                    line = line.strip(BLANKS).lower()
                    if len(line) >= min_length and len(line.decode()) >= min_length:
                        places[hashlib.blake2b(line, digest_size=16).digest()].append(place)
                of = pa.array([row] * len(places), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(of),
                        batch.column(2).take(of),
                        pa.array(places.keys(), pa.binary()),
                        pa.array(places.values(), pa.list_(pa.int32())),
                    ],
                    names=["doc_id", "text_hash", "key", "places"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.selectExpr("doc_id", "text", TEXT_HASH).mapInArrow(
        scan, f"doc_id {kind}, text_hash bigint, key binary, places array<int>"
    )


def _with_common_lines(docs: DataFrame, name: str, min_docs: int, min_length: int) -> DataFrame:
    """``docs`` with the places of lines that ``min_docs`` documents or more have in column ``name``, null if none."""
    lines = stored(line_keys(docs, min_length), "lines")
    once = lines.groupBy("key", "doc_id", "text_hash").agg(F.count("*").alias("rows"))
    common = once.groupBy("key").agg(F.count("*").alias("docs"), F.sum("rows").alias("rows")).filter(F.col("docs") >= min_docs)
    common = stored(common.select("key", "rows"), "common")
    of_id, of_text = free_name(docs, "of_id"), free_name(docs, "of_text")
    found = join_counted(lines, common, ["key"], "rows", lines.count())
    found = found.groupBy(F.col("doc_id").alias(of_id), F.col("text_hash").alias(of_text)).agg(
        F.array_distinct(F.flatten(F.collect_list("places"))).alias(name)
    )
    same = F.col("doc_id").eqNullSafe(F.col(of_id)) & (F.xxhash64("text") == F.col(of_text))
    return docs.join(found, same, "left").drop(of_id, of_text)


def _without(text: str, places: str) -> Column:
    """The texts of a column without the lines at the places in another one."""

    def keep(texts: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for text, gone in zip(texts, places):
            text = text.as_py()
            if text is not None and gone.is_valid:
                gone = set(gone.as_py())
                text = "\n".join(line for place, line in enumerate(text.split("\n")) if place not in gone)
            out.append(text)
        return pa.array(out, pa.string())

    return F.arrow_udf(keep, "string")(text, places)


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_length: int = 1) -> DataFrame:
    """``docs`` with every line removed from ``text`` that ``min_docs`` or more documents have.

    Lines end at line feeds.  They are equal if they are so without blanks at
    both ends and with A-Z lower-cased; lines shorter than ``min_length``
    characters always stay.  A line counts once per document, however often the
    document repeats it.  Rows with the same doc_id and text are one document,
    so repeated rows don't make a line common; copies under other ids do.  Null
    texts stay null, and a text whose lines are all common becomes empty.

    Only digests and places of lines are shuffled to count them; the texts
    themselves move once, to meet the places to drop.
    """
    places = free_name(docs, "places")
    docs = _with_common_lines(docs, places, min_docs, min_length)
    return docs.withColumn("text", _without("text", places)).drop(places)


def common_lines_report(docs: DataFrame, min_docs: int = 10, min_length: int = 1) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept_sha256) for every row of ``docs``.

    Lines are dropped as by ``drop_common_lines``.  ``kept_sha256`` is the
    digest of the text that is left.  A null or empty text is one empty line.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = _with_common_lines(docs, "places", min_docs, min_length)
    return docs.select(
        "doc_id",
        (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("places"), F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(_without("text", "places").cast("binary"), 256).alias("kept_sha256"),
    )


def common_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents of a data folder without lines that ten or more of them have."""
    return common_lines_report(read_table(spark, root, "documents"))
