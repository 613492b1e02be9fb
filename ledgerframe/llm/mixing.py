"""Interleaving sources to target weights with release times and deadlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.llm.numbering import running_total
from ledgerframe.session import read_table, stored

#: Places in one frame of the schedule, to which the weights are rounded.
FRAME = 1000
BLOCK_BYTES = 1 << 16
#: Blocks in a stretch of the mix.
STRETCH = 512
POWER = 0.7


def tempered_weights(sizes: DataFrame, power: float = POWER) -> DataFrame:
    """Target weights (source, weight) from sizes (source, bytes): small sources weigh more than their size."""
    return sizes.select("source", F.pow("bytes", F.lit(power)).alias("weight"))


def frame_schedule(weights: DataFrame, frame: int = FRAME) -> DataFrame:
    """(source, share, places): the places of each source's blocks in a frame that repeats.

    A source with share s of m places owns s blocks a frame.  Its block j is
    released at floor(j*m/s) and due at ceil((j+1)*m/s), and each place takes
    the released block that is due first.  All deadlines are met, so after any
    number of places every source is less than one block from its share.
    """
    total = weights.agg(F.sum("weight").alias("total"))
    shares = weights.crossJoin(F.broadcast(total)).select(
        "source", F.greatest(F.lit(1), F.round(F.col("weight") / F.col("total") * frame)).cast("int").alias("share")
    )
    one = shares.agg(F.array_sort(F.collect_list(F.struct("source", "share"))).alias("s"), F.sum("share").cast("int").alias("m"))
    return one.filter("m > 0").selectExpr(
        """explode(transform(
            aggregate(
                sequence(0, m - 1),
                named_struct('done', transform(s, x -> 0), 'order', cast(array() as array<int>)),
                (state, t) -> aggregate(
                    array(array_min(filter(
                        transform(s, (x, i) -> named_struct(
                            'due', cast(ceil((state.done[i] + 1) * m / x.share) as long),
                            'i', i,
                            'released', floor(state.done[i] * m / x.share) <= t)),
                        x -> x.released)).i),
                    state,
                    (old, next) -> named_struct(
                        'done', transform(old.done, (d, i) -> d + if(i = next, 1, 0)),
                        'order', concat(old.order, array(next))))
            ).order,
            (i, t) -> named_struct('source', s[i].source, 'share', s[i].share, 'frame', m, 'place', t))) as p"""
    ).groupBy("p.source", "p.share", "p.frame").agg(F.array_sort(F.collect_list("p.place")).alias("places"))


def mixing_turns(
    docs: DataFrame, weights: DataFrame | None = None, frame: int = FRAME, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """(doc_id, source, size, row_key, block, turn): when each document is due, without its text.

    Each source (null is one of its own) is cut into blocks of ``block_bytes``
    bytes of text.  A block's ``turn`` comes from ``frame_schedule``, so any
    stretch from the start holds every source at its weight, to less than one
    block, while all sources last.  Later the rest keep their order.  Every row
    stays, once.  Sources without a weight, or with one that isn't positive,
    get the smallest share.  A document longer than a block takes the turns of
    the blocks that it covers.  ``row_key`` tells documents apart by id and text.
    """
    rows = stored(
        docs.select(
            "doc_id",
            "source",
            (F.octet_length(F.coalesce("text", F.lit(""))) + F.lit(1)).cast("long").alias("size"),
            F.unhex(F.md5(F.concat_ws("|", "doc_id", "source", "text").cast("binary"))).alias("row_key"),
        ),
        "sizes",
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("bytes"))
    if weights is None:
        weights = tempered_weights(sizes)
    else:
        given = weights.select(F.col("source").alias("_s"), "weight")
        weights = sizes.join(given, F.col("source").eqNullSafe(F.col("_s")), "left").select(
            "source", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight")
        )
    plan = stored(frame_schedule(weights, frame).withColumnRenamed("source", "_s"), "schedule")
    rows = running_total(rows, ["source"], ["row_key"], rows.count(), "before", F.col("size"))
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("_s")))
    rows = rows.withColumn("block", F.floor(F.col("before") / block_bytes))
    turn = F.floor(F.col("block") / F.col("share")) * F.col("frame") + F.element_at(
        "places", (F.col("block") % F.col("share") + 1).cast("int")
    )
    return rows.withColumn("turn", turn).select("doc_id", "source", "size", "row_key", "block", "turn")


def mixing_order(docs: DataFrame, weights: DataFrame | None = None, turns_per_task: int = 512) -> DataFrame:
    """``mixing_turns`` with ``position``, the document's place in the whole mix, gapless from 0."""
    rows = stored(mixing_turns(docs, weights).withColumn("part", F.floor(F.col("turn") / turns_per_task)), "turns")
    parts = rows.groupBy("part").agg(F.count("*").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("part").orderBy("turn", "row_key")) - 1
    return rows.withColumn("inside", inside).join(parts, "part").select(
        "doc_id", "source", "size", "block", "turn", (F.col("start") + F.col("inside")).alias("position")
    )


def _stretches(turns: DataFrame, block_bytes: int, blocks: int) -> DataFrame:
    """``turns`` with ``stretch``: the mix cut into consecutive ranges of turns of about ``blocks`` blocks each."""
    turns = stored(turns.withColumn("part", F.floor(F.col("turn") / max(1, blocks // 8))), "turns")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = turns.groupBy("part").agg(F.sum("size").alias("bytes"))
    before = F.coalesce(F.sum("bytes").over(earlier), F.lit(0))
    parts = parts.select("part", F.floor(before / (block_bytes * blocks)).alias("stretch"))
    return turns.join(F.broadcast(parts), "part")


def mixed_documents(
    docs: DataFrame,
    weights: DataFrame | None = None,
    stretch: str | None = None,
    block_bytes: int = BLOCK_BYTES,
    stretch_blocks: int = STRETCH,
) -> DataFrame:
    """``docs`` with its own columns, sorted so that files read in order hold the sources at their weights.

    ``stretch`` names a further column with the number of the stretch of the mix
    that a document is in.  Each stretch holds the sources at their weights too.
    """
    turns = mixing_turns(docs, weights, block_bytes=block_bytes)
    turns = turns.groupBy("row_key").agg(F.min("turn").alias("turn"), F.sum("size").alias("size"))
    if stretch:
        turns = _stretches(turns, block_bytes, stretch_blocks)
    names = [f"column_{i}" for i in range(len(docs.columns))]  # its own columns may be called like those made here
    key = F.concat_ws("|", *[names[docs.columns.index(c)] for c in ("doc_id", "source", "text")])
    rows = docs.toDF(*names).withColumn("row_key", F.unhex(F.md5(key.cast("binary")))).join(turns, "row_key")
    more = {"stretch": stretch} if stretch else {}
    return rows.sort("turn", "row_key").select(*names, *more).toDF(*docs.columns, *more.values())


def mix_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """The order in which to read all documents of a data folder, small sources raised by tempered weights."""
    return mixing_order(read_table(spark, root, "documents"))
