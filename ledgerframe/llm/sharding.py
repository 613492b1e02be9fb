"""Even shards that keep linked documents together, by balanced label propagation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.llm.numbering import running_total
from ledgerframe.session import read_table, stored

MAX_ROUNDS = 8
#: Parts for each shard that a link's rows are hashed to; a part is the least that moves.
PARTS = 64


def _pick(values: list[int], at: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), at.cast("int") + 1)


def _laid_out(parts: DataFrame, shards: int, quota: list[int], slack: int) -> DataFrame:
    """Cells (link, part, shard, n): links one after the other, cut into shards that keep ``slack`` places free.

    The largest links come first, so they begin where a shard does or close to
    the end of another large one; there are at most ``PARTS`` of them a shard.
    A part that crosses the end of its shard's quota has no shard yet; its ``shard`` is ``shards``.
    """
    links = stored(parts.groupBy("link").agg(F.sum("n").alias("_all")).filter("_all > 1"), "links")
    large = F.col("_all") > quota[0] / PARTS
    first = links.filter(large).agg(F.sum("_all")).first()[0] or 0
    ahead = Window.orderBy(F.desc("_all"), "link").rowsBetween(Window.unboundedPreceding, -1)
    few = links.filter(large).withColumn("begin", F.coalesce(F.sum("_all").over(ahead), F.lit(0)))
    many = running_total(links.filter(~large), [], ["link"], links.count(), "begin", F.col("_all"))
    links = few.unionByName(many.withColumn("begin", F.col("begin") + first))
    before = Window.partitionBy("link").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    cells = parts.join(links, "link").withColumn("_from", F.col("begin") + F.coalesce(F.sum("n").over(before), F.lit(0)))
    starts = [sum(q - slack for q in quota[:s]) for s in range(shards)]
    shard = sum((F.col("_from") >= F.lit(start)).cast("int") for start in starts) - F.lit(1)
    cells = cells.withColumn("_shard", shard)
    fits = F.col("_from") - _pick(starts, F.col("_shard")) + F.col("n") <= _pick(quota, F.col("_shard"))
    return cells.select("link", "part", F.when(fits, F.col("_shard")).otherwise(shards).cast("int").alias("shard"), "n")


def _propagate(cells: DataFrame, shards: int, quota: list[int], rounds: int) -> DataFrame:
    """Move cells (link, part, shard, n) towards the shard most of their link's rows are in, within the quotas.

    A cell's first choice is the fullest of its link's shards that has room for it.
    """
    for _ in range(rounds):
        load = {r[0]: r[1] for r in cells.groupBy("shard").agg(F.sum("n")).collect()}
        free = [max(0, quota[s] - load.get(s, 0)) for s in range(shards)]
        votes = cells.filter(F.col("shard") < shards).groupBy("link", "shard").agg(F.sum("n").alias("votes"))
        votes = votes.groupBy("link").agg(
            F.sort_array(F.collect_list(F.struct("votes", (-F.col("shard")).alias("low"))), asc=False).alias("votes")
        )
        here = F.get(F.filter("votes", lambda v: v["low"] == -F.col("shard")), F.lit(0))
        best = F.get(F.filter("votes", lambda v: _pick(free, -v["low"]) >= F.col("n")), F.lit(0))
        moving = cells.join(votes, "link", "left").withColumn("_here", here).withColumn("_best", best)
        to = F.when(F.col("_here").isNull() | (F.col("_best") > F.col("_here")), -F.col("_best.low"))
        moving = stored(moving.select("link", "part", "shard", "n", to.alias("to")), "moves")
        wanted = moving.filter("to is not null")
        if wanted.isEmpty():
            return cells
        ranked = running_total(wanted, ["to"], ["link", "part"], wanted.count(), "ahead", F.col("n"))
        ranked = ranked.withColumn(
            "shard", F.when(F.col("ahead") + F.col("n") <= _pick(free, F.col("to")), F.col("to")).otherwise(F.col("shard"))
        )
        cells = stored(
            moving.filter("to is null").select("link", "part", "shard", "n")
            .unionByName(ranked.select("link", "part", F.col("shard").cast("int"), "n")),
            "cells",
        )
    return cells


def balanced_shards(rows: DataFrame, link: str, order: list[str], shards: int = 8, rounds: int = MAX_ROUNDS) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the shard).

    Shard sizes differ by at most one row.  Rows with an equal ``link`` are
    linked.  They start side by side, so few links cross from one shard to the
    next, and each round moves parts of these to the shard that holds most of
    their link's rows and has room for them.  A link larger than a shard fills
    one shard and spills into the next.
    Unlinked rows then fill the shards up exactly.  ``order`` names columns that
    tell rows apart; equal rows may trade places.  Null links are unlinked.

    ``rows`` must be a stored table.  The driver sees only one number a shard.
    """
    total = rows.count()
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(PARTS * shards)).cast("int"))
    parts = rows.filter(F.col(link).isNotNull()).groupBy(F.col(link).alias("link"), F.col("_part").alias("part")).agg(
        F.count("*").alias("n")
    )
    parts = stored(parts, "parts")
    linked = parts.groupBy("link").agg(F.sum("n").alias("n")).filter("n > 1").agg(F.sum("n")).first()[0] or 0
    slack = min((total - linked) // shards, quota[-1] // 8 + 1)
    cells = _propagate(stored(_laid_out(parts, shards, quota, slack), "cells"), shards, quota, rounds)
    cells = cells.filter(F.col("shard") < shards)
    placed = cells.select(F.col("link").alias(link), F.col("part").alias("_part"), F.col("shard").cast("int").alias("_at"))
    rows = rows.join(placed, [link, "_part"], "left").withColumn("_at", F.coalesce("_at", F.lit(shards)))
    rows = running_total(stored(rows, "placed"), ["_at"], order, total, "_rank")
    load = {r[0]: r[1] for r in cells.groupBy("shard").agg(F.sum("n")).collect()}
    kept = [min(load.get(s, 0), quota[s]) for s in range(shards)]
    spare = [0]  # rows over quota in the shards before, then the unlinked rows, share the open places
    for s in range(shards):
        spare.append(spare[-1] + load.get(s, 0) - kept[s])
    open_to = [0]
    for s in range(shards):
        open_to.append(open_to[-1] + quota[s] - kept[s])
    stays = (F.col("_at") < shards) & (F.col("_rank") < _pick([*kept, 0], F.col("_at")))
    place = _pick(spare, F.col("_at")) + F.col("_rank") - _pick([*kept, 0], F.col("_at"))
    filled = sum((F.col("_place") >= F.lit(end)).cast("int") for end in open_to[1:-1]) if shards > 1 else F.lit(0)
    return (
        rows.withColumn("_place", F.when(~stays, place))
        .withColumn("shard", F.when(stays, F.col("_at")).otherwise(filled).cast("int"))
        .withColumn(
            "slot",
            F.when(stays, F.col("_rank"))
            .otherwise(_pick(kept, F.col("shard")) + F.col("_place") - _pick(open_to, F.col("shard"))).cast("long"),
        )
        .drop("_part", "_at", "_rank", "_place")
    )


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """A shard and slot for every document; equal texts are linked.

    Shards hold equal numbers of documents, at most one apart (law ``rows``),
    so ``grown_shard`` is null.  A null text has size 1 like an empty one, and
    the two are linked.  An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.unhex(F.md5(text.cast("binary"))).alias("link"),
    )
    placed = balanced_shards(stored(rows, "sizes"), "link", ["doc_id", "link"], shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def shard_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents of a data folder in eight shards."""
    return shard_documents(read_table(spark, root, "documents"))
