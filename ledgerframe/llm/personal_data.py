"""Personal data in texts: fixed formats, and identifiers found through the words around them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.session import read_table, stored

#: Formats by kind, in output order.  Loops are possessive and start only where
#: a run starts, so long runs cost linear time and no stack.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must match before a format is tried.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": FORMATS["card"], "phone": r"\+[0-9]"}
#: Shape of an unseen identifier: eight or more letters, digits, "_" or "-", three of them digits.
IDENTIFIER = r"(?<![A-Za-z0-9_-])(?=(?:[A-Za-z_-]*+[0-9]){3})[A-Za-z0-9_-]{8,}+"
ROUNDS = 3
#: A pattern counts once it has met so many different known identifiers, and
#: finds others if at least this part of what it meets is known.
MIN_KNOWN, MIN_CONFIDENCE = 3, 0.6
#: Characters searched for the word before or after an identifier.
CONTEXT = 40
SPAN = "struct<start:int,end:int,found:string,left:string,right:string>"


def _spans(text: Column, pattern: str, hint: str) -> Column:
    """(start, end, found, left, right) of every match: characters, and the words around it."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    none = F.expr(f"cast(array() as array<{SPAN}>)")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["0"])
        end = start + F.length(x["1"])
        span = F.struct(
            start.alias("start"),
            end.alias("end"),
            x["1"].alias("found"),
            F.lower(F.regexp_extract(F.substring(x["0"], -CONTEXT, CONTEXT), r"([\p{L}_]++)[^\p{L}_]*+$", 1)).alias("left"),
            F.lower(F.regexp_extract(F.substring(x["2"], 1, CONTEXT), r"^[^\p{L}_]*+([\p{L}_]++)", 1)).alias("right"),
        )
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    triples = F.arrays_zip(between, found, F.slice(between, 2, F.size(found)))
    triples = F.filter(triples, lambda x: x["1"].isNotNull())
    spans = F.aggregate(triples, F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]
    return F.when(text.rlike(hint), spans).otherwise(none)


def _valid(kind: str) -> Callable[[Column], Column]:
    """Whether a match of the kind's format is one of the kind."""

    def digits(x: Column) -> Column:
        return F.regexp_replace(x["found"], "[^0-9]", "")

    return {
        "ip": lambda x: F.forall(F.split(x["found"], r"\."), lambda part: part.cast("double") <= 255),
        "card": lambda x: F.call_function("luhn_check", digits(x)),
        "phone": lambda x: F.length(digits(x)).between(9, 15),
    }.get(kind, lambda x: F.lit(True))


def _span(kind: str) -> Callable[[Column], Column]:
    return lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"))


def _edges(rows: DataFrame, spans: Column) -> DataFrame:
    """Distinct (pattern, instance) pairs: an identifier and the word before or after it."""
    x = rows.select(F.explode(spans).alias("x"))
    sides = F.array(F.concat(F.lit("l:"), F.col("x.left")), F.concat(F.lit("r:"), F.col("x.right")))
    pairs = x.select(F.explode(sides).alias("pattern"), F.col("x.found").alias("instance"))
    return pairs.filter(F.length("pattern") > 2).distinct()


def _discover(rows: DataFrame, rounds: int) -> DataFrame:
    """Instances that the words around them tell to be identifiers."""
    known = _edges(rows, F.flatten(F.array(*FORMATS))).withColumn("known", F.lit(1))
    other = _edges(rows, F.col("other")).withColumn("known", F.lit(0))
    edges = stored(known.unionByName(other), "patterns")
    for _ in range(rounds):
        patterns = edges.groupBy("pattern").agg(F.sum("known").alias("n"), F.avg("known").alias("confidence"))
        good = patterns.filter((F.col("n") >= MIN_KNOWN) & (F.col("confidence") >= MIN_CONFIDENCE)).select("pattern")
        found = edges.filter("known = 0").join(good, "pattern", "left_semi").select("instance").distinct()
        edges = edges.join(found.withColumn("new", F.lit(1)), "instance", "left").select(
            "pattern", "instance", F.greatest("known", F.coalesce("new", F.lit(0))).alias("known")
        )
        edges = stored(edges, "patterns")
    return edges.filter("known = 1").select("instance").distinct()


def find_personal_data(docs: DataFrame, keep: list[str], text: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """The ``keep`` columns of each row with ``spans``: (kind, start, end) of the personal data in ``text``.

    Kinds are those of ``FORMATS``, then ``id`` for identifiers of no fixed
    format.  The latter are bootstrapped: formatted data are the first known
    instances; words next to known instances become patterns; a pattern that
    mostly meets known instances makes the others that it meets known, round by
    round.  Positions count characters from 0, ends exclusive.  Null and empty
    texts have no spans.  Repeated rows are each kept.
    """
    body = F.coalesce(text, F.lit(""))
    scanned = docs.select(
        *keep,
        F.monotonically_increasing_id().alias("_row"),
        *[_spans(body, p, HINTS[kind]).alias(f"_{kind}") for kind, p in FORMATS.items()],
        _spans(body, IDENTIFIER, r"[0-9]").alias("_other"),
    )
    scanned = stored(scanned, "scanned")
    valid = {k: F.filter(f"_{k}", _valid(k)) for k in FORMATS}
    rows = scanned.select("_row", F.col("_other"), *[v.alias(k) for k, v in valid.items()])
    taken = F.flatten(F.array(*FORMATS))
    rows = rows.withColumn("_taken", taken).withColumn(
        "other",
        F.filter("_other", lambda x: ~F.exists("_taken", lambda y: (y["start"] < x["end"]) & (y["end"] > x["start"]))),
    )
    rows = stored(rows.filter(F.size("_taken") + F.size("other") > 0).drop("_taken", "_other"), "candidates")
    others = rows.select("_row", F.explode("other").alias("x")).join(
        _discover(rows, rounds), F.col("x.found") == F.col("instance"), "left_semi"
    )
    others = others.groupBy(F.col("_row").alias("_r")).agg(F.collect_list(F.struct("x.start", "x.end")).alias("id"))
    spans = [F.transform(k, _span(k)) for k in FORMATS]
    none = F.expr("cast(array() as array<struct<start:int,end:int>>)")
    more = F.transform(F.array_sort(F.coalesce("id", none)), _span("id"))
    found = rows.join(others, F.col("_row") == F.col("_r"), "left").select(
        F.col("_row").alias("_r"), F.concat(*spans, more).alias("spans")
    )
    return scanned.join(found, F.col("_row") == F.col("_r"), "left").select(
        *keep, F.coalesce("spans", F.expr("cast(array() as array<struct<kind:string,start:int,end:int>>)")).alias("spans")
    )


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans are replaced as one."""

    def add(state: Column, x: Column) -> Column:
        gap = F.concat(F.substring(text, state["at"] + 1, x["start"] - state["at"]), F.lit("["), F.upper(x["kind"]), F.lit("]"))
        return F.struct(
            F.greatest(state["at"], x["end"]).alias("at"),
            F.when(x["start"] >= state["at"], F.concat(state["out"], gap)).otherwise(state["out"]).alias("out"),
        )

    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    whole = F.aggregate(
        ordered,
        F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        add,
        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced and ``n_chars``, where present, counted again."""
    names = [f"column_{i}" for i in range(len(docs.columns))]  # its own columns may be called like those made here
    text = names[docs.columns.index("text")]
    found = find_personal_data(docs.toDF(*names), names, text)
    clean = found.withColumn(text, redact(F.col(text), F.col("spans")))
    if "n_chars" in docs.columns:
        n = names[docs.columns.index("n_chars")]
        clean = clean.withColumn(n, F.when(F.size("spans") > 0, F.length(text).cast("long")).otherwise(F.col(n)))
    return clean.select(*names).toDF(*docs.columns)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document the number of spans by format, a digest of these spans, and all spans as text."""
    found = find_personal_data(docs.select("doc_id", "text"), ["doc_id"])
    kinds = F.transform("spans", lambda x: x["kind"])
    base = F.filter("spans", lambda x: x["kind"] != "id")

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return found.select(
        "doc_id",
        *[(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in FORMATS],
        F.sha2(text(base).cast("binary"), 256).alias("base_sha256"),
        text(F.col("spans")).alias("spans"),
    )


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents of a data folder."""
    return personal_data_report(read_table(spark, root, "documents"))
