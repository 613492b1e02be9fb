"""Delivered files: batch stamps, CSV scans under a contract, routing and per-table file choice.

Files land under six-digit month folders (``.../<yyyymm>/<name>``).  The batch
month is read from each row's own file path, so one scan over every month
folder replaces a loop over batches, and the listing is a DataFrame that
Spark plans like any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.text import slug
from ledgerframe.sources.contracts import Contract

BATCH_IN_PATH = r"/([0-9]{6})/[^/]*$"
MONTH_STAMP = r"[_-]?([0-9]{6})$"
NUMERIC_PREFIX = r"^[0-9]+[_ -]?"


def stamp_batch(df: DataFrame, name: str = "source_folder") -> DataFrame:
    """Adds the batch month (``yyyymm`` as an integer) read from each row's file path.

    ``df`` must come straight from a file scan, which exposes the hidden
    ``_metadata.file_path`` column; a path outside a month folder gives NULL.
    """
    path = F.col("_metadata.file_path")
    return df.withColumn(name, F.regexp_extract(path, BATCH_IN_PATH, 1).try_cast("int"))


def scan_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    contract: Contract | None = None,
    mode: str = "strict",
) -> DataFrame:
    """Many monthly CSV files in one scan, stamped with their batch month.

    With a contract, columns are taken by position under the contract's names
    and types (the header row is skipped); ``mode="strict"`` fails on any
    malformed row, ``"lenient"`` reads a short row with NULLs.  Without a
    contract the schema is inferred from the header.  Quoted fields may hold
    line breaks.
    """
    reader = (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("encoding", "UTF-8")
    )
    if contract is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(contract.schema()).option("enforceSchema", "true")
        reader = reader.option("mode", "FAILFAST" if mode == "strict" else "PERMISSIVE")
    return stamp_batch(reader.csv(list(paths) if not isinstance(paths, str) else paths))


def route_files(files: DataFrame, routes: DataFrame, name_col: str = "file_name") -> DataFrame:
    """The table each delivered file feeds.

    ``routes`` holds ``(file_name, table_name, priority)`` mapping rows.  In
    order: an exact file-name match (lowest priority wins when several rows
    map the name), then the name with its month stamp removed, else the
    name's slug.  Both lookups are equi-joins on a name reduced to one row
    per mapped name, so a file never meets more than one mapping row.
    """
    mapping = routes.groupBy(F.col("file_name").alias("_key")).agg(
        F.min_by("table_name", F.struct("priority", "table_name")).alias("_table")
    )
    stem = F.regexp_replace(F.col(name_col), r"\.[^.]*$", "")
    unstamped = F.concat(F.regexp_replace(stem, MONTH_STAMP, ""), F.regexp_extract(F.col(name_col), r"(\.[^.]*)$", 1))
    exact = mapping.select(F.col("_key").alias("_exact_key"), F.col("_table").alias("_exact"))
    stamped = mapping.select(F.col("_key").alias("_stamp_key"), F.col("_table").alias("_stamped"))
    out = (
        files.withColumn("_unstamped", unstamped)
        .join(exact, F.col(name_col) == F.col("_exact_key"), "left")
        .join(stamped, F.col("_unstamped") == F.col("_stamp_key"), "left")
    )
    table = F.coalesce(F.col("_exact"), F.col("_stamped"), slug(stem))
    return out.withColumn("table_name", table).drop("_unstamped", "_exact_key", "_exact", "_stamp_key", "_stamped")


def resolve_table_files(
    files: DataFrame,
    tables: Sequence[str],
    aliases: Mapping[str, Sequence[str]] | None = None,
    month_col: str = "source_folder",
) -> DataFrame:
    """One file per expected table and batch month, or ``skipped`` when none matches.

    A file's name stem is reduced to a base name by removing a trailing month
    stamp and a leading number.  Priority: the table name (1), the name with
    the month (2), an alias (3), an alias with the month (4), a numbered name
    (5).  The expected grid (tables x delivered months) is left-joined to the
    candidates on the base name, and ``min_by`` keeps the best one per table
    and month, ties broken by path.
    """
    spark = files.sparkSession
    aliases = aliases or {}
    names = [(t, t, False) for t in tables] + [(t, a, True) for t, al in aliases.items() for a in al]
    name_rows = spark.createDataFrame(names, "table_name string, base string, is_alias boolean")
    stem = F.regexp_replace(F.regexp_extract("file_name", r"([^/]+)$", 1), r"\.[^.]*$", "")
    stamp = F.regexp_extract(stem, MONTH_STAMP, 1)
    numbered = stem.rlike(NUMERIC_PREFIX + ".")
    base = F.regexp_replace(F.regexp_replace(stem, MONTH_STAMP, ""), NUMERIC_PREFIX, "")
    candidates = files.select(
        month_col, "file_name", "path", base.alias("base"), (stamp != "").alias("stamped"),
        (stamp == F.col(month_col).cast("string")).alias("own_month"), numbered.alias("numbered"),
    ).join(name_rows, "base", "inner")
    candidates = candidates.filter(~F.col("stamped") | F.col("own_month"))
    priority = (
        F.when(F.col("numbered"), F.lit(5))
        .otherwise(F.lit(1) + F.when(F.col("stamped"), 1).otherwise(0) + F.when(F.col("is_alias"), 2).otherwise(0))
    )
    best = candidates.withColumn("priority", priority).groupBy("table_name", month_col).agg(
        F.min_by(F.struct("path", "file_name", "priority"), F.struct("priority", "path")).alias("_best")
    )
    grid = files.select(month_col).distinct().withColumn(
        "table_name", F.explode(F.array(*[F.lit(t) for t in tables]))
    )
    out = grid.join(best, ["table_name", month_col], "left")
    return out.select(
        "table_name", month_col,
        F.col("_best.path").alias("path"), F.col("_best.file_name").alias("file_name"),
        F.col("_best.priority").alias("priority"),
        F.when(F.col("_best").isNull(), F.lit("skipped")).otherwise(F.lit("resolved")).alias("status"),
    )


def scan_sheet_rows(rows: DataFrame, header: Sequence[str], keys: Sequence[str] = ("sheet_path", "row_no")) -> DataFrame:
    """Ragged sheet rows to a table with one column per header cell.

    ``rows`` carries a ``cells`` array per row.  A short row is padded with
    ``''``; cells beyond the header width are cut.
    """
    return rows.select(
        *keys, *[F.coalesce(F.get(F.col("cells"), i), F.lit("")).alias(h) for i, h in enumerate(header)]
    )
