"""Landing folders: delivered files per monthly batch, and the table each file feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.text import slug

LANDING_FILE = r"^landing/([0-9]{6})/([^/]+)\.xlsx$"

# File-name prefix routes; any other file is routed by the slug of its name.
ROUTES = {"progress": "construction_progress"}


def route(file_name, routes: dict[str, str] = ROUTES):
    """Table a delivered file feeds: a known prefix routes to its table, else the name's slug."""
    stem = F.regexp_replace(file_name, r"\.[^.]*$", "")
    expr = None
    for prefix, table in routes.items():
        test = file_name.startswith(prefix)
        expr = F.when(test, F.lit(table)) if expr is None else expr.when(test, F.lit(table))
    return slug(stem) if expr is None else expr.otherwise(slug(stem))


def landing_manifest(paths: DataFrame, since: int | None = None, path_col: str = "sheet_path") -> DataFrame:
    """One row per distinct landing workbook path from batch ``since`` on, routed to its table."""
    p = F.col(path_col)
    files = paths.select(p.alias("sheet_path")).distinct().filter(F.col("sheet_path").rlike(LANDING_FILE))
    files = files.withColumn("source_folder", F.regexp_extract("sheet_path", LANDING_FILE, 1).cast("int"))
    if since is not None:
        files = files.filter(F.col("source_folder") >= since)
    name = F.regexp_extract("sheet_path", r"([^/]+)$", 1)
    return files.select("sheet_path", "source_folder", name.alias("file_name"), route(name).alias("table_name"))


def discover_batches(spark: SparkSession, root: str, since: int | None = None) -> DataFrame:
    """Manifest of workbook files under ``<root>/<yyyymm>/`` folders, read without their content."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    rel = F.regexp_extract("path", r"([0-9]{6}/[^/]+\.xlsx)$", 1)
    named = listing.withColumn("sheet_path", F.concat(F.lit("landing/"), rel)).filter(rel != "")
    manifest = landing_manifest(named, since)
    return manifest.join(named.select("sheet_path", "path", "length"), "sheet_path", "left")
