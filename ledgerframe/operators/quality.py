"""Data-quality findings as DataFrames: duplicates, key uniqueness, coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.fiscal import month_range, yyyymm


def duplicate_keys(df: DataFrame, keys: Sequence[str], limit: int = 10) -> DataFrame:
    """Keys occurring more than once with their row counts, the first ``limit`` in key order.

    NULL is a key value like any other and sorts first.  ``rows_involved`` is
    the number of rows over all duplicated keys, computed once as a scalar
    subquery rather than a window over every duplicated key.
    """
    dups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count")).filter(F.col("count") > 1)
    involved = dups.select(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint")).scalar()
    first = dups.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(limit)
    return first.withColumn("rows_involved", involved)


def key_counts(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """One row: rows, distinct keys (column by column, NULL equal to NULL) and their difference."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
    ).withColumn("duplicates", F.col("rows") - F.col("distinct_keys"))


def row_copies(df: DataFrame, table_name: str) -> DataFrame:
    """One row: rows, rows distinct over all columns, exact copies and their share."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    counted = per_row.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    dup = F.col("rows") - F.col("distinct_rows")
    return counted.select(
        "table_name",
        "rows",
        "distinct_rows",
        dup.alias("duplicate_rows"),
        F.when(F.col("rows") > 0, dup / F.col("rows")).alias("share"),
    )


def batch_counts(df: DataFrame, table_name: str, batch_col: str = "source_folder") -> DataFrame:
    """Rows per delivered batch of one table."""
    return df.groupBy(F.col(batch_col).cast("int").alias("batch")).agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "table_name", F.lit(table_name)
    )


def month_grid(spark: SparkSession, tables: Sequence[str], first: str, last: str) -> DataFrame:
    """Every listed table with every batch number of an inclusive month range."""
    names = spark.createDataFrame([(t,) for t in tables], "table_name string")
    months = month_range(F.lit(first).cast("date"), F.lit(last).cast("date"))
    return names.select("table_name", F.explode(months).alias("_m")).select(
        "table_name", yyyymm(F.col("_m")).alias("batch")
    )


def coverage(grid: DataFrame, counts: DataFrame) -> DataFrame:
    """Rows per table and expected batch, 0 and flagged missing where none arrived."""
    joined = grid.join(counts, ["table_name", "batch"], "left")
    rows = F.coalesce(F.col("rows"), F.lit(0).cast("bigint"))
    return joined.select("table_name", "batch", rows.alias("rows"), (rows == 0).alias("missing"))




def compare_row_counts(current: DataFrame, backup: DataFrame, by: Sequence[str] | None = None) -> DataFrame:
    """Rows before (in the backup) and after (in the current table), and the change.

    Both sides are tagged and unioned, then counted with ``count_if`` in one
    aggregation, optionally per ``by`` columns (one month, say); a group
    present on one side only counts 0 on the other.
    """
    by = list(by or [])
    tagged = current.select(*by, F.lit(True).alias("_after")).unionByName(backup.select(*by, F.lit(False).alias("_after")))
    grouped = tagged.groupBy(*by) if by else tagged.groupBy()
    counted = grouped.agg(
        F.count_if(~F.col("_after")).alias("rows_before"),
        F.count_if(F.col("_after")).alias("rows_after"),
    )
    return counted.withColumn("change", F.col("rows_after") - F.col("rows_before"))


def unregistered_tables(manifest: DataFrame, registered: Sequence[str]) -> DataFrame:
    """Routed tables that have no contract, with their number of files (an anti join)."""
    names = manifest.sparkSession.createDataFrame([(t,) for t in registered], "table_name string")
    return (
        manifest.join(names, "table_name", "left_anti")
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("files"))
    )
