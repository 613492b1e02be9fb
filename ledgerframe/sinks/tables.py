"""Table sinks on plain Parquet folders.

A replacement is written to a staging folder beside the target and swapped in
by renames, so the target is never overwritten while it is being read and a
failed write leaves it untouched.  The replaced version is kept beside the
target under a ``.previous-<id>`` name; nothing here deletes a folder it did
not create in the same call.  Renames assume a single writer per table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Spark's partition name for rows without a value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def finish_replacement(spark: SparkSession, target: str) -> None:
    """Swap in the new version if an earlier replacement stopped between its two renames."""
    fs, table = _fs(spark, target.rstrip("/"))
    if fs.exists(table) or not fs.exists(table.getParent()):
        return
    previous = f"{table.getName()}.previous-"
    for entry in fs.listStatus(table.getParent()):
        name = entry.getPath().getName()
        staging = f"{target.rstrip('/')}.staging-{name.removeprefix(previous)}"
        if name.startswith(previous) and path_exists(spark, staging):
            _rename(spark, staging, target)
            return


def read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A written table read with its declared schema and column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _write(df: DataFrame, path: str, partition_by: Sequence[str] | None, sort_by: Sequence[str] | None) -> None:
    out = df
    if partition_by:
        # Rebalance rather than repartition: rows of one partition value are
        # grouped into few files, but adaptive execution splits a value that
        # holds a large share of the rows over several tasks.
        out = out.hint("rebalance", *partition_by)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(
    df: DataFrame,
    target: str,
    partition_by: Sequence[str] | None = None,
    cluster_by: Sequence[str] | None = None,
    keep_when_empty: bool = False,
) -> DataFrame:
    """Replace a table whole: write to a staging folder, then swap it in.

    With ``keep_when_empty`` an empty input leaves the old table in place.
    ``cluster_by`` sorts rows within each file so Parquet statistics prune well.
    """
    spark = df.sparkSession
    schema = df.schema
    finish_replacement(spark, target)
    if keep_when_empty and df.isEmpty():
        return read_back(spark, target, schema) if path_exists(spark, target) else df
    tag = uuid.uuid4().hex[:12]
    staging = f"{target.rstrip('/')}.staging-{tag}"
    _write(df, staging, partition_by, cluster_by)
    if path_exists(spark, target):
        _rename(spark, target, f"{target.rstrip('/')}.previous-{tag}")
    _rename(spark, staging, target)
    return read_back(spark, target, schema)


def backup_table(df: DataFrame, backup: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Copy a table with its partitioning to a new folder and return the copy."""
    _write(df, backup, partition_by, None)
    return read_back(df.sparkSession, backup, df.schema)


def since_predicate(date_col: str, cutoff: str) -> Column:
    """Rows on or after the cutoff, or undated: the one set both removed and reloaded."""
    d = F.col(date_col)
    return (d >= F.lit(cutoff).cast("date")) | d.isNull()


def _partition_values(spark: SparkSession, target: str, column: str) -> list[str]:
    """Values of a table's partition folders by ``column``; none if it isn't partitioned by it."""
    fs, table = _fs(spark, target)
    names = [entry.getPath().getName() for entry in fs.listStatus(table)]
    return [name.removeprefix(f"{column}=") for name in names if name.startswith(f"{column}=")]


def replace_partitions(target: str, rows: DataFrame, column: str, emptied: Sequence[str] = ()) -> None:
    """Replace the partitions present in ``rows``; all others stay as they are.

    Partitions named in ``emptied`` have no new rows: each moves to a
    ``.previous-<id>`` folder beside the target.
    """
    spark = rows.sparkSession
    (
        rows.hint("rebalance", column)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(target)
    )
    base = target.rstrip("/")
    previous = f"{base}.previous-{uuid.uuid4().hex[:12]}"
    for value in emptied:
        if path_exists(spark, f"{base}/{column}={value}"):
            fs, folder = _fs(spark, previous)
            fs.mkdirs(folder)
            _rename(spark, f"{base}/{column}={value}", f"{previous}/{column}={value}")


def _values_in(rows: DataFrame, column: str) -> set[str]:
    """Partition names of the months in ``rows``: a short list, bounded by the calendar."""
    return {NULL_PARTITION if r[0] is None else str(r[0]) for r in rows.select(column).distinct().collect()}


def replace_since(target: str, incoming: DataFrame, date_col: str, cutoff: str) -> DataFrame:
    """Remove target rows dated on or after ``cutoff`` (or undated) and append incoming rows of that range.

    The same predicate picks the rows removed and the rows added, so running
    the load again with the same incoming rows leaves the table unchanged.  A
    table partitioned by ``date_col`` keeps its partitions before the cutoff;
    any other is written anew.
    """
    spark = incoming.sparkSession
    finish_replacement(spark, target)
    pred = since_predicate(date_col, cutoff)
    rows = incoming.filter(pred)
    held = _partition_values(spark, target, date_col)
    if held:
        removed = {value for value in held if value == NULL_PARTITION or value >= cutoff}
        replace_partitions(target, rows, date_col, sorted(removed - _values_in(rows, date_col)))
        return read_back(spark, target, incoming.schema)
    existing = read_back(spark, target, incoming.schema)
    return replace_table(existing.filter(~pred).unionByName(rows), target)


def replace_months(
    target: str, incoming: DataFrame, month_col: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Replace only the business months of a delivery (or the named ones) in a month-partitioned table.

    Every other month stays untouched.  A named month without incoming rows
    ends up empty.  Rows without a month are left out.
    """
    spark = incoming.sparkSession
    finish_replacement(spark, target)
    rows = incoming.filter(F.col(month_col).isNotNull())
    if months is not None:
        rows = rows.filter(F.col(month_col).isin(*[F.lit(m).cast("date") for m in months]))
    if not path_exists(spark, target):
        return replace_table(rows, target, partition_by=[month_col])
    emptied = [] if months is None else sorted(set(months) - _values_in(rows, month_col))
    replace_partitions(target, rows, month_col, emptied)
    return read_back(spark, target, incoming.schema)


@dataclass
class DistinctLoad:
    """Result of a range load: the new table and the batches of the range that were absent."""

    table: DataFrame
    missing_batches: list[int]


def load_distinct(
    source: DataFrame, target: str, first: int, last: int, batch_col: str = "source_folder"
) -> DistinctLoad:
    """Backfill the batches ``first..last`` (inclusive), identical rows once, replacing the target.

    Raises ``ValueError`` and writes nothing when no row is in the range.  The
    missing batches are also written as a table beside the target, named
    ``<target>.missing_batches``.
    """
    rows = source.filter(F.col(batch_col).between(first, last))
    present = {r[0] for r in rows.select(batch_col).distinct().collect()}
    if not present:
        raise ValueError(f"no rows in batches {first}..{last}")
    expected = []
    year, month = divmod(first, 100)
    while year * 100 + month <= last:
        expected.append(year * 100 + month)
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    table = replace_table(rows.distinct(), target, partition_by=[batch_col])
    missing = [b for b in expected if b not in present]
    report = source.sparkSession.createDataFrame([(b,) for b in missing], f"{batch_col} int")
    replace_table(report, f"{target.rstrip('/')}.missing_batches")
    return DistinctLoad(table, missing)


def append_evolving(target: str, incoming: DataFrame) -> DataFrame:
    """Append rows whose schema adds nullable columns; older rows read NULL in them.

    Old data is not rewritten.  The table's columns keep their order, with
    the added ones last; the result is read with that merged schema.
    """
    spark = incoming.sparkSession
    existing = spark.read.parquet(target).schema
    names = set(existing.fieldNames())
    added = [f for f in incoming.schema.fields if f.name not in names]
    merged = StructType(list(existing.fields) + [f.__class__(f.name, f.dataType, True, f.metadata) for f in added])
    have = set(incoming.columns)
    aligned = incoming.select(
        *[F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name) for f in merged.fields]
    )
    aligned.write.mode("append").parquet(target)
    return read_back(spark, target, merged)


def write_staged_csv(df: DataFrame, root: str, table: str, batch_col: str = "source_folder") -> str:
    """Cleaned rows as UTF-8 CSV with a header, one folder per batch under ``<root>/<table>``.

    Batches present in ``df`` are replaced; other batches already staged are
    kept.  Quotes inside fields are doubled, so fields with commas or line
    breaks read back whole.  Returns the table folder.
    """
    target = f"{root.rstrip('/')}/{table}"
    (
        df.hint("rebalance", batch_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", "true")
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .partitionBy(batch_col)
        .csv(target)
    )
    return target
