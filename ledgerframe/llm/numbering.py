"""Running totals and gapless numbers without gathering a key in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 10_000


def running_total(
    df: DataFrame, keys: list[str], order: list[str], rows: int, name: str, value: Column | None = None
) -> DataFrame:
    """``df`` with the total of ``value`` (default: 1 a row) over the rows before it within ``keys``.

    Rows of a key are dealt to hash buckets of about ``ROWS_PER_BUCKET`` rows
    (``rows`` is the size of ``df``).  Each bucket is summed on its own and
    starts at the total of the buckets before it, so a key with a third of all
    rows is spread over many tasks.  Null keys form a group of their own.
    ``df`` is read twice and should be a table, not a long computation.
    """
    buckets = max(1, -(-rows // ROWS_PER_BUCKET))
    df = df.withColumn("_value", (F.lit(1) if value is None else value).cast("long"))
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_bucket").alias("_of")).agg(
        F.sum("_value").alias("_sum")
    )
    across = Window.partitionBy(*[f"_{k}" for k in keys]).orderBy("_of")
    sums = sums.withColumn(
        "_start", F.coalesce(F.sum("_sum").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_sum")
    within = earlier.partitionBy(*keys, "_bucket").orderBy(*order)
    df = df.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], F.col("_bucket") == F.col("_of"))
    return (
        df.join(sums, same)
        .withColumn(name, F.col("_start") + F.col("_within"))
        .drop("_value", "_bucket", "_within", "_start", "_of", *[f"_{k}" for k in keys])
    )
