"""Pick up monthly deliveries as they land and restate only the months each one carries.

A restated table (one business month appears in every later batch) is
delivered as one folder per batch under a landing folder.  The stream reads
new files, and each micro-batch replaces, in a month-partitioned target,
every month it holds with the rows of the newest batch that holds it.  A
month already written from a newer batch is left alone, so deliveries may
arrive out of order, and a batch processed twice writes the same rows again.

Progress lives in the query's checkpoint folder, so a restart resumes after
the last committed micro-batch; a micro-batch that failed half-way is run
again whole, which the replace-by-month rule makes harmless.  A batch is
expected to land whole (its files present before the trigger that reads it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerframe.sinks.tables import path_exists, read_back


def newest_rows_per_month(rows: DataFrame, month_col: str, batch_col: str) -> DataFrame:
    """Rows of the greatest batch holding each month; identical rows stay repeated.

    The per-month maximum is an aggregate with one row per month (bounded by
    the calendar), broadcast back to the rows, so no month's rows meet in one
    task however many rows a month has.
    """
    newest = rows.groupBy(month_col).agg(F.max(batch_col).alias("_newest"))
    kept = rows.join(F.broadcast(newest), month_col).filter(F.col(batch_col) == F.col("_newest"))
    return kept.select(*rows.columns)


def merge_batch(rows: DataFrame, target: str, month_col: str, batch_col: str) -> None:
    """Replace the months of one micro-batch in the target, unless the target holds a newer batch."""
    spark = rows.sparkSession
    incoming = newest_rows_per_month(rows, month_col, batch_col)
    if path_exists(spark, target):
        # The months of one delivery: a short list, so that the target is read in these partitions only.
        months = [r[0] for r in incoming.select(month_col).distinct().collect() if r[0] is not None]
        held = (
            read_back(spark, target, rows.schema)
            .filter(F.col(month_col).isin(months))
            .groupBy(month_col)
            .agg(F.max(batch_col).alias("_held"))
        )
        incoming = (
            incoming.join(F.broadcast(held), month_col, "left")
            .filter(F.col("_held").isNull() | (F.col(batch_col) >= F.col("_held")))
            .select(*rows.columns)
        )
    (
        incoming.hint("rebalance", month_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(month_col)
        .parquet(target)
    )


def ingest_new_batches(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    target: str,
    checkpoint: str,
    month_col: str = "sales_month",
    batch_col: str = "source_folder",
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from ``landing`` into ``target``; progress is kept under ``checkpoint``.

    ``available_now`` processes what has landed and stops (a scheduled run);
    otherwise the query keeps running and picks up each new delivery.
    ``landing`` may hold ``<batch_col>=<batch>`` subfolders, whose value then
    fills the batch column.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(landing)

    def each(rows: DataFrame, _batch_id: int) -> None:
        rows = rows.select(*schema.fieldNames()).persist()
        try:
            merge_batch(rows, target, month_col, batch_col)
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_available(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    target: str,
    checkpoint: str,
    **options,
) -> DataFrame:
    """Process every delivery that has landed, wait for it, and return the target table."""
    query = ingest_new_batches(spark, landing, schema, target, checkpoint, available_now=True, **options)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_back(spark, target, schema)
