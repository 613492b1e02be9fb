import datetime as dt
import os
import tempfile

from ledgerframe.streaming.batches import run_available

SCHEMA = "sales_month date, branch_code bigint, amount bigint, source_folder int"


def _deliver(spark, landing, batch, rows):
    spark.createDataFrame(rows, SCHEMA).drop("source_folder").coalesce(1).write.parquet(
        os.path.join(landing, f"source_folder={batch}")
    )


def _table(df):
    return sorted((r.sales_month, r.branch_code, r.amount, r.source_folder) for r in df.collect())


def test_months_take_the_newest_batch_in_any_order_and_reruns_change_nothing(spark):
    run = tempfile.mkdtemp(prefix="stream-")
    landing, target, ckpt = (os.path.join(run, p) for p in ("landing", "target", "checkpoint"))
    jan, feb, mar = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)
    schema = spark.createDataFrame([], SCHEMA).schema
    # The newer batch lands first; its repeated row must stay repeated.
    _deliver(spark, landing, 202403, [(feb, 11, 20, 0), (feb, 11, 20, 0), (mar, 11, 30, 0)])
    first = _table(run_available(spark, landing, schema, target, ckpt))
    assert first == [(feb, 11, 20, 202403), (feb, 11, 20, 202403), (mar, 11, 30, 202403)]
    # An older batch then restates February and brings January: only January is taken.
    _deliver(spark, landing, 202402, [(jan, 11, 1, 0), (feb, 11, 999, 0)])
    second = _table(run_available(spark, landing, schema, target, ckpt))
    assert second == [(jan, 11, 1, 202402)] + first
    # A restart with nothing new, then the same batch delivered again, leave the table as it is.
    assert _table(run_available(spark, landing, schema, target, ckpt)) == second
    _deliver(spark, os.path.join(landing, "again"), 202403, [(feb, 11, 20, 0), (feb, 11, 20, 0), (mar, 11, 30, 0)])
    again_landing = os.path.join(landing, "again")
    assert _table(run_available(spark, again_landing, schema, target, os.path.join(run, "ckpt2"))) == second
