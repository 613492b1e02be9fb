"""Idempotent loads of monthly batches into Parquet tables.

Each ``*_job`` plays one load against a target it creates under the
session's shared checkpoint folder: the rows of earlier batches form the
existing table, the later batches are the delivery.  Every job runs its load
twice and returns the table after the second run, which must equal the first.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.session import read_table, work_path
from ledgerframe.sinks.catalog import apply_descriptions, described_columns, register_tables
from ledgerframe.sinks.tables import append_evolving, load_distinct, replace_months, replace_since, replace_table
from ledgerframe.sources.contracts import TABLE_DESCRIPTIONS


def load_since_cutoff(
    target: str, customer_sales: DataFrame, cutoff: str = "2025-01-01", first_batch: int = 202501
) -> DataFrame:
    """Reload the sales fact table from a cutoff date: the rerun-safe delete-and-append."""
    incoming = customer_sales.filter(F.col("source_folder") >= first_batch)
    return replace_since(target, incoming, "sales_accounting_period", cutoff)


def load_since_cutoff_job(spark: SparkSession, root: str) -> DataFrame:
    sales = read_table(spark, root, "customer_sales")
    target = work_path(spark, "customer_sales")
    replace_table(sales.filter(F.col("source_folder") < 202501), target, partition_by=["sales_accounting_period"])
    load_since_cutoff(target, sales)
    return load_since_cutoff(target, sales)


def replace_delivered_months(
    target: str, billing_balances: DataFrame, batches: tuple[int, ...] = (202403, 202404), months: list[str] | None = None
) -> DataFrame:
    """Replace only the months restated by the incoming batches (or the named months)."""
    incoming = billing_balances.filter(F.col("source_folder").isin(list(batches)))
    return replace_months(target, incoming, "sales_month", months)


def replace_months_job(spark: SparkSession, root: str) -> DataFrame:
    balances = read_table(spark, root, "billing_balances")
    batches = (202403, 202404)
    target = work_path(spark, "billing_balances")
    replace_table(balances.filter(F.col("source_folder") < min(batches)), target, partition_by=["sales_month"])
    replace_delivered_months(target, balances, batches)
    return replace_delivered_months(target, balances, batches)


def load_distinct_range_job(spark: SparkSession, root: str, first: int = 202401, last: int = 202412) -> DataFrame:
    staff = read_table(spark, root, "staff_sales")
    target = work_path(spark, "staff_sales")
    load_distinct(staff, target, first, last)
    return load_distinct(staff, target, first, last).table


ADDED_LEDGER_COLUMNS = ["tax_category_code", "tax_rate"]


def append_with_new_columns_job(spark: SparkSession, root: str, first_new_batch: int = 202301) -> DataFrame:
    ledger = read_table(spark, root, "ledger_entries")
    target = work_path(spark, "ledger_entries")
    old = ledger.filter(F.col("source_folder") < first_new_batch).drop(*ADDED_LEDGER_COLUMNS)
    replace_table(old, target)
    return append_evolving(target, ledger.filter(F.col("source_folder") >= first_new_batch))


def publish_descriptions(
    spark: SparkSession, database: str, descriptions: dict[str, tuple[str | None, dict[str, str | None]]]
) -> DataFrame:
    """Publish each registered table's description and its column descriptions; return what the catalog holds."""
    for table, (text, columns) in descriptions.items():
        apply_descriptions(spark, f"`{database}`.`{table}`", text, columns)
    return described_columns(spark, database, list(descriptions))


def apply_descriptions_job(spark: SparkSession, root: str) -> DataFrame:
    """Registers the source tables of ``root`` in a new database under the shared folder and describes them."""
    location = work_path(spark, "catalog")
    database = f"sources_{uuid.uuid4().hex[:12]}"
    tables = {t: os.path.join(root, f"{t}.parquet") for t in TABLE_DESCRIPTIONS}
    register_tables(spark, database, location, tables)
    return publish_descriptions(spark, database, TABLE_DESCRIPTIONS)
