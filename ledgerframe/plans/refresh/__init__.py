"""Files to checked reports in one job: the warehouse layer, the mart layer, or both.

The warehouse layer copies each delivered source table into the warehouse,
partitioned by its monthly batch (``source_folder``); tables kept as sheets
are replaced whole.  The mart layer computes the profit-and-loss statement
from the warehouse tables and writes it with the management and cumulative
reports, partitioned by month.  A one-month refresh rewrites only that
month's batch and that month's report partitions (the statement is still
computed over all months, because prior-year and year-to-date figures need
them).  Every write replaces rather than appends, so running a refresh again
leaves every table as it was; the returned checks show row counts, content
fingerprints and duplicated report keys per table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.fiscal import FISCAL_START_MONTH
from ledgerframe.operators.quality import key_counts
from ledgerframe.plans.statement import SOURCE_TABLES
from ledgerframe.plans.statement.reports import cumulative_report, management_report
from ledgerframe.session import read_table, work_path
from ledgerframe.sinks.tables import path_exists, read_back, replace_partitions, replace_table

WAREHOUSE_TABLES = [
    "customer_sales", "staff_sales", "ledger_entries", "dept_matrix", "plan_terms", "billing_balances",
    "interest_rates", "stock_levels", "alloc_ratios", "sheet_rows", "plan_nodes", "node_sources",
]
BATCH = "source_folder"

# Business-month column of each statement input that has one.
MONTH_COLUMNS = {
    "customer_sales": "sales_accounting_period",
    "dept_matrix": "sales_accounting_period",
    "ledger_entries": "accounting_month",
    "plan_terms": "period",
    "billing_balances": "sales_month",
    "interest_rates": "year_month",
    "stock_levels": "year_month",
    "alloc_ratios": "year_month",
}


def _shift(d: dt.date, months: int) -> dt.date:
    n = d.year * 12 + d.month - 1 + months
    return dt.date(n // 12, n % 12 + 1, 1)


def statement_window(month: str) -> tuple[dt.date, dt.date]:
    """Business months the statement and reports of ``month`` depend on: ``[first, end)``.

    Year-to-date figures start at the fiscal year's first month, prior-year
    figures reach twelve months further back, and balances and stock are
    lagged one month more; nothing later than the month itself is read.
    """
    m = dt.date.fromisoformat(month)
    fiscal_year_start = dt.date(m.year if m.month >= FISCAL_START_MONTH else m.year - 1, FISCAL_START_MONTH, 1)
    return _shift(fiscal_year_start, -13), _shift(m, 1)


def _within(df: DataFrame, table: str, window: tuple[dt.date, dt.date] | None) -> DataFrame:
    """Rows of ``table`` in the window, compared on the raw column against literals so the scan can skip the rest."""
    column = MONTH_COLUMNS.get(table)
    if window is None or column is None:
        return df
    first, end = window
    return df.filter((F.col(column) >= F.lit(first)) & (F.col(column) < F.lit(end)))

# Mart tables: month column and report key.
MART_TABLES = {
    "management_report": (
        "date", ["date", "main_department", "secondary_department", "main_category", "secondary_category"],
    ),
    "cumulative_report": (
        "date", ["date", "main_department", "secondary_department", "main_category", "secondary_category"],
    ),
}


def _store(df: DataFrame, target: str, column: str | None, value: str | None) -> None:
    """Whole replacement, or, with ``value``, replacement of that one partition, which may end up empty."""
    if column is None or value is None or not path_exists(df.sparkSession, target):
        replace_table(df, target, partition_by=[column] if column else None)
    else:
        rows = df.filter(F.col(column) == F.lit(value).cast(df.schema[column].dataType))
        replace_partitions(target, rows, column, [value] if rows.isEmpty() else [])


def fingerprint(df: DataFrame) -> DataFrame:
    """Rows and an order-free content hash (the sum of every row's 64-bit hash), in one aggregation."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")), F.lit(0))
        .cast("string")
        .alias("fingerprint"),
    )


def warehouse_checks(spark: SparkSession, written: dict[str, tuple[str, str, list[str] | None]]) -> DataFrame:
    """Per written table: layer, rows, content fingerprint and, for reports, keys that occur more than once."""
    parts = []
    for name, (layer, path, keys) in written.items():
        table = spark.read.parquet(path)
        row = fingerprint(table)
        if keys:
            dupes = key_counts(table, keys, name).select(F.col("duplicates"))
            row = row.withColumn("duplicated_keys", dupes.scalar())
        else:
            row = row.withColumn("duplicated_keys", F.lit(None).cast("bigint"))
        parts.append(row.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows", "fingerprint",
                                "duplicated_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
