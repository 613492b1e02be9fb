"""Checks run after a load: coverage, duplicates, key uniqueness, catch-all leaks, backups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.text import strip_spaces
from ledgerframe.operators.aggregation import union_sources
from ledgerframe.operators.quality import (
    compare_row_counts,
    batch_counts,
    coverage,
    duplicate_keys,
    key_counts,
    month_grid,
    row_copies,
)
from ledgerframe.operators.reshape import unpivot
from ledgerframe.operators.snapshots import own_month
from ledgerframe.session import read_table, work_path
from ledgerframe.sinks.tables import backup_table

COVERAGE_TABLES = [
    "customer_sales", "staff_sales", "ledger_entries", "projects", "dept_matrix",
    "billing_balances", "stock_levels", "alloc_ratios", "plan_terms",
]

# Declared keys; compared column by column, never concatenated.
DECLARED_KEYS = {
    "customer_sales": ["sales_accounting_period", "branch_code", "department_code", "staff_code", "customer_code", "source_folder"],
    "staff_sales": ["sales_accounting_period", "staff_code", "division_code", "source_folder"],
    "projects": ["property_number", "source_folder"],
    "billing_balances": ["sales_month", "branch_code", "source_folder"],
    "dept_matrix": ["sales_accounting_period", "code", "source_folder"],
    "plan_terms": ["period", "branch", "item", "source_folder"],
}

ALL_TABLES = [
    "customer_sales", "staff_sales", "ledger_entries", "projects", "project_billings", "sheet_rows",
    "dept_matrix", "plan_terms", "billing_balances", "interest_rates", "stock_levels", "alloc_ratios",
]

BACKUP_TABLES = ["customer_sales", "staff_sales", "ledger_entries", "projects"]


def batch_coverage(
    spark: SparkSession, tables: dict[str, DataFrame], first: str = "2021-09-01", last: str = "2025-10-01"
) -> DataFrame:
    """Rows per table and monthly batch over an expected range; missing batches show 0."""
    counts = union_sources([batch_counts(df, name) for name, df in tables.items()])
    return coverage(month_grid(spark, list(tables), first, last), counts)


def key_uniqueness(tables: dict[str, DataFrame], keys: dict[str, list[str]] = DECLARED_KEYS) -> DataFrame:
    """Per table: rows, distinct declared keys and duplicated keys.  Tables lacking a key column are skipped."""
    parts = [
        key_counts(df, keys[name], name)
        for name, df in tables.items()
        if name in keys and all(k in df.columns for k in keys[name])
    ]
    return union_sources(parts)


def duplicate_rows(tables: dict[str, DataFrame], since: int | None = None) -> DataFrame:
    """Per table: rows, distinct rows, exact copies and their share.

    With ``since`` only batches from it on count, and tables without a batch
    column are left out.
    """
    parts = []
    for name, df in tables.items():
        if since is not None:
            if "source_folder" not in df.columns:
                continue
            df = df.filter(F.col("source_folder") >= since)
        parts.append(row_copies(df, name))
    return union_sources(parts)


def catch_all_leaks(dept_matrix: DataFrame, column: str = "others", limit: int = 20) -> DataFrame:
    """Own-month account lines booked to the catch-all column with a positive value, newest first."""
    rows = own_month(dept_matrix, "sales_accounting_period").distinct().filter(F.col(column) > 0)
    out = rows.select(
        F.col("sales_accounting_period").alias("month"),
        strip_spaces(F.col("code")).alias("code"),
        "subject_name",
        F.col(column).alias(column),
    )
    return out.orderBy(F.col("month").desc(), F.col("code").asc(), F.col(column).desc()).limit(limit)


def backup_and_count(
    spark: SparkSession, tables: dict[str, DataFrame], backup_root: str, batch: int | None = None
) -> DataFrame:
    """Back up each table as it was before loading batch ``batch``, then count before and after.

    The backup holds the rows of earlier batches, written with the table's
    batch partitioning; ``rows_before`` is counted from the backup itself.
    Without ``batch`` each table's newest batch is the loaded one.
    """
    parts = []
    for name, df in tables.items():
        loaded = batch
        if loaded is None:
            loaded = df.agg(F.max("source_folder")).first()[0]
        before = df.filter(F.col("source_folder") < loaded)
        backup = backup_table(before, f"{backup_root.rstrip('/')}/{name}", partition_by=["source_folder"])
        loaded_rows = df.agg(F.count_if(F.col("source_folder") == loaded)).scalar()
        row = compare_row_counts(df, backup).withColumn("batch_rows", loaded_rows)
        parts.append(
            row.select(
                F.lit(name).alias("table_name"),
                F.lit(loaded).cast("int").alias("loaded_batch"),
                "rows_before",
                "rows_after",
                (F.col("rows_after") - F.col("rows_before")).alias("change"),
                "batch_rows",
            )
        )
    return union_sources(parts)


def _tables(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in names}


def batch_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return batch_coverage(spark, _tables(spark, root, COVERAGE_TABLES))


def duplicate_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_keys(read_table(spark, root, "projects"), ["property_number", "source_folder"])


def key_uniqueness_job(spark: SparkSession, root: str) -> DataFrame:
    return key_uniqueness(_tables(spark, root, list(DECLARED_KEYS)))


def duplicate_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_rows(_tables(spark, root, ALL_TABLES))


def catch_all_leaks_job(spark: SparkSession, root: str) -> DataFrame:
    return catch_all_leaks(read_table(spark, root, "dept_matrix"))


def backup_and_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Backs the four fact tables up under the session's shared checkpoint folder."""
    return backup_and_count(spark, _tables(spark, root, BACKUP_TABLES), work_path(spark, "backup"))


#: Restated tables: month column, entity columns and the columns that hold figures.
RESTATED_PLAN = [*[f"unit_{i:02}" for i in range(1, 12)], "group_a", "dept_1", "dept_2", "branch_total"]
RESTATED_BALANCES = ["current_month_accounts_receivable", "unsettled_bill_balance", "current_month_sales_balance"]


def restated_figures(billing_balances: DataFrame, stock_levels: DataFrame, plan_terms: DataFrame) -> DataFrame:
    """How far each restated balance, stock level and plan figure moved from its first to its latest batch.

    Within a batch, equal values of a figure count once and different ones add.
    A figure's batches are bounded by the calendar, so they are compared as one list.
    """

    def figures(df: DataFrame, table: str, month: str, entity: Column, columns: list[str]) -> DataFrame:
        wide = df.select(
            F.lit(table).alias("table_name"), F.col(month).alias("month"), entity.alias("entity"), "source_folder",
            *[F.col(c).cast("decimal(38,9)").alias(c) for c in columns],
        )
        return unpivot(wide, ["table_name", "month", "entity", "source_folder"], columns, "measure", "value")

    plan = F.concat_ws("/", "branch", strip_spaces("item"))
    stock = stock_levels.select(
        F.lit("stock_levels").alias("table_name"), F.col("year_month").alias("month"),
        F.concat_ws("/", "branch", "department").alias("entity"), "source_folder",
        F.col("category").alias("measure"), F.col("amount").cast("decimal(38,9)").alias("value"),
    )
    rows = figures(
        billing_balances, "billing_balances", "sales_month", F.col("branch_code").cast("string"), RESTATED_BALANCES
    ).unionByName(stock).unionByName(figures(plan_terms, "plan_terms", "period", plan, RESTATED_PLAN))
    key = ["table_name", "month", "entity", "measure"]
    per_batch = rows.distinct().groupBy(*key, "source_folder").agg(F.sum("value").cast("decimal(38,9)").alias("value"))
    batches = F.array_sort(F.collect_list(F.struct(F.col("source_folder").alias("batch"), "value")))
    stated = per_batch.groupBy(*key).agg(batches.alias("b")).filter(F.exists("b", lambda x: x["value"].isNotNull()))
    first, last = F.element_at("b", 1), F.element_at("b", -1)
    moved = F.filter("b", lambda x, i: (i > 0) & ~x["value"].eqNullSafe(F.get("b", F.greatest(i - 1, F.lit(0)))["value"]))
    return stated.select(
        *key,
        first["batch"].alias("first_batch"), first["value"].alias("first_value"),
        last["batch"].alias("last_batch"), last["value"].alias("last_value"),
        (last["value"] - first["value"]).cast("decimal(38,9)").alias("change"),
        F.size(moved).cast("bigint").alias("revisions"),
    )


def restated_figures_job(spark: SparkSession, root: str) -> DataFrame:
    return restated_figures(*[read_table(spark, root, t) for t in ("billing_balances", "stock_levels", "plan_terms")])
