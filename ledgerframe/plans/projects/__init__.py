"""Construction-project reports over the project snapshot and billing tables.

``projects`` restates every running project in each monthly batch; reports
read the row as reported in the project's own report month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.numbers import ratio, round_div, thousands
from ledgerframe.operators.snapshots import latest_event_age, latest_per_key, own_month
from ledgerframe.session import read_table


def latest_snapshot(projects: DataFrame) -> DataFrame:
    """Per project number, the row as reported in the newest batch."""
    return latest_per_key(projects, ["property_number"])


def own_month_snapshot(billing_balances: DataFrame) -> DataFrame:
    """Balance rows whose batch is their own business month (no fallback)."""
    return own_month(billing_balances, "sales_month")


def contracts_by_staff(projects: DataFrame) -> DataFrame:
    """Per report month, office, staff member and contract month: projects and amounts in thousands."""
    rows = own_month(projects, "property_period").distinct().filter(F.col("contract_date").isNotNull())
    grouped = rows.groupBy(
        F.col("property_period").alias("report_month"),
        "branch_code",
        "staff_code",
        F.trunc("contract_date", "month").alias("contract_month"),
    ).agg(
        F.count_distinct("property_number").alias("projects"),
        F.sum("contract_amount").alias("_contract"),
        F.sum("planned_gross_profit_amount").alias("_planned"),
    )
    return grouped.select(
        "report_month",
        "branch_code",
        "staff_code",
        "contract_month",
        "projects",
        thousands(F.col("_contract")).alias("contract_k"),
        thousands(F.col("_planned")).alias("planned_profit_k"),
        round_div(F.col("_planned") * 100, F.col("_contract"), 1).alias("margin_pct"),
    )


def project_progress(projects: DataFrame, project_billings: DataFrame) -> DataFrame:
    """Per project row and report month: amounts in thousands, budget variance, days since billing.

    The latest billing date is taken over every batch and may lie after the
    report month, so the age can be negative.  Billings are reduced to one
    date per project before the join.
    """
    rows = own_month(projects, "property_period").distinct()
    joined = latest_event_age(
        rows, project_billings, ["property_number"], "final_billing_sales_date", "property_period",
        latest_name="last_billing_date", age_name="days_since_billing",
    )
    budget = F.col("execution_budget")
    variance = F.when(
        budget > 0, round_div((budget - F.col("purchase_actual")) * 100, budget, 1)
    )
    return joined.select(
        F.col("property_period").alias("report_month"),
        "property_number",
        "branch_code",
        "staff_code",
        thousands(F.col("contract_amount")).alias("contract_k"),
        thousands(budget).alias("budget_k"),
        thousands(F.col("purchase_actual")).alias("purchase_k"),
        variance.alias("variance_pct"),
        "last_billing_date",
        "days_since_billing",
    )


def project_outcomes(projects: DataFrame) -> DataFrame:
    """How each completed project turned out against its first plan: contract, margin and completion date.

    A project's first row is the one in its earliest batch, its final row the
    earliest one flagged complete.  Both are picked in one aggregation, so a
    project with many batches is reduced before the shuffle.  Margins are NULL on a
    missing or zero base; a project that finished early has negative days late.
    """
    batch, row = F.col("source_folder"), F.struct(*projects.columns)
    complete = F.col("property_completion_flag") == 1
    picked = projects.groupBy("property_number").agg(
        F.min_by(row, batch).alias("first"), F.min_by(row, F.when(complete, batch)).alias("final"), F.bool_or(complete).alias("complete")
    )
    planned = ratio(F.col("first.planned_gross_profit_amount"), F.col("first.contract_amount"))
    final = ratio(F.col("final.actual_gross_profit_amount"), F.col("final.sales_amount"))
    return picked.filter("complete").select(
        "property_number",
        F.col("first.source_folder").alias("first_batch"),
        F.col("final.source_folder").alias("final_batch"),
        F.col("first.contract_amount").alias("first_contract"),
        F.col("final.contract_amount").alias("final_contract"),
        planned.alias("planned_margin"),
        final.alias("final_margin"),
        (final - planned).alias("margin_change"),
        F.date_diff("final.completion_date", "first.construction_end_date").alias("days_late"),
    )


def latest_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_snapshot(read_table(spark, root, "projects"))


def own_month_snapshot_job(spark: SparkSession, root: str) -> DataFrame:
    return own_month_snapshot(read_table(spark, root, "billing_balances"))


def contracts_by_staff_job(spark: SparkSession, root: str) -> DataFrame:
    return contracts_by_staff(read_table(spark, root, "projects"))


def project_progress_job(spark: SparkSession, root: str) -> DataFrame:
    return project_progress(read_table(spark, root, "projects"), read_table(spark, root, "project_billings"))


def project_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes of all completed projects of a data folder."""
    return project_outcomes(read_table(spark, root, "projects"))
