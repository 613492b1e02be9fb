"""Sales reports over the monthly sales tables.

``customer_sales`` and ``staff_sales`` carry one row per month and office (and
staff member, customer or product division) with targets, actuals and the
prior year's figures.  Every report counts identical rows once and dates a row
by its business month, whatever batch delivered it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.fiscal import fiscal_month, fiscal_start, fiscal_year, month_label, yyyymm
from ledgerframe.functions.numbers import pct_of_positive, ratio
from ledgerframe.operators.aggregation import with_total_row
from ledgerframe.operators.components import connected_components
from ledgerframe.operators.conform import regroup_dimension
from ledgerframe.operators.ranking import top_k_per_group
from ledgerframe.operators.snapshots import with_prior_year
from ledgerframe.operators.windows import fiscal_ytd
from ledgerframe.plans import query_sql
from ledgerframe.plans.ingest import hand_sheets
from ledgerframe.plans.model import DEPARTMENT_GROUPS, office_branch
from ledgerframe.session import read_table


def _scoped(customer_sales: DataFrame) -> DataFrame:
    """Distinct rows of in-scope offices, with their branch name."""
    rows = customer_sales.withColumn("branch", office_branch(F.col("branch_code")))
    return rows.filter(F.col("branch").isNotNull()).distinct()


def sales_actuals(customer_sales: DataFrame) -> DataFrame:
    """Actual sales and gross profit per month, branch, office and department."""
    return (
        _scoped(customer_sales)
        .groupBy(
            F.col("sales_accounting_period").alias("month"), "branch", "branch_code", "department_code"
        )
        .agg(
            F.sum("sales_actual").alias("sales"),
            F.sum("gross_profit_actual").alias("gross_profit"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def sales_with_prior_year(customer_sales: DataFrame) -> DataFrame:
    """Each department's monthly sales beside its own figures twelve months earlier."""
    monthly = (
        sales_actuals(customer_sales)
        .groupBy("month", "department_code")
        .agg(F.sum("sales").alias("sales"), F.sum("gross_profit").alias("gross_profit"))
    )
    return with_prior_year(
        monthly,
        ["department_code"],
        "month",
        {"sales": "prior_year_sales", "gross_profit": "prior_year_gross_profit"},
    )


def branch_scorecard(customer_sales: DataFrame) -> DataFrame:
    """Per branch and month: sales against plan and prior year, monthly and YTD.

    The YTD plan covers every month from the fiscal start, including months
    without an actual; rows are emitted only for months with an actual, and
    that filter comes after the window.
    """
    monthly = (
        _scoped(customer_sales)
        .groupBy("branch", F.col("sales_accounting_period").alias("month"))
        .agg(F.sum("sales_target").alias("plan"), F.sum("sales_actual").alias("actual"))
    )
    with_prior = with_prior_year(monthly, ["branch"], "month", {"actual": "prior_year"})
    ytd = fiscal_ytd(
        with_prior,
        ["branch"],
        "month",
        {"plan": "ytd_plan", "actual": "ytd_actual", "prior_year": "ytd_prior_year"},
    )
    return ytd.filter(F.col("actual").isNotNull()).select(
        "branch",
        "month",
        "plan",
        "actual",
        "prior_year",
        ratio(F.col("actual"), F.col("plan")).alias("ratio_to_plan"),
        ratio(F.col("actual"), F.col("prior_year")).alias("ratio_to_prior"),
        "ytd_plan",
        "ytd_actual",
        "ytd_prior_year",
        ratio(F.col("ytd_actual"), F.col("ytd_plan")).alias("ytd_ratio_to_plan"),
        ratio(F.col("ytd_actual"), F.col("ytd_prior_year")).alias("ytd_ratio_to_prior"),
    )


def rollup_hierarchy(customer_sales: DataFrame) -> DataFrame:
    """Sales, gross profit and margin at department, office, branch and company level.

    One ``GROUPING SETS`` aggregation over the already-summed department rows;
    ``grouping_id`` tells the levels apart even where a department code is NULL.
    """
    base = sales_actuals(customer_sales)
    grouped = base.groupingSets(
        [
            ["month", "branch", "branch_code", "department_code"],
            ["month", "branch", "branch_code"],
            ["month", "branch"],
            ["month"],
        ],
        "month",
        "branch",
        "branch_code",
        "department_code",
    ).agg(
        F.sum("sales").alias("sales"),
        F.sum("gross_profit").alias("gross_profit"),
        F.grouping_id().alias("_gid"),
    )
    gid = F.col("_gid")
    level = (
        F.when(gid == 0, "department").when(gid == 1, "office").when(gid == 3, "branch").otherwise("company")
    )
    parent = (
        F.when(gid == 0, F.col("branch_code").cast("string"))
        .when(gid == 1, F.col("branch"))
        .when(gid == 3, F.lit("all"))
    )
    node = (
        F.when(gid == 0, F.col("department_code").cast("string"))
        .when(gid == 1, F.col("branch_code").cast("string"))
        .when(gid == 3, F.col("branch"))
        .otherwise(F.lit("all"))
    )
    return grouped.select(
        "month",
        level.alias("level"),
        parent.alias("parent"),
        node.alias("node"),
        "sales",
        "gross_profit",
        ratio(F.col("gross_profit"), F.col("sales")).alias("margin"),
    )


def staff_fiscal_ytd(staff_sales: DataFrame) -> DataFrame:
    """Monthly and fiscal-year-to-date sales and gross profit per staff member."""
    monthly = (
        staff_sales.filter(F.col("staff_code").isNotNull())
        .distinct()
        .groupBy("staff_code", F.col("sales_accounting_period").alias("month"))
        .agg(F.sum("sales_actual").alias("sales"), F.sum("gross_profit_actual").alias("gross_profit"))
    )
    ytd = fiscal_ytd(
        monthly, ["staff_code"], "month", {"sales": "ytd_sales", "gross_profit": "ytd_gross_profit"}
    )
    return ytd.select(
        "staff_code",
        "month",
        fiscal_year(F.col("month")).cast("int").alias("fiscal_year"),
        "sales",
        "gross_profit",
        "ytd_sales",
        "ytd_gross_profit",
    )


def fiscal_calendar(customer_sales: DataFrame) -> DataFrame:
    """Fiscal attributes of every business month found in the sales data."""
    months = (
        customer_sales.select(F.col("sales_accounting_period").alias("month"))
        .filter(F.col("month").isNotNull())
        .distinct()
    )
    m = F.col("month")
    return months.select(
        m,
        fiscal_year(m).cast("int").alias("fiscal_year"),
        fiscal_month(m).cast("int").alias("fiscal_month"),
        fiscal_start(m).alias("fiscal_start"),
        yyyymm(m).alias("yyyymm"),
        month_label(m).alias("month_label"),
    )


def regroup_departments(customer_sales: DataFrame, groups: dict[str, list[int]] = DEPARTMENT_GROUPS) -> DataFrame:
    """Department dimension with a group name from code lists, NULL for the rest."""
    dims = (
        customer_sales.select("department_code", "department_name")
        .filter(F.col("department_code").isNotNull())
        .distinct()
    )
    return regroup_dimension(dims, groups, "department_code")


def _pct(num: str, den: str, digits: int = 0):
    return pct_of_positive(F.col(num), F.col(den), digits)


def sales_by_category(staff_sales: DataFrame, total_code: int = 999) -> DataFrame:
    """Per product division and month, monthly and YTD sales, ratios and margins, with a total row."""
    base = staff_sales.distinct()
    sums = {
        "sales": F.sum("sales_actual"),
        "gross_profit": F.sum("gross_profit_actual"),
        "prior_sales": F.sum("prev_year_sales_actual"),
        "prior_gross_profit": F.sum("prev_year_gross_profit_actual"),
    }
    grouped = with_total_row(
        base, ["sales_accounting_period"], "division_code", sums, F.lit(total_code).cast("bigint")
    )
    monthly = grouped.withColumnRenamed("sales_accounting_period", "month")
    ytd = fiscal_ytd(
        monthly,
        ["is_total", "division_code"],
        "month",
        {
            "sales": "ytd_sales",
            "gross_profit": "ytd_gross_profit",
            "prior_sales": "ytd_prior_sales",
            "prior_gross_profit": "ytd_prior_gross_profit",
        },
    )
    out = ytd.withColumns(
        {
            "ratio_pct": _pct("sales", "prior_sales"),
            "margin_pct": _pct("gross_profit", "sales"),
            "_prior_margin": _pct("prior_gross_profit", "prior_sales"),
            "ytd_ratio_pct": _pct("ytd_sales", "ytd_prior_sales"),
            "ytd_margin_pct": _pct("ytd_gross_profit", "ytd_sales"),
            "_ytd_prior_margin": _pct("ytd_prior_gross_profit", "ytd_prior_sales"),
        }
    )
    return out.select(
        "month",
        "division_code",
        "sales",
        "gross_profit",
        "prior_sales",
        "ratio_pct",
        "margin_pct",
        (F.col("margin_pct") - F.col("_prior_margin")).alias("margin_gap"),
        "ytd_sales",
        "ytd_gross_profit",
        "ytd_prior_sales",
        "ytd_ratio_pct",
        "ytd_margin_pct",
        (F.col("ytd_margin_pct") - F.col("_ytd_prior_margin")).alias("ytd_margin_gap"),
    )


def staff_performance(staff_sales: DataFrame) -> DataFrame:
    """Per staff member and month: plan, actual and prior year with ratios, monthly and YTD.

    A staff member is one row per month whatever department or name the rows
    carry: the window runs on the full key, never a self-join on part of it.
    """
    monthly = (
        staff_sales.filter(F.col("staff_code").isNotNull())
        .distinct()
        .groupBy("staff_code", F.col("sales_accounting_period").alias("month"))
        .agg(
            F.sum("sales_target").alias("plan"),
            F.sum("sales_actual").alias("actual"),
            F.sum("prev_year_sales_actual").alias("prior"),
            F.sum("gross_profit_actual").alias("gross_profit"),
        )
    )
    ytd = fiscal_ytd(
        monthly,
        ["staff_code"],
        "month",
        {"plan": "ytd_plan", "actual": "ytd_actual", "prior": "ytd_prior", "gross_profit": "ytd_gross_profit"},
    )
    return ytd.select(
        "staff_code",
        "month",
        "plan",
        "actual",
        "prior",
        "gross_profit",
        _pct("actual", "plan").alias("plan_ratio_pct"),
        _pct("actual", "prior").alias("prior_ratio_pct"),
        (F.col("actual") - F.col("plan")).alias("diff_to_plan"),
        _pct("gross_profit", "actual").alias("margin_pct"),
        "ytd_plan",
        "ytd_actual",
        "ytd_prior",
        "ytd_gross_profit",
        _pct("ytd_actual", "ytd_plan").alias("ytd_plan_ratio_pct"),
        _pct("ytd_actual", "ytd_prior").alias("ytd_prior_ratio_pct"),
        (F.col("ytd_actual") - F.col("ytd_plan")).alias("ytd_diff_to_plan"),
        _pct("ytd_gross_profit", "ytd_actual").alias("ytd_margin_pct"),
    )


def top_customers(customer_sales: DataFrame, k: int = 20, total_rank: int = 99) -> DataFrame:
    """Per month and branch, the ``k`` customers with the highest YTD gross profit, and their total.

    Only customers with rows in the month are ranked; ties go to the lower
    customer code.  The total row (rank ``total_rank``) sums the kept rows.
    """
    monthly = (
        _scoped(customer_sales.filter(F.col("customer_code").isNotNull()))
        .groupBy("branch", "customer_code", F.col("sales_accounting_period").alias("month"))
        .agg(
            F.sum("gross_profit_actual").alias("gross_profit"),
            F.sum("sales_actual").alias("sales"),
            F.sum("prev_year_sales_actual").alias("prior_sales"),
        )
    )
    ytd = fiscal_ytd(
        monthly,
        ["branch", "customer_code"],
        "month",
        {"gross_profit": "ytd_gross_profit", "sales": "ytd_sales", "prior_sales": "ytd_prior_sales"},
    )
    ranked = top_k_per_group(
        ytd.select("month", "branch", "customer_code", "ytd_sales", "ytd_gross_profit", "ytd_prior_sales"),
        ["branch", "month"],
        [F.col("ytd_gross_profit").desc_nulls_last(), F.col("customer_code").asc()],
        k,
    )
    kept = ranked.select(
        "month", "branch", F.col("rank").cast("int"), "customer_code", "ytd_sales", "ytd_gross_profit", "ytd_prior_sales"
    )
    totals = kept.groupBy("month", "branch").agg(
        F.lit(total_rank).alias("rank"),
        F.lit(None).cast("bigint").alias("customer_code"),
        F.sum("ytd_sales").alias("ytd_sales"),
        F.sum("ytd_gross_profit").alias("ytd_gross_profit"),
        F.sum("ytd_prior_sales").alias("ytd_prior_sales"),
    )
    both = kept.unionByName(totals)
    return both.select(
        "month",
        "branch",
        "rank",
        "customer_code",
        "ytd_sales",
        "ytd_gross_profit",
        "ytd_prior_sales",
        _pct("ytd_sales", "ytd_prior_sales").alias("ratio_pct"),
        _pct("ytd_gross_profit", "ytd_sales", 1).alias("margin_pct"),
    )


def customer_group_sales(customer_sales: DataFrame) -> DataFrame:
    """Sales and gross profit per corporate customer group and fiscal year.

    Customers joined by parent links, through any number of others, are one
    group, named after its smallest code; a customer without links is its own.
    ``members`` counts the group's codes, parents without sales included.  Sales
    are summed per customer first, so the group codes meet small rows only.
    """
    rows = customer_sales.filter(F.col("customer_code").isNotNull())
    links = rows.select(F.col("customer_code").alias("a"), F.col("customer_consolidated_code").alias("b")).dropna()
    groups = connected_components(links)
    sizes = groups.groupBy(F.col("component").alias("group_code")).agg(F.count("*").alias("members"))
    yearly = (
        rows.distinct()
        .groupBy("customer_code", fiscal_year(F.col("sales_accounting_period")).cast("int").alias("fiscal_year"))
        .agg(F.sum("sales_actual").alias("sales"), F.sum("gross_profit_actual").alias("gross_profit"))
    )
    grouped = (
        yearly.join(groups.withColumnRenamed("node", "customer_code"), "customer_code", "left")
        .groupBy(F.coalesce("component", "customer_code").alias("group_code"), "fiscal_year")
        .agg(F.sum("sales").alias("sales"), F.sum("gross_profit").alias("gross_profit"))
    )
    return grouped.join(sizes, "group_code", "left").select(
        "group_code", "fiscal_year", F.coalesce("members", F.lit(1).cast("bigint")).alias("members"), "sales", "gross_profit"
    )


def apply_inventory_adjustments(customer_sales: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Each office's monthly actual gross profit with its hand-entered inventory gain or loss added.

    Sales and gross profit are summed per month and office as in
    ``sales_actuals``.  The adjustment is the office's ``inventory_gain`` from
    the branch-kept sheets for that month (office name compared exactly, rows
    without a month ignored), 0 when none; the margin is recomputed on the
    adjusted gross profit.  Both sides are reduced to month-and-office level
    before they meet, so the join is between two small aggregates.
    """
    sales = (
        _scoped(customer_sales)
        .groupBy(F.col("sales_accounting_period").alias("month"), "branch_code", "branch_name")
        .agg(F.sum("sales_actual").alias("sales"), F.sum("gross_profit_actual").alias("gross_profit"))
    )
    sheets, _ = hand_sheets(sheet_rows)
    adjustments = (
        sheets.filter(F.col("month").isNotNull())
        .groupBy("month", F.col("office").alias("branch_name"))
        .agg(F.sum("inventory_gain").alias("_gain"))
    )
    joined = sales.join(adjustments, ["month", "branch_name"], "left")
    adjustment = F.coalesce(F.col("_gain"), F.lit(0).cast("bigint"))
    adjusted = F.col("gross_profit") + adjustment
    return joined.select(
        "month",
        "branch_code",
        "branch_name",
        "sales",
        "gross_profit",
        adjustment.alias("adjustment"),
        adjusted.alias("adjusted_gross_profit"),
        ratio(adjusted, F.col("sales")).alias("margin"),
    )


# DuckDB statement of the same result, built on the typed hand-sheet rows.
APPLY_INVENTORY_ADJUSTMENTS_SQL = f"""
WITH hand AS (
{query_sql("ledgerframe.plans.ingest", "ingest_hand_sheets")}
),
adj AS (
  SELECT month, office, SUM(inventory_gain) AS gain FROM hand WHERE month IS NOT NULL GROUP BY ALL
),
s AS (
  SELECT sales_accounting_period AS month, branch_code, branch_name,
         SUM(sales_actual) AS sales, SUM(gross_profit_actual) AS gross_profit
  FROM (SELECT DISTINCT * FROM customer_sales)
  WHERE (branch_code // 10) % 10 IN (1, 2, 3)
  GROUP BY ALL
)
SELECT s.month, s.branch_code, s.branch_name, s.sales, s.gross_profit,
       CAST(COALESCE(adj.gain, 0) AS BIGINT) AS adjustment,
       CAST(s.gross_profit + COALESCE(adj.gain, 0) AS BIGINT) AS adjusted_gross_profit,
       CASE WHEN s.sales <> 0 THEN (s.gross_profit + COALESCE(adj.gain, 0)) / s.sales END AS margin
FROM s LEFT JOIN adj ON adj.month = s.month AND adj.office = s.branch_name
"""


def sales_actuals_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_actuals(read_table(spark, root, "customer_sales"))


def sales_with_prior_year_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_with_prior_year(read_table(spark, root, "customer_sales"))


def branch_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    return branch_scorecard(read_table(spark, root, "customer_sales"))


def rollup_hierarchy_job(spark: SparkSession, root: str) -> DataFrame:
    return rollup_hierarchy(read_table(spark, root, "customer_sales"))


def fiscal_ytd_job(spark: SparkSession, root: str) -> DataFrame:
    return staff_fiscal_ytd(read_table(spark, root, "staff_sales"))


def fiscal_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    return fiscal_calendar(read_table(spark, root, "customer_sales"))


def regroup_departments_job(spark: SparkSession, root: str) -> DataFrame:
    return regroup_departments(read_table(spark, root, "customer_sales"))


def sales_by_category_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_category(read_table(spark, root, "staff_sales"))


def staff_performance_job(spark: SparkSession, root: str) -> DataFrame:
    return staff_performance(read_table(spark, root, "staff_sales"))


def top_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return top_customers(read_table(spark, root, "customer_sales"))


def customer_group_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_group_sales(read_table(spark, root, "customer_sales"))


def apply_inventory_adjustments_job(spark: SparkSession, root: str) -> DataFrame:
    return apply_inventory_adjustments(read_table(spark, root, "customer_sales"), read_table(spark, root, "sheet_rows"))
