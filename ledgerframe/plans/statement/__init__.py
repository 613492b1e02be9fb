"""The monthly profit-and-loss statement per organisation node, and the reports read from it.

``profit_and_loss`` turns the source tables into 22 measures per month and
node in four steps:

1. every statement line becomes long facts ``(month, node, measure, value)``,
   each source reduced to month-and-unit level in one pass before it meets the
   small organisation tables;
2. actual figures add up the tree: a node has its own facts and those of all
   nodes below it.  Plans are the node's stated ones, or, where its rule says
   so, the sum of the nodes below;
3. one aggregation makes the wide table; margins are ratios of sums and the
   profit waterfall is column arithmetic on the rolled-up lines;
4. hand-entered inventory adjustments are added to the matching node only,
   and do not roll up.

The rolled-up table has one row per month and node however large the sources
grow, so every report after it is cheap.  The tree and what is booked on each
unit come from the tables ``plan_nodes`` and ``node_sources``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.numbers import ratio
from ledgerframe.operators.measures import apply_adjustments, profit_waterfall
from ledgerframe.operators.ranking import label_order
from ledgerframe.operators.reshape import unpivot
from ledgerframe.operators.snapshots import with_prior_year
from ledgerframe.plans import ingest, lines, planning
from ledgerframe.plans.model import office_branch
from ledgerframe.plans.statement.organisation import node_labels, node_offices, nodes_above
from ledgerframe.session import checkpoint_root, read_table

MONEY = "decimal(38,9)"

ACTUAL_MEASURES = [
    "sales_actual",
    "gross_profit_actual",
    "operating_expense_actual",
    "rebate_income",
    "other_non_operating_income",
    "non_operating_expenses",
    "miscellaneous_loss",
    "head_office_expense",
]
PLAN_MEASURES = {
    "sales": "sales_target",
    "gross_profit": "gross_profit_target",
    "opex": "operating_expense_target",
    "operating_income": "operating_income_target",
    "recurring_profit": "recurring_profit_target",
}
TARGETS = list(PLAN_MEASURES.values())
#: Plans that a node with the rule ``sum`` adds up from the nodes below it; its other plans are stated.
SUMMED_TARGETS = ["sales_target", "gross_profit_target"]
#: Branches whose losses don't reduce recurring profit.
LOSSES_APART = (lines.SOUTH_BRANCH,)

METRIC_COLUMNS = [
    "sales_actual", "sales_target", "sales_prev_year",
    "gross_profit_actual", "gross_profit_target", "gross_profit_prev_year",
    "gross_profit_margin_actual", "gross_profit_margin_target", "gross_profit_margin_prev_year",
    "operating_expense_actual", "operating_expense_target", "operating_expense_prev_year",
    "operating_income_actual", "operating_income_target", "operating_income_prev_year",
    "rebate_income", "other_non_operating_income", "non_operating_expenses", "miscellaneous_loss",
    "head_office_expense", "recurring_profit_actual", "recurring_profit_target",
]

SOURCE_TABLES = [
    "customer_sales", "dept_matrix", "ledger_entries", "plan_terms", "billing_balances",
    "interest_rates", "stock_levels", "alloc_ratios", "sheet_rows", "plan_nodes", "node_sources",
]


def load_inputs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The source tables of the statement, read from a data folder."""
    return {t: read_table(spark, root, t) for t in SOURCE_TABLES}


def _facts(df: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Value columns of a row per month and node as facts ``(month, node_id, measure, value)``."""
    df = df.select("month", "node_id", *[F.col(c).cast(MONEY).alias(m) for m, c in measures.items()])
    return unpivot(df, ["month", "node_id"], list(measures), "measure", "value")


def sales_facts(customer_sales: DataFrame, plan_nodes: DataFrame) -> DataFrame:
    """Actual sales and gross profit of each department's unit; other departments count in the branch total only."""
    sales = (
        customer_sales.withColumn("branch", office_branch(F.col("branch_code")))
        .filter(F.col("branch").isNotNull())
        .distinct()
        .groupBy(F.col("sales_accounting_period").alias("month"), "branch", "department_code")
        .agg(F.sum("sales_actual").alias("sales"), F.sum("gross_profit_actual").alias("gross_profit"))
    )
    units = plan_nodes.filter("department_code is not null").select("branch", "department_code", "node_id")
    totals = plan_nodes.filter("node_level = 'branch'").select("branch", F.col("node_id").alias("total_id"))
    sales = sales.join(units, ["branch", "department_code"], "left").join(totals, "branch")
    sales = sales.withColumn("node_id", F.coalesce("node_id", "total_id"))
    return _facts(sales, {"sales_actual": "sales", "gross_profit_actual": "gross_profit"})


def external_unit_facts(sheet_rows: DataFrame, months: DataFrame, plan_nodes: DataFrame) -> DataFrame:
    """Sheet-kept sales and gross profit of external units in every month of ``months``, 0 where absent.

    An external unit is a node that bears the name of an office in the sheet.
    """
    sheet = ingest.external_unit_sheet(sheet_rows).groupBy("month", "office").agg(
        F.sum("sales").alias("sales"), F.sum("gross_profit").alias("gross_profit")
    )
    units = plan_nodes.join(sheet.select("office").distinct(), F.col("node_name") == F.col("office")).select("node_id", "office")
    rows = months.join(units).join(sheet, ["month", "office"], "left")
    rows = rows.withColumns({c: F.coalesce(c, F.lit(0)) for c in ("sales", "gross_profit")})
    return _facts(rows, {"sales_actual": "sales", "gross_profit_actual": "gross_profit"})


def add_up(facts: DataFrame, above: DataFrame) -> DataFrame:
    """Facts of each node and of all nodes below it, under the node's id."""
    reached = facts.join(above.select("node_id", "ancestor_id"), "node_id")
    return reached.select("month", F.col("ancestor_id").alias("node_id"), "measure", "value")


def node_plans(plan_terms: DataFrame, plan_nodes: DataFrame, above: DataFrame) -> DataFrame:
    """(month, node_id, measure, policy, stated_plan, children_sum, plan) of every node.

    ``stated_plan`` is the figure of the node's own plan column in the month's own
    batch.  ``children_sum`` adds up the plans of the nodes right below it.  The
    policy ``sum`` takes the latter, for sales and gross profit only.
    """
    stated = planning.plan_long(plan_terms).withColumnRenamed("node", "plan_column").withColumnRenamed("period", "month")
    stated = stated.join(plan_nodes.select("branch", "plan_column", "node_id", "plan_rule"), ["branch", "plan_column"])
    measure = label_order(PLAN_MEASURES, F.col("metric"))
    summed = (F.col("plan_rule") == "sum") & measure.isin(SUMMED_TARGETS)
    stated = stated.select("month", "node_id", measure.alias("measure"), "value", F.when(summed, "sum").otherwise("stated").alias("policy"))
    # a plan counts in the node right above, and above nodes that only add up
    passed = (F.col("depth") == 1) | ((F.col("depth") > 1) & F.col("between") & F.col("measure").isin(SUMMED_TARGETS))
    below = stated.filter("policy = 'stated'").join(above, "node_id").filter(passed)
    below = below.groupBy("month", F.col("ancestor_id").alias("node_id"), "measure").agg(F.sum("value").alias("children_sum"))
    plans = stated.withColumnRenamed("value", "stated_plan").join(below, ["month", "node_id", "measure"], "left")
    return plans.withColumn("plan", F.when(F.col("policy") == "sum", F.col("children_sum")).otherwise(F.col("stated_plan")))


def _wide(facts: DataFrame, measures: dict[str, str]) -> DataFrame:
    """One row per month and node; ``measures`` maps each measure to its column."""
    return facts.groupBy("month", "node_id").agg(
        *[F.sum(F.when(F.col("measure") == m, F.col("value"))).cast(MONEY).alias(n) for m, n in measures.items()]
    )


def override_subtotals(plan_terms: DataFrame, customer_sales: DataFrame, plan_nodes: DataFrame) -> DataFrame:
    """Each subtotal's plan: its stated figure, or the sum of the nodes below it where its rule says so.

    One row per month, subtotal node and plan measure, beside both figures and
    the node's actual sales.
    """
    above = nodes_above(plan_nodes)
    sales = _wide(add_up(sales_facts(customer_sales, plan_nodes), above), {"sales_actual": "sales_actual"})
    plans = node_plans(plan_terms, plan_nodes, above).join(node_labels(plan_nodes).filter("level <> 'unit'"), "node_id")
    return plans.join(sales, ["month", "node_id"], "left").select(
        F.col("month").alias("year_month"), "branch", "node_id", "node", "level", "sort_order", "measure",
        "policy", "stated_plan", "children_sum", "plan", "sales_actual",
    )


def merge_external_unit(sheet_rows: DataFrame, dept_matrix: DataFrame, plan_nodes: DataFrame) -> DataFrame:
    """The external unit's sheet-kept sales and gross profit as statement rows of the unit and the nodes above it.

    Months are those of the expense matrix; a month the sheet lacks reads 0,
    this year and a year earlier.  The branch-total rows carry exactly the
    unit's contribution to the branch's sales and gross profit.
    """
    months = lines.own_matrix(dept_matrix).select("month").distinct()
    facts = add_up(external_unit_facts(sheet_rows, months, plan_nodes), nodes_above(plan_nodes))
    wide = _wide(facts, {m: m for m in ("sales_actual", "gross_profit_actual")})
    prior = with_prior_year(
        wide, ["node_id"], "month",
        {"sales_actual": "sales_prev_year", "gross_profit_actual": "gross_profit_prev_year"},
    )
    zero = F.lit(0).cast(MONEY)
    return prior.join(node_labels(plan_nodes), "node_id").select(
        F.col("month").alias("year_month"), "branch", "node_id", "node", "level", "sort_order",
        "sales_actual", "gross_profit_actual",
        F.coalesce("sales_prev_year", zero).alias("sales_prev_year"),
        F.coalesce("gross_profit_prev_year", zero).alias("gross_profit_prev_year"),
        ratio(F.col("gross_profit_actual"), F.col("sales_actual")).alias("gross_profit_margin_actual"),
    )


def _booked_with_prior_year(facts: DataFrame, measures: dict[str, str], plan_nodes: DataFrame) -> DataFrame:
    """Facts summed per month and unit as booked, beside the same unit a year earlier."""
    wide = _wide(facts.filter(F.col("measure").isin(*measures)), measures)
    prior = with_prior_year(wide, ["node_id"], "month", {n: f"prior_year_{n}" for n in measures.values()})
    return prior.join(node_labels(plan_nodes), "node_id").select(
        F.col("month").alias("year_month"), "branch", "node_id", "node", "level", "sort_order",
        *[c for n in measures.values() for c in (n, f"prior_year_{n}")],
    )


def override_subtotals_job(spark: SparkSession, root: str) -> DataFrame:
    """Subtotal plans from the tables of a data folder."""
    return override_subtotals(*[read_table(spark, root, t) for t in ("plan_terms", "customer_sales", "plan_nodes")])


def merge_external_unit_job(spark: SparkSession, root: str) -> DataFrame:
    """External units' statement rows from the tables of a data folder."""
    return merge_external_unit(*[read_table(spark, root, t) for t in ("sheet_rows", "dept_matrix", "plan_nodes")])
