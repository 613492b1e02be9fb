"""Reports read from the profit-and-loss table: the long management statement and its views.

Each metric row of the statement becomes up to eleven metrics by seven
scenarios of report cells in one ``inline`` of an array of structs, instead of
one union arm per cell.  Year-to-date figures are window sums partitioned by
node and fiscal year (at most twelve rows per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.functions.fiscal import fiscal_month, fiscal_year, month_label, yyyymm
from ledgerframe.functions.numbers import ratio, round_div, thousands
from ledgerframe.operators.ranking import label_order
from ledgerframe.operators.snapshots import with_prior_year
from ledgerframe.operators.windows import fiscal_range_total
from ledgerframe.plans import ingest
from ledgerframe.plans.model import BRANCH_ORDER
from ledgerframe.plans.statement import load_inputs, profit_and_loss
from ledgerframe.plans.statement.organisation import node_labels, node_offices

# Metric labels of the report, in report order.
METRICS = [
    ("sales", "売上高"),
    ("gross_profit", "売上総利益"),
    ("margin", "売上総利益率"),
    ("opex", "営業経費"),
    ("operating_income", "営業利益"),
    ("rebate", "リベート"),
    ("other_income", "その他営業外収入"),
    ("interest", "社内利息"),
    ("loss", "雑損失"),
    ("head_office", "本店管理費"),
    ("recurring_profit", "経常利益"),
]
# Scenario labels, in report order.
SCENARIOS = [
    ("prior", "前年実績"),
    ("plan", "本年目標"),
    ("actual", "本年実績"),
    ("ratio_prior", "前年比"),
    ("ratio_plan", "目標比"),
    ("ytd_plan", "累計目標"),
    ("ytd_actual", "累計実績"),
]
METRIC_ORDER = {m: i + 1 for i, (m, _) in enumerate(METRICS)}
METRIC_LABEL = dict(METRICS)
SCENARIO_ORDER = {s: i + 1 for i, (s, _) in enumerate(SCENARIOS)}
SCENARIO_LABEL = dict(SCENARIOS)
RATIO_METRICS = {"margin"}
RATIO_SCENARIOS = {"ratio_prior", "ratio_plan"}
HEADLINE_METRICS = {"sales", "gross_profit", "margin"}
AMOUNT_UNIT = "(千円)"
RATIO_UNIT = "(%)"
LATE = 999

# Statement columns behind each metric: (prior, plan, actual).
SOURCES = {
    "sales": ("sales_prev_year", "sales_target", "sales_actual"),
    "gross_profit": ("gross_profit_prev_year", "gross_profit_target", "gross_profit_actual"),
    "margin": ("gross_profit_margin_prev_year", "gross_profit_margin_target", "gross_profit_margin_actual"),
    "opex": ("operating_expense_prev_year", "operating_expense_target", "operating_expense_actual"),
    "operating_income": ("operating_income_prev_year", "operating_income_target", "operating_income_actual"),
    "rebate": (None, None, "rebate_income"),
    "other_income": (None, None, "other_non_operating_income"),
    "interest": (None, None, "non_operating_expenses"),
    "loss": (None, None, "miscellaneous_loss"),
    "head_office": (None, None, "head_office_expense"),
    "recurring_profit": ("recurring_profit_prev_year", "recurring_profit_target", "recurring_profit_actual"),
}


def _d(c: str | None) -> Column:
    return F.col(c).cast("double") if c else F.lit(None).cast("double")


def with_recurring_history(metrics: DataFrame) -> DataFrame:
    """Prior-year recurring profit (from the adjusted statement) and fiscal-YTD recurring plan and actual.

    The YTD plan sums every month from the fiscal start, including months
    without an actual; rows without an actual are kept here and filtered by
    the report grid afterwards.
    """
    prior = with_prior_year(metrics, ["node_id"], "year_month", {"recurring_profit_actual": "recurring_profit_prev_year"})
    return fiscal_range_total(
        prior,
        ["node_id"],
        "year_month",
        {
            "recurring_profit_target": "recurring_profit_ytd_target",
            "recurring_profit_actual": "recurring_profit_ytd_actual",
        },
    )


def _cells(keep_all: bool = False) -> Column:
    cells = []
    for metric, (prior, plan, actual) in SOURCES.items():
        scenarios = {"actual": _d(actual)}
        if plan:
            scenarios.update({"prior": _d(prior), "plan": _d(plan)})
            scenarios["ratio_prior"] = ratio(_d(actual), _d(prior))
            scenarios["ratio_plan"] = ratio(_d(actual), _d(plan))
        if metric == "recurring_profit":
            scenarios["ytd_plan"] = _d("recurring_profit_ytd_target")
            scenarios["ytd_actual"] = _d("recurring_profit_ytd_actual")
        for scenario, value in scenarios.items():
            a = _d(actual)
            if keep_all or metric in ("sales", "gross_profit", "margin") or metric in (
                "rebate", "other_income", "interest", "loss", "head_office"
            ):
                keep = F.lit(True)
            elif metric in ("opex", "operating_income"):
                keep = value.isNotNull() if scenario == "plan" else F.lit(True)
            else:  # recurring profit
                if scenario in ("plan", "actual"):
                    keep = F.lit(True)
                elif scenario in RATIO_SCENARIOS:
                    base = _d(prior) if scenario == "ratio_prior" else _d(plan)
                    keep = a.isNotNull() & base.isNotNull() & (base != 0)
                elif scenario == "ytd_plan":
                    keep = a.isNotNull() & value.isNotNull()
                else:
                    keep = a.isNotNull()
            cells.append(
                F.struct(F.lit(metric).alias("metric"), F.lit(scenario).alias("scenario"), value.alias("value"),
                         keep.alias("keep"))
            )
    return F.array(*cells)


def metrics_to_long(metrics: DataFrame) -> DataFrame:
    """Month by node by metric by scenario cells, with the report's keep rules applied."""
    history = with_recurring_history(metrics)
    long = history.select(
        "year_month", "branch", "node_id", "node", "level", "sort_order", "main", F.inline(_cells())
    )
    return long.filter(F.col("keep")).drop("keep")


def management_report(metrics: DataFrame) -> DataFrame:
    """The long monthly management statement: labels, sort keys, values and display values."""
    return format_report(metrics_to_long(metrics))


def format_report(cells: DataFrame) -> DataFrame:
    """Report cells with labels, unit suffixes, sort keys and display values.

    Labels get a unit suffix (thousand yen or percent) and a suffix-free chart
    name; a branch-total node label is broken before its last character.
    ``display_value`` is money in rounded thousands or the ratio unchanged,
    and NULL for minor nodes outside sales, gross profit and margin.  All
    lookups are literal expressions, so formatting never shuffles.
    """
    metric, scenario = F.col("metric"), F.col("scenario")
    is_ratio = metric.isin(list(RATIO_METRICS)) | scenario.isin(list(RATIO_SCENARIOS))
    graph = label_order(SCENARIO_LABEL, scenario)
    newline = F.regexp_replace(F.col("node"), "(計)$", "\n$1")
    display = F.when(is_ratio, F.col("value")).otherwise(thousands(F.col("value")).cast("double"))
    masked = ~F.col("main") & ~metric.isin(list(HEADLINE_METRICS))
    return cells.select(
        F.col("year_month").alias("date"),
        label_order(METRIC_LABEL, metric).alias("main_category"),
        label_order(METRIC_ORDER, metric, LATE).alias("main_category_sort_order"),
        F.concat(graph, F.when(is_ratio, F.lit(RATIO_UNIT)).otherwise(F.lit(AMOUNT_UNIT))).alias("secondary_category"),
        graph.alias("secondary_category_graphname"),
        label_order(SCENARIO_ORDER, scenario, LATE).alias("secondary_category_sort_order"),
        F.col("branch").alias("main_department"),
        label_order(BRANCH_ORDER, F.col("branch"), LATE).alias("main_department_sort_order"),
        F.col("node").alias("secondary_department"),
        newline.alias("secondary_department_newline"),
        F.col("sort_order").alias("secondary_department_sort_order"),
        F.col("value"),
        F.when(masked, F.lit(None).cast("double")).otherwise(display).alias("display_value"),
        F.col("main").cast("int").alias("main_display_flag"),
    )


def cumulative_report(metrics: DataFrame) -> DataFrame:
    """Monthly and fiscal-YTD statement in thousands, with YTD margins and ratios.

    Amounts are rounded to thousands per month and the YTD sums those rounded
    figures, as the printed statement does.  Margins and ratios come from the
    YTD sums, each accumulated once.  The recurring-profit ratio rows are
    derived rows: their monthly value is NULL and they need both YTD inputs.
    """
    history = with_prior_year(metrics, ["node_id"], "year_month", {"recurring_profit_actual": "recurring_profit_prev_year"})
    amounts = {m: s for m, s in SOURCES.items() if m != "margin"}
    k_cols = {}
    for m, (prior, plan, actual) in amounts.items():
        for scen, c in (("prior", prior), ("plan", plan), ("actual", actual)):
            if c:
                k_cols[f"{m}__{scen}"] = thousands(F.col(c))
    monthly = history.select("year_month", "branch", "node_id", "node", "sort_order", "main",
                             *[v.alias(k) for k, v in k_cols.items()],
                             *[F.col(SOURCES["margin"][i]).alias(f"margin__{s}") for i, s in enumerate(("prior", "plan", "actual"))])
    fy = fiscal_year(F.col("year_month"))
    w = Window.partitionBy("node_id", fy.alias("fy")).orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ytd = monthly.withColumns({f"ytd__{k}": F.sum(k).over(w) for k in k_cols})
    cells = []
    for m, (prior, plan, actual) in amounts.items():
        for scen, c in (("prior", prior), ("plan", plan), ("actual", actual)):
            if c:
                cells.append((m, scen, F.col(f"{m}__{scen}").cast("double"), F.col(f"ytd__{m}__{scen}").cast("double")))
        if plan and m != "recurring_profit":
            for scen, base in (("ratio_prior", "prior"), ("ratio_plan", "plan")):
                cells.append((m, scen, ratio(F.col(f"{m}__actual"), F.col(f"{m}__{base}")),
                              ratio(F.col(f"ytd__{m}__actual"), F.col(f"ytd__{m}__{base}"))))
    for scen in ("prior", "plan", "actual"):
        cells.append(("margin", scen, F.col(f"margin__{scen}").cast("double"),
                      ratio(F.col(f"ytd__gross_profit__{scen}"), F.col(f"ytd__sales__{scen}"))))
    for scen, base in (("ratio_prior", "prior"), ("ratio_plan", "plan")):
        cells.append(("margin", scen, ratio(F.col("margin__actual"), F.col(f"margin__{base}")),
                      ratio(ratio(F.col("ytd__gross_profit__actual"), F.col("ytd__sales__actual")),
                            ratio(F.col(f"ytd__gross_profit__{base}"), F.col(f"ytd__sales__{base}")))))
    derived = []
    for scen, base in (("ratio_prior", "prior"), ("ratio_plan", "plan")):
        a, b = F.col("ytd__recurring_profit__actual"), F.col(f"ytd__recurring_profit__{base}")
        derived.append(("recurring_profit", scen, F.lit(None).cast("double"), ratio(a, b), a.isNotNull() & b.isNotNull()))
    structs = [
        F.struct(F.lit(m).alias("metric"), F.lit(s).alias("scenario"), mv.alias("monthly_value"),
                 cv.alias("cumulative_value"), F.lit(True).alias("keep"))
        for m, s, mv, cv in cells
    ] + [
        F.struct(F.lit(m).alias("metric"), F.lit(s).alias("scenario"), mv.alias("monthly_value"),
                 cv.alias("cumulative_value"), keep.alias("keep"))
        for m, s, mv, cv, keep in derived
    ]
    long = ytd.select("year_month", "branch", "node", "sort_order", "main", F.inline(F.array(*structs))).filter("keep")
    metric, scenario, d = F.col("metric"), F.col("scenario"), F.col("year_month")
    is_ratio = metric.isin(list(RATIO_METRICS)) | scenario.isin(list(RATIO_SCENARIOS))
    return long.select(
        d.alias("date"),
        (F.lit(300000) - yyyymm(d)).alias("date_sort_key"),
        month_label(d).alias("date_label"),
        fiscal_year(d).cast("int").alias("fiscal_year"),
        fiscal_month(d).cast("int").alias("fiscal_month"),
        label_order(METRIC_LABEL, metric).alias("main_category"),
        label_order(METRIC_ORDER, metric, LATE).alias("main_category_sort_order"),
        F.concat(label_order(SCENARIO_LABEL, scenario), F.when(is_ratio, F.lit(RATIO_UNIT)).otherwise(F.lit(AMOUNT_UNIT))).alias(
            "secondary_category"
        ),
        label_order(SCENARIO_ORDER, scenario, LATE).alias("secondary_category_sort_order"),
        F.col("branch").alias("main_department"),
        label_order(BRANCH_ORDER, F.col("branch"), LATE).alias("main_department_sort_order"),
        F.col("node").alias("secondary_department"),
        F.col("sort_order").alias("secondary_department_sort_order"),
        F.col("main").cast("int").alias("main_display_flag"),
        "monthly_value",
        "cumulative_value",
    )


KPI_METRICS = {
    "sales": ("sales_target", "sales_actual", "sales_prev_year"),
    "gross_profit": ("gross_profit_target", "gross_profit_actual", "gross_profit_prev_year"),
    "opex": ("operating_expense_target", "operating_expense_actual", "operating_expense_prev_year"),
    "operating_income": ("operating_income_target", "operating_income_actual", "operating_income_prev_year"),
    "recurring_profit": ("recurring_profit_target", "recurring_profit_actual", "recurring_profit_prev_year"),
}


def kpi_summary(metrics: DataFrame) -> DataFrame:
    """Branch totals of five metrics, monthly and YTD: plan, actual, prior, ratios, gaps, share of sales.

    Ratios and shares are percentages to one decimal (half away from zero) on
    a positive base, except the YTD ratios, which stay unrounded fractions.
    Point gaps subtract the already-rounded shares of sales.
    """
    branches = metrics.filter(F.col("level") == "branch")
    history = with_prior_year(branches, ["node_id"], "year_month", {"recurring_profit_actual": "recurring_profit_prev_year"})
    cols = {f"{m}__{s}": F.col(c).cast("decimal(38,0)") for m, (p, a, y) in KPI_METRICS.items()
            for s, c in (("plan", p), ("actual", a), ("prior", y))}
    base = history.select("year_month", "branch", *[v.alias(k) for k, v in cols.items()])
    fy = fiscal_year(F.col("year_month"))
    w = Window.partitionBy("branch", fy.alias("fy")).orderBy("year_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ytd = base.withColumns({f"ytd__{k}": F.sum(k).over(w) for k in cols})

    def pct(num: Column, den: Column) -> Column:
        return F.when(den > 0, round_div(num * 100, den, 1))

    structs = []
    for period, pre in (("monthly", ""), ("ytd", "ytd__")):
        for m in KPI_METRICS:
            plan, actual, prior = (F.col(f"{pre}{m}__{s}") for s in ("plan", "actual", "prior"))
            sp, sa = F.col(f"{pre}sales__plan"), F.col(f"{pre}sales__actual")
            if period == "ytd":
                plan_ratio, prior_ratio = ratio(actual, plan), ratio(actual, prior)
            else:
                plan_ratio, prior_ratio = pct(actual, plan), pct(actual, prior)
            share_actual, share_plan = pct(actual, sa), pct(plan, sp)
            structs.append(F.struct(
                F.lit(m).alias("metric"), F.lit(period).alias("period"),
                plan.cast("bigint").alias("plan"), actual.cast("bigint").alias("actual"), prior.cast("bigint").alias("prior"),
                plan_ratio.alias("plan_ratio"), prior_ratio.alias("prior_ratio"),
                (actual - plan).cast("bigint").alias("diff_to_plan"), (actual - prior).cast("bigint").alias("diff_to_prior"),
                share_actual.alias("sales_share"), (share_actual - share_plan).alias("share_gap_to_plan"),
            ))
    return ytd.select(F.col("year_month").alias("month"), "branch", F.inline(F.array(*structs)))


def wide_statement(metrics: DataFrame, month: str | None = None) -> DataFrame:
    """One month's statement, one row per node: unrounded thousands and margins in percent (two decimals).

    Without ``month`` the newest month with an actual is shown.
    """
    if month is None:
        chosen = metrics.filter(F.col("sales_actual").isNotNull()).select(F.max("year_month")).scalar()
        rows = metrics.filter(F.col("year_month") == chosen)
    else:
        rows = metrics.filter(F.col("year_month") == F.lit(month).cast("date"))
    amounts = [c for c in metrics.columns if c not in ("year_month", "branch", "node_id", "node", "level", "sort_order", "main")
               and "margin" not in c]
    margins = [c for c in metrics.columns if "margin" in c]
    return rows.select(
        "year_month", "branch", "node_id", "node", "sort_order",
        *[(F.col(c).cast("double") / 1000).alias(f"{c}_k") for c in amounts],
        *[F.round(F.col(c) * 100, 2).alias(f"{c}_pct") for c in margins],
    )


def display_view(report: DataFrame, sheet_rows: DataFrame, nodes: DataFrame, offices: DataFrame) -> DataFrame:
    """Display copy of the management report.

    Masked rows (no display value) are dropped; amounts are shown in millions
    and ratios unchanged; the headline flag marks branch totals' plan and
    actual rows; the backlog flag marks nodes whose office reported a positive
    order backlog in the month's hand-kept sheet; the scenario sort key
    orders metric, then scenario.
    """
    backlog = (
        ingest.hand_sheets(sheet_rows)[0].filter(F.col("month").isNotNull())
        .join(offices, "office")
        .groupBy(F.col("month").alias("date"), "node_id")
        .agg(F.max(F.col("order_backlog") > 0).alias("has_backlog"))
    )
    nodes = nodes.select(
        F.col("branch").alias("main_department"), F.col("node").alias("secondary_department"), "node_id", "level"
    )
    rows = report.filter(F.col("display_value").isNotNull()).join(nodes, ["main_department", "secondary_department"], "left")
    rows = rows.join(backlog, ["date", "node_id"], "left")
    is_ratio = F.col("secondary_category").endswith(RATIO_UNIT)
    headline = (F.col("level") == "branch") & F.col("secondary_category_graphname").isin(SCENARIO_LABEL["plan"], SCENARIO_LABEL["actual"])
    return rows.select(
        "date", "main_category", "main_category_sort_order", "secondary_category", "secondary_category_sort_order",
        "main_department", "main_department_sort_order", "secondary_department", "secondary_department_sort_order",
        "value",
        F.when(is_ratio, F.col("value")).otherwise(F.col("value") / 1_000_000).alias("value_millions"),
        F.coalesce(headline, F.lit(False)).cast("int").alias("headline_flag"),
        F.coalesce(F.col("has_backlog"), F.lit(False)).cast("int").alias("backlog_flag"),
        (F.col("main_category_sort_order") * 100 + F.col("secondary_category_sort_order")).alias("scenario_sort_key"),
    )


def _metrics(spark: SparkSession, root: str) -> DataFrame:
    """The statement, checkpointed: every report joins it to itself (prior year) and windows it,
    and the statement has one row per month and node, so a reliable checkpoint is cheap and
    keeps its long lineage from being evaluated once per branch of the report plan."""
    return profit_and_loss(load_inputs(spark, root)).checkpoint(eager=True)


def management_report_job(spark: SparkSession, root: str) -> DataFrame:
    return management_report(_metrics(spark, root))


def cumulative_report_job(spark: SparkSession, root: str) -> DataFrame:
    return cumulative_report(_metrics(spark, root))


def kpi_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return kpi_summary(_metrics(spark, root))


def wide_statement_job(spark: SparkSession, root: str) -> DataFrame:
    return wide_statement(_metrics(spark, root))


def display_view_job(spark: SparkSession, root: str) -> DataFrame:
    inputs = load_inputs(spark, root)
    offices = node_offices(inputs["plan_nodes"], inputs["node_sources"], inputs["billing_balances"])
    return display_view(management_report(profit_and_loss(inputs)), inputs["sheet_rows"], node_labels(inputs["plan_nodes"]), offices)
