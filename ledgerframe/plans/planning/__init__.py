"""The wide plan sheet in long form.

Each batch of ``plan_terms`` restates its fiscal year's twelve months, one
row per period, branch and item with one column per plan node, in thousands
of yen (the margin item is a fraction).  Both views read the plan as stated
in each month's own batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.text import strip_spaces
from ledgerframe.operators.reshape import unpivot
from ledgerframe.operators.snapshots import own_month
from ledgerframe.plans.model import MARGIN_ITEM, PLAN_COLUMNS, PLAN_ITEMS
from ledgerframe.session import read_table


def _metric(item, items: dict[str, str]):
    expr = None
    for name, metric in items.items():
        expr = F.when(item == name, F.lit(metric)) if expr is None else expr.when(item == name, F.lit(metric))
    return expr


def unpivot_plan(
    plan: DataFrame,
    columns: Sequence[str],
    items: dict[str, str],
    scale: int = 1000,
) -> DataFrame:
    """A wide plan as month by branch by plan column by metric values, scaled to yen.

    Only the listed items are kept, each named by its metric.  The plan is
    read as stated in each month's own batch; rows equal after trimming the
    item count once, and differing values stated for one cell are added.
    NULL cells stay NULL.  Cells are narrowed before scaling so nine decimals
    survive.
    """
    rows = own_month(plan, "period").select(
        "period", "branch", strip_spaces(F.col("item")).alias("item"), *columns
    ).distinct()
    rows = rows.withColumn("metric", _metric(F.col("item"), items)).filter(F.col("metric").isNotNull())
    long = unpivot(rows, ["period", "branch", "metric"], list(columns), "node", "cell")
    value = F.col("cell").cast("decimal(28,9)") * F.lit(scale).cast("decimal(10,0)")
    return (
        long.groupBy("period", "branch", "node", "metric")
        .agg(F.sum(value).cast("decimal(38,9)").alias("value"))
        .select("period", "branch", "node", "metric", "value")
    )


def plan_long(plan_terms: DataFrame, scale: int = 1000) -> DataFrame:
    """Month by branch by node by metric plan values in yen, for the statement's plan items (margin left out)."""
    return unpivot_plan(plan_terms, PLAN_COLUMNS, PLAN_ITEMS, scale)


def plan_sheet_long(plan_terms: DataFrame) -> DataFrame:
    """All plan items for all plan columns as a display list, blanks dropped.

    Labels carry the unit (thousand yen, or percent for the margin item);
    values are not rescaled; the branch-total column is the headline.
    """
    rows = own_month(plan_terms, "period").distinct()
    rows = rows.withColumn("item", strip_spaces(F.col("item")))
    long = unpivot(rows.select("period", "branch", "item", *PLAN_COLUMNS), ["period", "branch", "item"],
                   PLAN_COLUMNS, "node", "value")
    label = F.concat(F.col("item"), F.when(F.col("item") == MARGIN_ITEM, F.lit("(%)")).otherwise(F.lit("(千円)")))
    return long.filter(F.col("value").isNotNull()).select(
        "period",
        "branch",
        "node",
        label.alias("item_label"),
        "value",
        (F.col("node") == "branch_total").alias("headline"),
    )


def plan_long_job(spark: SparkSession, root: str) -> DataFrame:
    return plan_long(read_table(spark, root, "plan_terms"))


def plan_sheet_long_job(spark: SparkSession, root: str) -> DataFrame:
    return plan_sheet_long(read_table(spark, root, "plan_terms"))
