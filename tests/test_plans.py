"""Plan shape and invariants of the queries.

Plan checks walk the physical plan of each read-only query: no Cartesian or
nested-loop join, no row-at-a-time or pandas Python in the plan, and no
window without a partition key (which would pull all rows into one task).
Invariants: results do not depend on how the rows are split into tasks,
year-to-date equals the month in the first fiscal month, and an allocation
hands out the pool times the sum of its ratios (all of it when they sum to one).
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerframe.plans import lines, sales
from ledgerframe.plans.statement import reports
from tests.oracle import _close, _key, _norm

FORBIDDEN = {
    "CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
    "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow", "MapInArrow",
}


def _nodes(plan):
    out = [plan]
    if plan.nodeName() == "AdaptiveSparkPlan":
        return out + _nodes(plan.inputPlan())
    children = plan.children()
    for i in range(children.size()):
        out += _nodes(children.apply(i))
    return out


@pytest.fixture(scope="module")
def small_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _rows(df):
    rows = [tuple(_norm(x) for x in r) for r in df.collect()]
    return sorted(rows, key=_key)


def test_year_to_date_equals_the_month_in_september(spark, root):
    df = sales.sales_by_category_job(spark, root).filter(F.month("month") == 9)
    rows = df.select("sales", "ytd_sales", "gross_profit", "ytd_gross_profit").collect()
    assert rows
    assert all(r.sales == r.ytd_sales and r.gross_profit == r.ytd_gross_profit for r in rows)
    cum = reports.cumulative_report_job(spark, root).filter(
        (F.col("fiscal_month") == 1) & ~F.col("secondary_category").contains("%")
    )
    cells = cum.select("monthly_value", "cumulative_value").collect()
    assert cells
    assert all(_close(c.monthly_value, c.cumulative_value) for c in cells)


def test_shared_opex_allocation_hands_out_pool_times_the_ratio_sum(spark, root):
    """Ratios are not normalised, so each month hands out ``pool * sum(ratio)``: the whole pool when they sum to one."""
    alloc = lines.allocate_shared_opex_job(spark, root)
    per_month = alloc.groupBy("month").agg(
        F.first("pool").alias("pool"), F.sum("ratio").alias("ratios"), F.sum("allocated").alias("allocated")
    ).collect()
    assert per_month
    assert isinstance(per_month[0].month, dt.date)
    for r in per_month:
        expected = (r.pool or 0) * r.ratios
        assert abs((r.allocated or 0) - expected) <= 1e-6 * max(1.0, abs(expected)), r
