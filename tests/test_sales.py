import pytest

from ledgerframe.plans import query_sql
from ledgerframe.plans import sales
from tests.oracle import assert_same

CASES = [
    ("sales_actuals", sales.sales_actuals_job),
    ("sales_with_prior_year", sales.sales_with_prior_year_job),
    ("branch_scorecard", sales.branch_scorecard_job),
    ("rollup_hierarchy", sales.rollup_hierarchy_job),
    ("fiscal_ytd", sales.fiscal_ytd_job),
    ("fiscal_calendar", sales.fiscal_calendar_job),
    ("regroup_departments", sales.regroup_departments_job),
    ("sales_by_category", sales.sales_by_category_job),
    ("staff_performance", sales.staff_performance_job),
    ("top_customers", sales.top_customers_job),
    ("customer_group_sales", sales.customer_group_sales_job),
]


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_matches_sql(spark, request, which, name, job):
    root = request.getfixturevalue(which)
    n = assert_same(job(spark, root), root, query_sql("ledgerframe.plans.sales", name))
    assert n > 0


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_inventory_adjustments_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    df = sales.apply_inventory_adjustments_job(spark, root)
    assert assert_same(df, root, sales.APPLY_INVENTORY_ADJUSTMENTS_SQL) > 0


def test_inventory_adjustment_lands_on_its_office_only(spark):
    # Made-up sales rows and one made-up hand-sheet, for the test only.
    import datetime as dt

    from pyspark.sql import Row

    m = dt.date(2024, 5, 1)
    sales_rows = spark.createDataFrame(
        [
            Row(branch_code=11, branch_name="A", department_code=101, sales_accounting_period=m,
                sales_actual=1000, gross_profit_actual=200, source_folder=202405),
            Row(branch_code=11, branch_name="A", department_code=101, sales_accounting_period=m,
                sales_actual=1000, gross_profit_actual=200, source_folder=202405),
            Row(branch_code=12, branch_name="B", department_code=103, sales_accounting_period=m,
                sales_actual=0, gross_profit_actual=None, source_folder=202405),
        ]
    )
    header = ["計上月", "支店", "営業所", "区分", "受注残", "在庫損益", "前受金", "入力状況", "作成日時", "更新日時"]
    sheet = spark.createDataFrame(
        [
            Row(sheet_path="sheets/inventory_advance_x", sheet_name="入力", row_no=1, cells=header),
            Row(sheet_path="sheets/inventory_advance_x", sheet_name="入力", row_no=2,
                cells=["2024/5", "東部", "A", "x", "0", "-50", "0", "", "", ""]),
            Row(sheet_path="sheets/inventory_advance_x", sheet_name="入力", row_no=3,
                cells=["2024/5", "東部", "B", "x", "0", "30", "0", "", "", ""]),
            Row(sheet_path="sheets/inventory_advance_x", sheet_name="入力", row_no=4,
                cells=["", "東部", "A", "x", "0", "999", "0", "", "", ""]),
        ]
    )
    got = {r.branch_name: r for r in sales.apply_inventory_adjustments(sales_rows, sheet).collect()}
    assert (got["A"].sales, got["A"].gross_profit, got["A"].adjustment, got["A"].adjusted_gross_profit) == (1000, 200, -50, 150)
    assert got["A"].margin == pytest.approx(0.15)
    assert got["B"].adjustment == 30 and got["B"].adjusted_gross_profit is None and got["B"].margin is None


def test_customer_groups_follow_chains_and_loops(spark):
    # made-up customers: 9-8-7-1 is a chain with a loop back, 5 is only a parent, 3 stands alone
    import datetime as dt

    m = dt.date(2024, 8, 1)
    links = [(9, 8), (8, 7), (7, 1), (1, 9), (6, 5), (3, None), (3, 3), (None, 9)]
    rows = [(a, b, m if a != 7 else dt.date(2024, 9, 1), 10, None if a == 6 else 1) for a, b in links]
    schema = ("customer_code bigint, customer_consolidated_code bigint, sales_accounting_period date, "
              "sales_actual bigint, gross_profit_actual bigint")
    got = sales.customer_group_sales(spark.createDataFrame(rows + rows[:2], schema)).collect()
    assert sorted(map(tuple, got)) == [
        (1, 2023, 4, 30, 3), (1, 2024, 4, 10, 1), (3, 2023, 1, 20, 2), (5, 2023, 2, 10, None),
    ]
