"""The organisation as data: branches, office codes, account sets, department columns.

Nothing here is a Python loop over branches at run time; the values become
``CASE`` expressions or small literal lookups inside one Spark plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Branch of an office: the tens digit of its branch_code (head office 90 is out).
BRANCH_BY_DIGIT = {1: "東部", 2: "西部", 3: "南部"}
BRANCH_ORDER = {"東部": 1, "西部": 2, "南部": 3}

# The sixteen department columns of the account-by-department matrix, in file order.
DEPARTMENT_COLUMNS = [
    "head_office", "sales_section_1", "sales_section_2", "renovation_section",
    "operations_section", "resin_section", "construction_section", "glass_section",
    "welding_section", "materials_section", "south_construction", "south_common",
    "east_department", "west_department", "south_department", "others",
]

# Account codes of the matrix.
OPEX_ACCOUNTS = ["8331"] + [str(c) for c in range(8333, 8365)]  # 8332 is not an expense line
GROSS_PROFIT_ACCOUNT = "6100"
SALES_ACCOUNT = "4110"
HEAD_OFFICE_ACCOUNT = "8366"
REBATE_ACCOUNT = "8730"
OTHER_INCOME_ACCOUNT = "8870"
INTEREST_ACCOUNT = "9250"
MISC_LOSS_ACCOUNT = "8880"

# Ledger memo spellings that mark a rebate: full-width and half-width kana.
REBATE_KEYWORDS = ["リベート", "ﾘﾍﾞｰﾄ"]

# Department groups of the department dimension.
DEPARTMENT_GROUPS = {
    "建材グループ": [101, 102, 201, 303],
    "工事グループ": [104, 203, 304],
}

# Plan sheet: node columns and item names.
PLAN_COLUMNS = [f"unit_{i:02d}" for i in range(1, 12)] + ["group_a", "dept_1", "dept_2", "branch_total"]
PLAN_ITEMS = {
    "売上高": "sales",
    "売上総利益": "gross_profit",
    "営業経費": "opex",
    "営業利益": "operating_income",
    "経常利益": "recurring_profit",
}
MARGIN_ITEM = "売上総利益率"


def office_branch(branch_code: Column) -> Column:
    """Branch name of an office code, NULL when the office is out of scope."""
    digit = F.pmod(F.call_function("div", branch_code, F.lit(10)), F.lit(10))
    expr = None
    for d, name in BRANCH_BY_DIGIT.items():
        expr = F.when(digit == d, F.lit(name)) if expr is None else expr.when(digit == d, F.lit(name))
    return expr


def trimmed_code(code: Column) -> Column:
    """Account code compared after trimming spaces."""
    from ledgerframe.functions.text import strip_spaces

    return strip_spaces(code)
