"""Statement lines read from the account matrix, the ledgers and the balance tables.

The account-by-department matrix restates past months, so every line reads
own-month rows (batch equal to the business month), counts identical rows
once and compares account codes after trimming spaces.  Lines are summed wide
(one conditional sum per department column in a single aggregation) and then
unpivoted once, so the matrix is scanned and shuffled once per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.numbers import round_div
from ledgerframe.functions.text import strip_spaces
from ledgerframe.operators.aggregation import account_set_totals, attach_period_totals, keyword_split_totals
from ledgerframe.operators.allocation import (
    allocate_by_share,
    allocate_rounded,
    carve_out,
    lagged_balance_charge,
    ratio_table,
    with_recipients,
)
from ledgerframe.operators.measures import profit_waterfall
from ledgerframe.operators.reshape import pivot_max, unpivot
from ledgerframe.operators.snapshots import own_month, with_prior_year
from ledgerframe.plans.model import (
    DEPARTMENT_COLUMNS,
    GROSS_PROFIT_ACCOUNT,
    HEAD_OFFICE_ACCOUNT,
    INTEREST_ACCOUNT,
    MISC_LOSS_ACCOUNT,
    OPEX_ACCOUNTS,
    OTHER_INCOME_ACCOUNT,
    REBATE_ACCOUNT,
    REBATE_KEYWORDS,
    office_branch,
)
from ledgerframe.session import read_table

# South branch allocation: recipient department (ratio key) and its matrix column.
SOUTH_BRANCH = "南部"
SOUTH_POOL_COLUMN = "south_common"
SOUTH_RECIPIENTS = {
    "硝子課": "glass_section",
    "溶接課": "welding_section",
    "建材課": "materials_section",
    "工事課": "south_construction",
}
OPEX_CATEGORY = "営業経費"
#: Common cost pools: matrix column, branch, ratio category of each line, recipient departments.
COMMON_COSTS = [
    (
        "west_department", "西部",
        {"opex": "営業経費", "rebate": "営業外収益", "other_income": "営業外収益", "loss": "雑損失"},
        ["建材課", "樹脂課", "工事課"],
    ),
    (SOUTH_POOL_COLUMN, SOUTH_BRANCH, {"loss": "雑損失"}, list(SOUTH_RECIPIENTS)),
]
INTEREST_RECEIVED_ACCOUNT = "8710"
#: Yen from which a difference between ledger and matrix is large, and below which it is none.
LARGE_DIFFERENCE, MATCHING_DIFFERENCE = 6000, 1000
STOCK_CATEGORY = "在庫"
RECEIVABLE_CATEGORY = "売掛金"
RECEIVABLE_BREAKDOWN = "営業"
EAST_OFFICES = [11, 12, 13]


def own_matrix(dept_matrix: DataFrame) -> DataFrame:
    """Own-month matrix rows, identical rows once, with ``month`` and a trimmed ``code``."""
    rows = own_month(dept_matrix, "sales_accounting_period").distinct()
    return rows.withColumn("month", F.col("sales_accounting_period")).withColumn(
        "code", strip_spaces(F.col("code"))
    )


def matrix_long(dept_matrix: DataFrame) -> DataFrame:
    """The matrix unpivoted once: month, account, department column, amount (NULLs kept)."""
    rows = own_matrix(dept_matrix).select("month", "code", "subject_name", *DEPARTMENT_COLUMNS)
    return unpivot(rows, ["month", "code", "subject_name"], DEPARTMENT_COLUMNS, "department", "amount")


def operating_expenses_by_column(dept_matrix: DataFrame) -> DataFrame:
    """Operating expenses per month and department column, beside the same figure a year earlier."""
    opex = account_set_totals(own_matrix(dept_matrix), OPEX_ACCOUNTS, "opex", DEPARTMENT_COLUMNS)
    return with_prior_year(opex, ["department"], "month", {"opex": "prior_year_opex"})


def head_office_charges(dept_matrix: DataFrame) -> DataFrame:
    """Head-office charge per month and department column, without allocation."""
    return account_set_totals(own_matrix(dept_matrix), [HEAD_OFFICE_ACCOUNT], "head_office_charge", DEPARTMENT_COLUMNS)


def income_accounts_pivot(dept_matrix: DataFrame) -> DataFrame:
    """Rebate and other income per month and department column, as one wide row per month.

    Each is ``MAX(CASE WHEN account = a THEN value ELSE 0 END)`` over the
    month's rows of either account, so a negative amount reads 0 when the other
    account has a row.
    """
    accounts = [REBATE_ACCOUNT, OTHER_INCOME_ACCOUNT]
    rows = own_matrix(dept_matrix).filter(F.col("code").isin(accounts))
    long = unpivot(rows.select("month", "code", *DEPARTMENT_COLUMNS), ["month", "code"], DEPARTMENT_COLUMNS,
                   "department", "amount")
    wide = pivot_max(long, ["month", "department"], "code", "amount", accounts, fill=F.lit(0).cast("bigint"))
    return wide.select(
        "month", "department", F.col(REBATE_ACCOUNT).alias("rebate"), F.col(OTHER_INCOME_ACCOUNT).alias("other_income")
    )


def department_profit_waterfall(dept_matrix: DataFrame) -> DataFrame:
    """Operating income and recurring profit per month and department column.

    The matrix is unpivoted once to (month, account, column, amount) and every
    term is a conditional sum of one aggregation per month and column, so the
    partial aggregate runs before the shuffle.  Gross profit stays NULL
    without a non-NULL cell; any other empty term is 0.
    """
    terms = {
        "gross_profit": [GROSS_PROFIT_ACCOUNT],
        "opex": OPEX_ACCOUNTS,
        "head_office": [HEAD_OFFICE_ACCOUNT],
        "rebate": [REBATE_ACCOUNT],
        "other_income": [OTHER_INCOME_ACCOUNT],
        "interest": [INTEREST_ACCOUNT],
        "loss": [MISC_LOSS_ACCOUNT],
    }
    zero = F.lit(0).cast("bigint")
    long = unpivot(
        own_matrix(dept_matrix).select("month", "code", *DEPARTMENT_COLUMNS),
        ["month", "code"], DEPARTMENT_COLUMNS, "department", "amount",
    )
    aggs = []
    for term, accounts in terms.items():
        total = F.sum(F.when(F.col("code").isin(accounts), F.col("amount")))
        aggs.append((total if term == "gross_profit" else F.coalesce(total, zero)).alias(term))
    t = long.groupBy("month", "department").agg(*aggs)
    t = profit_waterfall(
        t, F.col("gross_profit"), F.col("opex"),
        additions=[F.col("rebate"), F.col("other_income")],
        subtractions=[F.col("interest"), F.col("loss"), F.col("head_office")],
        zero=zero,
    )
    return t.select(
        "month",
        "department",
        "gross_profit",
        "opex",
        "operating_income",
        "rebate",
        "other_income",
        "interest",
        "loss",
        "head_office",
        "recurring_profit",
    )


def opex_account_shares(dept_matrix: DataFrame) -> DataFrame:
    """Each expense account's monthly total beside the month's total and its share."""
    rows = own_matrix(dept_matrix).filter(F.col("code").isin(OPEX_ACCOUNTS))
    per_account = rows.groupBy("month", "code").agg(F.sum("total").alias("amount"))
    out = attach_period_totals(per_account, ["month"], {"month_total": F.sum("amount")})
    share = F.when(F.col("month_total") != 0, F.col("amount") / F.col("month_total"))
    return out.select("month", "code", "amount", "month_total", share.alias("share"))


def _ledger(ledger_entries: DataFrame, kind: str) -> DataFrame:
    rows = ledger_entries.filter(F.col("ledger_kind") == kind).distinct()
    return rows.withColumn("month", F.trunc(F.to_date("accounting_month"), "month")).withColumnRenamed(
        "own_department_code", "department_code"
    )


def rebate_and_other_income(ledger_entries: DataFrame, keywords: Sequence[str] = REBATE_KEYWORDS) -> DataFrame:
    """Income ledger per month and department, split into rebates and other income by memo."""
    rows = _ledger(ledger_entries, "income")
    return keyword_split_totals(
        rows, ["month", "department_code"], F.col("description_comment"), keywords, F.col("amount"),
        "rebate", "other_income",
    )


def miscellaneous_loss(ledger_entries: DataFrame) -> DataFrame:
    """Loss ledger per month and department: total loss and the number of lines."""
    rows = _ledger(ledger_entries, "loss")
    return rows.groupBy("month", "department_code").agg(
        F.coalesce(F.sum("amount"), F.lit(0).cast("bigint")).alias("loss"),
        F.count(F.lit(1)).alias("lines"),
    )


def _own_ratios(alloc_ratios: DataFrame, branch: str, category: str) -> DataFrame:
    rows = own_month(alloc_ratios, "year_month").distinct()
    rows = rows.filter((F.col("branch") == branch) & (F.col("category") == category))
    return ratio_table(rows.withColumnRenamed("year_month", "month"), ["month", "department"])


def allocate_shared_opex(dept_matrix: DataFrame, alloc_ratios: DataFrame) -> DataFrame:
    """The south common department's expenses shared among its departments by stated ratios."""
    opex = account_set_totals(own_matrix(dept_matrix), OPEX_ACCOUNTS, "pool", columns=[SOUTH_POOL_COLUMN])
    grid = with_recipients(opex.select("month", "pool"), list(SOUTH_RECIPIENTS))
    ratios = _own_ratios(alloc_ratios, SOUTH_BRANCH, OPEX_CATEGORY)
    joined = grid.join(ratios, ["month", "department"], "left")
    ratio_col = F.coalesce(F.col("ratio"), F.lit(0.0))
    return joined.select(
        "month", "department", "pool", ratio_col.alias("ratio"), (F.col("pool") * ratio_col).alias("allocated")
    )


def share_common_costs(dept_matrix: DataFrame, alloc_ratios: DataFrame) -> DataFrame:
    """Common costs and income of the west and south branches, shared among departments by stated ratios.

    Every month hands out each pool times the ratios stated in that month.
    Ratios are not normalised, and a department without one gets 0.
    """
    costs = department_profit_waterfall(dept_matrix).select("month", "department", "opex", "loss")
    income = income_accounts_pivot(dept_matrix)
    zero = F.lit(0).cast("bigint")
    pools = costs.filter(F.col("department").isin(list({column for column, *_ in COMMON_COSTS})))
    pools = pools.join(income, ["month", "department"], "left").withColumns(
        {c: F.coalesce(c, zero) for c in ("rebate", "other_income")}
    )
    pools = unpivot(
        pools.withColumnRenamed("department", "column"), ["month", "column"], ["opex", "rebate", "other_income", "loss"], "line", "pool"
    )
    shares = [
        (column, line, category, branch, department)
        for column, branch, categories, departments in COMMON_COSTS
        for line, category in categories.items()
        for department in departments
    ]
    shares = dept_matrix.sparkSession.createDataFrame(
        shares, "column string, line string, category string, branch string, department string"
    )
    ratios = own_month(alloc_ratios, "year_month").distinct().groupBy(
        F.col("year_month").alias("month"), "branch", "department", "category"
    ).agg(F.sum("ratio").alias("ratio"))
    joined = pools.join(F.broadcast(shares), ["column", "line"]).join(
        ratios, ["month", "branch", "department", "category"], "left"
    )
    ratio = F.coalesce("ratio", F.lit(0.0))
    return joined.select(
        "month", "branch", "department", "line", "pool", ratio.alias("ratio"), (F.col("pool") * ratio).alias("allocated")
    )


def reconcile_ledger_with_matrix(ledger_entries: DataFrame, dept_matrix: DataFrame) -> DataFrame:
    """Income and loss accounts in the ledger beside the account matrix, per month, with a graded difference.

    Losses booked on an income account, and income booked on the loss account, count negative.
    """
    accounts = [INTEREST_RECEIVED_ACCOUNT, REBATE_ACCOUNT, OTHER_INCOME_ACCOUNT, MISC_LOSS_ACCOUNT]
    code = F.col("own_account_code").cast("string")
    against = F.when(code == MISC_LOSS_ACCOUNT, "income").otherwise("loss")
    signed = F.when(F.col("ledger_kind") == against, -F.col("amount")).otherwise(F.col("amount"))
    ledger = ledger_entries.filter(code.isin(accounts)).distinct().groupBy(
        F.trunc(F.to_date("accounting_month"), "month").alias("month"), code.alias("account_code")
    ).agg(F.sum(signed).alias("ledger_amount"))
    matrix = own_matrix(dept_matrix).filter(F.col("code").isin(accounts))
    matrix = matrix.groupBy("month", F.col("code").alias("account_code")).agg(F.sum("total").alias("matrix_amount"))
    zero = F.lit(0).cast("bigint")
    both = ledger.join(matrix, ["month", "account_code"], "full").filter("ledger_amount is not null or matrix_amount is not null")
    both = both.withColumn("difference", F.coalesce("ledger_amount", zero) - F.coalesce("matrix_amount", zero))
    apart = F.abs("difference")
    stated = F.col("ledger_amount").isNotNull() & F.col("matrix_amount").isNotNull()
    grade = F.when(apart >= LARGE_DIFFERENCE, "large").when(stated & (apart < MATCHING_DIFFERENCE), "match").otherwise("mismatch")
    return both.withColumn("grade", grade)


def allocate_opex_rounded(dept_matrix: DataFrame, alloc_ratios: DataFrame) -> DataFrame:
    """South department expenses in thousands plus a rounded share of the common pool.

    Each account line is rounded to thousands before summing, the pool share is
    added and rounded again per recipient, and only then scaled back to yen.
    """
    matrix = own_matrix(dept_matrix).filter(F.col("code").isin(OPEX_ACCOUNTS))
    columns = [SOUTH_POOL_COLUMN, *SOUTH_RECIPIENTS.values()]
    aggs = [
        F.coalesce(F.sum(round_div(F.col(c), F.lit(1000))), F.lit(0).cast("bigint")).alias(c) for c in columns
    ]
    months = own_matrix(dept_matrix).select("month").distinct()
    wide = months.join(matrix.groupBy("month").agg(*aggs), "month", "left")
    cells = F.array(
        *[
            F.struct(F.lit(dept).alias("department"), F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias("direct_k"))
            for dept, c in SOUTH_RECIPIENTS.items()
        ]
    )
    long = wide.select(
        "month", F.coalesce(F.col(SOUTH_POOL_COLUMN), F.lit(0).cast("bigint")).alias("pool_k"),
        F.explode(cells).alias("cell")
    ).select("month", "cell.department", "cell.direct_k", "pool_k")
    ratios = _own_ratios(alloc_ratios, SOUTH_BRANCH, OPEX_CATEGORY)
    allocated = allocate_rounded(long, ratios, ["month", "department"], "direct_k", "pool_k", unit=1000, name="opex")
    return allocated.select("month", "department", "direct_k", "pool_k", "opex")


def _narrow_rate(rate: Column) -> Column:
    """Rates are fractions; narrowing keeps nine decimals in ``long x rate``."""
    return rate.cast("decimal(18,9)")


def lagged_receivable_interest(billing_balances: DataFrame, interest_rates: DataFrame) -> DataFrame:
    """Per office and month: last month's receivables, as reported then, times this month's rate."""
    balances = (
        own_month(billing_balances, "sales_month")
        .withColumn("branch", office_branch(F.col("branch_code")))
        .filter(F.col("branch").isNotNull())
        .select(
            F.col("sales_month").alias("month"),
            "branch",
            "branch_code",
            F.col("current_month_accounts_receivable").alias("receivable"),
        )
    )
    rates = interest_rates.filter(
        (F.col("category") == RECEIVABLE_CATEGORY) & (F.col("breakdown") == RECEIVABLE_BREAKDOWN)
    ).select(F.col("year_month").alias("month"), "branch", "interest_rate")
    charged = lagged_balance_charge(
        balances, rates, "month", ["branch"], "receivable", "interest_rate", carry=["branch_code"]
    )
    return charged.select(
        "month", "branch_code", F.col("balance").alias("receivable"), F.col("rate").alias("interest_rate"), "charge"
    )


def interest_carve_out(
    dept_matrix: DataFrame, billing_balances: DataFrame, interest_rates: DataFrame, offices: Sequence[int] = EAST_OFFICES
) -> DataFrame:
    """East department interest expense less the lagged receivables charge its offices carry."""
    parent = account_set_totals(own_matrix(dept_matrix), [INTEREST_ACCOUNT], "parent", columns=["east_department"])
    charges = (
        lagged_receivable_interest(billing_balances, interest_rates)
        .filter(F.col("branch_code").isin(list(offices)))
        .select("month", F.col("charge").alias("child"))
    )
    carved = carve_out(parent.select("month", "parent"), charges, ["month"], "parent", "child")
    return carved.select("month", "parent", "child", "remainder")


def own_stock(stock_levels: DataFrame) -> DataFrame:
    """Own-month stock rows, identical rows once."""
    return own_month(stock_levels, "year_month").distinct()


def allocate_stock_interest_by_share(interest_rates: DataFrame, stock_levels: DataFrame) -> DataFrame:
    """A branch's stock interest shared among departments by their share of last month's stock."""
    pool = (
        interest_rates.filter(F.col("category") == STOCK_CATEGORY)
        .groupBy("branch", F.col("year_month").alias("month"))
        .agg(F.sum("interest").alias("pool"))
    )
    stock = (
        own_stock(stock_levels)
        .groupBy("branch", "department", F.add_months(F.col("year_month"), 1).alias("month"))
        .agg(F.sum("amount").alias("stock"))
    )
    joined = pool.join(stock, ["branch", "month"], "inner")
    shared = allocate_by_share(joined, ["branch", "month"], "stock", F.col("pool"))
    return shared.select("branch", "month", "department", "share", "allocated")


BILL_CATEGORY = "受取手形"
BILL_BREAKDOWN = "全社"
FIXED_ASSET_CATEGORY = "固定資産"
FIXED_ASSET_RATIO_CATEGORY = "固定資産利息"
FIXED_ASSET_BREAKDOWNS = ["建物", "償却資産"]
LAND_BREAKDOWN = "土地"
CONSTRUCTION_DEPARTMENT = "工事課"
CONSTRUCTION_BREAKDOWN = "工事"
BRANCH_TOTAL = "計"

# Office whose receivables and bills each department carries, per branch.
WEST_OFFICES = {21: "建材課", 22: "工事課"}
SOUTH_OFFICES = {31: "建材課", 32: "溶接課", 33: "工事課"}


def _exact(base: Column, rate: Column) -> Column:
    return (base.cast("decimal(19,0)") * _narrow_rate(rate)).cast("decimal(38,9)")


def _office_department(branch_code: Column, offices: dict[int, str]) -> Column:
    expr = None
    for code, dept in offices.items():
        expr = F.when(branch_code == code, F.lit(dept)) if expr is None else expr.when(branch_code == code, F.lit(dept))
    return expr


def _rates(interest_rates: DataFrame, branch: str) -> DataFrame:
    return interest_rates.filter(F.col("branch") == branch).select(
        F.col("year_month").alias("month"), "category", "breakdown", "interest_rate", "interest"
    )


def _balance_components(
    billing_balances: DataFrame, rates: DataFrame, offices: dict[int, str], receivable_col: str
) -> DataFrame:
    """Receivables and bills of last month (own batch) per department, times this month's rates."""
    lagged = (
        own_month(billing_balances, "sales_month")
        .distinct()
        .withColumn("department", _office_department(F.col("branch_code"), offices))
        .filter(F.col("department").isNotNull())
        .groupBy(F.add_months(F.col("sales_month"), 1).alias("month"), "department")
        .agg(F.sum(receivable_col).alias("receivable"), F.sum("unsettled_bill_balance").alias("bills"))
    )
    breakdown = F.when(F.col("department") == CONSTRUCTION_DEPARTMENT, F.lit(CONSTRUCTION_BREAKDOWN)).otherwise(
        F.lit(RECEIVABLE_BREAKDOWN)
    )
    recv_rates = rates.filter(F.col("category") == RECEIVABLE_CATEGORY).select(
        "month", "breakdown", F.col("interest_rate").alias("rate")
    )
    receivables = lagged.withColumn("breakdown", breakdown).join(recv_rates, ["month", "breakdown"], "inner").select(
        "month", "department", F.lit("receivables").alias("component"),
        F.col("receivable").cast("decimal(38,9)").alias("base"), F.col("rate").cast("decimal(38,9)").alias("rate"),
        _exact(F.col("receivable"), F.col("rate")).alias("interest"),
    )
    bill_rates = rates.filter(
        (F.col("category") == BILL_CATEGORY) & (F.col("breakdown") == BILL_BREAKDOWN)
    ).select("month", F.col("interest_rate").alias("rate"))
    bills = lagged.join(bill_rates, "month", "inner").select(
        "month", "department", F.lit("bills").alias("component"),
        F.col("bills").cast("decimal(38,9)").alias("base"), F.col("rate").cast("decimal(38,9)").alias("rate"),
        _exact(F.col("bills"), F.col("rate")).alias("interest"),
    )
    return receivables.unionByName(bills)


def _fixed_asset_component(rates: DataFrame, alloc_ratios: DataFrame, branch: str) -> DataFrame:
    """Building and depreciable-asset interest (land too for construction) shared by stated ratio."""
    fixed = rates.filter(F.col("category") == FIXED_ASSET_CATEGORY)
    pools = fixed.groupBy("month").agg(
        F.sum(F.when(F.col("breakdown").isin(FIXED_ASSET_BREAKDOWNS), F.col("interest"))).alias("pool"),
        F.sum(F.when(F.col("breakdown").isin(*FIXED_ASSET_BREAKDOWNS, LAND_BREAKDOWN), F.col("interest"))).alias(
            "pool_with_land"
        ),
    )
    ratios = _own_ratios(alloc_ratios, branch, FIXED_ASSET_RATIO_CATEGORY)
    joined = ratios.join(pools, "month", "inner")
    base = F.when(F.col("department") == CONSTRUCTION_DEPARTMENT, F.col("pool_with_land")).otherwise(F.col("pool"))
    return joined.select(
        "month", "department", F.lit("fixed_assets").alias("component"),
        base.cast("decimal(38,9)").alias("base"), F.col("ratio").cast("decimal(38,9)").alias("rate"),
        (base.cast("double") * F.col("ratio")).cast("decimal(38,9)").alias("interest"),
    )


def _with_totals(components: DataFrame, branch: str, required: str | None = None) -> DataFrame:
    """Components with a total per department, NULL where the ``required`` component is NULL."""
    absent = F.count_if((F.col("component") == F.lit(required)) & F.col("interest").isNull()) > 0
    totals = components.groupBy("month", "department").agg(
        F.lit("total").alias("component"), F.lit(None).cast("decimal(38,9)").alias("base"),
        F.lit(None).cast("decimal(38,9)").alias("rate"),
        F.when(~absent, F.sum("interest")).cast("decimal(38,9)").alias("interest"),
    )
    return components.unionByName(totals).withColumn("branch", F.lit(branch)).withColumn("stated", F.lit(False))


def interest_on_balances(
    billing_balances: DataFrame,
    interest_rates: DataFrame,
    stock_levels: DataFrame,
    alloc_ratios: DataFrame,
    branch: str = "西部",
    offices: dict[int, str] = WEST_OFFICES,
) -> DataFrame:
    """Internal interest per department as components times their rates, balances lagged a month.

    Components: last month's sales balance and bills of the department's
    office times this month's receivables (construction rate for the
    construction department) and bills rates; last month's stock per category
    times its stock rate; building and depreciable-asset interest (plus land
    for construction) times the fixed-asset ratio.  A ``total`` row per
    department sums them, and the branch row (department ``計``) sums those.
    Months are those of the rate table.
    """
    rates = _rates(interest_rates, branch)
    balances = _balance_components(billing_balances, rates, offices, "current_month_sales_balance")
    stock = (
        own_stock(stock_levels)
        .filter(F.col("branch") == branch)
        .groupBy(F.add_months(F.col("year_month"), 1).alias("month"), "department", F.col("category").alias("breakdown"))
        .agg(F.sum("amount").alias("stock"))
    )
    stock_rates = rates.filter(F.col("category") == STOCK_CATEGORY).select(
        "month", "breakdown", F.col("interest_rate").alias("rate")
    )
    stock_part = stock.join(stock_rates, ["month", "breakdown"], "inner").groupBy("month", "department").agg(
        F.lit("stock").alias("component"),
        F.sum("stock").cast("decimal(38,9)").alias("base"),
        F.lit(None).cast("decimal(38,9)").alias("rate"),
        F.sum(_exact(F.col("stock"), F.col("rate"))).cast("decimal(38,9)").alias("interest"),
    )
    parts = balances.unionByName(stock_part).unionByName(_fixed_asset_component(rates, alloc_ratios, branch))
    per_department = _with_totals(parts, branch)
    branch_total = (
        per_department.filter(F.col("component") == "total")
        .groupBy("month", "branch")
        .agg(F.sum("interest").cast("decimal(38,9)").alias("interest"))
        .select(
            "month", F.lit(BRANCH_TOTAL).alias("department"), F.lit("total").alias("component"),
            F.lit(None).cast("decimal(38,9)").alias("base"), F.lit(None).cast("decimal(38,9)").alias("rate"),
            "interest", "branch", F.lit(False).alias("stated"),
        )
    )
    return per_department.unionByName(branch_total).select(
        "month", "branch", "department", "component", "base", "rate", "interest", "stated"
    )


def interest_by_share(
    billing_balances: DataFrame,
    interest_rates: DataFrame,
    stock_levels: DataFrame,
    alloc_ratios: DataFrame,
    branch: str = "南部",
    offices: dict[int, str] = SOUTH_OFFICES,
    stated_department: str = CONSTRUCTION_DEPARTMENT,
) -> DataFrame:
    """Internal interest with the branch's stock interest shared by each department's stock.

    Components: last month's accounts receivable and bills times this month's
    rates; the stock-interest pool times the department's share of last
    month's stock; fixed-asset interest times its ratio.  Two figures are
    stated rather than summed: the construction department carries the stated
    interest of construction receivables, and the branch total is the sum of
    all interest the rate table states for the branch.  A stated figure that
    is missing stays NULL.
    """
    rates = _rates(interest_rates, branch)
    balances = _balance_components(billing_balances, rates, offices, "current_month_accounts_receivable")
    shared = allocate_stock_interest_by_share(interest_rates.filter(F.col("branch") == branch), stock_levels)
    stock_part = shared.select(
        "month", "department", F.lit("stock_share").alias("component"),
        F.col("share").cast("decimal(38,9)").alias("base"), F.lit(None).cast("decimal(38,9)").alias("rate"),
        F.col("allocated").cast("decimal(38,9)").alias("interest"),
    )
    parts = balances.unionByName(stock_part).unionByName(_fixed_asset_component(rates, alloc_ratios, branch))
    per_department = _with_totals(parts, branch, required="stock_share")
    stated_unit = rates.groupBy("month").agg(
        F.sum(
            F.when(
                (F.col("category") == RECEIVABLE_CATEGORY) & (F.col("breakdown") == CONSTRUCTION_BREAKDOWN),
                F.col("interest"),
            )
        ).cast("decimal(38,9)").alias("stated_unit"),
        F.sum("interest").cast("decimal(38,9)").alias("stated_total"),
    )
    overridden = per_department.join(stated_unit, "month", "left")
    is_unit_total = (F.col("component") == "total") & (F.col("department") == stated_department)
    overridden = overridden.select(
        "month", "branch", "department", "component", "base", "rate",
        F.when(is_unit_total, F.col("stated_unit")).otherwise(F.col("interest")).alias("interest"),
        is_unit_total.alias("stated"),
    )
    branch_total = stated_unit.select(
        "month", F.lit(branch).alias("branch"), F.lit(BRANCH_TOTAL).alias("department"), F.lit("total").alias("component"),
        F.lit(None).cast("decimal(38,9)").alias("base"), F.lit(None).cast("decimal(38,9)").alias("rate"),
        F.col("stated_total").alias("interest"), F.lit(True).alias("stated"),
    )
    return overridden.unionByName(branch_total)


def _job(fn, *tables):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(*[read_table(spark, root, t) for t in tables])

    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = f"{fn.__doc__.splitlines()[0]} Reads {', '.join(tables)} from ``root``."
    return run


matrix_long_job = _job(matrix_long, "dept_matrix")
operating_expenses_by_column_job = _job(operating_expenses_by_column, "dept_matrix")
head_office_charges_job = _job(head_office_charges, "dept_matrix")
income_accounts_pivot_job = _job(income_accounts_pivot, "dept_matrix")
department_profit_waterfall_job = _job(department_profit_waterfall, "dept_matrix")
opex_account_shares_job = _job(opex_account_shares, "dept_matrix")
rebate_and_other_income_job = _job(rebate_and_other_income, "ledger_entries")
miscellaneous_loss_job = _job(miscellaneous_loss, "ledger_entries")
allocate_shared_opex_job = _job(allocate_shared_opex, "dept_matrix", "alloc_ratios")
share_common_costs_job = _job(share_common_costs, "dept_matrix", "alloc_ratios")
reconcile_ledger_with_matrix_job = _job(reconcile_ledger_with_matrix, "ledger_entries", "dept_matrix")
allocate_opex_rounded_job = _job(allocate_opex_rounded, "dept_matrix", "alloc_ratios")
lagged_receivable_interest_job = _job(lagged_receivable_interest, "billing_balances", "interest_rates")
interest_carve_out_job = _job(interest_carve_out, "dept_matrix", "billing_balances", "interest_rates")
allocate_stock_interest_by_share_job = _job(allocate_stock_interest_by_share, "interest_rates", "stock_levels")
interest_on_balances_job = _job(interest_on_balances, "billing_balances", "interest_rates", "stock_levels", "alloc_ratios")
interest_by_share_job = _job(interest_by_share, "billing_balances", "interest_rates", "stock_levels", "alloc_ratios")
