import pytest

from ledgerframe.plans import lines, query_sql
from tests.oracle import assert_same

CASES = [
    ("matrix_long", lines.matrix_long_job),
    ("operating_expenses_by_column", lines.operating_expenses_by_column_job),
    ("head_office_charges", lines.head_office_charges_job),
    ("income_accounts_pivot", lines.income_accounts_pivot_job),
    ("department_profit_waterfall", lines.department_profit_waterfall_job),
    ("opex_account_shares", lines.opex_account_shares_job),
    ("rebate_and_other_income", lines.rebate_and_other_income_job),
    ("miscellaneous_loss", lines.miscellaneous_loss_job),
    ("allocate_shared_opex", lines.allocate_shared_opex_job),
    ("share_common_costs", lines.share_common_costs_job),
    ("reconcile_ledger_with_matrix", lines.reconcile_ledger_with_matrix_job),
    ("allocate_opex_rounded", lines.allocate_opex_rounded_job),
    ("lagged_receivable_interest", lines.lagged_receivable_interest_job),
    ("interest_carve_out", lines.interest_carve_out_job),
    ("allocate_stock_interest_by_share", lines.allocate_stock_interest_by_share_job),
]


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_matches_sql(spark, request, which, name, job):
    root = request.getfixturevalue(which)
    n = assert_same(job(spark, root), root, query_sql("ledgerframe.plans.lines", name))
    assert n > 0
