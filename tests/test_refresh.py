import datetime as dt
import os
import tempfile


def _fingerprints(df):
    return {r.table_name: (r.rows, r.fingerprint) for r in df.collect()}


def test_one_month_window_reaches_the_parquet_scan(spark):
    import contextlib
    import io

    from ledgerframe.plans.refresh import _within, statement_window
    from ledgerframe.session import read_table

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    window = statement_window("2025-03-01")
    for table, column in (("customer_sales", "sales_accounting_period"), ("ledger_entries", "accounting_month")):
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            _within(read_table(spark, root, table), table, window).explain("formatted")
        pushed = [line for line in plan.getvalue().splitlines() if "PushedFilters" in line]
        assert any(f"GreaterThanOrEqual({column}" in line and f"LessThan({column}" in line for line in pushed), pushed
