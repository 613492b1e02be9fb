import pytest
from pyspark.sql import functions as F

from ledgerframe.plans import planning, projects, query_sql
from ledgerframe.session import read_table
from tests.oracle import assert_same

CASES = [
    ("ledgerframe.plans.projects", "own_month_snapshot", projects.own_month_snapshot_job),
    ("ledgerframe.plans.projects", "contracts_by_staff", projects.contracts_by_staff_job),
    ("ledgerframe.plans.projects", "project_progress", projects.project_progress_job),
    ("ledgerframe.plans.planning", "plan_long", planning.plan_long_job),
    ("ledgerframe.plans.planning", "plan_sheet_long", planning.plan_sheet_long_job),
]


@pytest.mark.parametrize("package,name,job", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_matches_sql(spark, request, which, package, name, job):
    root = request.getfixturevalue(which)
    assert assert_same(job(spark, root), root, query_sql(package, name)) > 0


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_latest_snapshot_keeps_the_newest_batch(spark, request, which):
    root = request.getfixturevalue(which)
    src = read_table(spark, root, "projects")
    out = projects.latest_snapshot_job(spark, root)
    assert out.columns == src.columns
    newest = src.filter(F.col("property_number").isNotNull()).groupBy("property_number").agg(
        F.max("source_folder").alias("newest")
    )
    got = out.groupBy("property_number").agg(F.count(F.lit(1)).alias("n"), F.max("source_folder").alias("b"))
    joined = newest.join(got, "property_number", "full")
    assert joined.filter("n IS NULL OR n <> 1 OR b <> newest").count() == 0
    # every returned row is a real source row
    assert out.exceptAll(src.distinct()).count() == 0


def test_outcomes_compare_the_first_plan_with_the_first_complete_row(spark, root):
    expected = {}
    for r in sorted(read_table(spark, root, "projects").collect(), key=lambda r: r.source_folder):
        rows = expected.setdefault(r.property_number, {"first": [], "final": []})
        for kind in ["first"] + ["final"] * (r.property_completion_flag == 1):
            if not rows[kind] or rows[kind][0].source_folder == r.source_folder:
                rows[kind].append(r)
    divide = lambda a, b: None if a is None or not b else a / b

    def outcome(a, b):
        planned, final = divide(a.planned_gross_profit_amount, a.contract_amount), divide(b.actual_gross_profit_amount, b.sales_amount)
        late = b.completion_date and a.construction_end_date and (b.completion_date - a.construction_end_date).days
        change = None if None in (planned, final) else final - planned
        return (a.source_folder, b.source_folder, a.contract_amount, b.contract_amount, planned, final, change, late)

    got = {r.property_number: tuple(r)[1:] for r in projects.project_outcomes_job(spark, root).collect()}
    assert set(got) == {k for k, rows in expected.items() if rows["final"]} and got
    for k, row in got.items():
        # rows that share a batch are equally good
        assert any(row == pytest.approx(outcome(a, b)) for a in expected[k]["first"] for b in expected[k]["final"])
