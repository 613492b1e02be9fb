import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from ledgerframe.plans.lines import allocate_opex_rounded_job, share_common_costs_job
from ledgerframe.plans.statement import (
    _wide,
    add_up,
    node_plans,
)
from ledgerframe.plans.statement.organisation import nodes_above

M1 = dt.date(2024, 4, 1)

# A made-up tree of plan columns: t holds d and u3, d holds g, g holds u1 and u2.
PARENTS = {"t": "t", "d": "t", "g": "d", "u1": "g", "u2": "g", "u3": "t"}


def _tree(spark, rules):
    rows = [(f"b-{c}", "b", c, c, parent, "unit" if c[0] == "u" else "group", rules.get(c, "stated")) for c, parent in PARENTS.items()]
    return spark.createDataFrame(
        rows, "node_id string, branch string, plan_column string, node_name string, parent_column string, node_level string, plan_rule string"
    )


def _below(node):
    return [node] + [n for c, parent in PARENTS.items() if parent == node != c for n in _below(c)]


def test_figures_add_up_the_tree(spark):
    rng = random.Random(1)
    facts = [(M1, f"b-{n}", "sales", rng.randint(-50, 100)) for n in PARENTS for _ in range(2)]
    df = spark.createDataFrame(facts, "month date, node_id string, measure string, value int")
    above = nodes_above(_tree(spark, {}))
    got = {r.node_id: int(r.sales) for r in _wide(add_up(df, above), {"sales": "sales"}).collect()}
    assert got == {f"b-{n}": sum(v for _, i, _, v in facts if i[2:] in _below(n)) for n in PARENTS}


@pytest.mark.parametrize("rules", [{}, {"g": "sum"}, {"g": "sum", "d": "sum"}, {"t": "sum", "d": "sum"}])
def test_plans_follow_each_nodes_rule(spark, monkeypatch, rules):
    from ledgerframe.plans import planning

    figures = {c: 10**i for i, c in enumerate(PARENTS)}
    rows = [(M1, "b", c, metric, v) for c, v in figures.items() for metric in ("sales", "opex")]
    frame = spark.createDataFrame(rows, "period date, branch string, node string, metric string, value bigint")
    monkeypatch.setattr(planning, "plan_long", lambda _: frame)

    def plan(node, summed):
        if rules.get(node) != "sum" or not summed:
            return figures[node]
        return sum(plan(c, summed) for c, parent in PARENTS.items() if parent == node != c)

    tree = _tree(spark, rules)
    got = {(r.node_id, r.measure): r.plan for r in node_plans(None, tree, nodes_above(tree)).collect()}
    assert got == {
        (f"b-{c}", m): plan(c, m == "sales_target") for c in PARENTS for m in ("sales_target", "operating_expense_target")
    }


def test_thousands_round_fractions_once(spark):
    from pyspark.sql import functions as F

    from ledgerframe.functions.numbers import thousands

    row = spark.range(1).select(*[thousands(F.lit(x)) for x in (499.6, 500.0, -1500.0, 1499.999)]).first()
    assert tuple(row) == (0, 1, -2, 1)
