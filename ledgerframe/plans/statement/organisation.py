"""The organisation behind the statement, read from its two tables.

``plan_nodes`` is the tree: units under groups, departments and a branch
total, each with its plan column.  ``node_sources`` says what is booked on each
unit.  A change of either table changes the statement, and no code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.plans.model import BRANCH_ORDER

#: Levels that lead the reports: their cells show every metric, others only the headline ones.
MAIN_LEVELS = ("branch", "group")

# One row per node and each node above it.  ``between`` is true while every node passed on
# the way sums the plans below it, so that the node's own plan counts in the ancestor's.
ABOVE_SQL = """
WITH RECURSIVE above(node_id, branch, ancestor_id, next_column, ancestor_column, depth, between, rule) AS (
  SELECT node_id, branch, node_id, parent_column, plan_column, 0, true, 'sum' FROM {nodes}
  UNION ALL
  SELECT a.node_id, a.branch, n.node_id, n.parent_column, n.plan_column, a.depth + 1, a.between AND a.rule = 'sum', n.plan_rule
  FROM above a JOIN {nodes} n ON n.branch = a.branch AND n.plan_column = a.next_column
  WHERE a.next_column <> a.ancestor_column
)
SELECT node_id, ancestor_id, depth, between FROM above
"""


def nodes_above(plan_nodes: DataFrame) -> DataFrame:
    """(node_id, ancestor_id, depth, between) for every node, itself (depth 0) and all nodes above it.

    ``between`` tells whether every node strictly between the two has the plan rule ``sum``.
    """
    return plan_nodes.sparkSession.sql(ABOVE_SQL, nodes=plan_nodes)


def node_labels(plan_nodes: DataFrame) -> DataFrame:
    """Node, branch, name, level, sort order over all branches, and whether it leads the reports."""
    after = reduce(lambda e, b: e.when(F.col("branch") == b[0], b[1]), BRANCH_ORDER.items(), F)
    return plan_nodes.select(
        "node_id", "branch", F.col("node_name").alias("node"), F.col("node_level").alias("level"),
        (after.otherwise(len(BRANCH_ORDER) + 1) * 100 + F.col("sort_order")).cast("int").alias("sort_order"),
        F.col("node_level").isin(*MAIN_LEVELS).alias("main"),
    )


def node_offices(plan_nodes: DataFrame, node_sources: DataFrame, billing_balances: DataFrame) -> DataFrame:
    """(node_id, office): the office whose hand-kept sheet rows belong to a node.

    It is the office whose balances the node carries; an external unit is named as its own office.
    """
    names = billing_balances.select(F.col("branch_code").alias("office_code"), F.col("branch_name").alias("office")).distinct()
    carried = node_sources.filter("office_code is not null").select("node_id", "office_code").distinct()
    carried = carried.join(names, "office_code").select("node_id", "office")
    return carried.union(plan_nodes.select("node_id", "node_name")).distinct()
