"""Top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (include a unique tie-break).

    ``row_number() <= k`` with a literal ``k`` is planned as a
    ``WindowGroupLimit``: each task keeps only its local top ``k`` per group
    before the shuffle, so a group with millions of candidates never travels
    whole to one task.
    """
    window = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    return ranked.filter(F.col(rank_col) <= k)


def label_order(mapping: dict, col: Column, default=None) -> Column:
    """A value looked up from a small literal mapping (a ``CASE`` chain), ``default`` for unknown values."""
    expr = None
    for k, v in mapping.items():
        expr = F.when(col == k, F.lit(v)) if expr is None else expr.when(col == k, F.lit(v))
    if expr is None:
        return F.lit(default)
    return expr if default is None else expr.otherwise(F.lit(default))


def report_order(report: DataFrame, orders: dict[str, dict], late: int = 999, sort: bool = False) -> DataFrame:
    """Sort keys from label order: ``<column>_sort_order`` for each ordered column, ``late`` when unknown.

    The orders are literal expressions, not a join, so ordering never
    shuffles the report.  With ``sort`` the output is also ordered by the
    keys in the order given (sort only the output you display).
    """
    out = report.withColumns({f"{c}_sort_order": label_order(m, F.col(c), late) for c, m in orders.items()})
    if sort:
        out = out.orderBy(*[F.col(f"{c}_sort_order") for c in orders], *orders)
    return out
