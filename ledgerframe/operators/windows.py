"""Fiscal year-to-date windows.

Every window is partitioned by the entity key and its fiscal year, so a
partition holds at most twelve monthly rows however large the data grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.fiscal import FISCAL_START_MONTH, fiscal_year


def fiscal_ytd(
    df: DataFrame,
    keys: Sequence[str],
    month_col: str,
    measures: dict[str, str],
    start_month: int = FISCAL_START_MONTH,
) -> DataFrame:
    """Running sums from the fiscal start to each month over the months present.

    ``measures`` maps a monthly column to its year-to-date name.  Missing
    months are not filled; a sum over only NULLs stays NULL.
    """
    fy = "_fy"
    window = (
        Window.partitionBy(*keys, fy)
        .orderBy(F.col(month_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = df.withColumn(fy, fiscal_year(F.col(month_col), start_month))
    out = out.withColumns({dst: F.sum(F.col(src)).over(window) for src, dst in measures.items()})
    return out.drop(fy)


def fiscal_range_total(
    df: DataFrame,
    keys: Sequence[str],
    month_col: str,
    measures: dict[str, str],
    start_month: int = FISCAL_START_MONTH,
) -> DataFrame:
    """Sums from the fiscal start up to and including each row's month.

    The frame is a range over the month number, so every row of an earlier
    (or the same) month of the key's fiscal year counts, as a range self-join
    on ``start <= month <= current`` would, without the join.  Filter the rows
    you report only after this, so a month without an actual still adds its
    plan to the later totals.
    """
    fy = "_fy"
    ordinal = "_month_no"
    window = Window.partitionBy(*keys, fy).orderBy(F.col(ordinal)).rangeBetween(Window.unboundedPreceding, 0)
    out = df.withColumns(
        {
            fy: fiscal_year(F.col(month_col), start_month),
            ordinal: F.year(month_col) * 12 + F.month(month_col),
        }
    )
    out = out.withColumns({dst: F.sum(F.col(src)).over(window) for src, dst in measures.items()})
    return out.drop(fy, ordinal)


def forward_fill(df: DataFrame, columns: Sequence[str], keys: Sequence[str], order: str) -> DataFrame:
    """Carry each column's last non-NULL value down to the NULL rows below it, per key.

    Used for merged cells of a sheet: a heading written once covers the blank
    rows under it.  Partitioned by ``keys`` (one file), ordered by row number.
    """
    window = Window.partitionBy(*keys).orderBy(F.col(order)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(F.col(c), ignorenulls=True).over(window) for c in columns})
