"""Fiscal calendar columns; the fiscal year is named by the year it starts in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FISCAL_START_MONTH = 9


def _shifted(month: Column, start_month: int) -> Column:
    return F.add_months(month, -(start_month - 1))


def fiscal_year(month: Column, start_month: int = FISCAL_START_MONTH) -> Column:
    """Calendar year in which the month's fiscal year starts."""
    return F.year(_shifted(month, start_month))


def fiscal_month(month: Column, start_month: int = FISCAL_START_MONTH) -> Column:
    """1 for the starting month through 12 for the month before it."""
    return F.month(_shifted(month, start_month))


def fiscal_start(month: Column, start_month: int = FISCAL_START_MONTH) -> Column:
    """First day of the month's fiscal year."""
    return F.make_date(fiscal_year(month, start_month), F.lit(start_month), F.lit(1))


def yyyymm(month: Column) -> Column:
    """``year * 100 + month`` as an int, the batch-folder number of a month."""
    return (F.year(month) * 100 + F.month(month)).cast("int")


def month_label(month: Column) -> Column:
    """``yyyy年M月`` without zero padding."""
    return F.concat(F.year(month).cast("string"), F.lit("年"), F.month(month).cast("string"), F.lit("月"))


def month_range(first: Column, last: Column) -> Column:
    """Array of month starts from ``first`` to ``last`` inclusive."""
    return F.sequence(first, last, F.expr("interval 1 month"))
