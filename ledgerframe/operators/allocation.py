"""Sharing pooled amounts among recipients: by stated ratio, rounded, or by driver share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ratio_table(ratios: DataFrame, keys: Sequence[str], ratio_col: str = "ratio") -> DataFrame:
    """Ratios summed per key: several rows of one recipient add, NULL ratios count 0.

    Ratios are not normalised; a recipient without a row gets 0 when joined.
    """
    return ratios.groupBy(*keys).agg(F.coalesce(F.sum(ratio_col), F.lit(0.0)).alias(ratio_col))


def with_recipients(months: DataFrame, recipients: Sequence[str], name: str = "department") -> DataFrame:
    """One row per month row and recipient, generated by ``explode`` (no join)."""
    return months.withColumn(name, F.explode(F.array(*[F.lit(r) for r in recipients])))


def allocate_by_ratio(
    grid: DataFrame, ratios: DataFrame, keys: Sequence[str], pool: Column, direct: Column | None = None
) -> DataFrame:
    """``direct + pool * ratio`` per recipient; a missing ratio is 0."""
    joined = grid.join(ratios, list(keys), "left").withColumn("ratio", F.coalesce(F.col("ratio"), F.lit(0.0)))
    share = pool.cast("double") * F.col("ratio")
    allocated = share if direct is None else direct.cast("double") + share
    return joined.withColumn("allocated", allocated)


def allocate_by_share(
    drivers: DataFrame, groups: Sequence[str], driver: str, pool: Column, share_col: str = "share"
) -> DataFrame:
    """Each row's share of its group's driver total, and ``pool * share``.

    The total is a window sum over the group on already-aggregated driver rows.
    A zero total or a NULL driver gives a NULL share.
    """
    total = F.sum(F.col(driver)).over(Window.partitionBy(*groups))
    out = drivers.withColumn("_total", total)
    share = F.when(F.col("_total") != 0, F.col(driver).cast("double") / F.col("_total").cast("double"))
    return out.withColumn(share_col, share).withColumn("allocated", pool.cast("double") * F.col(share_col)).drop(
        "_total"
    )


def allocate_rounded(
    amounts: DataFrame,
    ratios: DataFrame,
    keys: Sequence[str],
    direct: str,
    pool: str,
    unit: int = 1000,
    name: str = "allocated",
) -> DataFrame:
    """``round(direct + pool * ratio) * unit`` per recipient, a missing ratio being 0.

    ``direct`` and ``pool`` are already in units (each line rounded before it
    was summed); the share is rounded once more per recipient, half away from
    zero, and only then scaled back.  Recipients are merged by the caller
    afterwards, so the rounding is never applied to merged sums.
    """
    joined = amounts.join(ratios, list(keys), "left")
    share = F.col(direct).cast("double") + F.col(pool).cast("double") * F.coalesce(F.col("ratio"), F.lit(0.0))
    return joined.withColumn(name, F.round(share).cast("bigint") * unit)


def carve_out(
    parent: DataFrame, child: DataFrame, keys: Sequence[str], parent_col: str, child_col: str, name: str = "remainder"
) -> DataFrame:
    """Parent amount less a separately computed child amount; a missing child is 0.

    ``child`` is summed per key first, so several child rows reduce the parent
    once and the left join never multiplies parent rows.
    """
    money = "decimal(38,9)"
    summed = child.groupBy(*keys).agg(F.sum(child_col).alias(child_col))
    joined = parent.join(summed, list(keys), "left")
    c = F.coalesce(F.col(child_col), F.lit(0)).cast(money)
    return joined.withColumns({child_col: c, name: (F.col(parent_col).cast(money) - c).cast(money)})


def lagged_balance_charge(
    balances: DataFrame,
    rates: DataFrame,
    month_col: str,
    keys: Sequence[str],
    balance: str,
    rate: str,
    carry: Sequence[str] = (),
    lag: int = 1,
) -> DataFrame:
    """Last month's balance times this month's rate: an inner equi-join on the shifted month.

    The balance month is moved ``lag`` months forward before the join, so
    the join stays an equi-join on ``(month, *keys)``.  Identical
    ``(month, *carry, balance, rate)`` pairs count once.  The charge is exact:
    the balance is a whole number and the rate keeps nine decimals.
    """
    shifted = balances.select(
        F.add_months(F.col(month_col), lag).alias("month"), *keys, *carry, F.col(balance).alias("balance")
    )
    rate_rows = rates.select(F.col(month_col).alias("month"), *keys, F.col(rate).alias("rate"))
    pairs = shifted.join(rate_rows, ["month", *keys], "inner").select("month", *carry, "balance", "rate").distinct()
    charge = F.col("balance").cast("decimal(19,0)") * F.col("rate").cast("decimal(18,9)")
    return pairs.withColumn("charge", charge.cast("decimal(38,9)"))
