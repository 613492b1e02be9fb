"""Statement arithmetic on wide rows: the profit waterfall, variances and hand adjustments.

All three are column arithmetic (plus one join with already-aggregated
adjustments), so they stay inside whole-stage code generation and never
shuffle the rows they are applied to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.numbers import pct_of_positive, ratio


def _zero(c: Column, zero: Column) -> Column:
    return F.coalesce(c, zero)


def profit_waterfall(
    df: DataFrame,
    gross_profit: Column,
    opex: Column,
    additions: Sequence[Column] = (),
    subtractions: Sequence[Column] = (),
    zero: Column | None = None,
    operating_name: str = "operating_income",
    recurring_name: str = "recurring_profit",
) -> DataFrame:
    """Operating income and recurring profit from the statement terms.

    ``operating = gross_profit - opex`` and ``recurring = operating +
    additions - subtractions``.  A missing opex, addition or subtraction counts
    as 0; a NULL gross profit keeps both results NULL.  A term that applies to
    some rows only (a loss subtracted in some branches) is passed as a
    ``when(...)`` column.
    """
    zero = F.lit(0) if zero is None else zero
    operating = gross_profit - _zero(opex, zero)
    recurring = operating
    for term in additions:
        recurring = recurring + _zero(term, zero)
    for term in subtractions:
        recurring = recurring - _zero(term, zero)
    return df.withColumns({operating_name: operating, recurring_name: recurring})


def variance_measures(
    df: DataFrame,
    actual: str,
    base: str,
    name: str,
    guard: str = "nonzero",
    digits: int | None = None,
) -> DataFrame:
    """Ratio and difference of ``actual`` to ``base`` (a plan or the prior year).

    ``guard="nonzero"`` gives the unrounded fraction, NULL on a NULL or zero
    base, as the statement does.  ``guard="positive"`` gives a percentage
    rounded half away from zero to ``digits`` (0 when not given), only on a
    positive base, as the summaries do.  ``<name>_diff`` is ``actual - base``,
    NULL when either side is.
    """
    a, b = F.col(actual), F.col(base)
    if guard == "nonzero":
        r = ratio(a, b) if digits is None else F.round(ratio(a, b), digits)
    elif guard == "positive":
        r = pct_of_positive(a, b, digits or 0)
    else:
        raise ValueError(f"unknown guard {guard!r}")
    return df.withColumns({f"{name}_ratio": r, f"{name}_diff": a - b})


def apply_adjustments(
    metrics: DataFrame,
    adjustments: DataFrame,
    keys: Sequence[str],
    amount: str,
    columns: Sequence[str],
    margins: dict[str, tuple[str, str]] | None = None,
    zero: Column | None = None,
) -> DataFrame:
    """Add hand-entered amounts to the matching rows only, and recompute margins.

    ``adjustments`` is summed per key first, so several entries for one key
    add and the join never multiplies metric rows.  Each listed column gets
    the adjustment (0 where there is none); ``margins`` maps a margin column
    to its ``(numerator, denominator)`` pair, recomputed after the addition.
    """
    zero = F.lit(0) if zero is None else zero
    summed = adjustments.groupBy(*keys).agg(F.sum(amount).alias("_adjustment"))
    joined = metrics.join(summed, list(keys), "left")
    adj = F.coalesce(F.col("_adjustment"), zero)
    out = joined.withColumns({c: F.col(c) + adj for c in columns})
    if margins:
        out = out.withColumns({m: ratio(F.col(n), F.col(d)) for m, (n, d) in margins.items()})
    return out.drop("_adjustment")
