"""Grouped totals: account sets, keyword splits, total rows, key spines and source unions.

Every total is one ``groupBy`` with conditional sums, so partial aggregates
are formed map-side and only one row per group crosses the shuffle, however
many ledger or matrix lines a hot month or department holds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.text import contains_any
from ledgerframe.operators.reshape import unpivot


def account_set_totals(
    matrix: DataFrame,
    accounts: Sequence[str],
    value_name: str,
    columns: Sequence[str],
    empty_as_zero: bool = True,
    code_col: str = "code",
    month_col: str = "month",
) -> DataFrame:
    """Per month and department column, the sum over a set of accounts.

    One conditional sum per column in a single aggregation, then one unpivot
    to ``(month, department, value)``.  NULL cells are skipped; with
    ``empty_as_zero`` a month without a matching account gives 0, else NULL.
    """
    test = F.col(code_col).isin(list(accounts))
    aggs = []
    for c in columns:
        total = F.sum(F.when(test, F.col(c)))
        aggs.append((F.coalesce(total, F.lit(0).cast("bigint")) if empty_as_zero else total).alias(c))
    wide = matrix.groupBy(month_col).agg(*aggs)
    return unpivot(wide, [month_col], list(columns), "department", value_name)


def keyword_split_totals(
    ledger: DataFrame,
    keys: Sequence[str | Column],
    text: Column,
    keywords: Sequence[str],
    amount: Column,
    hit_name: str,
    rest_name: str,
) -> DataFrame:
    """Amounts per key split by whether a memo contains any keyword.

    Both sums come from one aggregation.  A NULL memo belongs to neither side;
    an empty side is 0.
    """
    hit = contains_any(text, list(keywords))
    zero = F.lit(0).cast("bigint")
    return ledger.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(hit, amount)), zero).alias(hit_name),
        F.coalesce(F.sum(F.when(text.isNotNull() & ~hit, amount)), zero).alias(rest_name),
    )


def with_total_row(
    df: DataFrame,
    keys: Sequence[str],
    detail: str,
    measures: Mapping[str, Column],
    total_value: Column,
    total_flag: str = "is_total",
) -> DataFrame:
    """Rows per ``keys`` and ``detail``, plus one total row per ``keys``.

    One ``GROUPING SETS`` aggregation computes both levels from the same
    partial aggregates.  On the total row ``detail`` reads ``total_value``
    and ``total_flag`` is true; ratios taken afterwards come from the
    unrounded sums.
    """
    grouped = df.groupingSets([[*keys, detail], list(keys)], *keys, detail).agg(
        *[m.alias(n) for n, m in measures.items()], F.grouping_id().alias("_gid")
    )
    is_total = F.col("_gid") == 1
    return grouped.select(
        *keys,
        F.when(is_total, total_value).otherwise(F.col(detail)).alias(detail),
        is_total.alias(total_flag),
        *measures,
    )


def key_spine(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Distinct keys over several frames, so a key present in only one still gets a row."""
    return reduce(lambda a, b: a.unionByName(b), [f.select(*keys) for f in frames]).distinct()


def union_sources(
    frames: Mapping[str, DataFrame] | Sequence[DataFrame],
    tag: str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Bag union by column name of per-source frames.

    Frames with differing columns are aligned by name, a column missing from
    one reading NULL.  With ``columns`` only those are kept (the common
    columns of differing sheets).  With ``tag`` and a mapping, each row
    carries its source's name in that column.
    """
    items = list(frames.items()) if isinstance(frames, Mapping) else [(None, f) for f in frames]
    parts = []
    for name, f in items:
        if columns is not None:
            f = f.select(*columns)
        if tag is not None and name is not None:
            f = f.withColumn(tag, F.lit(name))
        parts.append(f)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def attach_period_totals(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """Each row with totals of its period (or other keys) beside it.

    The totals are aggregated once per key and left-joined back, the
    DataFrame form of a correlated scalar subquery.  With no keys the single
    total row is attached to every row as a scalar subquery.
    """
    totals = df.groupBy(*keys).agg(*[m.alias(n) for n, m in measures.items()])
    if not keys:
        return df.withColumns({n: totals.select(n).scalar() for n in measures})
    return df.join(totals, list(keys), "left")


def align_scenarios(
    spine: DataFrame, scenarios: Mapping[str, DataFrame], keys: Sequence[str], fill: Mapping[str, Column] | None = None
) -> DataFrame:
    """Scenario frames (actual, prior year, plan...) left-joined onto a key spine.

    Each scenario frame must hold one row per key (aggregate it first), so
    the joins never multiply spine rows.  A key a scenario lacks reads NULL,
    or the ``fill`` value given for that column.
    """
    out = spine
    for frame in scenarios.values():
        out = out.join(frame, list(keys), "left")
    if fill:
        out = out.withColumns({c: F.coalesce(F.col(c), v) for c, v in fill.items()})
    return out
