"""Shaping delivered rows to their column contract: names, types, sentinels, scales and classes.

Each operator is one ``select``/``withColumns`` of built-in expressions driven
by the contract or a rule list, so typing a table costs no shuffle and no
Python on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.dates import is_blank_or_zero_date, parse_mixed_dates, repair_year, sheet_month, sheet_timestamp
from ledgerframe.functions.numbers import parse_amount, parse_rate, parse_sheet_integer
from ledgerframe.functions.text import strip_spaces
from ledgerframe.sources.contracts import Contract


def _flat(header: str) -> str:
    return header.replace("\r", "").replace("\n", "").strip()


def conform_columns(df: DataFrame, contract: Contract, keep_extra: bool = False) -> DataFrame:
    """Columns renamed from their source headers to contract names, in contract order.

    Line breaks in headers are removed before matching.  A contract column the
    frame lacks reads NULL.  With ``keep_extra`` unmapped columns follow the
    contract columns (workbooks keep them); without it they are dropped (sheets).
    """
    by_header = {_flat(c): c for c in df.columns}
    mapped = []
    used = set()
    for col in contract.columns:
        src = by_header.get(_flat(col.header))
        if src is None and col.name in df.columns:
            src = col.name
        mapped.append((F.col(f"`{src}`") if src is not None else F.lit(None).cast("string")).alias(col.name))
        if src is not None:
            used.add(src)
    extra = [F.col(f"`{c}`") for c in df.columns if c not in used] if keep_extra else []
    return df.select(*mapped, *extra)


def _workbook_value(col: Column, type_name: str) -> Column:
    t = type_name.lower()
    if t in ("bigint", "int", "long", "integer"):
        return parse_amount(col)
    if t.startswith("decimal") or t == "double":
        return parse_rate(col).cast(type_name)
    if t == "date":
        return parse_mixed_dates(col)
    if t == "timestamp":
        return F.try_to_timestamp(strip_spaces(col))
    return F.coalesce(col, F.lit(""))


def coerce_types(df: DataFrame, contract: Contract) -> DataFrame:
    """Workbook typing of text columns by contract type.

    Whole numbers: commas dropped, ``(n)`` negative, fractions rounded half to
    even, junk NULL.  Fractions: a plain number or ``n%``.  Dates go through
    ``parse_mixed_dates``.  A NULL string reads ``''``.  Columns not in the
    contract are left as they are.
    """
    types = {c.name: c.type for c in contract.columns}
    return df.withColumns({n: _workbook_value(F.col(n), t) for n, t in types.items() if n in df.columns})


def _sheet_value(col: Column, type_name: str) -> Column:
    t = type_name.lower()
    if t in ("bigint", "int", "long", "integer"):
        return F.when(col.isNotNull(), parse_sheet_integer(col))
    if t == "date":
        return sheet_month(col)
    if t == "timestamp":
        return sheet_timestamp(col)
    if t.startswith("decimal") or t == "double":
        return F.regexp_replace(strip_spaces(col), ",", "").try_cast(type_name)
    return col


def coerce_sheet_types(df: DataFrame, contract: Contract) -> DataFrame:
    """Hand-kept sheet typing by contract type.

    Integers lose commas, truncate toward zero and read 0 when unreadable (a
    column the sheet lacks stays NULL).  Dates must be ``yyyy/M``; timestamps
    ``yyyy/MM/dd HH:mm:ss`` in UTC; anything else is NULL.
    """
    types = {c.name: c.type for c in contract.columns}
    return df.withColumns({n: _sheet_value(F.col(n), t) for n, t in types.items() if n in df.columns})


def clean_date_sentinels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Blank and zero-date texts (``0000/00/00`` and the like) become NULL; a leading-zero year is repaired.

    Apply before date parsing, so a sentinel is not reported as a bad date.
    """
    return df.withColumns(
        {c: F.when(~is_blank_or_zero_date(F.col(c)), repair_year(strip_spaces(F.col(c)))) for c in columns}
    )


@dataclass(frozen=True)
class ScaleRule:
    """Multiply ``columns`` by ``factor`` where ``when_column`` is in ``values`` (all rows when ``values`` is empty)."""

    columns: tuple[str, ...]
    factor: int | float
    when_column: str | None = None
    values: tuple = ()


def scale_where(df: DataFrame, rules: Sequence[ScaleRule]) -> DataFrame:
    """Apply scale rules in order; a listed column the frame lacks is skipped."""
    out = df
    for rule in rules:
        test = F.lit(True) if not rule.values else F.col(rule.when_column).isin(list(rule.values))
        present = [c for c in rule.columns if c in out.columns]
        out = out.withColumns({c: F.when(test, F.col(c) * F.lit(rule.factor)).otherwise(F.col(c)) for c in present})
    return out


@dataclass(frozen=True)
class ClassRule:
    """A class given where every listed column is in its values and none is in its excluded values."""

    label: str
    include: Mapping[str, Sequence] = ()
    exclude: Mapping[str, Sequence] = ()


def classify_rows(
    df: DataFrame,
    rules: Sequence[ClassRule],
    name: str,
    default: str,
    scope: Column | None = None,
) -> DataFrame:
    """The first matching rule's label in column ``name``; rows in scope with no match get ``default``.

    Rows outside ``scope`` are dropped.  The rules become one ordered ``CASE``
    chain, evaluated per row with no join.
    """
    expr = None
    for rule in rules:
        test = F.lit(True)
        for col, values in dict(rule.include).items():
            test = test & F.col(col).isin(list(values))
        for col, values in dict(rule.exclude).items():
            test = test & ~F.col(col).isin(list(values))
        expr = F.when(test, F.lit(rule.label)) if expr is None else expr.when(test, F.lit(rule.label))
    label = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    out = df if scope is None else df.filter(scope)
    return out.withColumn(name, label)


def regroup_dimension(dim: DataFrame, groups: Mapping[str, Sequence], code: str, name: str = "group_name") -> DataFrame:
    """A group name set on each dimension row from code lists; codes in no list get NULL."""
    expr = None
    for group, codes in groups.items():
        test = F.col(code).isin(list(codes))
        expr = F.when(test, F.lit(group)) if expr is None else expr.when(test, F.lit(group))
    return dim.withColumn(name, expr if expr is not None else F.lit(None).cast("string"))
