"""Exact arithmetic on money, and parsers for numbers written in sheets."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerframe.functions.text import strip_spaces

_WHOLE = "decimal(38,0)"


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def round_div(num: Column, den: Column, digits: int = 0) -> Column:
    """``round(num / den, digits)`` rounding half away from zero, computed exactly.

    ``num`` and ``den`` are whole numbers (longs or scale-0 decimals).  The
    quotient is formed in integer arithmetic, so a tie such as 12.5 is never
    lost to binary floating point.  NULL when either side is NULL or ``den`` is 0.
    Returns a long for ``digits == 0``, else a double.
    """
    n = num.cast(_WHOLE) * F.lit(10**digits).cast(_WHOLE)
    d = den.cast(_WHOLE)
    magnitude = _div(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    result = F.when(d != 0, signed)
    if digits == 0:
        return result.cast("bigint")
    return (result.cast("double") / F.lit(float(10**digits))).cast("double")


def round_half_away(x: Column, digits: int = 0) -> Column:
    """``round`` half away from zero on an exact (long or decimal) value."""
    return F.round(x, digits)


def ratio(num: Column, den: Column) -> Column:
    """Unrounded ``num / den`` as a double, NULL when the base is NULL or 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def pct_of_positive(num: Column, den: Column, digits: int = 0) -> Column:
    """Percentage ``round(100 * num / den, digits)``, only on a positive base."""
    return F.when(den > 0, round_div(num * 100, den, digits))


def thousands(x: Column) -> Column:
    """Yen to rounded thousands, half away from zero; fractions of a yen are rounded once, with the rest."""
    return F.round(x.cast("decimal(30,6)") * F.lit(Decimal("0.001")), 0).cast("bigint")


_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_amount(col: Column) -> Column:
    """A workbook amount cell to whole yen.

    Spaces are trimmed, commas and ``%`` removed, ``(n)`` means ``-n``, a
    fraction rounds half to even (12.5 gives 12).  Blank, ``-`` and junk give NULL.
    """
    text = F.regexp_replace(strip_spaces(col), "[,%]", "")
    bracketed = text.rlike(r"^\(.*\)$")
    inner = F.when(bracketed, F.regexp_extract(text, r"^\((.*)\)$", 1)).otherwise(text)
    value = F.when(inner.rlike(_NUMBER), inner.try_cast("decimal(38,18)"))
    rounded = F.bround(value, 0).try_cast("bigint")
    return F.when(bracketed, -rounded).otherwise(rounded)


def parse_rate(col: Column) -> Column:
    """A completion-rate cell: ``n%`` is n/100, a plain number is kept, else NULL."""
    text = strip_spaces(col)
    is_pct = text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)%$")
    plain = text.rlike(_NUMBER)
    pct_value = F.regexp_replace(text, "%$", "").try_cast("decimal(38,18)") / F.lit(100)
    return (
        F.when(is_pct, pct_value)
        .when(plain, text.try_cast("decimal(38,18)"))
        .cast("decimal(38,9)")
    )


def parse_sheet_integer(col: Column) -> Column:
    """A hand-kept sheet integer: commas dropped, truncated toward zero, 0 when unreadable."""
    text = F.regexp_replace(strip_spaces(col), ",", "")
    value = F.when(text.rlike(_NUMBER), text.try_cast("decimal(38,18)"))
    return F.coalesce(value.try_cast("bigint"), F.lit(0).cast("bigint"))


def parse_accounting_number(col: Column) -> Column:
    """A report transcript number: ``%`` and commas removed, ``(123)`` is -123.

    Blank, ``-`` and junk give NULL.  The result keeps its fraction as a double.
    """
    text = F.regexp_replace(strip_spaces(col), "[,%]", "")
    bracketed = text.rlike(r"^\(.*\)$")
    inner = F.when(bracketed, F.regexp_extract(text, r"^\((.*)\)$", 1)).otherwise(text)
    value = F.when(inner.rlike(_NUMBER), inner.try_cast("double"))
    return F.when(bracketed, -value).otherwise(value)


def safe_divide(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL on a NULL or zero base instead of an error."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def safe_subtract(a: Column, b: Column) -> Column:
    """``a - b``, NULL instead of an overflow error."""
    return F.try_subtract(a, b)
