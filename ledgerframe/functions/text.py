"""Text cleaning for Japanese workbook and ledger text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace and the full-width ideographic space U+3000.
_SPACE = "[ \\t\\r\\n　]"


def strip_spaces(col: Column | str) -> Column:
    """Trim ASCII and full-width spaces from both ends (``trim`` keeps U+3000)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, f"^{_SPACE}+|{_SPACE}+$", "")


def normalize_header(col: Column) -> Column:
    """A workbook header cell as matched against a contract.

    Line breaks are removed, then everything from the first ASCII or
    full-width opening bracket on, so ``契約日\\n(予定)`` reads ``契約日``.
    """
    joined = F.regexp_replace(col, "[\r\n]", "")
    return F.regexp_replace(joined, "[(（].*$", "")


def slug(col: Column) -> Column:
    """Lower case, runs of characters other than a-z and 0-9 as one ``_``, no outer ``_``."""
    collapsed = F.regexp_replace(F.lower(col), "[^a-z0-9]+", "_")
    return F.regexp_replace(collapsed, "^_+|_+$", "")


def contains_any(col: Column, needles: list[str]) -> Column:
    """True when the text contains one of the literal needles (NULL text gives NULL)."""
    test = None
    for needle in needles:
        term = F.instr(col, needle) > 0
        test = term if test is None else (test | term)
    return test


def with_unit(label: Column, unit: Column | str) -> Column:
    """A label with its unit suffix, such as ``売上高(千円)``; NULL in gives NULL out."""
    return F.concat(label, unit if isinstance(unit, Column) else F.lit(unit))


def without_unit(label: Column, units: str = r"\((千円|百万円|円|%)\)$") -> Column:
    """A label with a trailing unit suffix removed, for chart names."""
    return F.regexp_replace(label, units, "")


def pad_code(code: Column, width: int = 3) -> Column:
    """A numeric code as text left-padded with zeros, ``7`` giving ``007``."""
    return F.lpad(code.cast("string"), width, "0")
