"""Parsers for the mixed date formats found in workbooks and sheets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerframe.functions.text import strip_spaces

# Cell texts that stand for "no date" in the workbooks (not flagged as bad).
ZERO_DATES = ["0000/00/00", "0000-00-00", "0000/0/0", "0000-0-0", "00/00/0000", "0", "NaT"]

_EXCEL_EPOCH = "1899-12-30"
_NANOS_PER_DAY = 86_400_000_000_000


def is_blank_or_zero_date(col: Column) -> Column:
    """True for blank cells and the listed zero dates, after trimming spaces."""
    text = strip_spaces(col)
    return F.coalesce(text, F.lit("")).isin("", *ZERO_DATES)


def repair_year(text: Column) -> Column:
    """A year written with a leading zero (``0yy`` or ``02yy``) read as ``20yy``."""
    three = F.regexp_replace(text, r"^0([0-9]{2})(?=[/年-])", "20$1")
    return F.regexp_replace(three, r"^02([0-9]{2})(?=[/年-])", "20$1")


def _month_start(year: Column, month: Column) -> Column:
    return F.try_to_date(F.concat_ws("-", year, month, F.lit("1")), "y-M-d")


def parse_mixed_dates(col: Column, kind: str = "workbook") -> Column:
    """A contract-date cell of a progress workbook as a date, NULL when it is none.

    ``kind="sheet"`` reads a hand-kept sheet month instead (``yyyy/M`` only).

    In order: blank and zero dates are NULL; a leading-zero year is repaired;
    an integer in (0, 100000) is a spreadsheet serial (days after 1899-12-30);
    an integer above 1e15 is epoch nanoseconds (UTC date part); ``yyyy年M月``
    (a day after it is ignored) and ``yyyy/M`` are the first of the month;
    ``yyyy/M/d``, ``yyyy-MM-dd`` and ``yyyy-MM-dd HH:mm:ss`` are that day.
    Anything else, impossible dates included, is NULL.
    """
    if kind == "sheet":
        return sheet_month(strip_spaces(col))
    text = repair_year(strip_spaces(col))
    digits = text.rlike("^[0-9]+$")
    whole = F.when(digits, text.try_cast("decimal(38,0)"))
    serial = F.when(
        (whole > 0) & (whole < 100000),
        F.date_add(F.lit(_EXCEL_EPOCH).cast("date"), whole.try_cast("int")),
    )
    nanos = F.when(
        whole > F.lit(10**15),
        F.date_add(
            F.lit("1970-01-01").cast("date"),
            F.call_function("div", whole.try_cast("bigint"), F.lit(_NANOS_PER_DAY)).try_cast("int"),
        ),
    )
    kanji = F.regexp_extract(text, r"^([0-9]{4})年([0-9]{1,2})月([0-9]{1,2}日)?$", 0) != ""
    kanji_date = _month_start(
        F.regexp_extract(text, r"^([0-9]{4})年", 1), F.regexp_extract(text, r"年([0-9]{1,2})月", 1)
    )
    slash_month = text.rlike(r"^[0-9]{4}/[0-9]{1,2}$")
    slash_month_date = _month_start(
        F.regexp_extract(text, r"^([0-9]{4})/", 1), F.regexp_extract(text, r"/([0-9]{1,2})$", 1)
    )
    slash_day = text.rlike(r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$")
    iso_day = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    iso_time = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    parsed = (
        F.when(is_blank_or_zero_date(col), F.lit(None).cast("date"))
        .when(digits, F.coalesce(serial, nanos))
        .when(kanji, kanji_date)
        .when(slash_month, slash_month_date)
        .when(slash_day, F.try_to_date(text, "y/M/d"))
        .when(iso_day, F.try_to_date(text, "yyyy-MM-dd"))
        .when(iso_time, F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))))
    )
    return parsed


def sheet_month(col: Column) -> Column:
    """A sheet month written exactly ``yyyy/M``, as the first of that month, else NULL."""
    ok = col.rlike(r"^[0-9]{4}/[0-9]{1,2}$")
    return F.when(ok, F.try_to_date(F.concat(col, F.lit("/1")), "y/M/d"))


def sheet_timestamp(col: Column) -> Column:
    """A sheet timestamp ``yyyy/MM/dd HH:mm:ss`` read as UTC, else NULL."""
    ok = col.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.when(ok, F.try_to_timestamp(F.concat(col, F.lit(" +0000")), F.lit("yyyy/MM/dd HH:mm:ss Z")))


def month_start(col: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col), "month")
