"""Raw sheet rows to typed tables.

A sheet arrives as rows of text cells: ``(sheet_path, row_no, cells)`` with
row 1 the header.  Columns are located per sheet from its header, and every
data row is joined to its sheet's header positions.  The header side has one
row per sheet; adaptive execution broadcasts it when its measured size is
small and splits skewed sheets otherwise, so one huge workbook does not land
in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.text import normalize_header
from ledgerframe.operators.windows import forward_fill


def headers(rows: DataFrame, normalize: bool = False) -> DataFrame:
    """One row per sheet: its header cells (row 1) and its number of data rows."""
    header = F.max(F.when(F.col("row_no") == 1, F.col("cells")))
    per_sheet = rows.groupBy("sheet_path").agg(
        header.alias("header"), F.count_if(F.col("row_no") > 1).alias("data_rows")
    )
    if normalize:
        per_sheet = per_sheet.withColumn(
            "header", F.transform(F.coalesce(F.col("header"), F.array().cast("array<string>")), normalize_header)
        )
    return per_sheet.withColumn("header", F.coalesce(F.col("header"), F.array().cast("array<string>")))


def check_contract(per_sheet: DataFrame, contract_headers: Sequence[str]) -> DataFrame:
    """Per sheet: contract columns missing (contract order), extra columns (header order), severity."""
    wanted = F.array(*[F.lit(h) for h in contract_headers])
    missing = F.filter(wanted, lambda h: ~F.coalesce(F.array_contains(F.col("header"), h), F.lit(False)))
    extra = F.filter(F.col("header"), lambda h: ~F.array_contains(wanted, h))
    out = per_sheet.withColumns({"missing_columns": missing, "extra_columns": extra})
    severity = (
        F.when((F.size("missing_columns") > 0) | (F.col("data_rows") == 0), F.lit("error"))
        .when(F.size("extra_columns") > 0, F.lit("warning"))
        .otherwise(F.lit("ok"))
    )
    return out.withColumn("severity", severity)


def positions(per_sheet: DataFrame, contract_headers: Sequence[str]) -> DataFrame:
    """1-based position of each contract header in each sheet's header, 0 when absent."""
    return per_sheet.select(
        "sheet_path",
        *[F.array_position(F.col("header"), h).alias(f"_pos{i}") for i, h in enumerate(contract_headers)],
    )


def cell_at(pos_col: str, missing_as_null: bool = True) -> Column:
    """The cell at a header position; a short row reads ``''``, an absent column NULL."""
    pos = F.col(pos_col)
    value = F.coalesce(F.get(F.col("cells"), (pos - 1).cast("int")), F.lit(""))
    if missing_as_null:
        return F.when(pos > 0, value)
    return F.when(pos > 0, value).otherwise(F.lit(""))


def located_cells(rows: DataFrame, per_sheet_positions: DataFrame, n: int) -> DataFrame:
    """Data rows with the raw text of each contract column, by their sheet's header positions."""
    data = rows.filter(F.col("row_no") > 1)
    joined = data.join(per_sheet_positions, "sheet_path", "inner")
    return joined.select(
        "sheet_path", "row_no", *[cell_at(f"_pos{i}").alias(f"_c{i}") for i in range(n)]
    )


def scan_crosstab(
    rows: DataFrame,
    group_row: int,
    header_row: int,
    label_cols: Sequence[str],
    file_col: str = "sheet_path",
) -> DataFrame:
    """A report export with two header rows as long cells.

    ``group_row`` holds group headings (a branch) written once over the first
    of the columns they cover; a heading covers every column up to the next
    one.  ``header_row`` names each column (a scenario).  The first
    ``len(label_cols)`` cells of a data row are its labels; a blank label
    (a merged cell) carries the one above it down.  Each data cell becomes one
    row ``(file, row_no, *labels, group, header, value)``.  Headings are
    spread across positions with a window per file and met by an equi-join on
    ``(file, position)``, so no file's rows are gathered in one place.
    """
    n = len(label_cols)

    def cells_of(row_no: int, name: str) -> DataFrame:
        picked = rows.filter(F.col("row_no") == row_no).select(file_col, F.posexplode("cells").alias("pos", name))
        return picked.withColumn(name, F.when(F.trim(F.col(name)) != "", F.col(name)))

    groups = forward_fill(cells_of(group_row, "group"), ["group"], [file_col], "pos")
    headers_ = cells_of(header_row, "header")
    data = rows.filter(F.col("row_no") > header_row).select(
        file_col, "row_no", "cells",
        *[F.when(F.trim(F.get(F.col("cells"), i)) != "", F.get(F.col("cells"), i)).alias(c) for i, c in enumerate(label_cols)],
    )
    data = forward_fill(data, list(label_cols), [file_col], "row_no")
    values = data.select(file_col, "row_no", *label_cols, F.posexplode("cells").alias("pos", "value")).filter(
        F.col("pos") >= n
    )
    out = values.join(groups, [file_col, "pos"], "left").join(headers_, [file_col, "pos"], "left")
    return out.select(file_col, "row_no", *label_cols, "group", "header", "pos", "value")
