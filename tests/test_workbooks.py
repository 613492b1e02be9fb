"""Workbook decoding and the operators that align and total scenario rows.

The workbooks are built here as minimal XLSX archives; their project numbers,
customers and amounts are made up for the test.
"""

import datetime as dt
import zipfile
from xml.sax.saxutils import escape

from pyspark.sql import functions as F

from ledgerframe.operators.aggregation import align_scenarios, attach_period_totals
from ledgerframe.plans.ingest import check_sheet_contract, progress_table
from ledgerframe.sources.contracts import PROGRESS
from ledgerframe.sources.workbooks import decode_workbook, scan_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _col(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _sheet_xml(rows, shared):
    out = []
    for r_no, cells in rows:
        parts = []
        for ci, value in cells:
            ref = f"{_col(ci)}{r_no}"
            if isinstance(value, (int, float)):
                parts.append(f'<c r="{ref}"><v>{value}</v></c>')
            elif value.startswith("inline:"):
                parts.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(value[7:])}</t></is></c>')
            else:
                if value not in shared:
                    shared.append(value)
                parts.append(f'<c r="{ref}" t="s"><v>{shared.index(value)}</v></c>')
        out.append(f'<row r="{r_no}">{"".join(parts)}</row>')
    return f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(out)}</sheetData></worksheet>'


def write_xlsx(path, sheets):
    """A minimal workbook: ``sheets`` maps a sheet name to ``[(row_no, [(col_index, value), ...]), ...]``."""
    shared = []
    parts = {f"xl/worksheets/sheet{i + 1}.xml": _sheet_xml(rows, shared) for i, rows in enumerate(sheets.values())}
    book = "".join(f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
    rels = "".join(
        f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
        for i in range(len(sheets))
    )
    sst = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{book}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">{rels}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        for name, xml in parts.items():
            z.writestr(name, xml)


HEADER = [(i, h) for i, h in enumerate(PROGRESS.headers)]


def test_decode_workbook_fills_gaps_and_picks_sheets(tmp_path):
    path = tmp_path / "book.xlsx"
    write_xlsx(path, {
        "一覧": [(1, [(0, "a"), (2, "c")]), (2, [(0, 1.5), (1, "inline:文字"), (3, "a")]), (4, [(1, 7)])],
        "別紙": [(1, [(0, "x")])],
    })
    content = path.read_bytes()
    assert list(decode_workbook(content)) == [
        ("一覧", 1, ["a", "", "c"]), ("一覧", 2, ["1.5", "文字", "", "a"]), ("一覧", 4, ["", "7"])
    ]
    assert list(decode_workbook(content, "別紙")) == [("別紙", 1, ["x"])]
    assert list(decode_workbook(content, "無い")) == []


def test_scan_workbooks_feeds_the_contract_check_and_typing(spark, tmp_path):
    root = tmp_path / "drop"
    write_xlsx(root / "landing" / "202409" / "progress_east.xlsx", {"Sheet1": [
        (1, HEADER),
        (2, [(0, "P01-0000001"), (1, "顧客A"), (2, "2024/9"), (3, "1,200"), (4, "50%")]),
        (3, [(0, "P01-0000002"), (2, 45550), (3, 300)]),
    ]})
    write_xlsx(root / "landing" / "202410" / "progress_west.xlsx", {"Sheet1": [(1, HEADER[:2])]})
    (root / "landing" / "202410" / "broken.xlsx").write_bytes(b"not a zip archive")
    rows = scan_workbooks(spark, str(root), relative_to=str(root)).cache()
    status = {(r.sheet_path, r.status) for r in rows.select("sheet_path", "status").distinct().collect()}
    assert status == {
        ("landing/202409/progress_east.xlsx", "ok"),
        ("landing/202410/progress_west.xlsx", "ok"),
        ("landing/202410/broken.xlsx", "unreadable: BadZipFile"),
    }
    good = rows.filter(F.col("row_no").isNotNull())
    checks = {r.sheet_path: r.severity for r in check_sheet_contract(good).collect()}
    assert checks == {"landing/202409/progress_east.xlsx": "ok", "landing/202410/progress_west.xlsx": "error"}
    typed = sorted(progress_table(good).collect(), key=lambda r: r.row_no)
    assert [(r.source_folder, r.property_number, r.contract_date, r.contract_amount) for r in typed] == [
        (202409, "P01-0000001", dt.date(2024, 9, 1), 1200),
        (202409, "P01-0000002", dt.date(2024, 9, 15), 300),
    ]


def test_attach_period_totals_with_and_without_keys(spark):
    df = spark.createDataFrame([(1, "a", 3), (1, "b", 5), (2, "a", None), (2, "b", 4)], "m int, code string, v long")
    keyed = attach_period_totals(df, ["m"], {"total": F.sum("v")})
    assert sorted((r.m, r.code, r.total) for r in keyed.collect()) == [(1, "a", 8), (1, "b", 8), (2, "a", 4), (2, "b", 4)]
    whole = attach_period_totals(df, [], {"total": F.sum("v")})
    assert {r.total for r in whole.collect()} == {12}


def test_align_scenarios_fills_only_named_columns(spark):
    spine = spark.createDataFrame([(1, "x"), (1, "y"), (2, "x")], "m int, node string")
    actual = spark.createDataFrame([(1, "x", 10)], "m int, node string, actual long")
    prior = spark.createDataFrame([(1, "y", 7)], "m int, node string, prior long")
    plan = spark.createDataFrame([(2, "x", 5), (9, "z", 1)], "m int, node string, plan long")
    out = align_scenarios(spine, {"actual": actual, "prior": prior, "plan": plan}, ["m", "node"],
                          fill={"prior": F.lit(0).cast("bigint")})
    assert sorted(tuple(r) for r in out.select("m", "node", "actual", "prior", "plan").collect()) == [
        (1, "x", 10, 0, None), (1, "y", None, 7, None), (2, "x", None, 0, 5)
    ]


def test_scan_crosstab_spreads_headings_and_merged_labels(spark):
    from ledgerframe.sources.sheets import scan_crosstab

    # A made-up two-header export: branches over scenario columns, merged metric labels.
    cells = [
        ("r.csv", 1, ["", "", "東部", "", "西部"]),
        ("r.csv", 2, ["科目", "区分", "実績", "目標", "実績"]),
        ("r.csv", 3, ["売上高", "月次", "10", "12", "(3)"]),
        ("r.csv", 4, ["", "累計", "20", "", "5"]),
        ("s.csv", 1, ["", "", "南部"]),
        ("s.csv", 2, ["科目", "区分", "実績"]),
        ("s.csv", 3, ["粗利", "月次", "7"]),
    ]
    rows = spark.createDataFrame(cells, "sheet_path string, row_no int, cells array<string>")
    out = scan_crosstab(rows, 1, 2, ["metric", "period"])
    got = sorted(tuple(r) for r in out.select("sheet_path", "row_no", "metric", "period", "group", "header", "value").collect())
    assert got == [
        ("r.csv", 3, "売上高", "月次", "東部", "実績", "10"),
        ("r.csv", 3, "売上高", "月次", "東部", "目標", "12"),
        ("r.csv", 3, "売上高", "月次", "西部", "実績", "(3)"),
        ("r.csv", 4, "売上高", "累計", "東部", "実績", "20"),
        ("r.csv", 4, "売上高", "累計", "東部", "目標", ""),
        ("r.csv", 4, "売上高", "累計", "西部", "実績", "5"),
        ("s.csv", 3, "粗利", "月次", "南部", "実績", "7"),
    ]


def test_workbooks_written_from_the_sheet_rows_read_back_exactly(spark, tmp_path):
    """Round trip: every landing sheet of the sf0.001 tables as an XLSX file, scanned back."""
    import os

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    source = spark.read.parquet(os.path.join(root, "sheet_rows.parquet")).filter(
        F.col("sheet_path").startswith("landing/")
    ).dropDuplicates(["sheet_path", "row_no"])
    books = {}
    for r in source.collect():
        books.setdefault(r.sheet_path, []).append((r.row_no, list(enumerate(r.cells))))
    assert books
    drop = tmp_path / "drop"
    for path, rows in books.items():
        write_xlsx(drop / path, {"Sheet1": sorted(rows)})
    scanned = scan_workbooks(spark, str(drop), relative_to=str(drop))
    assert {r.status for r in scanned.select("status").distinct().collect()} == {"ok"}
    got = sorted((r.sheet_path, r.row_no, list(r.cells)) for r in scanned.collect())
    want = sorted((p, n, [v for _, v in cells]) for p, rows in books.items() for n, cells in rows)
    assert got == want
    typed_from_files = progress_table(scanned.select("sheet_path", "row_no", "cells"))
    typed_from_table = progress_table(source)
    assert typed_from_files.exceptAll(typed_from_table).count() == 0
    assert typed_from_table.exceptAll(typed_from_files).count() == 0


def test_discover_batches_lists_month_folders_from_a_start_month(spark, tmp_path):
    from ledgerframe.sources.landing import discover_batches

    root = tmp_path / "landing"
    write_xlsx(root / "202408" / "progress_east.xlsx", {"Sheet1": [(1, HEADER)]})
    write_xlsx(root / "202409" / "progress_west.xlsx", {"Sheet1": [(1, HEADER)]})
    write_xlsx(root / "202409" / "Plan Terms.xlsx", {"Sheet1": [(1, [(0, "x")])]})
    write_xlsx(root / "misc" / "progress_loose.xlsx", {"Sheet1": [(1, HEADER)]})
    (root / "202409" / "notes.txt").write_text("not a workbook", encoding="utf-8")
    every = discover_batches(spark, str(root))
    got = sorted((r.source_folder, r.file_name, r.table_name, r.length > 0) for r in every.collect())
    assert got == [
        (202408, "progress_east.xlsx", "construction_progress", True),
        (202409, "Plan Terms.xlsx", "plan_terms", True),
        (202409, "progress_west.xlsx", "construction_progress", True),
    ]
    later = discover_batches(spark, str(root), since=202409)
    assert sorted(r.file_name for r in later.collect()) == ["Plan Terms.xlsx", "progress_west.xlsx"]
