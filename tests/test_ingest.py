import pytest

from ledgerframe.plans import ingest, query_sql
from ledgerframe.session import read_table, work_path
from tests.oracle import assert_same

CASES = [
    ("check_sheet_contract", ingest.check_sheet_contract_job),
    ("ingest_summary", ingest.ingest_summary_job),
    ("parse_sheet_dates", ingest.parse_sheet_dates_job),
    ("parse_sheet_amounts", ingest.parse_sheet_amounts_job),
    ("ingest_progress_workbooks", ingest.ingest_progress_workbooks_job),
    ("discover_landing_files", ingest.discover_landing_files_job),
    ("ingest_hand_sheets", ingest.ingest_hand_sheets_job),
    ("ingest_external_unit_sheet", ingest.ingest_external_unit_sheet_job),
]


def test_summary_of_a_run_without_files_is_one_row_of_zeros(spark):
    # Only a hand-kept sheet, no landing workbook: the load found no files.
    rows = spark.createDataFrame([("sheets/other", 1, ["a"])], "sheet_path string, row_no int, cells array<string>")
    got = [tuple(r) for r in ingest.ingest_summary(rows).collect()]
    assert got == [(None, 0, 0, 0, 0)]


def test_summary_counts_a_bad_file_without_stopping_the_rest(spark):
    header = ["物件番号", "得意先名", "契約日", "契約金額", "完成率", "備考"]
    # Made-up workbook rows: one good file with two data rows, one file missing columns.
    rows = spark.createDataFrame(
        [("landing/202409/progress_a.xlsx", 1, header), ("landing/202409/progress_a.xlsx", 2, ["P1"]),
         ("landing/202409/progress_a.xlsx", 3, ["P2"]), ("landing/202409/progress_b.xlsx", 1, header[:2]),
         ("landing/202409/progress_b.xlsx", 2, ["P3"])],
        "sheet_path string, row_no int, cells array<string>",
    )
    got = sorted((tuple(r) for r in ingest.ingest_summary(rows).collect()), key=lambda t: (t[0] is None, t))
    assert got == [(202409, 2, 1, 1, 2), (None, 2, 1, 1, 2)]


def test_load_reports_are_written_beside_the_staged_table(spark):
    header = ["物件番号", "得意先名", "契約日", "契約金額", "完成率", "備考"]
    # Made-up workbook rows: one good file and one that lacks columns.
    rows = spark.createDataFrame(
        [("landing/202409/progress_a.xlsx", "s", 1, header), ("landing/202409/progress_a.xlsx", "s", 2, ["P1"]),
         ("landing/202409/progress_b.xlsx", "s", 1, header[:2]), ("landing/202409/progress_b.xlsx", "s", 2, ["P3"])],
        "sheet_path string, sheet_name string, row_no int, cells array<string>",
    )
    staging = work_path(spark, "staged")
    ingest.ingest_progress_workbooks(rows, staging)
    rejected = spark.read.parquet(f"{staging}/reports/rejected").collect()
    assert [r.sheet_path for r in rejected] == ["landing/202409/progress_b.xlsx"]
    assert rejected[0].reason.startswith("missing columns: 契約日")
    assert spark.read.parquet(f"{staging}/reports/summary").count() == 2
    assert spark.read.parquet(f"{staging}/reports/unregistered").count() == 0


@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_backlog_matches_sql_and_a_second_run_changes_nothing(spark, request, which):
    root, staging = request.getfixturevalue(which), work_path(spark, "backlog")
    package = "ledgerframe.plans.ingest"
    progress = query_sql(package, "ingest_progress_workbooks")
    sql = f"WITH progress AS ({progress}\n) {query_sql(package, 'workbooks_to_backlog')}"
    for change in (True, False):
        report = ingest.workbooks_to_backlog(read_table(spark, root, "sheet_rows"), staging)
        assert assert_same(report, root, sql) > 0
        counts = spark.read.parquet(f"{staging}/reports/row_counts").first()
        assert (counts["change"] != 0) == change
