"""Workbook and hand-kept sheet ingestion under column contracts.

Progress workbooks land as ``landing/<yyyymm>/<file>.xlsx`` and hand-kept
sheets as ``sheets/<name>``; both arrive here as raw rows of text cells.
Each file is checked against its contract, a file that breaks it is rejected
whole without stopping the others, and accepted rows are typed with the
cell parsers of ``ledgerframe.functions``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.dates import is_blank_or_zero_date, parse_mixed_dates
from ledgerframe.functions.numbers import parse_amount
from ledgerframe.operators.conform import coerce_sheet_types, coerce_types
from ledgerframe.operators.quality import compare_row_counts, unregistered_tables
from ledgerframe.session import read_table, work_path
from ledgerframe.sinks.tables import backup_table, path_exists, read_back, replace_table
from ledgerframe.sources.contracts import EXTERNAL_UNIT, INVENTORY_ADVANCE, PROGRESS, REGISTRY
from ledgerframe.sources.landing import landing_manifest
from ledgerframe.sources.sheets import check_contract, headers, located_cells, positions

LANDING_PREFIX = "landing/"
INVENTORY_PREFIX = "sheets/inventory_advance"
EXTERNAL_UNIT_PATH = "sheets/external_unit_sales"


def _landing(sheet_rows: DataFrame) -> DataFrame:
    return sheet_rows.filter(F.col("sheet_path").startswith(LANDING_PREFIX))


def _batch_of(path):
    return F.regexp_extract(path, r"^landing/([0-9]{6})/", 1).try_cast("int")


def check_sheet_contract(sheet_rows: DataFrame) -> DataFrame:
    """Every delivered progress workbook against its contract: missing columns, extras, data rows, severity."""
    per_sheet = headers(_landing(sheet_rows), normalize=True)
    findings = check_contract(per_sheet, PROGRESS.headers)
    return findings.select("sheet_path", "missing_columns", "extra_columns", "data_rows", "severity")


def _progress_cells(sheet_rows: DataFrame) -> DataFrame:
    """Data rows of accepted progress files with the raw text of each contract column."""
    rows = _landing(sheet_rows)
    findings = check_contract(headers(rows, normalize=True), PROGRESS.headers)
    accepted = findings.filter(F.col("severity") != "error")
    return located_cells(rows, positions(accepted, PROGRESS.headers), len(PROGRESS.headers))


def parse_sheet_dates(sheet_rows: DataFrame) -> DataFrame:
    """The contract-date cell of each accepted progress row, parsed, with a flag for non-dates."""
    cells = _progress_cells(sheet_rows)
    raw = F.coalesce(F.col("_c2"), F.lit(""))
    parsed = parse_mixed_dates(raw)
    return cells.select(
        "sheet_path",
        "row_no",
        raw.alias("raw_text"),
        parsed.alias("parsed_date"),
        (parsed.isNull() & ~is_blank_or_zero_date(raw)).alias("is_bad"),
    )


def parse_sheet_amounts(sheet_rows: DataFrame) -> DataFrame:
    """The contract-amount cell of each accepted progress row, parsed to whole yen."""
    cells = _progress_cells(sheet_rows)
    raw = F.coalesce(F.col("_c3"), F.lit(""))
    return cells.select("sheet_path", "row_no", raw.alias("raw_text"), parse_amount(raw).alias("amount"))


def progress_table(sheet_rows: DataFrame) -> DataFrame:
    """Typed rows of every accepted progress workbook."""
    cells = _progress_cells(sheet_rows)
    named = cells.select(
        _batch_of(F.col("sheet_path")).alias("source_folder"),
        "sheet_path",
        "row_no",
        *[F.coalesce(F.col(f"_c{i}"), F.lit("")).alias(name) for i, name in enumerate(PROGRESS.names)],
    )
    return coerce_types(named, PROGRESS)


def ingest_summary(sheet_rows: DataFrame) -> DataFrame:
    """Files loaded and failed per batch and overall (the row with a NULL batch).

    The overall row is a global aggregation, so a run that found no files
    still reports one row of zeros rather than nothing.
    """
    findings = check_sheet_contract(sheet_rows).withColumn("source_folder", _batch_of(F.col("sheet_path")))
    failed = F.col("severity") == "error"
    counts = [
        F.count(F.lit(1)).alias("files"),
        F.count_if(failed).alias("failed"),
        F.coalesce(F.sum(F.when(~failed, F.col("data_rows"))), F.lit(0)).cast("bigint").alias("rows_loaded"),
    ]
    per_batch = findings.groupBy("source_folder").agg(*counts)
    overall = findings.agg(*counts).select(F.lit(None).cast("int").alias("source_folder"), "files", "failed", "rows_loaded")
    summary = per_batch.unionByName(overall)
    return summary.select(
        "source_folder", "files", (F.col("files") - F.col("failed")).alias("loaded"), "failed", "rows_loaded"
    )


def discover_landing_files(sheet_rows: DataFrame, since: int | None = None) -> DataFrame:
    """Delivered workbook files per batch from ``since`` on, each routed to the table it feeds."""
    return landing_manifest(sheet_rows, since)


@dataclass
class WorkbookLoad:
    """Outcome of a workbook load: the typed table and the findings around it."""

    table: DataFrame
    rejected: DataFrame
    unregistered: DataFrame
    summary: DataFrame


def ingest_progress_workbooks(sheet_rows: DataFrame, staging_root: str) -> WorkbookLoad:
    """Check, type and stage every progress workbook; rejected files are listed, not fatal.

    The typed rows are written per batch month under ``<staging_root>/<table>``,
    and the rejected files, the tables without a contract and the load summary
    under ``<staging_root>/reports``.
    """
    table = progress_table(sheet_rows)
    target = f"{staging_root.rstrip('/')}/{PROGRESS.table}"
    staged = replace_table(table, target, partition_by=list(PROGRESS.partition_by))
    findings = check_sheet_contract(sheet_rows)
    rejected = findings.filter(F.col("severity") == "error").select(
        "sheet_path",
        F.when(F.size("missing_columns") > 0, F.concat(F.lit("missing columns: "), F.array_join("missing_columns", ", ")))
        .otherwise(F.lit("no data rows"))
        .alias("reason"),
    )
    reports = f"{staging_root.rstrip('/')}/reports"
    unregistered = unregistered_tables(discover_landing_files(sheet_rows), list(REGISTRY))
    return WorkbookLoad(
        table=staged,
        rejected=replace_table(rejected, f"{reports}/rejected"),
        unregistered=replace_table(unregistered, f"{reports}/unregistered"),
        summary=replace_table(ingest_summary(sheet_rows), f"{reports}/summary"),
    )


def backlog(progress: DataFrame) -> DataFrame:
    """Contracted and remaining amounts per delivery and contract month; undated rows are a group of their own."""
    done = F.coalesce("completion_rate", F.lit(0)).cast("decimal(18,9)")
    left = F.sum(F.col("contract_amount").cast("decimal(18,0)") * (F.lit(1).cast("decimal(1,0)") - done))
    return progress.groupBy("source_folder", F.trunc("contract_date", "month").alias("contract_month")).agg(
        F.count_distinct("sheet_path").alias("files"),
        F.count_distinct(F.when(F.col("property_number") != "", F.col("property_number"))).alias("projects"),
        F.sum("contract_amount").alias("contract_amount"),
        F.round(left, 0).cast("bigint").alias("remaining_amount"),
    )


def workbooks_to_backlog(sheet_rows: DataFrame, staging_root: str) -> DataFrame:
    """Load the delivered workbooks and report the backlog, in one job that can be run again.

    Beside the staged table and its reports, ``<staging_root>`` gets a backup
    of the table as it was, its row counts before and after the load
    (``reports/row_counts``), project numbers that one batch repeats
    (``reports/repeated_projects``) and the backlog (``backlog``).
    """
    spark = sheet_rows.sparkSession
    base = staging_root.rstrip("/")
    target, saved = f"{base}/{PROGRESS.table}", f"{base}/backup/{PROGRESS.table}-{uuid.uuid4().hex[:12]}"
    schema = progress_table(sheet_rows).schema
    before = read_back(spark, target, schema) if path_exists(spark, target) else spark.createDataFrame([], schema)
    before = backup_table(before, saved)
    table = ingest_progress_workbooks(sheet_rows, base).table
    replace_table(compare_row_counts(table, before), f"{base}/reports/row_counts")
    numbered = table.filter("property_number <> ''").groupBy("source_folder", "property_number")
    replace_table(numbered.agg(F.count("*").alias("rows")).filter("rows > 1"), f"{base}/reports/repeated_projects")
    return replace_table(backlog(table), f"{base}/backlog")


def _sheet_table(rows: DataFrame, contract_headers: list[str]) -> tuple[DataFrame, DataFrame]:
    per_sheet = headers(rows)
    findings = check_contract(per_sheet, contract_headers)
    cells = located_cells(rows, positions(per_sheet, contract_headers), len(contract_headers))
    return cells, findings


def hand_sheets(sheet_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed rows of the branch inventory and advances sheets, and the per-sheet contract findings.

    Columns are found by header name, so sheets with another column order or
    without a column read the same; a column a sheet lacks is NULL.
    """
    rows = sheet_rows.filter(F.col("sheet_path").startswith(INVENTORY_PREFIX))
    cells, findings = _sheet_table(rows, INVENTORY_ADVANCE.headers)
    named = cells.select(
        F.col("sheet_path").alias("source_sheet"),
        "row_no",
        *[F.col(f"_c{i}").alias(name) for i, name in enumerate(INVENTORY_ADVANCE.names)],
    )
    return coerce_sheet_types(named, INVENTORY_ADVANCE), findings


def external_unit_sheet(sheet_rows: DataFrame) -> DataFrame:
    """Typed rows of the external unit's hand-kept sales sheet."""
    rows = sheet_rows.filter(F.col("sheet_path") == EXTERNAL_UNIT_PATH)
    cells, _ = _sheet_table(rows, EXTERNAL_UNIT.headers)
    named = cells.select("row_no", *[F.col(f"_c{i}").alias(name) for i, name in enumerate(EXTERNAL_UNIT.names)])
    return coerce_sheet_types(named, EXTERNAL_UNIT)


def replace_hand_sheets(sheet_rows: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Replace the combined sheet table whole; a sheet with no data row keeps its previous rows.

    Sheets that lack columns or rows are listed in ``<target>.findings``.
    """
    typed, findings = hand_sheets(sheet_rows)
    spark = sheet_rows.sparkSession
    empty = findings.filter(F.col("data_rows") == 0).select(F.col("sheet_path").alias("source_sheet"))
    if path_exists(spark, target):
        previous = read_back(spark, target, typed.schema).join(empty, "source_sheet", "left_semi")
        typed = typed.unionByName(previous)
    table = replace_table(typed, target, keep_when_empty=True)
    report = findings.filter((F.size("missing_columns") > 0) | (F.col("data_rows") == 0)).select(
        "sheet_path", "missing_columns", "data_rows"
    )
    return table, replace_table(report, f"{target.rstrip('/')}.findings")


def ingest_progress_workbooks_job(spark: SparkSession, root: str) -> DataFrame:
    """Stages the workbooks under the session's shared checkpoint folder and returns the typed table."""
    return ingest_progress_workbooks(read_table(spark, root, "sheet_rows"), work_path(spark, "staged")).table


def workbooks_to_backlog_job(spark: SparkSession, root: str) -> DataFrame:
    """Loads the workbooks under the session's shared checkpoint folder and returns the backlog."""
    return workbooks_to_backlog(read_table(spark, root, "sheet_rows"), work_path(spark, "backlog"))


def parse_sheet_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_sheet_dates(read_table(spark, root, "sheet_rows"))


def parse_sheet_amounts_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_sheet_amounts(read_table(spark, root, "sheet_rows"))


def check_sheet_contract_job(spark: SparkSession, root: str) -> DataFrame:
    return check_sheet_contract(read_table(spark, root, "sheet_rows"))


def ingest_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return ingest_summary(read_table(spark, root, "sheet_rows"))


def discover_landing_files_job(spark: SparkSession, root: str) -> DataFrame:
    return discover_landing_files(read_table(spark, root, "sheet_rows"))


def ingest_hand_sheets_job(spark: SparkSession, root: str) -> DataFrame:
    """Replaces the sheet table under the session's shared checkpoint folder and returns it."""
    table, _ = replace_hand_sheets(read_table(spark, root, "sheet_rows"), work_path(spark, "inventory_advance"))
    return table


def ingest_external_unit_sheet_job(spark: SparkSession, root: str) -> DataFrame:
    """Replaces the external unit's table under the shared checkpoint folder and returns it."""
    rows = external_unit_sheet(read_table(spark, root, "sheet_rows"))
    return replace_table(rows, work_path(spark, "external_unit_sales"), keep_when_empty=True)
