"""Reconcile an official report transcript with the computed management report, cell by cell.

The transcript is long text: one row per branch, month, row label (node),
metric label, scenario label and cell text, as typed from the published
report.  Labels are normalised (unit suffixes dropped, full-width brackets
and percent narrowed, spaces removed, synonyms mapped) and numbers parsed as
accounting text, then every cell meets its computed counterpart in one
equi-join on the five labels: all branches and months at once.

Grading: amounts are compared in thousands, matching under 1 and large from
6; margins in percent to one decimal, matching under 0.5 and large from 2.  A
value present on one side only counts as 0 there and never matches.  Ratio
columns, cells empty on both sides and labels without a counterpart are left
out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.numbers import parse_accounting_number, thousands
from ledgerframe.plans.statement.reports import (
    METRIC_LABEL,
    RATIO_METRICS,
    RATIO_SCENARIOS,
    SCENARIO_LABEL,
    management_report_job,
)

# Other spellings met in transcripts, mapped to the report's labels.
LABEL_SYNONYMS = {
    "売上": "売上高",
    "粗利": "売上総利益",
    "粗利益": "売上総利益",
    "粗利率": "売上総利益率",
    "経費": "営業経費",
    "営業外収入": "その他営業外収入",
    "支払利息": "社内利息",
    "実績": "本年実績",
    "目標": "本年目標",
    "前年": "前年実績",
    "営業外収入(リベート)": "リベート",
    "当月経常利益": "本年実績",
    "目標経常利益": "本年目標",
    "累計経常利益": "累計実績",
    "本年累計実績": "累計実績",
    "目標累積経常利益": "累計目標",
    "本年累計目標": "累計目標",
}
# Heading under which the published report lists the non-operating lines as sub-rows.
OTHER_GAINS_LABEL = "その他損益"
# Unit suffixes written after a label.
UNIT_SUFFIX = r"\((千円|百万円|円|%)\)$"

KEYS = ["main_department", "year_month", "main_category", "secondary_category", "secondary_department"]


@dataclass(frozen=True)
class Tolerances:
    amount_match: float = 1.0
    amount_large: float = 6.0
    margin_match: float = 0.5
    margin_large: float = 2.0


def normalize_labels(col: Column) -> Column:
    """A report label as compared: brackets and percent narrowed, unit suffix and all spaces removed, synonyms mapped.

    Synonyms are one lookup in a literal map rather than a ``CASE`` branch
    per synonym, so the cleaned label is written into the expression twice,
    not once per synonym, and the expression stays small when later steps
    reuse the column.
    """
    narrowed = F.translate(col, "（）％", "()%")
    no_space = F.regexp_replace(narrowed, "[ \\t\\r\\n　]", "")
    bare = F.regexp_replace(no_space, UNIT_SUFFIX, "")
    synonyms = F.create_map(*[F.lit(x) for pair in LABEL_SYNONYMS.items() for x in pair])
    return F.coalesce(F.try_element_at(synonyms, bare), bare)


def computed_cells(report: DataFrame) -> DataFrame:
    """The management report as comparable cells: amounts in rounded thousands, margins in percent to one decimal."""
    margin_labels = [METRIC_LABEL[m] for m in RATIO_METRICS]
    ratio_labels = [SCENARIO_LABEL[s] for s in RATIO_SCENARIOS]
    is_margin = F.col("main_category").isin(margin_labels)
    value = F.when(
        is_margin, F.round(F.col("value") * 100, 1)
    ).otherwise(thousands(F.col("value")).cast("double"))
    return report.filter(~F.col("secondary_category_graphname").isin(ratio_labels)).select(
        normalize_labels(F.col("main_department")).alias("main_department"),
        F.col("date").alias("year_month"),
        normalize_labels(F.col("main_category")).alias("main_category"),
        normalize_labels(F.col("secondary_category_graphname")).alias("secondary_category"),
        normalize_labels(F.col("secondary_department")).alias("secondary_department"),
        value.alias("computed_value"),
        is_margin.alias("is_margin"),
    )


def promote_sub_rows(cells: DataFrame) -> DataFrame:
    """Sub-rows under the other-gains-and-losses heading become metrics of their own, read as actuals.

    The published report lists rebates, other income, interest, loss and
    head-office charges as rows under one heading, where the computed report
    has each as a metric with only an actual.
    """
    under = F.col("main_category") == OTHER_GAINS_LABEL
    return cells.withColumns(
        {
            "main_category": F.when(under, F.col("secondary_category")).otherwise(F.col("main_category")),
            "secondary_category": F.when(under, F.lit(SCENARIO_LABEL["actual"])).otherwise(F.col("secondary_category")),
        }
    )


def transcript_cells(transcript: DataFrame) -> DataFrame:
    """Transcript rows with normalised labels, sub-rows promoted and numbers parsed; ratio columns dropped."""
    ratio_labels = [SCENARIO_LABEL[s] for s in RATIO_SCENARIOS]
    cells = transcript.select(
        normalize_labels(F.col("main_department")).alias("main_department"),
        F.col("year_month"),
        normalize_labels(F.col("main_category")).alias("main_category"),
        normalize_labels(F.col("secondary_category")).alias("secondary_category"),
        normalize_labels(F.col("secondary_department")).alias("secondary_department"),
        F.col("cell_text"),
        parse_accounting_number(F.col("cell_text")).alias("expected_value"),
    )
    return promote_sub_rows(cells).filter(~F.col("secondary_category").isin(ratio_labels))


def reconcile_reports(transcript: DataFrame, report: DataFrame, tolerances: Tolerances = Tolerances()) -> DataFrame:
    """Every transcript cell with both values, their difference and its grade (match, mismatch or large).

    A figure of a known metric that the computed report has no cell for is
    compared with 0, and never matches.  Metrics the report doesn't have are skipped.
    """
    known = F.col("main_category").isin(list(METRIC_LABEL.values())) | F.col("is_margin").isNotNull()
    joined = transcript_cells(transcript).join(computed_cells(report), KEYS, "left").filter(known)
    joined = joined.withColumn("is_margin", F.coalesce("is_margin", F.endswith("main_category", F.lit("率"))))
    joined = joined.filter(F.col("expected_value").isNotNull() | F.col("computed_value").isNotNull())
    one_sided = F.col("expected_value").isNull() | F.col("computed_value").isNull()
    diff = F.coalesce(F.col("expected_value"), F.lit(0.0)) - F.coalesce(F.col("computed_value"), F.lit(0.0))
    gap = F.abs(F.col("difference"))
    match_tol = F.when(F.col("is_margin"), F.lit(tolerances.margin_match)).otherwise(F.lit(tolerances.amount_match))
    large_tol = F.when(F.col("is_margin"), F.lit(tolerances.margin_large)).otherwise(F.lit(tolerances.amount_large))
    graded = joined.withColumn("difference", F.round(diff, 6)).withColumns(
        {
            "is_equal": ~one_sided & (gap < match_tol),
            "is_large_diff": gap >= large_tol,
        }
    )
    result = (
        F.when(F.col("is_equal"), F.lit("match")).when(F.col("is_large_diff"), F.lit("large")).otherwise(F.lit("mismatch"))
    )
    return graded.select(*KEYS, "cell_text", "expected_value", "computed_value", "difference", "is_equal",
                         "is_large_diff", result.alias("result"))


def reconciliation_summary(diffs: DataFrame) -> DataFrame:
    """Per branch, month and metric: cells compared, mismatches, large differences and the widest gap."""
    return diffs.groupBy("main_department", "year_month", "main_category").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(~F.col("is_equal")).alias("mismatches"),
        F.count_if(F.col("is_large_diff")).alias("large_differences"),
        F.max(F.abs("difference")).alias("max_abs_difference"),
    )


def reconcile_with_report(spark: SparkSession, root: str, transcript: DataFrame) -> DataFrame:
    """Reconcile a transcript against the management report computed from the tables in ``root``."""
    return reconcile_reports(transcript, management_report_job(spark, root))
