import datetime as dt

import pytest
from pyspark.sql import Row

from ledgerframe.plans.reconcile import normalize_labels, reconcile_reports, reconciliation_summary

M = dt.date(2024, 4, 1)


def _report(spark, rows):
    return spark.createDataFrame(
        [
            Row(main_department="東部", date=M, main_category=metric, secondary_category_graphname=scenario,
                secondary_department="東部計", value=value)
            for metric, scenario, value in rows
        ],
        "main_department string, date date, main_category string, secondary_category_graphname string, "
        "secondary_department string, value double",
    )


def _transcript(spark, rows):
    # Made-up transcript cells, typed the ways the published report is transcribed.
    return spark.createDataFrame(
        [
            Row(main_department="東部", year_month=M, main_category=metric, secondary_category=scenario,
                secondary_department=" 東部計　", cell_text=text)
            for metric, scenario, text in rows
        ]
    )


def test_labels_normalise(spark):
    df = spark.createDataFrame([("売上高（千円）",), (" 粗利率(%)",), ("本年 実績",), ("実績",)], "s string")
    got = [r[0] for r in df.select(normalize_labels(df.s)).collect()]
    assert got == ["売上高", "売上総利益率", "本年実績", "本年実績"]


@pytest.mark.parametrize(
    "metric,computed,text,grade",
    [
        ("売上高", 1_000_000.0, "1,000.9", "match"),
        ("売上高", 1_000_000.0, "1,001", "mismatch"),
        ("売上高", 1_000_000.0, "1,006", "large"),
        ("売上高", -2_000_000.0, "(2,000)", "match"),
        ("売上高", 1_000_000.0, "-", "large"),
        ("売上総利益率", 0.123, "12.7%", "match"),
        ("売上総利益率", 0.123, "12.8%", "mismatch"),
        ("売上総利益率", 0.123, "14.3", "large"),
    ],
)
def test_cells_are_graded_by_their_tolerance(spark, metric, computed, text, grade):
    report = _report(spark, [(metric, "本年実績", computed)])
    transcript = _transcript(spark, [(metric + ("（千円）" if metric == "売上高" else ""), "実績", text)])
    rows = reconcile_reports(transcript, report).collect()
    assert len(rows) == 1 and rows[0].result == grade


def test_ratio_columns_empty_pairs_and_unknown_labels_are_skipped(spark):
    report = _report(spark, [("売上高", "前年比", 1.1), ("売上高", "本年目標", None), ("売上高", "本年実績", 5000.0)])
    transcript = _transcript(
        spark, [("売上高", "前年比", "110%"), ("売上高", "本年目標", "-"), ("特別利益", "本年実績", "5")]
    )
    assert reconcile_reports(transcript, report).count() == 0


def test_summary_counts_per_branch_month_and_metric(spark):
    report = _report(spark, [("売上高", "本年実績", 1_000_000.0), ("売上高", "本年目標", 2_000_000.0)])
    transcript = _transcript(spark, [("売上高", "本年実績", "1,000"), ("売上高", "本年目標", "2,010")])
    row = reconciliation_summary(reconcile_reports(transcript, report)).first()
    assert (row.cells, row.mismatches, row.large_differences, row.max_abs_difference) == (2, 1, 1, 10.0)


def test_other_gains_sub_rows_and_recurring_labels_meet_their_metrics(spark):
    report = _report(spark, [("リベート", "本年実績", 12000.0), ("社内利息", "本年実績", 3000.0),
                             ("経常利益", "本年実績", 50000.0), ("経常利益", "累計目標", 90000.0)])
    transcript = _transcript(spark, [
        ("その他損益", "営業外収入（リベート）(千円)", "12"),
        ("その他損益", "社内利息(千円)", "(3)"),
        ("経常利益", "当月経常利益", "50"),
        ("経常利益", "目標累積経常利益", "97"),
    ])
    got = sorted((r.main_category, r.secondary_category, r.result) for r in reconcile_reports(transcript, report).collect())
    assert got == [
        ("リベート", "本年実績", "match"),
        ("社内利息", "本年実績", "large"),
        ("経常利益", "本年実績", "match"),
        ("経常利益", "累計目標", "large"),
    ]


def test_amounts_round_once_and_absent_cells_are_mismatches(spark):
    report = _report(spark, [("売上高", "本年実績", 499.6), ("売上高", "本年目標", 8000.0)])
    transcript = _transcript(spark, [("売上高", "本年実績", "0"), ("売上高", "前年実績", "2")])
    got = {r.secondary_category: (r.computed_value, r.result) for r in reconcile_reports(transcript, report).collect()}
    assert got == {"本年実績": (0.0, "match"), "前年実績": (None, "mismatch")}
