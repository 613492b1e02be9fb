"""The reusable operators on small hand-built rows, with NULLs, repeated keys and ties.

Each result is checked against values worked out by hand or against a
brute-force computation in plain Python over the same rows.
"""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerframe.functions.dates import parse_mixed_dates
from ledgerframe.functions.fiscal import month_range
from ledgerframe.functions.numbers import safe_divide, safe_subtract
from ledgerframe.functions.text import pad_code, with_unit, without_unit
from ledgerframe.operators.aggregation import (
    account_set_totals,
    key_spine,
    keyword_split_totals,
    union_sources,
    with_total_row,
)
from ledgerframe.operators.allocation import allocate_by_share, allocate_rounded, carve_out, lagged_balance_charge
from ledgerframe.operators.conform import (
    ClassRule,
    ScaleRule,
    classify_rows,
    clean_date_sentinels,
    coerce_sheet_types,
    coerce_types,
    conform_columns,
    regroup_dimension,
    scale_where,
)
from ledgerframe.operators.measures import apply_adjustments, profit_waterfall, variance_measures
from ledgerframe.operators.quality import compare_row_counts, unregistered_tables
from ledgerframe.operators.ranking import report_order
from ledgerframe.operators.snapshots import latest_event_age, shift_period, with_prior_year
from ledgerframe.operators.windows import fiscal_range_total, fiscal_ytd, forward_fill
from ledgerframe.sinks.tables import write_staged_csv
from ledgerframe.sources.contracts import EXTERNAL_UNIT, PROGRESS
from ledgerframe.sources.files import resolve_table_files, route_files, scan_csv, scan_sheet_rows, stamp_batch

D = dt.date


def _order(row):
    return tuple((v is not None, str(v)) for v in row)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_order)


def test_profit_waterfall_missing_terms_count_zero_and_null_gross_profit_stays_null(spark):
    df = spark.createDataFrame(
        [(1, 100, 30, 5, None, 2), (2, None, 10, 1, 1, 1), (3, 50, None, None, None, None)],
        "id int, gp long, opex long, rebate long, interest long, loss long",
    )
    out = profit_waterfall(df, F.col("gp"), F.col("opex"), [F.col("rebate")], [F.col("interest"), F.col("loss")])
    assert rows(out, "id", "operating_income", "recurring_profit") == [(1, 70, 73), (2, None, None), (3, 50, 50)]


def test_variance_measures_guards(spark):
    df = spark.createDataFrame([(1, 150, 100), (2, 5, 0), (3, 5, -10), (4, None, 10), (5, 1, 3)], "id int, a long, b long")
    frac = variance_measures(df, "a", "b", "plan")
    assert rows(frac, "id", "plan_ratio", "plan_diff") == [
        (1, 1.5, 50), (2, None, 5), (3, -0.5, 15), (4, None, None), (5, 1 / 3, -2)
    ]
    pct = variance_measures(df, "a", "b", "plan", guard="positive", digits=1)
    assert rows(pct, "id", "plan_ratio") == [(1, 150.0), (2, None), (3, None), (4, None), (5, 33.3)]


def test_apply_adjustments_sums_repeated_entries_and_recomputes_margin(spark):
    metrics = spark.createDataFrame(
        [("2024-09", "A", 1000, 200), ("2024-09", "B", 500, 100), ("2024-10", "A", 0, 0)],
        "m string, office string, sales long, gp long",
    )
    adj = spark.createDataFrame(
        [("2024-09", "A", 30), ("2024-09", "A", 20), ("2024-09", "C", 7), ("2024-10", "A", None)],
        "m string, office string, gain long",
    )
    out = apply_adjustments(metrics, adj, ["m", "office"], "gain", ["gp"], margins={"margin": ("gp", "sales")})
    assert out.count() == 3
    assert rows(out, "m", "office", "gp", "margin") == [
        ("2024-09", "A", 250, 0.25), ("2024-09", "B", 100, 0.2), ("2024-10", "A", 0, None)
    ]


def test_account_set_totals_empty_month_is_zero(spark):
    matrix = spark.createDataFrame(
        [(D(2024, 9, 1), "8331", 10, None), (D(2024, 9, 1), "8333", 5, 7), (D(2024, 9, 1), "8333", 5, 7),
         (D(2024, 10, 1), "4110", 99, 99)],
        "month date, code string, x long, y long",
    )
    out = account_set_totals(matrix, ["8331", "8333"], "opex", ["x", "y"])
    assert rows(out, "month", "department", "opex") == [
        (D(2024, 9, 1), "x", 20), (D(2024, 9, 1), "y", 14), (D(2024, 10, 1), "x", 0), (D(2024, 10, 1), "y", 0)
    ]
    nulls = account_set_totals(matrix, ["8331"], "opex", ["y"], empty_as_zero=False)
    assert rows(nulls, "month", "opex") == [(D(2024, 9, 1), None), (D(2024, 10, 1), None)]


def test_keyword_split_totals_full_and_half_width(spark):
    ledger = spark.createDataFrame(
        [(1, "リベート入金", 10), (1, "ﾘﾍﾞｰﾄ", 5), (1, "雑収入", 3), (1, None, 100), (2, "その他", 4)],
        "dept int, memo string, amount long",
    )
    out = keyword_split_totals(ledger, ["dept"], F.col("memo"), ["リベート", "ﾘﾍﾞｰﾄ"], F.col("amount"), "hit", "rest")
    assert rows(out, "dept", "hit", "rest") == [(1, 15, 3), (2, 0, 4)]


def test_with_total_row_matches_brute_force(spark):
    random.seed(7)
    data = [(random.choice(["a", "b"]), random.choice([1, 2, 3, None]), random.randint(-5, 9)) for _ in range(60)]
    df = spark.createDataFrame(data, "k string, d int, v long")
    out = with_total_row(df, ["k"], "d", {"v": F.sum("v")}, F.lit(999))
    expected = {}
    for k, d, v in data:
        expected[(k, d, False)] = expected.get((k, d, False), 0) + v
        expected[(k, 999, True)] = expected.get((k, 999, True), 0) + v
    got = {(r.k, r.d, r.is_total): r.v for r in out.collect()}
    assert got == expected


def test_key_spine_and_union_sources(spark):
    a = spark.createDataFrame([(1, "x", 1.0), (2, "y", None)], "m int, node string, actual double")
    b = spark.createDataFrame([(2, "y", 5), (3, "z", 6), (3, "z", 6)], "m int, node string, plan long")
    assert rows(key_spine([a, b], ["m", "node"]), "m", "node") == [(1, "x"), (2, "y"), (3, "z")]
    u = union_sources({"east": a, "west": b}, tag="source")
    assert u.count() == 5
    assert set(u.columns) == {"m", "node", "actual", "plan", "source"}
    assert rows(u.filter("source = 'west'"), "m", "actual", "plan") == [(2, None, 5), (3, None, 6), (3, None, 6)]


def test_allocate_rounded_rounds_half_away_from_zero(spark):
    amounts = spark.createDataFrame(
        [(1, "a", 10, 5), (1, "b", -2, 5), (1, "c", 3, 5)], "m int, dept string, direct_k long, pool_k long"
    )
    ratios = spark.createDataFrame([(1, "a", 0.5), (1, "b", 0.1)], "m int, dept string, ratio double")
    out = allocate_rounded(amounts, ratios, ["m", "dept"], "direct_k", "pool_k")
    # a: 10 + 2.5 = 12.5 -> 13; b: -2 + 0.5 = -1.5 -> -2; c: no ratio -> 3
    assert rows(out, "dept", "allocated") == [("a", 13000), ("b", -2000), ("c", 3000)]


def test_allocate_by_share_zero_total_is_null(spark):
    drivers = spark.createDataFrame(
        [(1, "a", 30, 100.0), (1, "b", 10, 100.0), (2, "a", 0, 50.0), (2, "b", 0, 50.0)],
        "m int, dept string, stock long, pool double",
    )
    out = allocate_by_share(drivers, ["m"], "stock", F.col("pool"))
    assert rows(out, "m", "dept", "share", "allocated") == [
        (1, "a", 0.75, 75.0), (1, "b", 0.25, 25.0), (2, "a", None, None), (2, "b", None, None)
    ]


def test_carve_out_missing_child_is_zero(spark):
    parent = spark.createDataFrame([(1, 100), (2, 50)], "m int, parent long")
    child = spark.createDataFrame([(1, Decimal("10.5")), (1, Decimal("4.5"))], "m int, child decimal(20,9)")
    out = carve_out(parent, child, ["m"], "parent", "child")
    assert rows(out, "m", "child", "remainder") == [(1, Decimal("15"), Decimal("85")), (2, Decimal("0"), Decimal("50"))]


def test_lagged_balance_charge_uses_last_month_and_counts_pairs_once(spark):
    balances = spark.createDataFrame(
        [(D(2024, 8, 1), "E", 11, 1000), (D(2024, 8, 1), "E", 11, 1000), (D(2024, 9, 1), "E", 11, 3000),
         (D(2024, 8, 1), "W", 21, 500)],
        "month date, branch string, office int, bal long",
    )
    rates = spark.createDataFrame(
        [(D(2024, 9, 1), "E", Decimal("0.001")), (D(2024, 10, 1), "E", Decimal("0.002"))],
        "month date, branch string, rate decimal(10,6)",
    )
    out = lagged_balance_charge(balances, rates, "month", ["branch"], "bal", "rate", carry=["office"])
    assert rows(out, "month", "office", "charge") == [
        (D(2024, 9, 1), 11, Decimal("1.000000000")), (D(2024, 10, 1), 11, Decimal("6.000000000"))
    ]


def test_latest_event_age(spark):
    projects = spark.createDataFrame(
        [("p1", D(2024, 9, 1)), ("p2", D(2024, 9, 1)), (None, D(2024, 9, 1))], "pid string, report_month date"
    )
    events = spark.createDataFrame(
        [("p1", D(2024, 9, 20)), ("p1", D(2024, 8, 31)), ("p2", D(2024, 10, 11))], "pid string, billed date"
    )
    out = latest_event_age(projects, events, ["pid"], "billed", "report_month")
    assert rows(out.fillna("-", ["pid"]), "pid", "latest_event_date", "days_since_event") == [
        ("-", None, None), ("p1", D(2024, 9, 20), 11), ("p2", D(2024, 10, 11), -10)
    ]


def _months_from(start, n):
    y, m = start.year, start.month
    for _ in range(n):
        yield D(y, m, 1)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)


def test_fiscal_range_total_matches_brute_force(spark):
    random.seed(11)
    months = list(_months_from(D(2023, 6, 1), 20))
    data = []
    for key in ("a", "b", None):
        for m in months:
            for _ in range(random.choice([0, 1, 1, 2])):  # missing and repeated months
                data.append((key, m, random.choice([None, random.randint(-50, 50)])))
    df = spark.createDataFrame(data, "k string, month date, v long")
    out = fiscal_range_total(df, ["k"], "month", {"v": "ytd"})

    def fy(d):
        return d.year if d.month >= 9 else d.year - 1

    for r in out.collect():
        vals = [v for k, m, v in data if k == r.k and fy(m) == fy(r.month) and m <= r.month and v is not None]
        assert r.ytd == (sum(vals) if vals else None)


def test_fiscal_ytd_resets_each_september(spark):
    df = spark.createDataFrame(
        [("s", D(2024, 7, 1), 1), ("s", D(2024, 8, 1), 2), ("s", D(2024, 9, 1), 4), ("s", D(2024, 11, 1), 8)],
        "k string, month date, v long",
    )
    out = fiscal_ytd(df, ["k"], "month", {"v": "ytd"})
    assert [r.ytd for r in out.orderBy("month").collect()] == [1, 3, 4, 12]


def test_shift_period_and_with_prior_year(spark):
    df = spark.createDataFrame([("a", D(2023, 9, 1), 5), ("a", D(2024, 9, 1), 7), ("a", D(2024, 10, 1), 1)],
                               "k string, month date, v long")
    assert rows(shift_period(df, "month"), "month") == [(D(2024, 9, 1),), (D(2025, 9, 1),), (D(2025, 10, 1),)]
    prior = with_prior_year(df, ["k"], "month", {"v": "prior_v"})
    assert rows(prior, "month", "prior_v") == [(D(2023, 9, 1), None), (D(2024, 9, 1), 5), (D(2024, 10, 1), None)]


def test_forward_fill_per_file(spark):
    df = spark.createDataFrame(
        [("f1", 1, "東部"), ("f1", 2, None), ("f1", 3, "西部"), ("f1", 4, None), ("f2", 1, None), ("f2", 2, "南部")],
        "file string, row_no int, heading string",
    )
    out = forward_fill(df, ["heading"], ["file"], "row_no")
    assert rows(out, "file", "row_no", "heading") == [
        ("f1", 1, "東部"), ("f1", 2, "東部"), ("f1", 3, "西部"), ("f1", 4, "西部"), ("f2", 1, None), ("f2", 2, "南部")
    ]


def test_report_order_late_default(spark):
    df = spark.createDataFrame([("粗利",), ("売上高",), ("謎",)], "metric string")
    out = report_order(df, {"metric": {"売上高": 1, "粗利": 2}}, sort=True)
    assert [(r.metric, r.metric_sort_order) for r in out.collect()] == [("売上高", 1), ("粗利", 2), ("謎", 999)]


def test_conform_coerce_workbook_rows(spark):
    raw = spark.createDataFrame(
        [("P01-0000001", "顧客", "2024/9", "1,234.5", "50%", None, "x"),
         ("P01-0000002", None, "0000/00/00", "(12)", "0.25", "メモ", "y"),
         ("P01-0000003", "顧客", "45550", "abc", "junk", "", "z")],
        "c1 string, c2 string, c3 string, c4 string, c5 string, c6 string, c7 string",
    ).toDF("物件\n番号", "得意先名", "契約日", "契約金額", "完成率", "備考", "extra")
    named = conform_columns(raw, PROGRESS, keep_extra=True)
    assert named.columns == PROGRESS.names + ["extra"]
    typed = coerce_types(named, PROGRESS)
    got = rows(typed, "property_number", "customer_name", "contract_date", "contract_amount", "completion_rate", "note")
    assert got == [
        ("P01-0000001", "顧客", D(2024, 9, 1), 1234, Decimal("0.5"), ""),
        ("P01-0000002", "", None, -12, Decimal("0.25"), "メモ"),
        ("P01-0000003", "顧客", D(2024, 9, 15), None, None, ""),
    ]
    assert conform_columns(raw.drop("備考"), PROGRESS).columns == PROGRESS.names


def test_coerce_sheet_types(spark):
    raw = spark.createDataFrame(
        [("2024/9", "南部", "外部", "1,200", "x", "済"), ("2024-09", "南部", "外部", "-3.9", None, None)],
        "month string, branch string, office string, sales string, gross_profit string, input_status string",
    )
    out = coerce_sheet_types(raw, EXTERNAL_UNIT)
    assert rows(out, "month", "sales", "gross_profit") == [(None, -3, None), (D(2024, 9, 1), 1200, 0)]


def test_clean_date_sentinels_and_sheet_kind(spark):
    df = spark.createDataFrame([(" 0000/00/00 ",), ("024/9/1",), ("NaT",), ("2024/10/2",), (None,)], "d string")
    out = clean_date_sentinels(df, ["d"])
    assert [r.d for r in out.collect()] == [None, "2024/9/1", None, "2024/10/2", None]
    sheet = spark.createDataFrame([("2024/9",), ("2024/9/1",)], "d string").select(parse_mixed_dates(F.col("d"), "sheet").alias("p"))
    assert [r.p for r in sheet.collect()] == [D(2024, 9, 1), None]


def test_scale_where_leaves_margin_rows_alone(spark):
    df = spark.createDataFrame([("売上高", 12.0, 3.0), ("売上総利益率", 0.2, 0.3)], "item string, a double, b double")
    rule = ScaleRule(("a", "b", "missing"), 1000, "item", ("売上高",))
    assert rows(scale_where(df, [rule]), "item", "a", "b") == [("売上総利益率", 0.2, 0.3), ("売上高", 12000.0, 3000.0)]


def test_classify_rows_first_rule_wins(spark):
    df = spark.createDataFrame([(11, "s1", 1), (11, "s2", 2), (12, "s1", 1), (99, "s1", 1)],
                               "office int, staff string, division int")
    rules = [
        ClassRule("east_staff", {"office": [11], "staff": ["s1"]}),
        ClassRule("east_other", {"office": [11, 12]}, {"division": [2]}),
    ]
    out = classify_rows(df, rules, "node", "unclassified", scope=F.col("office").isin(11, 12))
    assert rows(out, "office", "staff", "node") == [(11, "s1", "east_staff"), (11, "s2", "unclassified"),
                                                    (12, "s1", "east_other")]


def test_regroup_dimension(spark):
    dim = spark.createDataFrame([(1,), (2,), (3,)], "code int")
    out = regroup_dimension(dim, {"g1": [1], "g2": [2, 9]}, "code")
    assert rows(out, "code", "group_name") == [(1, "g1"), (2, "g2"), (3, None)]


def test_scan_csv_stamps_batches_and_round_trips(spark, tmp_path):
    root = tmp_path / "landing"
    for batch, body in {"202409": 'a,b\n1,"x, y"\n2,"two\nlines"\n', "202410": "a,b\n3,z\n"}.items():
        (root / batch).mkdir(parents=True)
        (root / batch / "t.csv").write_text(body, encoding="utf-8")
    df = scan_csv(spark, str(root / "*" / "t.csv"))
    assert rows(df, "a", "b", "source_folder") == [(1, "x, y", 202409), (2, "two\nlines", 202409), (3, "z", 202410)]
    staged = write_staged_csv(df, str(tmp_path / "staged"), "t")
    back = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(staged)
    assert rows(back, "a", "b", "source_folder") == [("1", "x, y", 202409), ("2", "two\nlines", 202409), ("3", "z", 202410)]


def test_scan_csv_strict_rejects_a_short_row(spark, tmp_path):
    (tmp_path / "202409").mkdir()
    (tmp_path / "202409" / "t.csv").write_text("a,b\n1,x\nnot-a-number,y\n", encoding="utf-8")
    from ledgerframe.sources.contracts import Column, Contract

    contract = Contract("t", (Column("a", "a", "int"), Column("b", "b", "string")))
    lenient = scan_csv(spark, str(tmp_path / "*" / "t.csv"), contract, mode="lenient")
    assert rows(lenient, "a", "b") == [(None, "y"), (1, "x")]
    strict = scan_csv(spark, str(tmp_path / "*" / "t.csv"), contract)
    try:
        strict.collect()
        raised = False
    except Exception:
        raised = True
    assert raised


def test_stamp_batch_on_parquet_folders(spark, tmp_path):
    for batch in ("202401", "202402"):
        spark.createDataFrame([(int(batch),)], "v long").write.parquet(str(tmp_path / batch))
    df = stamp_batch(spark.read.parquet(str(tmp_path / "2024*")))
    assert rows(df, "v", "source_folder") == [(202401, 202401), (202402, 202402)]


def test_route_files(spark):
    files = spark.createDataFrame([("sales.csv",), ("sales_202409.csv",), ("Plan Terms (v2).xlsx",), ("dup.csv",)],
                                  "file_name string")
    routes = spark.createDataFrame([("sales.csv", "customer_sales", 1), ("dup.csv", "second", 2), ("dup.csv", "first", 1)],
                                   "file_name string, table_name string, priority int")
    out = route_files(files, routes)
    assert rows(out, "file_name", "table_name") == [
        ("Plan Terms (v2).xlsx", "plan_terms_v2"), ("dup.csv", "first"), ("sales.csv", "customer_sales"),
        ("sales_202409.csv", "customer_sales"),
    ]


def test_resolve_table_files_priority_and_skips(spark):
    files = spark.createDataFrame(
        [(202409, "projects_202409.xlsx", "p/a"), (202409, "projects.xlsx", "p/b"), (202409, "01_billing.xlsx", "p/c"),
         (202409, "請求.xlsx", "p/d"), (202410, "projects_202409.xlsx", "p/e"), (202410, "02_projects.xlsx", "p/f")],
        "source_folder int, file_name string, path string",
    )
    out = resolve_table_files(files, ["projects", "billing", "stock"], {"billing": ["請求"]})
    assert rows(out, "table_name", "source_folder", "path", "priority", "status") == [
        ("billing", 202409, "p/d", 3, "resolved"), ("billing", 202410, None, None, "skipped"),
        ("projects", 202409, "p/b", 1, "resolved"), ("projects", 202410, "p/f", 5, "resolved"),
        ("stock", 202409, None, None, "skipped"), ("stock", 202410, None, None, "skipped"),
    ]


def test_scan_sheet_rows_pads_and_cuts(spark):
    sheet = spark.createDataFrame([("s", 2, ["a"]), ("s", 3, ["a", "b", "c"]), ("s", 4, [])],
                                  "sheet_path string, row_no int, cells array<string>")
    out = scan_sheet_rows(sheet, ["x", "y"])
    assert out.columns == ["sheet_path", "row_no", "x", "y"]
    assert rows(out, "row_no", "x", "y") == [(2, "a", ""), (3, "a", "b"), (4, "", "")]


def test_compare_row_counts_by_month(spark):
    current = spark.createDataFrame([(1,), (1,), (2,), (3,)], "m int")
    backup = spark.createDataFrame([(1,), (2,), (2,)], "m int")
    assert rows(compare_row_counts(current, backup), "rows_before", "rows_after", "change") == [(3, 4, 1)]
    assert rows(compare_row_counts(current, backup, ["m"]), "m", "rows_before", "rows_after", "change") == [
        (1, 1, 2, 1), (2, 2, 1, -1), (3, 0, 1, 1)
    ]


def test_unregistered_tables(spark):
    manifest = spark.createDataFrame([("a",), ("b",), ("b",), ("c",)], "table_name string")
    assert rows(unregistered_tables(manifest, ["a"]), "table_name", "files") == [("b", 2), ("c", 1)]


def test_scalar_helpers(spark):
    df = spark.createDataFrame([(1, 0, "売上高", 7), (6, 3, None, 12)], "a long, b long, label string, code int")
    out = df.select(
        safe_divide(F.col("a"), F.col("b")).alias("q"),
        safe_subtract(F.col("a"), F.col("b")).alias("d"),
        with_unit(F.col("label"), "(千円)").alias("u"),
        without_unit(with_unit(F.col("label"), "(%)")).alias("plain"),
        pad_code(F.col("code")).alias("p"),
    )
    assert [tuple(r) for r in out.collect()] == [(None, 1, "売上高(千円)", "売上高", "007"), (2.0, 3, None, None, "012")]
    months = spark.range(1).select(F.explode(month_range(F.lit("2024-11-01").cast("date"), F.lit("2025-02-01").cast("date"))).alias("m"))
    assert [r.m for r in months.collect()] == [D(2024, 11, 1), D(2024, 12, 1), D(2025, 1, 1), D(2025, 2, 1)]


def test_write_staged_csv_replaces_only_the_batches_it_is_given(spark, tmp_path):
    first = spark.createDataFrame([(1, "a", 202409), (2, "b", 202410)], "id int, v string, source_folder int")
    target = write_staged_csv(first, str(tmp_path), "t")
    again = spark.createDataFrame([(3, "c", 202410), (4, "d", 202410)], "id int, v string, source_folder int")
    assert write_staged_csv(again, str(tmp_path), "t") == target
    back = spark.read.option("header", "true").csv(target)
    assert rows(back, "id", "v", "source_folder") == [("1", "a", 202409), ("3", "c", 202410), ("4", "d", 202410)]
