import os

import pytest
from pyspark.sql import functions as F

from ledgerframe.plans import loads, query_sql
from ledgerframe.session import read_table, work_path
from ledgerframe.sinks.tables import load_distinct, replace_months, replace_since, replace_table
from tests.oracle import assert_same

CASES = [
    ("load_since_cutoff", loads.load_since_cutoff_job),
    ("replace_months", loads.replace_months_job),
    ("load_distinct_range", loads.load_distinct_range_job),
    ("append_with_new_columns", loads.append_with_new_columns_job),
]


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_matches_sql(spark, request, which, name, job):
    root = request.getfixturevalue(which)
    assert assert_same(job(spark, root), root, query_sql("ledgerframe.plans.loads", name)) > 0


def test_rerun_changes_nothing(spark, root):
    sales = read_table(spark, root, "customer_sales")
    target = work_path(spark, "rerun")
    replace_table(sales.filter(F.col("source_folder") < 202501), target)
    once = loads.load_since_cutoff(target, sales).collect()
    twice = loads.load_since_cutoff(target, sales).collect()
    assert sorted(map(str, once)) == sorted(map(str, twice))


def test_named_month_without_rows_is_cleared(spark, root):
    balances = read_table(spark, root, "billing_balances")
    target = work_path(spark, "named")
    replace_table(balances.filter(F.col("source_folder") < 202403), target, partition_by=["sales_month"])
    out = loads.replace_delivered_months(target, balances, (202403,), months=["2023-01-01"])
    assert out.filter(F.col("sales_month") == F.lit("2023-01-01").cast("date")).count() == 0
    assert out.filter(F.col("sales_month") == F.lit("2023-02-01").cast("date")).count() > 0


def test_empty_range_fails_and_writes_nothing(spark, root):
    staff = read_table(spark, root, "staff_sales")
    target = work_path(spark, "empty")
    with pytest.raises(ValueError):
        load_distinct(staff, target, 199001, 199012)
    from ledgerframe.sinks.tables import path_exists

    assert not path_exists(spark, target)


def test_missing_batches_reported(spark, root):
    staff = read_table(spark, root, "staff_sales")
    result = load_distinct(staff.filter(F.col("source_folder") != 202403), work_path(spark, "gap"), 202401, 202406)
    assert result.missing_batches == [202403]


def test_only_partitions_from_the_cutoff_on_are_rewritten(spark):
    schema = "d date, v int"
    # Made-up rows: February vanishes from the delivery, January lies before the cutoff.
    old = spark.sql("select date'2025-01-01' d, 1 v union all select date'2025-02-01', 2 union all select null, 3")
    new = spark.sql("select date'2025-03-01' d, 4 v union all select date'2025-01-01', 9")
    target = work_path(spark, "since")
    replace_table(old, target, partition_by=["d"])
    before = set(spark.read.schema(schema).parquet(f"{target}/d=2025-01-01").inputFiles())
    for _ in range(2):
        out = replace_since(target, new, "d", "2025-02-01")
        assert sorted(r.v for r in out.collect()) == [1, 4]
    assert set(spark.read.schema(schema).parquet(f"{target}/d=2025-01-01").inputFiles()) == before


def test_load_after_an_interrupted_swap_keeps_the_other_months(spark):
    target = work_path(spark, "crash")
    months = spark.sql("select date'2025-01-01' d, 1 v union all select date'2025-02-01', 2")
    replace_table(months, target, partition_by=["d"])
    # The state between the two renames of a replacement.
    replace_table(months, f"{target}.staging-x", partition_by=["d"])
    os.rename(target, f"{target}.previous-x")
    out = replace_months(target, spark.sql("select date'2025-02-01' d, 5 v"), "d")
    assert sorted(r.v for r in out.collect()) == [1, 5]


def test_missing_batches_are_written_beside_the_table(spark, root):
    staff = read_table(spark, root, "staff_sales").filter(F.col("source_folder") != 202403)
    target = work_path(spark, "gap_report")
    load_distinct(staff, target, 202401, 202406)
    assert [r[0] for r in spark.read.parquet(f"{target}.missing_batches").collect()] == [202403]
