import pytest

from ledgerframe.plans import quality, query_sql
from tests.oracle import assert_same

CASES = [
    ("batch_coverage", quality.batch_coverage_job),
    ("restated_figures", quality.restated_figures_job),
    ("duplicate_keys", quality.duplicate_keys_job),
    ("key_uniqueness", quality.key_uniqueness_job),
    ("duplicate_rows", quality.duplicate_rows_job),
    ("catch_all_leaks", quality.catch_all_leaks_job),
]


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_matches_sql(spark, request, which, name, job):
    root = request.getfixturevalue(which)
    assert assert_same(job(spark, root), root, query_sql("ledgerframe.plans.quality", name)) > 0


def test_backup_and_count(spark, root):
    out = {r["table_name"]: r for r in quality.backup_and_count_job(spark, root).collect()}
    assert set(out) == set(quality.BACKUP_TABLES)
    import duckdb, os
    con = duckdb.connect()
    for t, r in out.items():
        path = os.path.join(root, f"{t}.parquet")
        b, before, after, n = con.execute(
            f"SELECT max(source_folder), count(*) FILTER (WHERE source_folder < (SELECT max(source_folder) FROM '{path}')),"
            f" count(*), count(*) FILTER (WHERE source_folder = (SELECT max(source_folder) FROM '{path}')) FROM '{path}'"
        ).fetchone()
        assert (r["loaded_batch"], r["rows_before"], r["rows_after"], r["batch_rows"]) == (b, before, after, n)
        assert r["change"] == after - before


def test_key_uniqueness_never_concatenates(spark):
    from ledgerframe.operators.quality import key_counts

    # keys that collide only when joined into one string
    df = spark.createDataFrame([("a-b", "c"), ("a", "b-c"), ("a", None)], "k1 string, k2 string")
    row = key_counts(df, ["k1", "k2"], "t").first()
    assert (row["rows"], row["distinct_keys"], row["duplicates"]) == (3, 3, 0)
