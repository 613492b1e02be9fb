import os
import tempfile

from ledgerframe.plans.loads import publish_descriptions
from ledgerframe.sinks.catalog import register_tables


def test_descriptions_publish_and_old_ones_stay_where_none_is_given(spark):
    scratch = tempfile.mkdtemp(prefix="catalog-")
    path = os.path.join(scratch, "t")
    spark.createDataFrame([(1, "a")], "id bigint, name string").write.parquet(path)
    register_tables(spark, "catalog_test", os.path.join(scratch, "db"), {"t": path})
    first = publish_descriptions(spark, "catalog_test", {"t": ("Table one", {"id": "Key", "name": "Label"})})
    assert {r.column_name: r.description for r in first.collect()} == {"id": "Key", "name": "Label"}
    second = publish_descriptions(spark, "catalog_test", {"t": (None, {"id": "Identifier", "name": None, "gone": "x"})})
    rows = {r.column_name: r for r in second.collect()}
    assert rows["id"].description == "Identifier"
    assert rows["name"].description == "Label"
    assert rows["id"].table_description == "Table one"
    assert spark.table("catalog_test.t").count() == 1
