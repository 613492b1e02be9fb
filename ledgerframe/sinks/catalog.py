"""Catalog sinks: source tables registered over their files, and their published descriptions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_tables(spark: SparkSession, database: str, location: str, tables: Mapping[str, str]) -> None:
    """External tables over existing Parquet folders (``name -> path``); no data is copied.

    ``database`` is created at ``location`` when absent; a table already
    registered under a name is left as it is.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)} LOCATION {_text(location)}")
    for name, path in tables.items():
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_quote(database)}.{_quote(name)} USING parquet LOCATION {_text(path)}"
        )


def apply_descriptions(
    spark: SparkSession, table: str, description: str | None, columns: Mapping[str, str | None]
) -> None:
    """Publish a table description and column descriptions.

    Only non-empty descriptions are written, so a table or column given none
    keeps the description it had; names the table lacks are ignored.
    """
    if description:
        spark.sql(f"COMMENT ON TABLE {table} IS {_text(description)}")
    present = set(spark.table(table).columns)
    for column, text in columns.items():
        if text and column in present:
            spark.sql(f"ALTER TABLE {table} ALTER COLUMN {_quote(column)} COMMENT {_text(text)}")


def described_columns(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """One row per column of the named tables with its type, description and the table's description.

    The rows come from catalog metadata (a schema's width per table), not from
    the tables' data.
    """
    rows = []
    for name in tables:
        meta = spark.catalog.getTable(f"{database}.{name}")
        for col in spark.catalog.listColumns(f"{database}.{name}"):
            rows.append((name, meta.description, col.name, col.dataType, col.description))
    return spark.createDataFrame(
        rows,
        "table_name string, table_description string, column_name string, data_type string, description string",
    )
