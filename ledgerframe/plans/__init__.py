"""Queries composed from the operators, each as ``name(frames...)`` plus ``name_job(spark, root)``.

A ``*_job`` function reads the tables it needs from a data folder holding one
``<table>.parquet`` per table, and returns the result DataFrame unevaluated.
"""

from importlib import resources


def query_sql(package: str, name: str) -> str:
    """Text of the independent SQL statement of a query, kept beside its code as ``<name>.sql``.

    The statement is written for DuckDB over the same tables registered as
    views under their table names, and serves as a cross-check of the Spark plan.
    """
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
