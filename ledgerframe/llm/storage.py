"""Column names for intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as make it new to ``df``."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name
