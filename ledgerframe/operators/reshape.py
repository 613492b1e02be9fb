"""Long and wide reshaping: unpivot department columns, pivot by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Wide columns to long rows in one pass; NULL cells are kept as NULL values."""
    return df.unpivot(list(ids), list(columns), name_col, value_col)


def pivot_max(
    df: DataFrame,
    keys: Sequence[str],
    name_col: str,
    value_col: str,
    names: Sequence[str],
    fill: Column | None = None,
) -> DataFrame:
    """Long to wide by conditional ``max``: one column per listed name.

    With ``fill`` the other names' rows contribute ``fill`` instead of NULL, as
    ``MAX(CASE WHEN name = n THEN v ELSE 0 END)`` does; a negative value then
    reads as 0 when another name has a row.
    """
    aggs = []
    for name in names:
        hit = F.when(F.col(name_col) == name, F.col(value_col))
        if fill is not None:
            hit = hit.otherwise(fill)
        aggs.append(F.max(hit).alias(name))
    return df.groupBy(*keys).agg(*aggs)


def sum_when(test: Column, value: Column) -> Column:
    """Conditional sum; rows failing the test and NULL values are skipped."""
    return F.sum(F.when(test, value))
