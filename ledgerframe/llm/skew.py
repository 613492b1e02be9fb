"""Joins on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At most this many keys can each have more than the ``FREQUENT``-th part of all rows.
FREQUENT = 10_000


def join_counted(rows: DataFrame, groups: DataFrame, keys: list[str], count: str, total: int) -> DataFrame:
    """``rows`` joined with ``groups``, which has one row per key and the number of its rows in ``count``.

    Frequent keys are so few that their groups are broadcast, and their rows
    stay where they are.  Only rows of the other keys are shuffled.  ``total``
    is the sum of all counts.  ``rows`` is read twice and should be a table.
    """
    frequent = F.col(count) > total // FREQUENT
    few, rest = F.broadcast(groups.filter(frequent)), groups.filter(~frequent)
    others = rows.join(few.select(*keys), keys, "left_anti")
    return rows.join(few, keys).unionByName(others.join(rest, keys))
