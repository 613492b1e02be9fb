"""Reading restated (snapshot) tables.

A snapshot table restates past months in every monthly batch, so one business
month appears in several batches.  ``own_month`` keeps the figures as they were
reported in the month itself; ``latest_per_key`` keeps the newest statement.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.fiscal import yyyymm


def own_month(df: DataFrame, month_col: str, batch_col: str = "source_folder") -> DataFrame:
    """Rows whose batch is their own business month (no fallback to another batch)."""
    return df.filter(F.col(batch_col) == yyyymm(F.col(month_col)))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows identical in every column counted once (NULL equals NULL)."""
    return df.distinct()


def latest_per_key(df: DataFrame, keys: Sequence[str], batch_col: str = "source_folder") -> DataFrame:
    """Per key, the row of the newest batch; rows with a NULL key are dropped.

    Written as one ``max_by`` aggregation rather than a window, so a key with
    many batches is reduced map-side before the shuffle.  Ties within the
    newest batch return one of the tied rows.
    """
    columns = df.columns
    not_null = None
    for key in keys:
        term = F.col(key).isNotNull()
        not_null = term if not_null is None else (not_null & term)
    picked = (
        df.filter(not_null)
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(batch_col)).alias("_row"))
    )
    return picked.select(*[F.col(f"_row.{c}").alias(c) for c in columns])


def shift_period(df: DataFrame, month_col: str, months: int = 12) -> DataFrame:
    """Every row moved ``months`` forward, so it reads as the value a year later."""
    return df.withColumn(month_col, F.add_months(F.col(month_col), months))


def with_prior_year(
    df: DataFrame,
    keys: Sequence[str],
    month_col: str,
    measures: dict[str, str],
    months: int = 12,
) -> DataFrame:
    """Left self-join to the same key ``months`` earlier, by calendar, not position.

    ``measures`` maps a column of ``df`` to the name of its prior-period copy.
    Keys are matched NULL-safely, so a NULL key meets its own prior row.
    """
    prior = df.select(
        *[F.col(k).alias(f"_p_{k}") for k in keys],
        F.add_months(F.col(month_col), months).alias("_p_month"),
        *[F.col(src).alias(dst) for src, dst in measures.items()],
    )
    cond: Column = F.col(month_col) == F.col("_p_month")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_p_{k}"))
    joined = df.join(prior, cond, "left")
    return joined.drop("_p_month", *[f"_p_{k}" for k in keys])


def latest_event_age(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    event_date: str,
    report_month: str,
    latest_name: str = "latest_event_date",
    age_name: str = "days_since_event",
) -> DataFrame:
    """Each row with its key's latest event date and the days from it to the next month's first day.

    Events are reduced to one date per key before the left join, so a key
    with many events never multiplies the rows.  The latest event is taken
    over all events and may lie after the report month, giving a negative age.
    """
    latest = events.groupBy(*keys).agg(F.max(event_date).alias(latest_name))
    joined = rows.join(latest, list(keys), "left")
    next_month = F.add_months(F.trunc(F.col(report_month), "month"), 1)
    return joined.withColumn(age_name, F.datediff(next_month, F.col(latest_name)).cast("int"))
