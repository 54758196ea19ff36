"""The projected view of the event table: which stored partitions readers see."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Projection:
    """Visible partitions: listed applications and inclusive year, month and day ranges."""

    applications: Sequence[str] = field(default_factory=lambda: ("elearn",))
    years: tuple[int, int] = (2024, 2099)
    months: tuple[int, int] = (1, 12)
    days: tuple[int, int] = (1, 31)


DEFAULT_PROJECTION = Projection()


def visible(p: Projection = DEFAULT_PROJECTION) -> Column:
    """True for rows in a visible partition; no calendar check, so day 31 passes in any month."""
    return (
        F.col("application").isin(list(p.applications))
        & F.col("timestamp_year").between(*p.years)
        & F.col("timestamp_month").between(*p.months)
        & F.col("timestamp_day").between(*p.days)
    )


def filter_projected_partitions(df: DataFrame, p: Projection = DEFAULT_PROJECTION) -> DataFrame:
    """Keep the rows of visible partitions, judged on stored values only (never on timestamp).

    Stated on the partition columns, the filter prunes directories of a partitioned table.
    """
    return df.where(visible(p))


def hidden_reason(p: Projection = DEFAULT_PROJECTION) -> Column:
    """The first reason the projection hides a row, or 'visible'."""
    parts = ["application", "timestamp_year", "timestamp_month", "timestamp_day"]
    any_null = F.lit(False)
    for c in parts:
        any_null = any_null | F.col(c).isNull()
    return (
        F.when(any_null, F.lit("null_part"))
        .when(~F.col("application").isin(list(p.applications)), F.lit("application"))
        .when(~F.col("timestamp_year").between(*p.years), F.lit("year"))
        .when(
            ~F.col("timestamp_month").between(*p.months) | ~F.col("timestamp_day").between(*p.days),
            F.lit("month_day"),
        )
        .otherwise(F.lit("visible"))
    )
