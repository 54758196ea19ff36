"""Daily volume models: robust anomaly flags and a seasonal forecast per application.

Both work on daily counts per application - a table with one row per application and day -
so the event table is aggregated once and the models run on a small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_counts(events: DataFrame) -> DataFrame:
    """Events per application and UTC date of timestamp."""
    return (
        events.where(F.col("timestamp").isNotNull())
        .groupBy("application", F.to_date("timestamp").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("n_events"))
    )


# Scale factor that makes the median absolute deviation estimate a normal standard deviation.
MAD_TO_SIGMA = 1.4826


def volume_anomalies(events: DataFrame, threshold: float = 3.5, min_days: int = 7) -> DataFrame:
    """Application-days whose count departs from the application's median by > threshold robust sigmas.

    The robust z-score is (count - median) / sigma over the application's observed days, where
    sigma is 1.4826 * MAD but at least the Poisson spread sqrt(median) (and at least 1), so a
    steady application with no spread still shows its spikes and drops.  Applications with fewer
    than ``min_days`` days are not judged.
    """
    daily = daily_counts(events)
    per_app = Window.partitionBy("application")
    with_median = daily.withColumn("median_daily", F.median("n_events").over(per_app)).withColumn(
        "n_days", F.count(F.lit(1)).over(per_app)
    )
    with_mad = with_median.withColumn(
        "mad_daily", F.median(F.abs(F.col("n_events") - F.col("median_daily"))).over(per_app)
    )
    sigma = F.greatest(F.col("mad_daily") * F.lit(MAD_TO_SIGMA), F.sqrt(F.col("median_daily")), F.lit(1.0))
    z = (F.col("n_events") - F.col("median_daily")) / sigma
    judged = with_mad.where(F.col("n_days") >= min_days).withColumn("robust_z", z)
    return judged.where(F.abs("robust_z") >= threshold).select(
        "application",
        "event_date",
        "n_events",
        F.col("median_daily").cast("double").alias("median_daily"),
        F.col("mad_daily").cast("double").alias("mad_daily"),
        "robust_z",
        F.when(F.col("robust_z") > 0, F.lit("spike")).otherwise(F.lit("drop")).alias("direction"),
    )


def forecast_daily_volume(
    events: DataFrame, horizon_days: int = 28, history_days: int = 56, end_date=None
) -> DataFrame:
    """Expected daily events per application for ``horizon_days`` after the history end.

    Model: the mean count of the same weekday over the last ``history_days`` (days without
    events count as zero), scaled by the ratio of the last two weeks' mean to the whole
    window's mean, clipped to [0.5, 2].  n_low and n_high add -/+ 1.96 weekday standard
    deviations, floored at zero.  The history ends at ``end_date``, by default ``history_end``.
    """
    daily = daily_counts(events)
    if end_date is None:
        end = history_end(daily)
    else:
        end = F.lit(end_date).cast("date")
    start = F.date_sub(end, history_days - 1)
    # Null applications are a group too: joins use a null-safe key.
    app_key = F.coalesce(F.col("application"), F.lit("\u0000null"))
    recent = (
        daily.where((F.col("event_date") >= start) & (F.col("event_date") <= end))
        .withColumn("_app", app_key)
        .drop("application")
    )
    apps = daily.where((F.col("event_date") >= start) & (F.col("event_date") <= end)).select(
        "application", app_key.alias("_app")
    ).distinct()
    calendar = apps.select("_app", "application", F.explode(F.sequence(start, end)).alias("event_date"))
    filled = calendar.join(recent, ["_app", "event_date"], "left").select(
        "_app", "application", "event_date", F.coalesce("n_events", F.lit(0)).cast("double").alias("n")
    )
    level = filled.groupBy("_app").agg(
        F.avg("n").alias("mean_all"),
        F.avg(F.when(F.col("event_date") > F.date_sub(end, 14), F.col("n"))).alias("mean_recent"),
    )
    trend = F.least(F.greatest((F.col("mean_recent") + 1) / (F.col("mean_all") + 1), F.lit(0.5)), F.lit(2.0))
    weekday = filled.groupBy("_app", "application", F.dayofweek("event_date").alias("dow")).agg(
        F.avg("n").alias("dow_mean"), F.stddev_samp("n").alias("dow_sd")
    )
    future = apps.select(
        "_app", F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon_days))).alias("forecast_date")
    )
    joined = (
        future.withColumn("dow", F.dayofweek("forecast_date"))
        .join(weekday, ["_app", "dow"])
        .join(level, "_app")
    )
    expected = F.col("dow_mean") * trend
    spread = F.lit(1.96) * F.coalesce(F.col("dow_sd"), F.lit(0.0)) * trend
    return joined.select(
        "application",
        "forecast_date",
        expected.alias("n_expected"),
        F.greatest(expected - spread, F.lit(0.0)).alias("n_low"),
        (expected + spread).alias("n_high"),
        F.lit(history_days).alias("history_days"),
    )


def history_end(daily: DataFrame, share_of_median: float = 0.1):
    """The latest past date with real traffic: total events at least ``share_of_median`` of the
    median daily total.  Isolated dates from skewed client clocks carry a handful of events and
    are passed over.  Computed on the per-date totals, as a scalar subquery.
    """
    totals = daily.groupBy("event_date").agg(F.sum("n_events").alias("total"))
    typical = totals.agg(F.median("total")).scalar()
    busy = totals.where((F.col("total") >= typical * F.lit(share_of_median)) & (F.col("event_date") <= F.current_date()))
    return busy.agg(F.max("event_date")).scalar()
