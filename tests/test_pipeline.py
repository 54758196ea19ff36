"""Loading jobs end to end, the default data map, and sanity of the volume and cluster models."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventlake.operators import volume_models
from eventlake.operators.deliveries import classify_bodies, first_delivery_events
from eventlake.operators.enrich import default_empty_data
from eventlake.plans import loading_jobs
from eventlake.plans.loading_jobs import load_landing_rows
from eventlake.sources.tables import event_history, landing_files, queue_messages

def _cols():
    return ["application", F.unix_micros("timestamp").alias("ts"), "type", "timestamp_year", "timestamp_month", "timestamp_day"]


def _same(a, b):
    a, b = a.select(*_cols()), b.select(*_cols())
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _as_stored(df):
    return df.withColumn("application", F.nullif("application", F.lit("")))


def test_ingest_messages_once_is_repeatable(spark, sf0001, scratch):
    first = loading_jobs.ingest_messages_once(spark, sf0001, f"{scratch}/t").count()
    again = loading_jobs.ingest_messages_once(spark, sf0001, f"{scratch}/t").count()
    assert first == again
    expected = first_delivery_events(queue_messages(spark, sf0001), keep_data=False).count()
    assert first == expected


def test_group_by_partition_manifest(spark, sf0001):
    manifest = loading_jobs.group_by_partition(spark, sf0001)
    rows = _as_stored(load_landing_rows(landing_files(spark, sf0001)))
    expected = rows.groupBy("application", "timestamp_year", "timestamp_month", "timestamp_day").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    assert manifest.exceptAll(expected).count() == 0 and expected.exceptAll(manifest).count() == 0


def test_default_empty_data(spark):
    # Made-up data maps: null, empty, ordinary, only-null values and one that holds the marker.
    df = spark.createDataFrame(
        [(1, None), (2, {}), (3, {"k": "1"}), (4, {"a": None}), (5, {"__empty": "x"})], "id int, data map<string,string>"
    )
    got = {r.id: r.data for r in default_empty_data(df).collect()}
    assert got == {1: {"__empty": "true"}, 2: {"__empty": "true"}, 3: {"k": "1"}, 4: {"a": None}, 5: {"__empty": "x"}}


def test_volume_models_are_sane(spark, sf001):
    events = event_history(spark, sf001)
    anomalies = volume_models.volume_anomalies(events, threshold=3.5).collect()
    assert all(abs(r.robust_z) >= 3.5 and r.direction in ("spike", "drop") for r in anomalies)
    forecast = volume_models.forecast_daily_volume(events, horizon_days=14)
    per_app = forecast.groupBy("application").count().collect()
    assert per_app and all(r["count"] == 14 for r in per_app)
    assert forecast.where("n_low < 0 OR n_expected < n_low OR n_high < n_expected").count() == 0


def test_volume_models_on_made_up_days(spark):
    import datetime as dt

    # Made-up events: 10 a day for 28 days, 80 on one extra day, for one application.
    start = dt.datetime(2024, 3, 1, 12, 0)
    rows = [("a", start + dt.timedelta(days=d, minutes=i), "Trace") for d in range(28) for i in range(10)]
    rows += [("a", start + dt.timedelta(days=28, minutes=i), "Trace") for i in range(80)]
    events = spark.createDataFrame(rows, "application string, timestamp timestamp, type string")
    flagged = volume_models.volume_anomalies(events).collect()
    assert [(r.event_date, r.direction) for r in flagged] == [(dt.date(2024, 3, 29), "spike")]
    steady = events.where(F.to_date("timestamp") < F.lit("2024-03-29"))
    forecast = volume_models.forecast_daily_volume(steady, horizon_days=7, history_days=28, end_date=dt.date(2024, 3, 28))
    got = forecast.collect()
    assert len(got) == 7 and all(abs(r.n_expected - 10.0) < 1e-9 for r in got)
    assert min(r.forecast_date for r in got) == dt.date(2024, 3, 29)
