"""End-to-end loading jobs: landing batches and queued messages into the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.recovery import recover_events
from eventlake.operators.deliveries import accepted, classify_bodies, dedupe_redelivered, quarantined
from eventlake.operators.enrich import to_table_rows
from eventlake.functions.bodies import parse_event
from eventlake.session import SMALL_FILES_CONF, configure, path_exists, run_dir, session_conf
from eventlake.sinks.event_table import (
    partition_manifest,
    register_event_table,
    write_event_table,
)
from eventlake.sinks.landing import write_quarantine
from eventlake.sinks.table_versions import publish_event_database
from eventlake.sources.event_table import scan_event_table
from eventlake.sources.landing import read_landing_area, scan_payloads
from eventlake.sources.tables import landing_files, queue_messages


def load_landing_rows(batches: DataFrame) -> DataFrame:
    """Event-table rows from landing batches held as rows (batch_key, payload)."""
    return to_table_rows(scan_payloads(batches, keep_data=False).drop("batch_key", "is_corrupt"))


def ingest_landing_area(spark: SparkSession, landing_dir: str, table_root: str, table_name: str | None = None) -> DataFrame:
    """Load a folder of landing files into the partitioned table at ``table_root``; return the table."""
    configure(spark)
    rows = to_table_rows(read_landing_area(spark, landing_dir).drop("batch_key", "is_corrupt"))
    with session_conf(spark, SMALL_FILES_CONF):
        write_event_table(rows, table_root)
    if table_name:
        register_event_table(spark, table_name, table_root)
    return scan_event_table(spark, table_root)


def ingest_landing_batch(
    spark: SparkSession, data_dir: str, table_root: str | None = None, table_name: str = "events_all"
) -> DataFrame:
    """Load every landing batch into the partitioned event table, register it, and read it back."""
    configure(spark)
    root = table_root or run_dir(spark, "event_table")
    write_event_table(load_landing_rows(landing_files(spark, data_dir)), root)
    register_event_table(spark, table_name, root)
    return scan_event_table(spark, root)


def group_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of a landing load: each partition written with its row count."""
    table = ingest_landing_batch(spark, data_dir)
    return partition_manifest(table)


def messages_to_rows(accepted_deliveries: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Event-table rows from deliveries whose body is one JSON object, plus ``extra`` columns."""
    parsed = accepted_deliveries.select(*extra, F.explode(parse_event(F.col("body"), keep_data=False)).alias("e"))
    parsed = parsed.select(*extra, "e.*")
    return to_table_rows(parsed, extra=extra)


def messages_to_event_table(
    spark: SparkSession, data_dir: str, table_root: str | None = None, quarantine_root: str | None = None
) -> DataFrame:
    """Check every delivery, load accepted bodies into the table, quarantine the rest.

    The classified deliveries are written twice (table and quarantine), so they are cut off
    from their lineage with a checkpoint in the shared work area first.
    """
    configure(spark)
    root = table_root or run_dir(spark, "event_table")
    qroot = quarantine_root or run_dir(spark, "quarantine")
    classified = classify_bodies(queue_messages(spark, data_dir)).checkpoint()
    write_quarantine(quarantined(classified), qroot)
    write_event_table(messages_to_rows(accepted(classified)), root)
    register_event_table(spark, "events_all", root)
    return scan_event_table(spark, root)


def ingest_messages_once(
    spark: SparkSession, data_dir: str, table_root: str | None = None, quarantine_root: str | None = None
) -> DataFrame:
    """Load each message id at most once across runs, dropping redeliveries and copies.

    The first delivery of each id is kept.  Ids already stored - in the table, whose files
    carry message_id for this purpose, or in the quarantine - are dropped with an anti join
    shuffled on the id.  Table and quarantine hold disjoint ids and each is written by one
    committed Spark job, so a run that fails part way can simply be repeated.
    """
    configure(spark)
    root = table_root or run_dir(spark, "event_table")
    qroot = quarantine_root or f"{root.rstrip('/')}_quarantine"
    first = dedupe_redelivered(queue_messages(spark, data_dir)).drop("n_deliveries").checkpoint()
    lo, hi = first.agg(F.min("message_id"), F.max("message_id")).collect()[0]
    new = first
    for path in (root, qroot):
        if lo is not None and path_exists(spark, path):
            # Queue ids grow over time: the id range lets Parquet statistics skip older files.
            stored = spark.read.schema("message_id BIGINT").option("recursiveFileLookup", "true").parquet(path).where(F.col("message_id").between(lo, hi))
            new = new.join(stored, "message_id", "left_anti")
    classified = classify_bodies(new).checkpoint()
    write_quarantine(quarantined(classified), qroot)
    write_event_table(messages_to_rows(accepted(classified), extra=("message_id",)), root, extra=("message_id",))
    return scan_event_table(spark, root)


def recover_landing_events(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Add the events lost in spoilt landing files to the table, and return all of them.

    The table's files carry batch_key and position for recovered events.  A load is committed as
    a whole, so files whose events are stored already are skipped and a second run adds nothing.
    """
    configure(spark)
    root = table_root or run_dir(spark, "event_table")
    recovered = recover_events(landing_files(spark, data_dir)).checkpoint()
    new = recovered
    if path_exists(spark, root):
        files = spark.read.schema("batch_key STRING").option("recursiveFileLookup", "true").parquet(root)
        stored = files.where("batch_key IS NOT NULL").distinct()
        new = recovered.join(stored, "batch_key", "left_anti")
    write_event_table(new, root, extra=("batch_key", "position"))
    return recovered


def landing_to_daily_type_counts(spark: SparkSession, data_dir: str, database: str = "telemetry") -> DataFrame:
    """The whole path in one job: load the landing batches into the partitioned table, publish
    it with its projected view, and count elearn's events per day and type through the view.
    """
    configure(spark)
    root = run_dir(spark, "event_table")
    write_event_table(load_landing_rows(landing_files(spark, data_dir)), root)
    publish_event_database(spark, root, database)
    return spark.table(f"`{database}`.events").groupBy("application", "timestamp_year", "timestamp_month", "timestamp_day", "type").agg(
        F.count(F.lit(1)).alias("n_events")
    )
