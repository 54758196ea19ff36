"""The partitioned event table: layout, names and ranges."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from eventlake.operators.event_reports import partition_paths
from eventlake.operators.visibility import filter_projected_partitions
from eventlake.plans.loading_jobs import ingest_landing_area, load_landing_rows
from eventlake.schemas import OUTPUT_COLUMNS
from eventlake.sinks.event_table import write_event_table
from eventlake.sinks.landing import write_landing_batches
from eventlake.sources.event_table import scan_event_table
from eventlake.sources.tables import landing_files

LONG = "x" * 300
# Made-up rows with awkward application names, null parts and repeated rows.
ROWS = [
    ("elearn", dt.datetime(2024, 1, 5, 10, 0), "Error", 2024, 1, 5),
    ("elearn", dt.datetime(2024, 1, 5, 10, 0), "Error", 2024, 1, 5),
    ("a/b=c", dt.datetime(2024, 2, 1, 0, 0), "Trace", 2024, 2, 1),
    ("007", dt.datetime(2024, 2, 1, 0, 0), "Trace", 2024, 2, 1),
    ("", dt.datetime(2024, 2, 2, 0, 0), None, 2024, 2, 2),
    (None, None, "Trace", None, None, None),
    (LONG, dt.datetime(2024, 3, 3, 0, 0), "Performance", 2024, 3, 3),
    ("Ünïcödé 🙂", dt.datetime(2099, 12, 31, 0, 0), "Error", 2099, 12, 31),
    ("elearn", dt.datetime(2100, 1, 1, 0, 0), "Error", 2100, 1, 1),
    ("elearn", dt.datetime(2023, 12, 31, 0, 0), "Error", 2023, 12, 31),
]
SCHEMA = "application string, timestamp timestamp, type string, timestamp_year int, timestamp_month int, timestamp_day int"


def _rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _bag(df):
    return sorted(
        df.select(*OUTPUT_COLUMNS).collect(), key=lambda r: tuple("" if v is None else str(v) for v in r)
    )


def test_write_and_read_back_keeps_values(spark, scratch):
    write_event_table(_rows(spark), f"{scratch}/t")
    back = _bag(scan_event_table(spark, f"{scratch}/t"))
    expected = _bag(_rows(spark).withColumn("application", F.nullif("application", F.lit(""))))
    assert back == expected
    # Files hold only the stored columns; partition values live in the folder names.
    files = [f for _, _, fs in os.walk(f"{scratch}/t") for f in fs if f.endswith(".parquet")]
    schema = spark.read.parquet(os.path.join(scratch, "t")).schema.fieldNames()
    assert files and schema[:2] == ["timestamp", "type"]


def test_partition_path_matches_folders(spark, scratch):
    rows = _rows(spark).where(F.length(F.coalesce("application", F.lit(""))) < 100)
    write_event_table(rows, f"{scratch}/t")
    dirs = {
        os.path.relpath(root, f"{scratch}/t")
        for root, _, files in os.walk(f"{scratch}/t")
        if any(f.endswith(".parquet") for f in files)
    }
    paths = {r.partition_dir for r in partition_paths(rows).collect()}
    assert paths == dirs


def test_day_range_prunes_partitions(spark, scratch):
    write_event_table(_rows(spark), f"{scratch}/t")
    ranged = scan_event_table(spark, f"{scratch}/t", dt.date(2024, 1, 1), dt.date(2024, 2, 1))
    assert sorted(r.application for r in ranged.collect()) == ["007", "a/b=c", "elearn", "elearn"]
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "timestamp_year" in plan


def test_only_large_partitions_are_split(spark, scratch):
    """With 100 rows a file, a day of 1,000 rows gets ten files or some more and each small day one."""
    # Rows made up for the test: one busy day, 300 days of 3 rows, and rows without a day.
    start = dt.datetime(2024, 1, 1)
    busy = [("busy", start + dt.timedelta(seconds=i), "Error", 2024, 1, 1) for i in range(1000)]
    small = [(f"app{i}", start, "Trace", 2024, 1, 1) for i in range(300) for _ in range(3)]
    nulls = [(None, start + dt.timedelta(seconds=i), None, None, None, None) for i in range(250)]
    rows = spark.createDataFrame(busy + small + nulls, SCHEMA).repartition(16)
    write_event_table(rows, f"{scratch}/t", rows_per_file=100)
    assert _bag(scan_event_table(spark, f"{scratch}/t")) == _bag(rows)
    files = {
        root.split("application=")[1].split("/")[0]: len([f for f in names if f.endswith(".parquet")])
        for root, _, names in os.walk(f"{scratch}/t")
        if any(f.endswith(".parquet") for f in names)
    }
    assert {files[f"app{i}"] for i in range(300)} == {1}
    assert 10 <= files["busy"] <= 20 and 3 <= files["__HIVE_DEFAULT_PARTITION__"] <= 6


def test_landing_folder_ingest_equals_row_ingest(spark, sf0001, scratch):
    batches = landing_files(spark, sf0001)
    write_landing_batches(batches, f"{scratch}/landing").write.format("noop").mode("overwrite").save()
    table = ingest_landing_area(spark, f"{scratch}/landing", f"{scratch}/t")
    direct = load_landing_rows(batches).withColumn("application", F.nullif("application", F.lit("")))
    cols = ["application", F.unix_micros("timestamp").alias("ts"), "type", "timestamp_year", "timestamp_month", "timestamp_day"]
    assert table.select(*cols).exceptAll(direct.select(*cols)).count() == 0
    assert direct.select(*cols).exceptAll(table.select(*cols)).count() == 0


def test_user_sql_with_parameters_and_quoted_names(spark, sf0001):
    from eventlake.plans.event_table_jobs import query_events
    from eventlake.plans.user_sql import run_user_sql

    counted = query_events(
        spark, sf0001, "SELECT count(*) AS n FROM events WHERE timestamp_year = :y", {"y": 2024}
    ).collect()[0].n
    expected = filter_projected_partitions(_events_table(spark, sf0001)).where("timestamp_year = 2024").count()
    assert counted == expected
    saved = run_user_sql(spark, 'SELECT * FROM "events" LIMIT 10', double_quoted_names=True)
    assert saved.count() == min(10, filter_projected_partitions(_events_table(spark, sf0001)).count())
    assert spark.conf.get("spark.sql.ansi.doubleQuotedIdentifiers", "false") == "false"


def _events_table(spark, data_dir):
    from eventlake.sources.tables import event_history

    return event_history(spark, data_dir)


def test_a_load_repeated_under_its_name_adds_only_missing_files(spark, scratch):
    write_event_table(_rows(spark), f"{scratch}/t", load="one")
    files = sorted(os.path.join(root, f) for root, _, names in os.walk(f"{scratch}/t") for f in names)
    os.rename(files[0], f"{scratch}/lost")  # as if the run had ended before it named this file
    write_event_table(_rows(spark), f"{scratch}/t", load="one")
    assert scan_event_table(spark, f"{scratch}/t").count() == len(ROWS)
    write_event_table(_rows(spark), f"{scratch}/t", load="two")
    assert scan_event_table(spark, f"{scratch}/t").count() == 2 * len(ROWS)


def test_tasks_hold_a_bounded_part_of_a_file(monkeypatch):
    """A file far larger than a row group is written in pieces, in one file for each run of rows."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    from eventlake.sinks import event_table

    monkeypatch.setattr(event_table, "ROW_GROUP_BYTES", 1000)
    with tempfile.TemporaryDirectory() as folder:
        batches = [pa.RecordBatch.from_pydict({"type": ["Error"] * 100, "_file": ["a/0"] * 100}) for _ in range(9)]
        batches.append(pa.RecordBatch.from_pydict({"type": ["Trace"] * 3, "_file": ["a/0", "b/0", "b/0"]}))
        written = [row for b in event_table._write_runs(f"file:{folder}", "x")(iter(batches)) for row in b.to_pylist()]
        assert [r["name"] for r in written] == ["a/part-x-0.parquet", "b/part-x-0.parquet"]
        first, second = (pq.ParquetFile(f"{folder}/{r['hidden']}").metadata for r in written)
        assert (first.num_rows, second.num_rows) == (901, 2) and first.num_row_groups > 3


def test_stored_history_is_read_from_any_folder(spark, sf0001):
    """The history table keeps its partition values as columns, whatever folders it lies in."""
    from eventlake.plans import event_table_jobs

    rows = event_table_jobs.scan_event_table(spark, sf0001)
    assert _bag(rows) == _bag(_events_table(spark, sf0001))
    day = event_table_jobs.scan_event_table(spark, sf0001, dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    assert {(r.timestamp_year, r.timestamp_month) for r in day.collect()} == {(2024, 1)}


def test_memory_counts_what_slices_keep(monkeypatch):
    """Rows held for a file keep their whole batches, so the long file names count as held too."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    from eventlake.sinks import event_table

    monkeypatch.setattr(event_table, "ROW_GROUP_BYTES", 50_000)
    with tempfile.TemporaryDirectory() as folder:
        batches = [pa.RecordBatch.from_pydict({"type": ["E"] * 100, "_file": ["a" * 200 + "/0"] * 100}) for _ in range(9)]
        [written] = [row for b in event_table._write_runs(f"file:{folder}", "x")(iter(batches)) for row in b.to_pylist()]
        file = pq.ParquetFile(f"{folder}/{written['hidden']}").metadata
        assert file.num_rows == 900 and file.num_row_groups == 3
