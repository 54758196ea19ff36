"""Publishing the event table in a database, and changing it one version at a time."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from eventlake.operators.visibility import Projection, filter_projected_partitions
from eventlake.plans.user_sql import run_user_sql
from eventlake.schemas import KEYS, OUTPUT_COLUMNS
from eventlake.session import configure
from eventlake.sinks import table_versions as versions
from eventlake.sinks.event_table import write_event_table
from eventlake.sources.event_table import scan_event_table
from tests.test_event_table import LONG, ROWS, SCHEMA

DB = "versions_test"
# Made-up rows as an older writer left them: a local day and names for missing applications.
FAULTY = [
    ("elearn", dt.datetime(2024, 1, 4, 20, 0), "Error", 2024, 1, 5),
    ("None", dt.datetime(2024, 2, 1, 1, 0), "Trace", 2024, 2, 1),
    ("nan", None, None, None, None, None),
    ("NONE", dt.datetime(2024, 2, 1, 1, 0), "Trace", 2024, 2, 1),
]


def bag(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple(map(str, r)))


def all_rows(spark):
    return spark.table(f"{DB}.events_all").select(*OUTPUT_COLUMNS)


def without_empty(row):
    return (row[0] or None, *row[1:])


@pytest.fixture()
def published(spark, scratch):
    """The made-up rows, in two files for most partitions, published in a database."""
    rows = spark.createDataFrame(ROWS + FAULTY, SCHEMA)
    for part in (rows, rows):
        write_event_table(part, f"{scratch}/t")
    versions.publish_event_database(spark, f"{scratch}/t", DB)
    return scratch


def folders(spark):
    found = versions.partition_folders(versions.current_version(spark, DB)).collect()
    return {tuple(r[k] for k in KEYS): (r.folder, r.n_files) for r in found}


def test_other_sessions_read_both_relations(spark, published):
    other = configure(spark.newSession())
    assert bag(all_rows(other).collect()) == bag(map(without_empty, (ROWS + FAULTY) * 2))
    visible = filter_projected_partitions(spark.createDataFrame(ROWS + FAULTY, SCHEMA))
    assert bag(other.table(f"{DB}.events").select(*OUTPUT_COLUMNS).collect()) == bag(visible.union(visible).collect())
    saved = run_user_sql(other, f'SELECT * FROM "{DB}"."events" LIMIT 10', double_quoted_names=True)
    assert saved.columns == ["timestamp", "type", *KEYS] and saved.count() == visible.count() * 2
    counted = versions.published_partitions(other, DB).collect()
    assert sum(r.n_rows for r in counted) == 2 * len(ROWS + FAULTY)
    assert {r.n_visible for r in counted if r.application != "elearn"} == {0}


def test_publishing_again_finds_new_partitions(spark, published):
    write_event_table(spark.createDataFrame([("new", None, "Trace", 2025, 1, 1)], SCHEMA), f"{published}/t")
    versions.publish_event_database(spark, f"{published}/t", DB, p=Projection(applications=["new", LONG]))
    shown = spark.table(f"{DB}.events").select("application").distinct().collect()
    assert {r.application for r in shown} == {"new", LONG}


def test_a_table_with_the_name_keeps_its_data(spark, published):
    spark.sql(f"CREATE TABLE {DB}.taken USING parquet AS SELECT 1 AS kept")
    with pytest.raises(ValueError, match="taken"):
        versions.publish_event_database(spark, f"{published}/t", DB, "taken")
    assert spark.table(f"{DB}.taken").collect()[0].kept == 1
    spark.sql(f"DROP TABLE {DB}.taken")


def test_repair_moves_rows_and_leaves_other_partitions(spark, published):
    earlier, before = all_rows(spark), folders(spark)
    versions.repair_partitions(spark, DB, "events", f"{published}/repaired")

    def right(row):
        app, ts, kind = row[:3]
        parts = (ts.year, ts.month, ts.day) if ts else (None, None, None)
        return (None if app in ("None", "nan", "") else app, ts, kind, *parts)

    assert bag(all_rows(spark).collect()) == bag(map(right, (ROWS + FAULTY) * 2))
    assert bag(earlier.collect()) == bag(map(without_empty, (ROWS + FAULTY) * 2))  # a reader that began before
    after = folders(spark)
    changed = {key for key in before.keys() | after.keys() if before.get(key) != after.get(key)}
    days = [("elearn", 2024, 1, 5), ("elearn", 2024, 1, 4), ("None", 2024, 2, 1), (None, 2024, 2, 1), ("nan", None, None, None), (None, None, None, None)]
    assert changed == set(days)
    version = versions.current_version(spark, DB).inputFiles()
    versions.repair_partitions(spark, DB, "events", f"{published}/again")
    assert sorted(versions.current_version(spark, DB).inputFiles()) == sorted(version)


def test_compaction_rewrites_only_scattered_partitions(spark, published):
    alone = ("once", dt.datetime(2024, 5, 5), "Error", 2024, 5, 5)
    write_event_table(spark.createDataFrame([alone], SCHEMA), f"{published}/t")
    versions.publish_event_database(spark, f"{published}/t", DB)
    before, rows = folders(spark), bag(all_rows(spark).collect())
    assert before[("elearn", 2024, 1, 5)][1] == 2
    versions.compact_partitions(spark, DB, "events", f"{published}/compact")
    after = folders(spark)
    assert {n for _, n in after.values()} == {1} and bag(all_rows(spark).collect()) == rows
    key = ("once", 2024, 5, 5)
    assert after[key] == before[key]


def test_rebuild_replaces_only_touched_partitions(spark, published):
    new = [("elearn", dt.datetime(2024, 1, 5, 11, 0), "Trace", 2024, 1, 5), ("", None, None, None, None, None)]
    before = bag(all_rows(spark).collect())
    for run in range(2):
        versions.rebuild_partitions(spark, DB, "events", spark.createDataFrame(new, SCHEMA), f"{published}/new{run}")
    touched = {("elearn", 2024, 1, 5), (None, None, None, None)}
    kept = [r for r in before if (r[0], *r[3:]) not in touched]
    assert bag(all_rows(spark).collect()) == bag(kept + list(map(without_empty, new)))


def test_an_empty_table_can_be_published_and_maintained(spark, scratch):
    write_event_table(spark.createDataFrame([], SCHEMA), f"{scratch}/t")
    versions.publish_event_database(spark, f"{scratch}/t", DB, "nothing")
    versions.compact_partitions(spark, DB, "nothing", f"{scratch}/a")
    versions.repair_partitions(spark, DB, "nothing", f"{scratch}/b")
    assert spark.table(f"{DB}.nothing_all").where(F.lit(True)).collect() == []


def test_publishing_lists_partitions_without_opening_their_files(spark, scratch):
    # Made-up names with every kind of escape, and a file spoilt on purpose.
    names = ["a+b", "50%", "%41", "x=y/z", "né e", LONG]
    write_event_table(spark.createDataFrame([(name, None, "Trace", 2024, 1, 1) for name in names], SCHEMA), f"{scratch}/t")
    [spoilt] = glob.glob(f"{scratch}/t/application=a+b/*/*/*/*.parquet")
    with open(spoilt, "wb") as file:
        file.write(b"not parquet")
    versions.publish_event_database(spark, f"{scratch}/t", DB, "listed")
    found = versions.current_folders(spark, DB, "listed").collect()
    assert {r.application for r in found} == set(names) and {r.n_files for r in found} == {1}
    other_days = scan_event_table(spark, f"{scratch}/t", dt.date(2024, 1, 2))
    assert other_days.collect() == []  # conditions on partitions select the files to open


def test_the_whole_table_is_read_from_its_folders(spark, published):
    """Rows read through Arrow equal those of the view, after a change too, whatever the names hold."""
    # Made-up names with every kind of escape.
    names = ["a+b", "50%", "%41", "x=y/z", "né e", "application=x", LONG]
    new = spark.createDataFrame([(name, dt.datetime(2024, 1, 1), "Trace", 2024, 1, 1) for name in names], SCHEMA)
    versions.rebuild_partitions(spark, DB, "events", new, f"{published}/new")
    rows = versions.current_rows(spark, DB)
    assert bag(rows.collect()) == bag(all_rows(spark).collect())
