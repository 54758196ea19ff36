"""Landing batches: parsing, file-reader equivalence, quality report, packing round trips."""

from __future__ import annotations

import bz2
import datetime as dt
import gzip
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlake.functions.bodies import parse_event
from eventlake.operators.deliveries import accepted, classify_bodies
from eventlake.operators.landing_reports import batch_size_distribution, corrupt_landing_report
from eventlake.sinks.landing import write_landing_batches
from eventlake.sources.landing import list_landing_area, read_landing_area, scan_payloads
from eventlake.sources.tables import landing_files, queue_messages

G = '{"application":"a","timestamp":"2024-01-05T10:00:00.123Z","type":"Error","data":{"k":"69"}}'
# Landing payloads made up for the test: (key, payload, expected rows, expected status).
PAYLOADS = [
    ("ok", f"[{G},{G}]", 2, "ok"),
    ("zero", "", 0, "empty"),
    ("emptyarr", "[]", 0, "empty"),
    ("newlines", "[" + G.replace(",", ",\n  ") + "]", 1, "ok"),
    ("oops", f"[{G},oops,{G}]", 1, "spoilt"),
    ("number", f"[{G},42,{G}]", 1, "spoilt"),
    ("null", f"[{G},null,{G}]", 1, "spoilt"),
    ("nested", f"[{G},[{G}]]", 1, "spoilt"),
    ("nope", f'[{G},{{"application":"b","timestamp":"nope"}},{G}]', 3, "field_errors"),
    ("datastr", f'[{G},{{"data":"str"}}]', 2, "field_errors"),
    ("caps", '[{"Application":"x","Timestamp":"2024-01-01","Type":"t"}]', 1, "ok"),
    ("twoarrays", f"[{G}][{G}]", 1, "trailing"),
    ("trailing", f"[{G}] junk", 1, "trailing"),
    ("spaces", f"  [{G}]  \n", 1, "ok"),
    ("single", "[{'application':'sq'}]", 1, "spoilt"),
]


def _batches(spark):
    return spark.createDataFrame([(k, p) for k, p, _, _ in PAYLOADS], "batch_key string, payload string")


def test_corrupt_landing_report_cases(spark):
    got = {r.batch_key: (r.n_rows, r.status) for r in corrupt_landing_report(_batches(spark)).collect()}
    assert got == {k: (n, st) for k, _, n, st in PAYLOADS}


def test_scan_rules(spark):
    rows = scan_payloads(_batches(spark)).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.batch_key, []).append(r)
    assert [r.is_corrupt for r in by_key["nope"]] == [True] * 3
    assert by_key["nope"][1].application == "b" and by_key["nope"][1].timestamp is None
    assert by_key["oops"][0].application is None and by_key["oops"][0].is_corrupt
    assert by_key["caps"][0].application is None and not by_key["caps"][0].is_corrupt
    assert by_key["single"][0].application is None and by_key["single"][0].is_corrupt
    assert "zero" not in by_key and "emptyarr" not in by_key


# One element each, made up for the field rules: (element, application, timestamp, type, data, corrupt).
ELEMENTS = [
    ('{"application":7,"type":true}', "7", None, "true", None, False),
    ('{"application":{"a":1},"type":"t"}', None, None, "t", None, True),
    ('{"application":"{a}","type":["t"]}', "{a}", None, None, None, True),
    ('{"application":"a","application":"b"}', "b", None, None, None, False),
    ('{"timestamp":"12:30"}', None, None, None, None, True),
    ('{"timestamp":1704067200.5}', None, 1704067200_500000, None, None, False),
    ('{"timestamp":1704067200}', None, 1704067200_000000, None, None, False),
    ('{"timestamp":"1704067200"}', None, None, None, None, True),
    ('{"timestamp":1e40}', None, None, None, None, True),
    ('{"timestamp":"2024-01-01","timestamp":"nope"}', None, None, None, None, True),
    ('{"timestamp":"nope","timestamp":"2024-01-01T02:00:00+02:00"}', None, 1704067200_000000, None, None, False),
    ('{"data":{"k":1,"j":"x","k":{"z":[1, 2]}}}', None, None, None, {"k": '{"z":[1,2]}', "j": "x"}, False),
    ('{"data":{"k":"1"},"data":"str"}', None, None, None, None, True),
    ('{"data":null,"timestamp":null}', None, None, None, None, False),
]


def test_field_rules(spark):
    """Each rule holds for an element of a landing file and for a single message body."""
    rows = spark.createDataFrame([(str(i), f"[{e[0]}]", e[0]) for i, e in enumerate(ELEMENTS)], "batch_key string, payload string, body string")
    micros = F.unix_micros("timestamp").alias("ts")
    for r in scan_payloads(rows).select("batch_key", "application", micros, "type", "data", "is_corrupt").collect():
        assert tuple(r)[1:] == ELEMENTS[int(r.batch_key)][1:], ELEMENTS[int(r.batch_key)][0]
    bodies = rows.select("batch_key", F.explode(parse_event(F.col("body"))).alias("e")).select("batch_key", "e.*")
    for r in bodies.select("batch_key", "application", micros, "type", "data", "failed").collect():
        assert tuple(r)[1:] == ELEMENTS[int(r.batch_key)][1:], ELEMENTS[int(r.batch_key)][0]


def _expected_events(payload):
    """(application, timestamp, type, data keys, corrupt) of every row, by Python's JSON parser."""

    def no_constant(name):
        raise ValueError(name)

    text = (payload or "").lstrip(" \t\n\r")
    if not text:
        return []
    try:
        events, _ = json.JSONDecoder(parse_constant=no_constant).raw_decode(text)
    except ValueError:
        events = [None]
    if not all(isinstance(e, dict) for e in events):
        return [(None, None, None, None, True)]
    rows, corrupt = [], False
    for e in events:
        fields = [e.get(k) for k in ("application", "timestamp", "type", "data")]
        app, ts, kind, data = fields
        app, kind = (None if isinstance(v, dict | list) else v if v is None or isinstance(v, str) else json.dumps(v) for v in (app, kind))
        if isinstance(ts, str):
            try:
                at = dt.datetime.fromisoformat(ts)
                at = at if at.tzinfo else at.replace(tzinfo=dt.UTC)
                ts = (at - dt.datetime(1970, 1, 1, tzinfo=dt.UTC)) // dt.timedelta(microseconds=1)
            except ValueError:
                ts = None
        elif ts is not None:
            ts = None if isinstance(ts, bool | dict | list) else round(ts * 1_000_000)
        data = sorted(data) if isinstance(data, dict) else None
        got = [app, ts, kind, data]
        corrupt |= any(f is not None and g is None for f, g in zip(fields, got))
        rows.append(got)
    return [(*row, corrupt) for row in rows]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_landing_files_equal_an_independent_parser(spark, folder, request, scratch):
    batches = landing_files(spark, request.getfixturevalue(folder))
    write_landing_batches(batches, f"{scratch}/landing").write.format("noop").mode("overwrite").save()
    expected = Counter()
    for row in batches.collect():
        expected.update((row.batch_key, str(event)) for event in _expected_events(row.payload))
    columns = [F.unix_micros("timestamp").alias("ts"), "type", F.array_sort(F.map_keys("data")).alias("keys"), "is_corrupt"]
    for scan in (scan_payloads(batches), read_landing_area(spark, f"{scratch}/landing")):
        got = Counter((r[0], str(tuple(r)[1:])) for r in scan.select("batch_key", "application", *columns).collect())
        assert got == expected, (list((got - expected).items())[:3], list((expected - got).items())[:3])


def test_batch_size_distribution_sums(spark, sf001):
    batches = landing_files(spark, sf001)
    dist = batch_size_distribution(batches).collect()
    assert sum(r.n_files for r in dist) == batches.count()
    assert sum(r.n_rows for r in dist) == scan_payloads(batches).count()


def _accepted(spark, data_dir):
    return accepted(classify_bodies(queue_messages(spark, data_dir))).drop("body_kind")


def test_late_event_routing_counts_every_event(spark, sf001):
    from eventlake.operators.landing_reports import late_event_routing, late_partition_touches, stored_rows

    batches = landing_files(spark, sf001)
    routing = late_event_routing(batches)
    assert routing.agg(F.sum("n_events")).collect()[0][0] == stored_rows(batches).count()
    late = routing.where(F.col("lateness").isin("1_day", "2_7_days", "8_30_days", "over_30_days"))
    touches = late_partition_touches(batches)
    assert late.agg(F.sum("n_events")).collect()[0][0] == touches.agg(F.sum("n_rows")).collect()[0][0]


def test_several_landing_folders_read_as_one_bag(spark, sf0001, scratch):
    batches = landing_files(spark, sf0001)
    first, second = batches.randomSplit([1.0, 1.0], seed=3)
    for part, folder in ((first, "a"), (second, "b")):
        write_landing_batches(part, f"{scratch}/{folder}").write.format("noop").mode("overwrite").save()
    both = read_landing_area(spark, [f"{scratch}/a", f"{scratch}/b"])
    cols = ["batch_key", "application", F.unix_micros("timestamp").alias("ts"), "type", "is_corrupt"]
    direct = scan_payloads(batches).select(*cols)
    assert both.select(*cols).exceptAll(direct).count() == 0 and direct.exceptAll(both.select(*cols)).count() == 0


def test_few_payloads_reach_a_task_at_once(spark, scratch, monkeypatch):
    """Sixty made-up payloads of 1 MB in one task come in batches of less than half of them."""
    from eventlake.sinks import landing

    def sizes(batches):
        for batch in batches:
            assert batch.nbytes < 30 << 20, "too many payloads at once"
            yield batch.select(["batch_key"])

    monkeypatch.setattr(landing, "write_landing_batches", lambda rows, root: rows.mapInArrow(sizes, "batch_key string"))
    payloads = spark.range(0, 60, 1, 1).select(F.col("id").cast("string").alias("batch_key"), F.expr("repeat('x', 1 << 20)").alias("payload"))
    landing.store_landing_batches(payloads, scratch)


def test_landing_folder_is_listed_and_read_whole(spark, scratch):
    bodies = '[{"application": "é", "type": "Trace"}]'.encode()
    files = {"a.json": bodies, "b.json.gz": gzip.compress(bodies), "c.json.bz2": bz2.compress(bodies), "empty.json": b"", "_skipped": b"x"}
    os.mkdir(f"{scratch}/landing")
    for name, content in files.items():
        with open(f"{scratch}/landing/{name}", "wb") as out:
            out.write(content)
        os.utime(f"{scratch}/landing/{name}", (1_700_000_000, 1_700_000_000))
    listed = list_landing_area(spark, f"{scratch}/landing")
    os.remove(f"{scratch}/landing/empty.json")
    found = {row.path: (row.length, row.seconds) for row in listed.select("*", F.unix_seconds("last_modified").alias("seconds")).collect()}
    assert found == {name: (len(content), 1_700_000_000) for name, content in files.items() if name != "_skipped"}
    assert list_landing_area(spark, f"{scratch}/missing").isEmpty()
    rows = read_landing_area(spark, f"{scratch}/landing").select("batch_key", "application", "is_corrupt").collect()
    assert sorted(map(tuple, rows)) == [(name, "é", False) for name in ("a.json", "b.json.gz", "c.json.bz2")]
