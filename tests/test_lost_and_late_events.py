"""Events recovered from spoilt landing files, and events that waited for the consumer."""

from __future__ import annotations

import datetime as dt
import json
import random

from eventlake.operators.landing_reports import corrupt_landing_report
from eventlake.operators.recovery import complete_objects, recover_events
from eventlake.plans.loading_jobs import recover_landing_events
from eventlake.sources.event_table import scan_event_table
from eventlake.sources.tables import landing_files

EVENT = '{"application":"a","timestamp":"2024-01-05T10:00:00Z","type":"Error","data":{"k":[{"x":1}]}}'


def objects_by_hand(text):
    """The same rule, character by character, with every end tried."""
    at, found = 0, []
    while at < len(text):
        before = text[:at].rstrip(" \t\n\r")
        if text[at] == "{" and (not before or before[-1] in "[,"):
            for end in range(at + 1, len(text) + 1):
                try:
                    if text[end - 1] == "}" and "NaN" not in text[at:end]:
                        json.loads(text[at:end])
                        found.append(text[at:end])
                        at = end - 1
                        break
                except ValueError:
                    pass
        at += 1
    return found


def test_objects_in_broken_text():
    rnd = random.Random(3)
    # Made-up pieces of landing files, damaged ones included.
    parts = [EVENT, "{}", '{"a":"},{"}', '{"a":', "oops", ",", ",", "[", "]", " \n", "{'a':1}", '{"a":NaN}', '"{"', "{", '{"a":1,"a":2}']
    for _ in range(300):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randint(0, 9)))
        assert list(complete_objects(text)) == objects_by_hand(text), text


def test_recovered_events(spark):
    # Files made up for the test: spoilt, followed by more text, and in order.
    files = [
        ("spoilt", f"[{EVENT},oops,{EVENT.replace('Z', 'x')},42,{EVENT}"),
        ("second", f"[{EVENT}] ,{EVENT}\n[{EVENT}]"),
        ("fine", f"[{EVENT}]"),
        ("empty", ""),
    ]
    rows = recover_events(spark.createDataFrame(files, "batch_key string, payload string")).collect()
    got = {(r.batch_key, r.position): (r.application, r.type, r.timestamp_day) for r in rows}
    day = {("spoilt", 1): None}
    places = [("spoilt", 0), ("spoilt", 1), ("spoilt", 2), ("second", 0), ("second", 1)]
    assert got == {p: ("a", "Error", day.get(p, 5)) for p in places} and len(rows) == len(places)


def test_a_second_run_adds_nothing(spark, sf001, scratch):
    found = recover_landing_events(spark, sf001, f"{scratch}/t").count()
    assert found > 0 and scan_event_table(spark, f"{scratch}/t").count() == found
    recover_landing_events(spark, sf001, f"{scratch}/t")
    assert scan_event_table(spark, f"{scratch}/t").count() == found
    status = corrupt_landing_report(landing_files(spark, sf001)).where("status in ('spoilt', 'trailing')")
    recovered = recover_landing_events(spark, sf001, f"{scratch}/other").select("batch_key").distinct()
    assert recovered.join(status, "batch_key", "left_anti").count() == 0


def outages_by_hand(deliveries, gap):
    times = sorted({d[1] for d in deliveries})
    first = {}
    for message, arrival, count, body in sorted(deliveries, key=lambda d: (d[2], d[1])):
        first.setdefault(message, (arrival, body))
    result = []
    for start, end in zip(times, times[1:]):
        if (end - start).total_seconds() >= gap:
            events = [(a, json.loads(b).get("timestamp")) for a, b in first.values() if b and b.startswith("{")]
            waited = [1 for a, t in events if t and a >= end and start < dt.datetime.fromisoformat(t[:-1]) < end]
            result.append((start, end, len(waited)))
    return result
