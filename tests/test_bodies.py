"""Body checks, typed decoding, timestamp parsing and the form envelope, against brute force."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F
from eventlake.operators.deliveries import classify_bodies, decode_typed_events
from eventlake.sources.tables import queue_messages

# (body, expected kind); the bodies are made up for the test.
CASES = [
    ('{"a":1}', "object"),
    ("{}", "object"),
    ('\n  {"a": {"b": [1, 2]}}  \n', "object"),
    ("[1]", "non_object"),
    ("42", "non_object"),
    ('"s"', "non_object"),
    ("null", "non_object"),
    ("true", "non_object"),
    ("oops", "malformed"),
    ("", "malformed"),
    ("   ", "malformed"),
    (None, "malformed"),
    ("{'a':1}", "malformed"),
    ('{"a":1,"a":2}', "malformed"),
    ('{"a":{"b":1,"b":2}}', "malformed"),
    ('{"a":1} x', "malformed"),
    ('{"a":1},{"a":2}', "malformed"),
    ('{"a":1}] x', "malformed"),
    ('{"a":1},"z"] x', "malformed"),
    ('{"a":NaN}', "malformed"),
    ('{"a":1', "malformed"),
]


def test_classify_cases(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(CASES)], "message_id long, body string")
    got = {r.message_id: r.body_kind for r in classify_bodies(df).collect()}
    assert got == {i: kind for i, (_, kind) in enumerate(CASES)}


def _reject_constant(name):
    raise ValueError(name)


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def python_kind(body):
    if body is None:
        return "malformed"
    try:
        value = json.loads(body, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant)
    except ValueError:
        return "malformed"
    return "object" if isinstance(value, dict) else "non_object"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_classify_matches_python_json(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = classify_bodies(queue_messages(spark, data_dir)).select("body", "body_kind").collect()
    wrong = [(r.body, r.body_kind) for r in rows if python_kind(r.body) != r.body_kind]
    assert not wrong, wrong[:5]


def _last_ci(pairs, name):
    found = None
    for k, v in pairs:
        if k.lower() == name:
            found = (v,)
    return found


def python_decode(body):
    pairs = json.loads(body, object_pairs_hook=lambda p: p)
    app = _last_ci(pairs, "application")
    app = app[0] if app and isinstance(app[0], str) else None
    typ = _last_ci(pairs, "type")
    text = None
    if typ is not None:
        v = typ[0]
        if isinstance(v, str):
            text = v
        elif isinstance(v, int) and not isinstance(v, bool):
            text = str(v)
    canon = None
    if text is not None:
        for i, name in enumerate(["Error", "Trace", "Performance"]):
            if text.lower() == name.lower() or text == str(i):
                canon = name
                break
    ts = _last_ci(pairs, "timestamp")
    ts_is_text = ts is not None and isinstance(ts[0], str)
    return app, canon, ts_is_text


def test_decode_typed_events_matches_python(spark, sf001):
    deliveries = queue_messages(spark, sf001)
    decoded = decode_typed_events(deliveries).alias("d")
    joined = decoded.join(deliveries.alias("q"), ["message_id", "receive_count"]).select(
        "q.body", "d.application", "d.type", F.unix_micros("d.timestamp").alias("timestamp"), "d.is_valid"
    )
    for r in joined.distinct().collect():
        app, canon, ts_is_text = python_decode(r.body)
        assert r.application == app, r.body
        assert r.type == canon, r.body
        if not ts_is_text:
            assert r.timestamp is None, r.body
        assert r.is_valid == (app is not None and canon is not None and r.timestamp is not None)


def test_decode_last_key_wins(spark):
    # A made-up body with two spellings of one key.
    df = spark.createDataFrame(
        [(1, 1, '{"type":1,"TYPE":"trace","Application":"x","timestamp":"2024-01-01T05:00:00+10:00"}')],
        "message_id long, receive_count int, body string",
    )
    r = decode_typed_events(df).collect()[0]
    assert r.timestamp is not None
    assert (r.application, r.type, r.timestamp, r.is_valid) == ("x", "Trace", dt.datetime(2023, 12, 31, 19, 0), True)


_WIRE = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$")


_EPOCH = dt.datetime(1970, 1, 1)
