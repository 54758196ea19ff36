"""Property tests over generated inputs."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlake.functions.envelope import unwrap_form_envelope, wrap_form_envelope
from eventlake.operators.deliveries import classify_bodies

# Generated text: arbitrary Unicode strings, including empty ones and control characters.
TEXTS = st.lists(st.text(max_size=40), min_size=1, max_size=30)


@settings(max_examples=8, deadline=None)
@given(TEXTS)
def test_wrap_then_unwrap_is_identity(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "body string")
    back = df.select("body", unwrap_form_envelope(wrap_form_envelope(F.col("body"))).alias("b")).collect()
    assert all(r.body == r.b for r in back)


EVENTS = st.lists(
    st.fixed_dictionaries(
        {"application": st.text(max_size=8), "type": st.sampled_from(["Error", "Trace", "x"]), "n": st.integers(-5, 5)}
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=20), st.just('{"a":1}'), st.just("[1]")), min_size=1, max_size=40))
def test_accepted_plus_quarantined_is_the_input(spark, bodies):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "message_id long, body string")
    kinds = classify_bodies(df).groupBy("body_kind").count().collect()
    assert sum(r["count"] for r in kinds) == len(bodies)
    assert {r.body_kind for r in kinds} <= {"object", "non_object", "malformed"}
