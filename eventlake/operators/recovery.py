"""Finds the events that a spoilt landing file still holds.

One bad body makes a whole JSON array unreadable.  The objects in it are found one by one: where
an array element can begin, a complete object is taken as an event and reading goes on behind
it; where none is complete, reading goes on at the next character.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.bodies import parse_event
from eventlake.operators.enrich import add_date_parts
from eventlake.operators.landing_reports import file_status
from eventlake.schemas import OUTPUT_COLUMNS
from eventlake.sources.landing import SPOILT, TRAILING, parse_payloads

# Ship this module's task functions by value, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ELEMENT = re.compile(r"(?:\A|[\[,])[ \t\n\r]*(?=\{)")
_SPACE = " \t\n\r"


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is no JSON value")


@cache
def _decoder() -> json.JSONDecoder:
    """Numbers stay text, so their length doesn't matter.  Made in each task: it can't be shipped."""
    return json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_no_number)


def _value_end(text: str, begin: int) -> int | None:
    """Where the JSON value that begins at ``begin`` ends, or None if it isn't complete."""
    try:
        return _decoder().raw_decode(text, begin)[1]
    except (ValueError, RecursionError):
        return None


def complete_objects(text: str) -> Iterator[str]:
    """The complete JSON objects in ``text`` that stand where an array element can begin."""
    at = 0
    while found := _ELEMENT.search(text, at):
        end = _value_end(text, found.end())
        if end is None:
            at = found.end() + 1
        else:
            yield text[found.end() : end]
            at = end


def _lost_text(payload: str, status: str) -> str:
    """All of a spoilt file, or what follows the first array of another."""
    begin = len(payload) - len(payload.lstrip(_SPACE))
    return payload if status == SPOILT else payload[_value_end(payload, begin) or len(payload) :]


def _recover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, payload, status in zip(*(column.to_pylist() for column in batch.columns)):
            bodies = list(complete_objects(_lost_text(payload, status)))
            columns = [[key] * len(bodies), range(len(bodies)), bodies]
            types = [pa.string(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["batch_key", "position", "body"])


def recover_events(batches: DataFrame) -> DataFrame:
    """The events lost in ``batches`` (batch_key, payload), as event-table rows with their place.

    Lost text is the whole payload of a spoilt file and what follows the first array of others.
    ``position`` numbers a file's recovered events from 0.  Fields are parsed as in whole files.
    """
    parsed = parse_payloads(batches.select("batch_key", "payload"), keep_data=False)
    lost = parsed.select("batch_key", "payload", file_status().alias("status")).where(F.col("status").isin(SPOILT, TRAILING))
    found = lost.mapInArrow(_recover, "batch_key string, position long, body string")
    events = found.select("batch_key", "position", F.explode(parse_event(F.col("body"), keep_data=False)).alias("e"))
    return add_date_parts(events.select("batch_key", "position", "e.*")).select("batch_key", "position", *OUTPUT_COLUMNS)
