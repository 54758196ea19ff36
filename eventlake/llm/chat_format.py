"""Chat transcripts from event logs: messages are folded from their events, then rendered.

A log holds one row per event: ``conv_id``, ``message`` (any type that orders the messages of a
conversation), ``seq`` (order of events), ``event``, ``role`` and ``text``.  The events
``message``, ``edit`` and ``regenerate`` set a message's text, ``delta`` appends to it.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TURN_START, TURN_END = "<|turn|>", "<|end|>"

# Strings that steer a chat template; a backslash inside keeps them from doing so in a text.
CONTROL = [TURN_START, TURN_END, "<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>"]

DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def fold_events(log: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, role, text) of every conversation in ``log``.

    Events are gathered by conversation and message, so a conversation of any length is spread
    over tasks.  A null text is empty, events with equal ``seq`` apply in the order of their
    name and text, and a message's role is that of its first event with one.
    """
    event = F.struct("seq", "event", F.coalesce("text", F.lit("")).alias("text"))
    grouped = log.groupBy("conv_id", "message").agg(
        F.sort_array(F.collect_list(event)).alias("__events"),
        F.min_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
    )
    text = F.aggregate(
        "__events",
        F.lit(""),
        lambda done, e: F.when(e["event"] == "delta", F.concat(done, e["text"])).otherwise(e["text"]),
    )
    return grouped.select("conv_id", "message", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))


def escape(text: Column) -> Column:
    """``text`` without control strings: backslashes are doubled, and one is put into each."""
    pattern = "|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL)
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), f"({pattern})", r"$1\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def render_turns(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One ``segment`` per message; a conversation's transcript is its segments in order.

    ``loss_start`` and ``loss_chars`` mark the characters of the segment to train on: the text
    of ``trained_role``.  Line breaks in a role are written as spaces.
    """
    role = escape(F.translate("role", "\r\n", "  "))
    start = F.concat(F.lit(TURN_START), role, F.lit("\n"))
    text = escape(F.col("text"))
    trained = F.col("role") == trained_role
    return messages.select(
        "conv_id",
        "message",
        F.concat(start, text, F.lit(TURN_END + "\n")).alias("segment"),
        F.when(trained, F.length(start)).otherwise(0).alias("loss_start"),
        F.when(trained, F.length(text)).otherwise(0).alias("loss_chars"),
    )


def parse_turns(turns: DataFrame) -> DataFrame:
    """Role, text and trained text read back from rendered segments."""
    body = F.substring("segment", F.lit(len(TURN_START) + 1), F.length("segment") - len(TURN_START + TURN_END) - 1)
    trained = F.substring("segment", F.col("loss_start") + 1, F.col("loss_chars"))
    return turns.select(
        "conv_id",
        "message",
        unescape(F.regexp_extract(body, r"\A([^\n]*)\n", 1)).alias("role"),
        unescape(F.regexp_replace(body, r"\A[^\n]*\n", "")).alias("text"),
        unescape(trained).alias("loss_text"),
        F.length("segment").cast("long").alias("segment_chars"),
    )


def _digest_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of conversations whose turns arrive one after the other; keeps one at a time."""
    names = [field.split()[0] for field in DIGEST_SCHEMA.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    current, done = None, []

    def finish() -> None:
        if current:
            conv, turns, sha, chars, loss_sha, formatted = current
            done.append((conv, turns, sha.hexdigest(), chars, loss_sha.hexdigest(), formatted))

    def flush() -> pa.RecordBatch:
        columns = zip(*done) if done else [[]] * len(names)
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
        done.clear()
        return batch

    for batch in batches:
        for conv, role, text, loss, chars in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or current[0] != conv:
                finish()
                current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            current[1] += 1
            current[2].update(f"{role}\n{text}\n".encode())
            current[3] += len(loss)
            current[4].update(loss.encode())
            current[5] += chars
        yield flush()
    finish()
    yield flush()


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Turn count, text digests and length of every rendered conversation, read back from it.

    A conversation's turns stream through one task in order and are never held together.
    """
    parsed = parse_turns(turns).repartition("conv_id").sortWithinPartitions("conv_id", "message")
    columns = parsed.select("conv_id", "role", "text", "loss_text", "segment_chars")
    return columns.mapInArrow(_digest_sorted, DIGEST_SCHEMA)


def format_log(log: DataFrame) -> DataFrame:
    """Rendered turns of every conversation in an event log."""
    return render_turns(fold_events(log))
