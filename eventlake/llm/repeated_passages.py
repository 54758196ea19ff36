"""Removes passages that occur more than once anywhere in a corpus, byte by byte.

Whether 400 bytes repeat has to be known for every position of every text, but few positions
are looked at one by one.  A sample of positions is taken that depends on the text around them
alone, so equal passages are sampled at the same places: every stretch of 400 bytes has one
sampled position in its middle.  A sampled position stands for a range of starting positions
and gets two names: that of the bytes which all stretches of its range share, and that of all
the bytes they cover.  A shared part seen once rules the whole range out, a covered part seen
twice settles it, and what is left is cut into smaller ranges and named again, down to single
positions.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.frames import discard, stored
from eventlake.llm.text_batches import joined, slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PASSAGE = 400
SEED_BYTES = 16  # bytes that decide whether a position is sampled
WIDTHS = [128, 8, 1]  # starting positions in a range, from level to level
_ROWS = "row long, start int, inner long, outer long"


class Fingerprints:
    """Fingerprints of any part of a byte array, by two independent polynomials modulo 2**64."""

    def __init__(self, raw: np.ndarray):
        random = np.random.default_rng(20240101)
        self.sums, self.inverse = [], []
        for base in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93):
            values = random.integers(0, 1 << 64, 256, np.uint64)
            powers = np.full(len(raw) + 1, base, np.uint64)
            inverse = np.full(len(raw) + 1, pow(base, -1, 1 << 64), np.uint64)
            powers[0] = inverse[0] = 1
            np.multiply.accumulate(powers, out=powers)
            np.multiply.accumulate(inverse, out=inverse)
            sums = np.zeros(len(raw) + 1, np.uint64)
            np.cumsum(values[raw] * powers[:-1], out=sums[1:])
            self.sums.append(sums)
            self.inverse.append(inverse)

    def of(self, which: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        sums = self.sums[which]
        named = (sums[end] - sums[begin]) * self.inverse[which][begin]
        return named ^ (named >> np.uint64(32))


def sampled_positions(prints: Fingerprints, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the ranges to look at, and the text each lies in.

    The sampled position of a stretch is the last of the smallest seed fingerprints in a window
    of ``WIDTHS[0]`` positions that begins ``WIDTHS[0]`` bytes into it.
    """
    width = WIDTHS[0]
    n = int(offsets[-1]) - SEED_BYTES + 1
    if n < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(n)
    seeds = prints.of(0, at, at + SEED_BYTES) * np.uint64(0xC2B2AE3D27D4EB4F)
    lowest = (seeds >> np.uint64(32) << np.uint64(32)) | (np.uint64((1 << 32) - 1) - at.astype(np.uint64))
    reach = 1
    while reach < width:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    counts = np.maximum(np.diff(offsets) - PASSAGE + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    stretch = np.arange(len(owner)) + np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts)
    sampled = (1 << 32) - 1 - (lowest[stretch + width] & np.uint64((1 << 32) - 1)).astype(np.int64)
    new = np.ones(len(sampled), bool)
    new[1:] = (sampled[1:] != sampled[:-1]) | (owner[1:] != owner[:-1])
    return sampled[new] - (2 * width - 1), owner[new]


def _named(
    prints: Fingerprints, offsets: np.ndarray, rows: np.ndarray, starts: np.ndarray, owner: np.ndarray, width: int
) -> pa.RecordBatch:
    """Names of ranges of ``width`` starting positions; ranges without a full stretch are left out.

    A range that reaches over its text's edge covers nothing that can be named, so its outer
    name is null.
    """
    begin, end = offsets[owner], offsets[owner + 1]
    last = starts + width - 1
    there = (last >= begin) & (starts + PASSAGE <= end)
    starts, owner, begin, end, last = (x[there] for x in (starts, owner, begin, end, last))
    inner = prints.of(0, last, starts + PASSAGE)
    whole = (starts >= begin) & (last + PASSAGE <= end)
    outer = np.zeros(len(starts), np.uint64)
    outer[whole] = prints.of(1, starts[whole], last[whole] + PASSAGE)
    return pa.RecordBatch.from_pydict(
        {
            "row": rows[owner],
            "start": (starts - begin).astype(np.int32),
            "inner": inner.view(np.int64),
            "outer": pa.array(outer.view(np.int64), mask=~whole),
        }
    )


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        raw, offsets = joined(batch.column("text"))
        prints = Fingerprints(raw)
        starts, owner = sampled_positions(prints, offsets)
        yield _named(prints, offsets, batch.column("row").to_numpy(), starts, owner, WIDTHS[0])


def _refine(width: int, finer: int):
    """Names of the ranges of ``finer`` positions that the open ranges of ``width`` consist of."""

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            raw, offsets = joined(batch.column("text"))
            ranges = batch.column("starts")
            counts = np.diff(ranges.offsets.to_numpy())
            owner = np.repeat(np.arange(batch.num_rows), counts)
            starts = ranges.flatten().to_numpy().astype(np.int64) + offsets[owner]
            parts = np.arange(0, width, finer)
            both = np.stack([(starts[:, None] + parts).ravel(), np.repeat(owner, len(parts))], 1)
            both = np.unique(both, axis=0)
            rows = batch.column("row").to_numpy()
            yield _named(Fingerprints(raw), offsets, rows, both[:, 0], both[:, 1], finer)

    return refine


def _settle(named: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Ranges that repeat as a whole, and ranges to look at more closely; uses ``named`` up.

    Of ranges with equal names one goes on for all, if others share only their inner part.
    Ranges without an outer name equal no other and go on one by one.
    """
    n = F.count(F.lit(1))
    split = (F.count("outer") < n) | (F.min("outer") != F.max("outer"))
    inner = named.groupBy("inner").agg(n.alias("n"), split.alias("split"))
    shared = stored(named.join(inner.where("n > 1").drop("n"), "inner"), "shared-ranges")
    discard(named)
    whole = shared.where("outer is not null")
    groups = whole.groupBy("inner", "outer", "split").agg(n.alias("n"), F.min(F.struct("row", "start")).alias("one"))
    repeated = whole.join(groups.where("n > 1").select("inner", "outer"), ["inner", "outer"])
    repeated = repeated.select("row", "start", (F.col("start") + width - 1 + PASSAGE).alias("end"))
    ranges = groups.where("split").select("one.row", "one.start")
    return stored(repeated, "repeated-ranges"), ranges.union(shared.where("outer is null").select("row", "start"))


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """Byte ranges (row, start, end) covered by repeated passages in ``texts`` (row, text)."""
    named = stored(texts.select("row", "text").mapInArrow(_sample, _ROWS), "sampled-ranges")
    found, ranges = _settle(named, WIDTHS[0])
    for width, finer in zip(WIDTHS, WIDTHS[1:]):
        asked = ranges.groupBy("row").agg(F.collect_list("start").alias("starts"))
        parts = texts.select("row", "text").join(asked, "row").mapInArrow(_refine(width, finer), _ROWS)
        repeated, ranges = _settle(stored(parts, "refined-ranges"), finer)
        found = found.union(repeated)
    return found


def _cut(text: bytes, ranges: list[dict]) -> tuple[bytes, int, int]:
    kept, at, spans, removed = [], 0, 0, 0
    end = -1
    for found in sorted(ranges, key=lambda r: r["start"]):
        if found["start"] > end:
            if end >= 0:
                at = end
            kept.append(text[at : found["start"]])
            spans += 1
            removed += found["end"] - found["start"]
            end = found["end"]
        elif found["end"] > end:
            removed += found["end"] - end
            end = found["end"]
    kept.append(text[max(end, 0) :])
    return b"".join(kept), spans, removed


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with kept, n_bytes, n_removed and n_spans.

    ``kept`` holds the bytes of the text that no repeated passage of ``PASSAGE`` bytes covers,
    in order; ``n_spans`` counts the runs taken out.  Passages may overlap, lie in the same
    text, and are judged on the texts as given; they never cross from one text to the next.
    Repeated rows are copies of each other, a null text is empty, and columns named like the
    new ones are replaced.
    """
    rows = docs.drop("kept", "n_bytes", "n_removed", "n_spans", "row")
    texts = stored(rows.withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
    ranges = repeated_ranges(texts).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            found = [_cut(text, spans or []) for text, spans in zip(data, batch.column("ranges").to_pylist())]
            kept = {n: batch.column(n) for n in batch.schema.names if n not in ("row", "ranges")}
            yield pa.RecordBatch.from_pydict(
                kept
                | {
                    "kept": pa.array([f[0] for f in found], pa.binary()),
                    "n_bytes": pa.array(map(len, data), pa.int64()),
                    "n_removed": pa.array([f[2] for f in found], pa.int64()),
                    "n_spans": pa.array([f[1] for f in found], pa.int64()),
                }
            )

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return texts.join(ranges, "row", "left").mapInArrow(
        cut, f"{kept}, kept binary, n_bytes long, n_removed long, n_spans long"
    )


def passage_report(docs: DataFrame) -> DataFrame:
    """Bytes removed from every document and a digest of what is left."""
    return remove_repeated_passages(docs.select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
