"""SimHash fingerprints of documents and the groups that nearly equal fingerprints form.

Fingerprints are cut into a ring of eight segments.  If two of them differ in few bits, then
from some segment on, every run of consecutive segments stays within its share of those bits.
The segments that such a run must have in common make join keys of half the fingerprint, so
candidates are few, and the same rule prunes them before all bits are compared.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.components import connected_components
from eventlake.llm.frames import stored
from eventlake.llm.text_batches import slices, text_bytes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENTS, SEGMENT_BITS = 8, 8
CHAIN = 5  # segments of a chain that join keys are built from
PAIRED_BUCKET = 256  # larger buckets are linked through common neighbours instead of pairs
SEED = 42
_LANES = np.uint64(0x0101010101010101)


def _bit_sums(hashes: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each of the 64 bits is set in every document's hashes.

    Eight counters of a byte each are added up in one 64-bit number, for up to 255 hashes.
    """
    blocks = -(-counts // 255)
    first = np.repeat(starts, blocks) + 255 * (np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks))
    sums = np.empty((len(first), 64), np.int64)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, first)
        sums[:, bit::8] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8)
    return np.add.reduceat(sums, np.cumsum(blocks) - blocks, axis=0)


def text_fingerprints(texts: list[bytes], words: int) -> np.ndarray:
    """A 64-bit fingerprint per text from its shingles of ``words`` words; zero without words."""
    hashes, counts = [], []
    for text in texts:
        parts = text.lower().split()
        line = b" ".join(parts)
        ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
        begins = (ends - ends[:1] if len(ends) == 0 else np.concatenate([[0], ends[:-1]])).tolist()
        if len(parts) > words:
            spans = zip(begins, (ends[words - 1 :] - 1).tolist())
            hashes += [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans]
            counts.append(len(parts) - words + 1)
        else:
            hashes += [xxhash.xxh64_intdigest(line, SEED)] if parts else []
            counts.append(min(len(parts), 1))
    prints, numbers = np.zeros(len(texts), np.uint64), np.array(counts, np.int64)
    filled = np.flatnonzero(numbers)
    if len(filled):
        numbers = numbers[filled]
        sums = _bit_sums(np.array(hashes, np.uint64), np.cumsum(numbers) - numbers, numbers)
        majority = 2 * sums > numbers[:, None]
        prints[filled] = np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()
    return prints


def fingerprint_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (64 bits as a signed number) of every row of ``docs``."""

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = text_fingerprints(text_bytes(batch.column("text")), shingle_words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"]
            )

    columns = docs.select("doc_id", "text")
    return columns.mapInArrow(fingerprints, f"doc_id {dict(columns.dtypes)['doc_id']}, fingerprint long")


def chain_keys(max_bits: int) -> list[tuple[int, tuple[int, ...]]]:
    """Start of each chain with the segments that two near fingerprints share there.

    A chain of ``l`` segments may hold ``max_bits * l // SEGMENTS`` differing bits.  For every
    way to place them in the first ``CHAIN`` segments, the untouched segments make a key.
    """
    quota = [max_bits * length // SEGMENTS for length in range(1, CHAIN + 1)]
    fits = [
        set(touched)
        for size in range(quota[-1] + 1)
        for touched in combinations(range(CHAIN), size)
        if all(sum(t < length for t in touched) <= quota[length - 1] for length in range(1, CHAIN + 1))
    ]
    largest = [t for t in fits if not any(t < other for other in fits)]
    return [
        (start, tuple((start + i) % SEGMENTS for i in range(CHAIN) if i not in touched))
        for start in range(SEGMENTS)
        for touched in largest
    ]


def _segment(fingerprint: Column, number: int) -> Column:
    return F.shiftrightunsigned(fingerprint, number * SEGMENT_BITS).bitwiseAND((1 << SEGMENT_BITS) - 1)


def _keyed(prints: DataFrame, keys: list[tuple[int, tuple[int, ...]]]) -> DataFrame:
    """A row per fingerprint and key: ``start``, ``key`` and the fingerprint."""
    values = []
    for number, (start, segments) in enumerate(keys):
        key = F.lit(number).cast("long")
        for segment in segments:
            key = F.shiftleft(key, SEGMENT_BITS) + _segment(F.col("fingerprint"), segment)
        values.append(F.struct(F.lit(start).alias("start"), key.alias("key")))
    return prints.select("fingerprint", F.inline(F.array(*values)))


def _chain_holds(difference: Column, start: Column, max_bits: int) -> Column:
    """Whether each run of segments from ``start`` on stays within its share of the bits."""
    turned = F.expr(f"shiftrightunsigned(__xor, start * {SEGMENT_BITS}) | (__xor << (64 - start * {SEGMENT_BITS}))")
    turned = F.when(start == 0, difference).otherwise(turned)
    holds = F.lit(True)
    for length in range(1, SEGMENTS):
        part = turned.bitwiseAND((1 << (length * SEGMENT_BITS)) - 1)
        holds = holds & (F.bit_count(part) <= max_bits * length // SEGMENTS)
    return holds


def _links_in_pairs(keyed: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints that share a key."""
    other = keyed.select("key", F.col("fingerprint").alias("b"))
    pairs = keyed.withColumnRenamed("fingerprint", "a").join(other.hint("merge"), "key").where("a < b")
    pairs = pairs.withColumn("__xor", F.col("a").bitwiseXOR(F.col("b")))
    near = _chain_holds(F.col("__xor"), F.col("start"), max_bits) & (F.bit_count("__xor") <= max_bits)
    return pairs.where(near).select("a", "b")


def _links_in_crowds(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect the same fingerprints as all pairs would, a fixed number for each.

    Two fingerprints within ``max_bits`` meet in a value that is at most ``near`` bits from one
    and ``far`` from the other.  All that meet there are linked to its smallest near one.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2

    def flips(size: int) -> list[int]:
        masks = [sum(1 << b for b in bits) for k in range(size + 1) for bits in combinations(range(64), k)]
        return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]

    def meeting(masks: list[int]) -> DataFrame:
        mask = F.explode(F.lit(masks).cast("array<long>")).alias("__mask")
        rows = prints.select("fingerprint", mask)
        return rows.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("__mask")).alias("value"))

    centres = meeting(flips(near)).groupBy("value").agg(F.min("fingerprint").alias("a"))
    return (
        meeting(flips(far))
        .join(centres.hint("merge"), "value")
        .where("a <> fingerprint")
        .select("a", F.col("fingerprint").alias("b"))
        .distinct()
    )


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, paired_bucket: int = PAIRED_BUCKET) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` holds each fingerprint once.  Keys shared by up to ``paired_bucket``
    fingerprints are resolved in pairs; the members of larger ones are linked through common
    neighbours, whose number doesn't depend on how many share the key.

    Joins on keys are merge joins: there are many times more keys than the size of ``prints`` lets
    Spark expect, and it would gather them in the driver to broadcast them.
    """
    keyed = _keyed(prints, chain_keys(max_bits))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("__size")).where("__size > 1")
    shared = stored(keyed.join(sizes.hint("merge"), "key"), "fingerprint-keys")
    pairs = _links_in_pairs(shared.where(F.col("__size") <= paired_bucket).drop("__size"), max_bits)
    crowded = shared.where(F.col("__size") > paired_bucket).select("fingerprint").distinct()
    return pairs.union(_links_in_crowds(crowded, max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over fingerprints that differ in at most
    ``max_bits`` bits.  Null texts and texts without words share the fingerprint zero, repeated
    rows are kept, null doc_ids never name a component unless it has no other, and other
    columns of ``docs`` are ignored.
    """
    documents = stored(fingerprint_documents(docs, shingle_words), "fingerprints")
    prints = documents.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = link_fingerprints(prints.select("fingerprint"), max_bits)
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    named = prints.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    components = named.join(smallest, "component").select("fingerprint", "component_id")
    return documents.join(components, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
