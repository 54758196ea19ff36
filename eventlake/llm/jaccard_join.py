"""Joins documents whose sets of word shingles are nearly the same.

Two sets that are similar enough share one of their rarest shingles.  Sets that do are gathered
in tiles, one for each shingle and band of set sizes.  In a tile, bitmaps of the hashed sets
bound from above what two sets can have in common; only pairs that the bound lets through are
compared shingle by shingle.  Sets already known to be connected are not compared again, so a
large group of near copies costs no more than its members.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.components import connected_components
from eventlake.llm.filters import bloom_filters, holds
from eventlake.llm.frames import broadcast_if_small, discard, stored
from eventlake.llm.text_batches import joined, slices
from eventlake.llm.words import Words, mixed, sequence_names, words_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
SIMILARITY = 80  # per cent of the union that two linked sets have in common
COMMON_TEXTS = 20  # a shingle of more texts is looked at last
BITS_EACH = 8  # then few shingles that only one of two sets has go unseen
TILE_ROWS = 1_000  # a larger tile is cut into blocks of about this size, compared two by two
GROUP_ROWS = 10_000  # rows of small tiles that one task compares at a time
COMPARED_WORDS = 1 << 18  # of bitmaps, compared in one step
BROADCAST_ROWS = 1_000_000


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text in ascending order, and n + 1 offsets of the texts.

    A text of fewer words than a shingle has is one shingle; a text without words has none.
    """
    words: Words = words_of(texts)
    last = words.first[words.text + 1]
    names = sequence_names(words, SHINGLE_WORDS, last)
    at = np.arange(len(names))
    whole = (at + SHINGLE_WORDS <= last) | (at == words.first[words.text])
    names, text = names[whole], words.text[whole]
    offsets = np.searchsorted(text, np.arange(len(texts) + 1))
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        names[begin:end].sort()
    new = np.ones(len(names), bool)
    new[1:] = (names[1:] != names[:-1]) | (text[1:] != text[:-1])
    return names[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _early_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of every text that come in the first half of the order of names."""
    for batch in slices(batches):
        names = shingle_sets(batch.column("text"))[0]
        yield pa.RecordBatch.from_arrays([names[names < 1 << 63].view(np.int64)], ["name"])


def common_shingles(docs: DataFrame) -> np.ndarray:
    """A filter of the shingles that more than ``COMMON_TEXTS`` texts have.

    A set is found by its first shingles, so those in the second half of the order need not be
    counted.  The filter only decides in which order shingles are looked at; links never depend
    on it.
    """
    names = docs.select("text").mapInArrow(_early_shingles, "name long")
    common = names.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > COMMON_TEXTS)
    common = stored(common.select(F.lit(1).alias("shard"), "name"), "common-shingles")
    return bloom_filters(common, {1: common.count()})[1]


def _bitmap_bits(sizes: np.ndarray) -> np.ndarray:
    """Bits of a set's bitmap: a power of two, at least ``BITS_EACH`` for every shingle and 64."""
    return 1 << np.maximum(6, np.ceil(np.log2(np.maximum(sizes * BITS_EACH, 1))).astype(np.int64))


def _described(common: Broadcast):
    """doc_id, key, set (its name), n, rare (the shingles it is found by) and bits of every text."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            names, offsets = shingle_sets(batch.column("text"))
            n = np.diff(offsets)
            there = n > 0
            text = np.repeat(np.arange(len(n)), n)
            begin = np.repeat(offsets[:-1], n)
            late = holds(common.value, names)
            before = np.concatenate([[0], np.cumsum(late)])
            earlier = before[:-1] - before[begin]  # common shingles in front of each one
            rarer = np.arange(len(names)) - begin - earlier
            place = np.where(late, n[text] - (before[offsets[1:]] - before[offsets[:-1]])[text] + earlier, rarer)
            # Of two linked sets each has all but a fifth of its shingles in common with the other.
            wanted = n + (-n * SIMILARITY) // 100 + 1
            rare = place < wanted[text]
            sizes = _bitmap_bits(n)
            base = np.concatenate([[0], np.cumsum(sizes)])
            bits = np.zeros(base[-1], bool)
            bits[base[text] + (names & (sizes[text] - 1).astype(np.uint64)).astype(np.int64)] = True
            whole = np.zeros(len(n), np.uint64)
            whole[there] = np.add.reduceat(mixed(names), offsets[:-1][there]) if there.any() else 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("key"),
                    pa.array(mixed(whole + n.astype(np.uint64)).view(np.int64), mask=~there),
                    pa.array(n, pa.int64()),
                    pa.ListArray.from_arrays(
                        np.concatenate([[0], np.cumsum(np.bincount(text[rare], minlength=len(n)))]).astype(np.int32),
                        names[rare].view(np.int64),
                    ),
                    pa.Array.from_buffers(
                        pa.binary(),
                        len(n),
                        [None, pa.py_buffer((base // 8).astype(np.int32)), pa.py_buffer(np.packbits(bits, bitorder="little"))],
                    ),
                ],
                ["doc_id", "key", "set", "n", "rare", "bits"],
            )

    return describe


def most_similar(bits: pa.Array, n: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The similarity in per cent that the sets at ``left`` and at ``right`` have at most.

    A bit that only one bitmap has stands for a shingle that only its set has.  A bitmap twice
    as long as the other is folded to its length.
    """
    result = np.zeros(len(left))
    if not len(left):
        return result
    data, offsets = joined(bits)
    words, begin = data.view(np.uint64), offsets // 8
    length = np.diff(begin)
    shorter = np.minimum(length[left], length[right])
    fits = np.maximum(length[left], length[right]) <= 2 * shorter
    for size in np.unique(shorter[fits]).tolist():
        chosen = np.flatnonzero(fits & (shorter == size))
        for part in np.array_split(chosen, 1 + len(chosen) * size // COMPARED_WORDS):

            def folded(rows: np.ndarray) -> np.ndarray:
                low = words[begin[rows][:, None] + np.arange(size)]
                more = np.flatnonzero(length[rows] > size)
                low[more] |= words[begin[rows[more]][:, None] + size + np.arange(size)]
                return low

            a, b = folded(left[part]), folded(right[part])
            sizes = n[left[part]], n[right[part]]
            common = np.minimum(
                sizes[0] - np.bitwise_count(a & ~b).sum(1, np.int64), sizes[1] - np.bitwise_count(b & ~a).sum(1, np.int64)
            )
            result[part] = 100 * common / (sizes[0] + sizes[1] - common)
    return result


def _best_of_each(left: np.ndarray, right: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """Positions of the pairs with the highest bound for one of their sets."""
    order = np.argsort(-bound, kind="stable")
    return order[np.unique(np.concatenate([np.unique(side[order], return_index=True)[1] for side in (left, right)]))]


def _compare_tiles(best_only: bool):
    """Pairs of a group of tiles that may be linked and are not connected yet, each once.

    With ``best_only`` every set has its best partners alone, as many as there are in the group.
    """

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by([("tile", "ascending"), ("n", "ascending")])
        tile, n, component, named = (group[c].to_numpy() for c in ("tile", "n", "component", "set"))
        native, part, within = (group[c].to_numpy() for c in ("native", "part", "within"))
        bits = group["bits"].combine_chunks()
        bits = bits.chunk(0) if isinstance(bits, pa.ChunkedArray) else bits
        pairs, left, lag = [(named[:0], named[:0], np.zeros(0))], np.arange(len(tile)), 1
        while len(left := left[left + lag < len(tile)]):
            right = left + lag
            left = left[(tile[left] == tile[right]) & (100 * n[left] >= SIMILARITY * n[right])]
            right = left + lag
            new = (component[left] != component[right]) & (native[left] | native[right])
            new &= within[left] | (part[left] != part[right])
            a, b = left[new], right[new]
            bound = most_similar(bits, n, a, b)
            a, b, bound = (x[bound >= SIMILARITY] for x in (a, b, bound))
            pairs.append((np.minimum(named[a], named[b]), np.maximum(named[a], named[b]), bound))
            lag += 1
        a, b, bound = (np.concatenate(side) for side in zip(*pairs))
        if best_only:
            chosen = _best_of_each(a, b, bound)
            a, b = a[chosen], b[chosen]
        return pa.table({"a": a, "b": b}).group_by(["a", "b"], use_threads=False).aggregate([])

    return compare


def _band(n: Column) -> Column:
    """Linked sets lie in the same band of sizes or in neighbouring ones."""
    return F.floor(F.log(n) / math.log(100 / SIMILARITY) + 1e-9)


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()


def tile_members(sets: DataFrame) -> DataFrame:
    """(shingle, set, size, low, high) for the sets that share a rare shingle; of equal tiles one stays.

    ``size`` counts the tile's sets, ``low`` and ``high`` are its smallest and largest by name.
    """
    found = sets.select("set", F.explode("rare").alias("shingle")).repartition("shingle")
    name = F.xxhash64("set", F.lit(1))
    tiles = found.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor(name).alias("all"), F.min("set").alias("low"), F.max("set").alias("high")
    )
    tiles = tiles.where("size > 1").groupBy("size", "all", "low", "high").agg(F.min("shingle").alias("shingle"))
    return found.join(tiles.select("shingle", "size", "low", "high"), "shingle")


def _crossing_pairs(members: DataFrame, sets: DataFrame, groups: DataFrame, best_only: bool) -> DataFrame:
    """Pairs in the same tile that may be linked and belong to different ``groups``.

    In tiles of up to three sets, every pair holds the smallest or the largest, so they are done.
    """
    component = F.coalesce("component", "set").alias("component")
    known = sets.select("set", "n").join(groups.withColumnRenamed("node", "set"), "set", "left").select("set", "n", component)
    placed = members.where("size > 3").select("set", "shingle").join(known, "set")
    ends = F.min("component").alias("x"), F.max("component").alias("y")
    open_tiles = placed.groupBy("shingle").agg(*ends).where("x <> y").select("shingle")
    bands = F.array(*[F.struct((_band(F.col("n")) + up).alias("band"), F.lit(up == 0).alias("native")) for up in (0, 1)])
    banded = stored(placed.join(open_tiles, "shingle").select("*", F.inline(bands)), "banded-tiles")
    sizes = banded.groupBy("shingle", "band").agg(F.count(F.lit(1)).alias("size"), *ends, F.bool_or("native").alias("own"))
    sizes = sizes.where("x <> y and own").select("shingle", "band", F.ceil(F.col("size") / TILE_ROWS).alias("blocks"))
    part = F.pmod(F.xxhash64("set", F.lit(2)), F.col("blocks"))
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    tile = F.xxhash64("shingle", "band", F.least("part", "other"), F.greatest("part", "other"))
    gathered = F.pmod("tile", F.lit(banded.count() // GROUP_ROWS + 1))
    dealt = banded.join(sizes, ["shingle", "band"]).withColumn("part", part).select("*", others).withColumn("tile", tile)
    dealt = dealt.select(
        "tile",
        "set",
        "n",
        "component",
        "native",
        "part",
        (F.col("part") == F.col("other")).alias("within"),
        F.when(F.col("blocks") == 1, gathered).otherwise(F.col("tile")).alias("group"),
    )
    compared = dealt.join(sets.select("set", "bits"), "set").groupBy("group")
    return _ordered(compared.applyInArrow(_compare_tiles(best_only), "a long, b long"))


def _allowed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        half = np.arange(batch.num_rows)
        bits = pa.concat_arrays([batch.column("bits_a"), batch.column("bits_b")])
        n = np.concatenate([batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy()])
        bound = most_similar(bits, n, half, half + batch.num_rows)
        yield batch.select(["a", "b"]).filter(pa.array(bound >= SIMILARITY))


def _set_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        names, offsets = shingle_sets(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("set"), pa.ListArray.from_arrays(offsets.astype(np.int32), names.view(np.int64))], ["set", "items"]
        )


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose sorted lists have enough in common."""
    for batch in batches:
        linked = []
        for a, b in zip(batch.column("items_a"), batch.column("items_b")):
            merged = np.concatenate([a.values.to_numpy(), b.values.to_numpy()])
            merged.sort(kind="stable")  # merges the two runs
            common = int(np.count_nonzero(merged[1:] == merged[:-1]))
            linked.append(100 * common >= SIMILARITY * (len(merged) - common))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs of sets that are linked, by their shingles in one of the ``docs`` with each set."""
    pairs = stored(pairs, "set-pairs")
    asked = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
    asked = stored(sets.join(asked, "set").select("set", "key"), "asked-sets")
    texts = docs.select(F.xxhash64("text").alias("key"), "text").join(broadcast_if_small(asked, BROADCAST_ROWS), "key")
    lists = texts.select("set", "text").mapInArrow(_set_lists, "set long, items array<long>")
    lists = stored(lists.groupBy("set").agg(F.first("items").alias("items")), "shingle-lists")
    a, b = (lists.select(F.col("set").alias(side), F.col("items").alias(f"items_{side}")) for side in "ab")
    links = stored(pairs.join(b, "b").join(a, "a").select("a", "b", "items_a", "items_b").mapInArrow(_similar, "a long, b long"), "set-links")
    discard(lists)
    return links


def _links_to_ends(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of every set with the smallest and the largest set of each of its tiles, if they may be linked."""
    pairs = _ordered(members.select(F.col("set").alias("a"), F.explode(F.array("low", "high")).alias("b")))
    a, b = (sets.select(F.col("set").alias(s), F.col("n").alias(f"n_{s}"), F.col("bits").alias(f"bits_{s}")) for s in "ab")
    sizes = 100 * F.least("n_a", "n_b") >= SIMILARITY * F.greatest("n_a", "n_b")
    return pairs.join(a, "a").join(b, "b").where(sizes).mapInArrow(_allowed, "a long, b long")


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text).

    Two documents are linked if their sets of distinct shingles have at least ``SIMILARITY`` per
    cent of their union in common, and ``component_id`` is the smallest doc_id reachable over
    links.  Texts with equal sets are one set from the start.  Null texts and texts without
    words have no shingles and are linked with nothing.  Repeated rows are kept, a null doc_id
    names a component only if it has no other, and other columns of ``docs`` are ignored.
    Shingles are compared by 64-bit names.
    """
    columns = docs.select("doc_id", F.xxhash64("text").alias("key"), "text")
    kind = dict(columns.dtypes)["doc_id"]
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))
    described = columns.mapInArrow(
        _described(common), f"doc_id {kind}, key long, set long, n long, rare array<long>, bits binary"
    )
    described = stored(described, "described-texts")
    rows = stored(described.select("doc_id", "set", "n"), "shingle-counts")
    one = [F.first(c).alias(c) for c in ("n", "rare", "bits")]
    sets = described.where("set is not null").groupBy("set").agg(*one, F.min("key").alias("key"), F.min("doc_id").alias("first_id"))
    sets = stored(sets, "shingle-sets")
    discard(described)

    members = stored(tile_members(sets), "set-tiles")
    links = _verified(_links_to_ends(members, sets), sets, docs)
    groups = connected_components(links)
    for best_only in (True, False):  # the first connects most of what is left, so few pairs remain for the second
        links = links.union(_verified(_crossing_pairs(members, sets, groups, best_only), sets, docs))
        groups = connected_components(links)

    named = sets.select("set", "first_id").join(groups.withColumnRenamed("node", "set"), "set", "left")
    named = named.withColumn("component", F.coalesce("component", "set"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("smallest"))
    components = named.join(smallest, "component").select("set", "smallest")
    component = F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("smallest"))
    return rows.join(components, "set", "left").select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
