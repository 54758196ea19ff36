"""Bloom filters of 64-bit names, built by Spark and small enough for every task to hold."""

from __future__ import annotations

import math
import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BITS_EACH = 24  # for every name
MOST_BLOCKS = 1 << 22  # of 64 bits: filters never take more than 32 MB, with more false hits instead
_PROBES = 4  # bits that a name sets, all in one block


def bloom_filters(names: DataFrame, counts: dict[int, int]) -> dict[int, np.ndarray]:
    """A filter for each ``shard`` of ``names`` (shard, name); ``counts`` has the shards' sizes."""
    share = min(BITS_EACH / 64, MOST_BLOCKS / 2 / max(sum(counts.values()), 1))
    sizes = {shard: 1 << max(0, math.ceil(math.log2(max(n, 1) * share))) for shard, n in counts.items()}
    filters = {shard: np.zeros(size, np.uint64) for shard, size in sizes.items()}
    if not filters:
        return filters
    size = F.create_map(*[F.lit(x).cast("long") for item in sizes.items() for x in item])[F.col("shard").cast("long")]
    block = F.shiftrightunsigned("name", 32).bitwiseAND(size - 1).alias("block")
    bits = F.lit(0).cast("long")
    for probe in range(_PROBES):
        place = F.shiftrightunsigned("name", 6 * probe).bitwiseAND(63).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    found = names.select("shard", block, bits.alias("bits")).groupBy("shard", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    shards, blocks, values = (found[c].to_numpy() for c in ("shard", "block", "bits"))
    for shard, held in filters.items():
        own = shards == shard
        held[blocks[own]] = values[own].view(np.uint64)
    return filters


def holds(held: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each name: true for all that are in it and for few others."""
    wanted = np.zeros(names.shape, np.uint64)
    for probe in range(_PROBES):
        wanted |= np.uint64(1) << ((names >> np.uint64(6 * probe)) & np.uint64(63))
    blocks = ((names >> np.uint64(32)) & np.uint64(len(held) - 1)).astype(np.int64)
    return held[blocks] & wanted == wanted
