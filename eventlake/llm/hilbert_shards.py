"""Shards of equal row counts cut along a Hilbert curve through the documents' metadata.

Neighbours on the curve have similar metadata in every dimension, so a shard covers a small
box of each of them and a reader that filters on any dimension skips most files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from eventlake.llm.frames import discard, stored

# Sub-cells spread the rows of a crowded curve position over tasks.
SUB_CELLS = 256


def hilbert_positions(dimensions: int, bits: int) -> list[int]:
    """Curve position of every cell of a grid, by row-major cell number.

    The curve starts as one point and is refined bit by bit: each position is split into
    ``2**dimensions`` children visited in Gray-code order, rotated and reflected so that
    consecutive children touch.
    """
    size = 1 << dimensions
    mask = size - 1

    def rotate(x: int, by: int) -> int:
        by %= dimensions
        return ((x << by) | (x >> (dimensions - by))) & mask

    table = [0] * (1 << (dimensions * bits))
    frontier = [([0] * dimensions, 0, 0)]  # corner coordinates, entry corner, direction
    for _ in range(bits):
        refined = []
        for corner, entry, direction in frontier:
            for step in range(size):
                child = rotate(step ^ (step >> 1), direction + 1) ^ entry
                even = max(step - 1, 0) & ~1
                start = even ^ (even >> 1)
                odd = (step - 1) | 1 if step else 0
                turn = (~odd & (odd + 1)).bit_length() - 1 if step else 0
                refined.append(
                    (
                        [2 * c + (child >> d & 1) for d, c in enumerate(corner)],
                        entry ^ rotate(start, direction + 1),
                        (direction + turn % dimensions + 1) % dimensions,
                    )
                )
        frontier = refined
    for position, (corner, _, _) in enumerate(frontier):
        cell = 0
        for coordinate in corner:
            cell = (cell << bits) | coordinate
        table[cell] = position
    return table


def _text_edges(values: DataFrame, shares: list[float]) -> list[str | None]:
    """Texts at the given shares of ``values`` (value) in their order; nulls do not count.

    Distinct texts are counted and dealt into ranges; only the ranges' totals are summed up in
    one task.
    """
    counts = values.where("value is not null").groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    dealt = stored(counts.repartitionByRange("value").withColumn("part", F.spark_partition_id()), "distinct-texts")
    totals = dealt.groupBy("part").agg(F.sum("n").alias("total"))
    earlier = F.sum("total").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1))
    totals = totals.select("part", F.coalesce(earlier, F.lit(0)).alias("before"), F.sum("total").over(W.partitionBy()).alias("rows"))
    reached = F.col("before") + F.sum("n").over(W.partitionBy("part").orderBy("value"))
    ranked = dealt.join(F.broadcast(totals), "part").withColumn("reached", reached)
    edges = ranked.agg(*[F.min(F.when(F.col("reached") >= F.col("rows") * share, F.col("value"))) for share in shares]).first()
    discard(dealt)
    return list(edges)


def curve_position(docs: DataFrame, dimensions: dict[str, Column], bits: int = 4) -> Column:
    """Hilbert position of each row of ``docs`` over the given dimensions.

    Every dimension is cut at its own quantiles into ``2**bits`` bins (``2**bits - 1`` values per
    dimension reach the driver); texts are compared whole, and nulls go to the first bin.
    """
    values = docs.select(*[c.alias(name) for name, c in dimensions.items()])
    texts = [name for name, dtype in values.dtypes if dtype == "string"]
    keys = {name: c if name in texts else c.cast("double") for name, c in dimensions.items()}
    shares = [i / 2**bits for i in range(1, 2**bits)]
    edges = {name: _text_edges(values.select(F.col(name).alias("value")), shares) for name in texts}
    numbers = [F.percentile_approx(key, shares, 1000).alias(name) for name, key in keys.items() if name not in texts]
    if numbers:
        edges |= docs.agg(*numbers).first().asDict()
    cell = F.lit(0)
    for name, key in keys.items():
        above = [(key > F.lit(edge)).cast("int") for edge in edges[name] or [] if edge is not None]
        coordinate = F.coalesce(sum(above[1:], above[0]), F.lit(0)) if above else F.lit(0)
        cell = cell * F.lit(2**bits) + coordinate
    return F.get(F.lit(hilbert_positions(len(keys), bits)), cell)


def hilbert_shards(
    docs: DataFrame,
    dimensions: dict[str, Column],
    n_shards: int = 16,
    spread: str = "doc_id",
    bits: int = 4,
) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, the row's place inside its shard.

    Rows are numbered along the curve and the numbering is cut into ``n_shards`` runs, so row
    counts differ by at most one.  Numbering adds each sub-cell's own row numbers to the count
    of rows before it; only counts of sub-cells (at most ``2**(bits*dimensions) * SUB_CELLS``)
    are summed up along the curve and broadcast.  Whole rows move once, to partitions that
    follow the curve.  Repeated rows are numbered one by one, rows with a null ``spread`` key or
    null metadata are kept, an empty table gives no rows, and columns of ``docs`` named
    ``shard`` or ``slot`` are replaced.
    """
    sub = F.pmod(F.xxhash64(F.col(spread)), F.lit(SUB_CELLS)).cast("int")
    place = curve_position(docs, dimensions, bits) * SUB_CELLS + sub
    keyed = docs.drop("shard", "slot").withColumn("__place", place)
    counts = keyed.groupBy("__place").agg(F.count(F.lit(1)).alias("__n"))
    counts = counts.withColumn("__cell", F.expr(f"__place div {SUB_CELLS}"))
    inside = W.partitionBy("__cell").orderBy("__place").rowsBetween(W.unboundedPreceding, -1)
    cells = counts.groupBy("__cell").agg(F.sum("__n").alias("__total"))
    along = W.orderBy("__cell").rowsBetween(W.unboundedPreceding, -1)
    cells = cells.select(
        "__cell",
        F.coalesce(F.sum("__total").over(along), F.lit(0)).alias("__cells_before"),
        F.sum("__total").over(W.partitionBy()).alias("__rows"),
    )
    starts = counts.withColumn("__subs_before", F.coalesce(F.sum("__n").over(inside), F.lit(0))).join(cells, "__cell")
    starts = starts.select("__place", (F.col("__cells_before") + F.col("__subs_before")).alias("__before"), "__rows")
    number = F.row_number().over(W.partitionBy("__place").orderBy(spread)) - 1
    return (
        keyed.repartitionByRange("__place")
        .withColumn("__number", number)
        .join(F.broadcast(starts), "__place")
        .withColumn("__rank", F.col("__before") + F.col("__number"))
        .withColumn("shard", F.expr(f"int(__rank * {n_shards} div __rows)"))
        .withColumn("slot", F.expr(f"__rank - (shard * __rows + {n_shards - 1}) div {n_shards}"))
        .drop("__place", "__number", "__before", "__rows", "__rank")
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write every shard of ``hilbert_shards`` to its own folder under ``path`` and read them back.

    Rows are in slot order; a large shard has several files, each a run of the curve.
    """
    ordered = sharded.sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def document_size() -> Column:
    """UTF-8 bytes of the text (none for null) plus one."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def shard_documents(docs: DataFrame, path: str, n_shards: int = 16) -> DataFrame:
    """Write whole documents to shards by language, source and size; lists what the files hold.

    The files have the size as a column too, in place of any of that name, so readers can skip
    files by it.
    """
    sized = docs.withColumn("size", document_size())
    dimensions = {name: F.col(name) for name in ("lang", "source", "size")}
    return write_shards(hilbert_shards(sized, dimensions, n_shards), path).select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "lang",
        "source",
    )
