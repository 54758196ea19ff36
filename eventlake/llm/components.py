"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.frames import stored


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node around it.

    With ``larger_only`` only larger neighbours move; otherwise only smaller ones and the node
    itself do.  Both keep the graph connected as it was.
    """
    if larger_only:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        moved = both.where("b > a").join(smallest, "a").select(F.col("low").alias("a"), "b")
    else:
        smallest = links.groupBy("b").agg(F.min("a").alias("low"))
        moved = links.join(smallest, "b")
        moved = moved.select(F.col("low").alias("a"), F.col("a").alias("b")).union(
            smallest.select(F.col("low").alias("a"), "b")
        )
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest member, for every node in ``links`` (a, b).

    Larger and smaller neighbours are moved in turn until the links are stars around the
    smallest nodes, which takes about as many rounds as the logarithm of the largest
    component.  Every round is written to the shared folder.
    """
    ordered = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b")
    current = stored(ordered.distinct(), "links")
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        current = stored(_towards_smallest(_towards_smallest(current, True), False), "links")
    stars = current.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return stars.union(current.select("a", "a").distinct())
