"""Benchmark passages found inside documents, word for word.

Every item is cut into windows of consecutive words.  A window can only occur where its rarest
word does, so documents are joined on that word alone; whether the window fits there and all its
words agree is checked on the few places found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventlake.llm.frames import broadcast_if_small, lower_ascii, stored

WINDOW_WORDS = 10
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BROADCAST_WINDOWS = 100_000  # about 20 MB


def text_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def item_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of the items: ``window`` (array of words) and ``items``, their ids.

    An item shorter than a window is one window; an item without words has none.
    """
    words = benchmark.select(F.col("item_id").cast("string").alias("item"), text_words(F.col("text")).alias("words"))
    length = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    placed = words.where(F.size("words") > 0).select("item", "words", length.alias("length"), F.explode(starts).alias("at"))
    windows = placed.select("item", F.slice("words", F.col("at"), F.col("length")).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item").alias("items"))


def _rarest_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """``windows`` with ``token``, the word rarest in ``docs``, and its ``offset`` in the window."""
    placed = windows.select("window", F.posexplode("window").alias("offset", "token"))
    vocabulary = stored(placed.select("token").distinct(), "benchmark-words")
    tokens = docs.select(F.explode(text_words(F.col("text"))).alias("token"))
    counts = tokens.join(broadcast_if_small(vocabulary, BROADCAST_WINDOWS), "token").groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    ranked = placed.join(counts, "token", "left").groupBy("window")
    rarest = ranked.agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "token", "offset")).alias("r"))
    return windows.join(rarest, "window").select("window", "items", "r.token", "r.offset")


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with n_words, n_hit and items.

    ``n_hit`` counts the words inside occurrences of an item's window and ``items`` lists the
    ids of the items that occur.  Rows with null or empty text have no words and no hits,
    repeated rows get the same result each, and columns named like the new ones are replaced.
    """
    rows = docs.drop("n_words", "n_hit", "items").withColumns(
        {"__key": F.xxhash64("doc_id", "text"), "__text": F.hash("text", "doc_id")}
    )
    windows = stored(_rarest_words(item_windows(benchmark), docs), "benchmark-windows")
    reach = WINDOW_WORDS - 1
    words = rows.select("__key", "__text", text_words(F.col("text")).alias("words"))
    places = words.select("__key", "__text", "words", F.posexplode("words").alias("at", "token"))
    # The words around the place are all that a shuffled join would have to carry.
    before = F.least(F.col("at"), F.lit(reach))
    around = F.slice("words", F.col("at") - before + 1, before + WINDOW_WORDS)
    places = places.select("__key", "__text", "at", "token", before.alias("before"), around.alias("around"))
    found = places.join(broadcast_if_small(windows, BROADCAST_WINDOWS), "token").where(
        (F.col("before") >= F.col("offset"))
        & (F.size("around") >= F.col("before") - F.col("offset") + F.size("window"))
    )
    same = F.slice("around", F.col("before") - F.col("offset") + 1, F.size("window")) == F.col("window")
    start = (F.col("at") - F.col("offset")).alias("start")
    hits = found.where(same).select("__key", "__text", start, F.size("window").alias("length"), "items").distinct()
    earlier = W.partitionBy("__key", "__text").orderBy("start", "length").rowsBetween(W.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    new = end - F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0)))
    per_text = (
        hits.withColumn("__new", F.greatest(new, F.lit(0)))
        .groupBy("__key", "__text")
        .agg(F.sum("__new").alias("n_hit"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    )
    counted = rows.withColumn("n_words", F.size(text_words(F.col("text"))).cast("long"))
    return (
        counted.join(per_text, ["__key", "__text"], "left")
        .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0).cast("long")), "items": F.coalesce("items", F.array().cast("array<string>"))})
        .drop("__key", "__text")
    )


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words, hits and a digest of the matching items for every document."""
    found = find_benchmark_text(docs.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
