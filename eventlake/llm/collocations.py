"""Phrases of two to five words that occur together far more often than their parts suggest.

Texts are read as walks through a weighted graph: an edge is one of the longest phrases, which
leads from its first words to its last.  Only edges are counted in the texts.  How often a
shorter phrase occurs follows from the flow through it: all edges that begin with it, and the
places where a piece of text ends behind it.  A phrase whose whole flow goes on along one edge
is part of a longer phrase and left out.  Words and pairs that are too rare for any result cut
the text like its punctuation does, so few edges are left to count.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.filters import bloom_filters, holds
from eventlake.llm.frames import stored
from eventlake.llm.text_batches import slices
from eventlake.llm.words import Words, mixed, words_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LONGEST = 5  # words of a phrase
LEAST_COUNT = 100
TOP = 2_000  # phrases reported for a language
SPACES, STOPS = b" \t", b".,;:!?\n\v\f\r"
COUNTED_BYTES = 4 << 20  # of text whose words a task sums up at a time
_EDGE = ", ".join(f"w{i} long" for i in range(LONGEST))


def _names(words: Words, languages: np.ndarray) -> np.ndarray:
    """The words' names, different for the same word in another language."""
    return mixed(words.name + languages.view(np.uint64)[words.text])


def _followed(words: Words) -> np.ndarray:
    """Whether each word has another one behind it in the same piece of text."""
    is_stop = np.zeros(256, bool)
    is_stop[list(STOPS)] = True
    stops = np.concatenate([[0], np.cumsum(is_stop[words.raw])])
    followed = np.zeros(len(words.name), bool)
    followed[:-1] = (words.text[1:] == words.text[:-1]) & (stops[words.begin[1:]] == stops[words.end[:-1]])
    return followed


def _pair_names(names: np.ndarray) -> np.ndarray:
    """The name of every word with the next one."""
    return mixed(names * np.uint64(3) + np.roll(names, -1))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, size=COUNTED_BYTES):
        words = words_of(batch.column("text"), SPACES + STOPS)
        names, first, n = np.unique(_names(words, batch.column("language").to_numpy()), return_index=True, return_counts=True)
        sizes = words.end[first] - words.begin[first]
        ends = np.cumsum(sizes)
        letters = words.raw[np.arange(sizes.sum()) + np.repeat(words.begin[first] - ends + sizes, sizes)]
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        spelled = pa.Array.from_buffers(pa.string(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        languages = batch.column("lang").take(pa.array(words.text[first]))
        yield pa.RecordBatch.from_arrays([languages, spelled, names.view(np.int64), n], ["lang", "word", "name", "n"])


def _frequent_walks(words: Words, names: np.ndarray, filters: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Whether each word and the next are both frequent, and the names of these pairs."""
    frequent = holds(filters[1], names)
    return _followed(words) & frequent & np.roll(frequent, -1), _pair_names(names)


def _count_pairs(filters: Callable[[], dict[int, np.ndarray]]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=COUNTED_BYTES):
            words = words_of(batch.column("text"), SPACES + STOPS)
            both, pairs = _frequent_walks(words, _names(words, batch.column("language").to_numpy()), filters())
            found, n = np.unique(pairs[both], return_counts=True)
            yield pa.RecordBatch.from_arrays([found.view(np.int64), n], ["name", "n"])

    return count


def _count_edges(filters: Callable[[], dict[int, np.ndarray]]):
    """The longest phrase from every word on, as the names of up to ``LONGEST`` words, then zeros."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=COUNTED_BYTES):
            words = words_of(batch.column("text"), SPACES + STOPS)
            names = _names(words, batch.column("language").to_numpy())
            both, pairs = _frequent_walks(words, names, filters())
            both &= holds(filters()[2], pairs)
            walk = np.flatnonzero(both)
            edges = np.zeros((len(walk), LONGEST), np.uint64)
            edges[:, 0] = names[walk]
            on = np.ones(len(walk), bool)
            for step in range(1, LONGEST):
                on[on] = both[walk[on] + step - 1]
                edges[on, step] = names[walk[on] + step]
            whole = np.zeros(len(walk), np.uint64)
            for step in range(LONGEST):
                whole = mixed(whole + edges[:, step])
            _, first, n = np.unique(whole, return_index=True, return_counts=True)
            columns = [edges[first, step].view(np.int64) for step in range(LONGEST)]
            yield pa.RecordBatch.from_arrays([*columns, n], [*[f"w{i}" for i in range(LONGEST)], "n"])

    return count


def _phrase_counts(edges: DataFrame) -> dict[int, DataFrame]:
    """(words, n) for every phrase length from two on, from the flow along the ``edges``."""
    words = F.filter(F.array(*[f"w{i}" for i in range(LONGEST)]), lambda w: w != 0)
    edges = stored(edges.select(words.alias("words"), "n"), "phrase-edges")
    counts, longer = {}, None
    for size in range(LONGEST, 1, -1):
        flow = edges.where(F.size("words") == size)
        if longer is not None:
            flow = flow.union(longer.select(F.slice("words", 1, size), "n"))
        longer = stored(flow.groupBy("words").agg(F.sum("n").alias("n")), f"phrases-of-{size}")
        counts[size] = longer.where(F.col("n") >= LEAST_COUNT)
    return counts


def _without_parts(counts: dict[int, DataFrame]) -> DataFrame:
    """The phrases that go on, or come from, more than one way: no longer one occurs as often."""
    result = counts[LONGEST]
    for size in range(2, LONGEST):
        parts = F.explode(F.array(F.slice("words", 1, size), F.slice("words", 2, size)))
        longer = counts[size + 1].select(parts.alias("words"), "n").groupBy("words").agg(F.max("n").alias("most"))
        alone = counts[size].join(longer, "words", "left").where(F.coalesce("most", F.lit(0)) < F.col("n"))
        result = result.union(alone.select("words", "n"))
    return result


def _score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """1000 * a * n / (left * right), rounded down; exact for counts of up to 17 digits."""
    wide = [c.cast("decimal(18,0)") for c in (a, n, left, right)]
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * wide[0] * wide[1], wide[2] * wide[3])


def find_collocations(docs: DataFrame) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score of each language's ``TOP`` strongest phrases.

    ``a`` counts the phrase, ``n`` all words of the language; ``l`` and ``r`` count the phrase's two
    parts where it is cut so that the score 1000 * a * n / (l * r) is lowest.  Phrases occur at
    least ``LEAST_COUNT`` times, never reach over punctuation or line ends, and are left out if a
    longer one with the same words occurs as often.  A-Z count as lower case.  A null ``lang``
    is ``und``, null texts have no words, repeated rows count each time, and other columns of
    ``docs`` are ignored.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language"), "text")
    found = texts.mapInArrow(_count_words, "lang string, word string, name long, n long")
    words = stored(found.groupBy("lang", "word", "name").agg(F.sum("n").alias("n")), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = stored(words.where(F.col("n") >= LEAST_COUNT), "frequent-words")

    filters = bloom_filters(frequent.select(F.lit(1).alias("shard"), "name"), {1: frequent.count()})
    context = docs.sparkSession.sparkContext
    known = context.broadcast(filters)
    counted = texts.select("language", "text").mapInArrow(_count_pairs(lambda: known.value), "name long, n long")
    pairs = stored(counted.groupBy("name").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT), "frequent-pairs")
    filters |= bloom_filters(pairs.select(F.lit(2).alias("shard"), "name"), {2: pairs.count()})
    both = context.broadcast(filters)
    edges = texts.select("language", "text").mapInArrow(_count_edges(lambda: both.value), f"{_EDGE}, n long")
    counts = _phrase_counts(edges.groupBy(*[f"w{i}" for i in range(LONGEST)]).agg(F.sum("n").alias("n")))

    phrases = stored(_without_parts(counts).withColumnRenamed("n", "a"), "phrases")
    parts = frequent.select(F.array("name").alias("part"), "n")
    for size in range(2, LONGEST):
        parts = parts.union(counts[size].select("words", "n"))
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")
    halves = phrases.select("words", "a", cut).select(
        "*",
        F.slice("words", F.lit(1), F.col("cut")).alias("left"),
        F.slice("words", F.col("cut") + 1, F.size("words")).alias("right"),
        F.col("words")[0].alias("name"),
    )
    sized = (
        halves.join(parts.select(F.col("part").alias("left"), F.col("n").alias("l")), "left")
        .join(parts.select(F.col("part").alias("right"), F.col("n").alias("r")), "right")
        .join(frequent.select("name", "lang"), "name")
        .join(totals, "lang")
    )
    score = _score(F.col("a"), F.col("total"), F.col("l"), F.col("r")).alias("score")
    lowest = F.min(F.struct(score, "cut", "l", "r")).alias("lowest")
    scored = stored(sized.groupBy("lang", "words", "a", "total").agg(lowest), "phrase-scores")
    spelled = scored.select("lang", "words", F.posexplode("words").alias("at", "name")).join(frequent.select("name", "word"), "name")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"])
    texts_of = spelled.groupBy("words").agg(F.array_join(in_order, " ").alias("phrase"))
    strongest = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    ranked = scored.join(texts_of, "words").withColumn("rank", F.row_number().over(strongest).cast("long"))
    return ranked.where(F.col("rank") <= TOP).select(
        "lang", "rank", "phrase", "a", "lowest.l", "lowest.r", F.col("total").alias("n"), "lowest.score"
    )
