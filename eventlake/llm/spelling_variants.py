"""Groups words that differ by one character and finds the usual spelling of rare ones.

All strings one edit away from a word are generated where the word is, and looked up in Bloom
filters of the vocabulary, one for each word length, that every task holds.  Only strings that a
filter lets through are shuffled, to a join with the vocabulary that is exact.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.filters import bloom_filters, holds
from eventlake.llm.frames import lower_ascii, stored
from eventlake.llm.words import mixed

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_LETTERS = "[^A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 7  # of the words compared
LEAST_COUNT = 2
RATIO = 10  # times as often as a word another spelling must occur to be its form
_BASE = 0xD6E8FEB86659FD93


def document_words(docs: DataFrame) -> DataFrame:
    """doc_id and word, a row for every run of letters in the texts, with A-Z in lower case."""
    runs = F.explode(F.split("text", NO_LETTERS))
    return docs.select("doc_id", runs.alias("word")).where("word <> ''").withColumn("word", lower_ascii(F.col("word")))


def _powers(size: int) -> np.ndarray:
    powers = np.full(size, _BASE, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _codes(words: list[str]) -> np.ndarray:
    """A row of code points for every word; all words have the same length."""
    return np.array(words).view(np.uint32).reshape(len(words), -1).astype(np.uint64)


def _by_length(batch: pa.RecordBatch) -> Iterator[list[str]]:
    words = sorted(batch.column("word").to_pylist(), key=len)
    begin = 0
    while begin < len(words):
        end = begin
        size = len(words[begin])
        while end < len(words) and len(words[end]) == size and (end - begin) * size < 1 << 17:
            end += 1
        yield words[begin:end]
        begin = end


def vocabulary_filters(vocabulary: DataFrame) -> dict[int, np.ndarray]:
    """A Bloom filter of the words of every length."""
    lengths = vocabulary.groupBy(F.length("word").alias("length")).agg(F.count(F.lit(1)).alias("n")).collect()

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in _by_length(batch):
                codes = _codes(words)
                names = mixed((mixed(codes) * _powers(codes.shape[1])).sum(1, np.uint64))
                yield pa.RecordBatch.from_arrays([np.full(len(words), codes.shape[1]), names.view(np.int64)], ["shard", "name"])

    names = vocabulary.select("word").mapInArrow(name, "shard long, name long")
    return bloom_filters(names, {r.length: r.n for r in lengths})


def _edits(filters: dict[int, np.ndarray], letters: np.ndarray, words: list[str]) -> Iterator[tuple[str, str]]:
    """Each word with every string one deletion or one later letter away that a filter holds.

    Insertions are the deletions of the other word, and earlier letters are later ones there.
    """
    codes = _codes(words)
    size = codes.shape[1]
    powers, values, letter_values = _powers(size), mixed(codes), mixed(letters)
    parts = values * powers
    upto = np.cumsum(parts, axis=1, dtype=np.uint64)
    whole, back = upto[:, -1], np.uint64(pow(_BASE, -1, 1 << 64))

    def held(sums: np.ndarray, length: int) -> np.ndarray:
        return np.flatnonzero(holds(filters[length], mixed(sums)))

    for at in range(size):
        if size - 1 in filters:
            rows = np.flatnonzero(codes[:, at] != codes[:, at - 1]) if at else np.arange(len(words))
            names = upto[rows, at] - parts[rows, at] + (whole[rows] - upto[rows, at]) * back
            for row in rows[held(names, size - 1)].tolist():
                yield words[row], words[row][:at] + words[row][at + 1 :]
        rows, letter = np.nonzero(letters[None, :] > codes[:, at, None])
        hits = held(whole[rows] + (letter_values[letter] - values[rows, at]) * powers[at], size)
        for row, code in zip(rows[hits].tolist(), letters[letter[hits]].tolist()):
            yield words[row], words[row][:at] + chr(code) + words[row][at + 1 :]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n) for every two words of ``vocabulary`` (word, n) that are one edit apart."""
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).distinct().where("letter <> ''")
    codes = np.array(sorted(ord(r.letter) for r in letters.collect()), np.uint64)
    filters = vocabulary.sparkSession.sparkContext.broadcast(vocabulary_filters(vocabulary))

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in _by_length(batch):
                found = list(_edits(filters.value, codes, words))
                sides = zip(*found) if found else ([], [])
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.string()) for side in sides], ["word", "near"])

    candidates = vocabulary.select("word").mapInArrow(generate, "word string, near string")
    known = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = candidates.join(known, "near").join(vocabulary, "word")
    both = F.array(
        F.struct("word", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last form that each word of ``forms`` (word, form) leads to."""
    current = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        above = current.select(F.col("word").alias("root"), F.col("root").alias("above"))
        if not current.join(above, "root", "left_semi").take(1):
            return current
        following = current.join(above, "root", "left").select("word", F.coalesce("above", "root").alias("root"))
        current = stored(following, "spelling-roots")


def group_spellings(words: DataFrame) -> DataFrame:
    """word, form, root, n, n_near and form_n of the different words in ``words`` (word).

    Compared are words of at least ``LEAST_LENGTH`` characters that occur ``LEAST_COUNT`` times or
    more.  ``n_near`` counts those one inserted, deleted or replaced character away.  ``form`` is
    the most frequent of them (the first in order if several are), if it occurs at least
    ``RATIO`` times as often as the word, and ``root`` is where the forms lead in the end: the
    word itself without a form.  Null words are ignored, as are other columns.
    """
    counted = words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= LEAST_COUNT), "vocabulary")
    usual = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("usual")
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), usual)
    described = vocabulary.join(near, "word", "left")
    form_n = -F.col("usual.rank")
    frequent = form_n >= RATIO * F.col("n")
    described = stored(
        described.select(
            "word",
            F.when(frequent, F.col("usual.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(frequent, form_n).alias("form_n"),
        ),
        "spellings",
    )
    roots = _roots(described.where("form is not null"))
    root = F.coalesce("root", "word").alias("root")
    return described.join(roots, "word", "left").select("word", "form", root, "n", "n_near", "form_n")
