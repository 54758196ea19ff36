"""Quality rules for documents: length and repetition first, then how the text is made up.

A document's mix of character classes and of common words is compared with the usual mix of its
language, the median share of each; the Jensen-Shannon distance says how far it is from it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.frames import stored
from eventlake.llm.text_batches import joined, slices, text_bytes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Frequent words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to a in is that was for on are with as at be this from "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine "
    "de la le et les est en que du un pour dans qui par sur pas au une "
    "el y los se por las con para su lo como más del al es no"
).split()

LETTER, CAPITAL, DIGIT, SPACE, SYMBOL, MARK, OTHER, CONTINUED = range(8)
WINDOW = 8  # words in a repeated passage
MIN_WORDS = 20  # shorter documents fail
MAX_REPEATED = 30  # per cent of the words
MIN_COMPARED = 50  # words a document needs before its mix is judged
MAX_CLASS_DISTANCE = 0.21
MAX_WORD_DISTANCE = 0.5

FEATURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "char_classes array<long>, common_words array<long>"
)


def _byte_classes() -> np.ndarray:
    table = np.full(256, MARK, np.uint8)
    for values, kind in (
        (b"abcdefghijklmnopqrstuvwxyz", LETTER),
        (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", CAPITAL),
        (b"0123456789", DIGIT),
        (b" \t\n\v\f\r", SPACE),
        (b"#*$%&|<>", SYMBOL),
        (range(0x80, 0xC0), CONTINUED),
        (range(0xC0, 0x100), OTHER),
    ):
        table[list(values)] = kind
    return table


def _common_hashes() -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the common words as they stand in text, sorted, with each word's number."""
    forms = {}
    for number, word in enumerate(dict.fromkeys(COMMON_WORDS)):
        for form in (word, word.capitalize()):
            forms |= {hash((form + mark).encode()): number for mark in ("", ".", ",")}
    keys = np.array(sorted(forms), np.int64)
    return keys, np.array([forms[k] for k in keys.tolist()], np.int64)


def repeated_words(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Words per document inside windows that the document holds twice or more.

    ``words`` are the word hashes of all documents in a row, ``starts`` the n + 1 offsets.
    """
    n, counts = len(words), np.diff(starts)
    if n < WINDOW:
        return np.zeros(len(counts), np.int64)
    owner = np.repeat(np.arange(len(counts), dtype=np.int64), counts)
    named, width = words.view(np.uint64), 1
    while width < WINDOW:
        named = (named[:-width] * np.uint64(0x9E3779B97F4A7C15) ^ (named[width:] >> np.uint64(7))) + named[width:]
        width *= 2
    at = np.flatnonzero(owner[: len(named)] == owner[WINDOW - 1 :])
    keys = named[at] ^ (owner[at].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(n + 1, np.int64)
    edges[at[twice]] += 1
    edges[at[twice] + WINDOW] -= 1
    covered = np.cumsum(edges)[:-1] > 0
    return np.bincount(owner[covered], minlength=len(counts))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    classes, (common, numbers) = _byte_classes(), _common_hashes()
    size = int(numbers.max()) + 1
    for batch in slices(batches):
        raw, offsets = joined(batch.column("text"))
        rows = batch.num_rows
        owner = np.repeat(np.arange(rows, dtype=np.int32) * 8, np.diff(offsets))
        kinds = np.bincount(owner + classes[raw], minlength=rows * 8).reshape(rows, 8)
        counts, hashes, dup_lines = [0], [], []
        for text in text_bytes(batch.column("text")):
            words = text.split()
            counts.append(len(words))
            hashes.append(np.fromiter(map(hash, words), np.int64, len(words)))
            lines = [line for line in text.split(b"\n") if line and not line.isspace()]
            dup_lines.append(len(lines) - len(set(lines)))
        starts, words = np.cumsum(counts), np.concatenate(hashes)
        found = np.searchsorted(common, words).clip(max=len(common) - 1)
        hit = common[found] == words
        word_owner = np.repeat(np.arange(rows), counts[1:])[hit]
        usage = np.bincount(word_owner * size + numbers[found[hit]], minlength=rows * size).reshape(rows, size)
        n_words = np.array(counts[1:], np.int64)
        usage = np.column_stack([usage, n_words - usage.sum(1)])
        columns = {
            "n_words": n_words,
            "word_chars": kinds.sum(1) - kinds[:, SPACE] - kinds[:, CONTINUED],
            "n_symbols": kinds[:, SYMBOL],
            "n_dup_lines": np.array(dup_lines, np.int64),
            "n_repeat_words": repeated_words(words, starts),
            "char_classes": _lists(kinds[:, :CONTINUED]),
            "common_words": _lists(usage),
        }
        kept = {name: batch.column(name) for name in batch.schema.names if name != "text"}
        yield pa.RecordBatch.from_pydict(kept | columns)


def _lists(table: np.ndarray) -> pa.Array:
    ends = np.arange(0, table.size + 1, table.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, table.ravel().astype(np.int64))


def measure_documents(docs: DataFrame) -> DataFrame:
    """doc_id and lang of every document with its counts; one pass over the whole texts."""
    columns = docs.select("doc_id", "lang", "text")
    kinds = dict(columns.dtypes)
    return columns.mapInArrow(_measure, f"doc_id {kinds['doc_id']}, lang string, {FEATURES}")


def _shares(counts: str) -> Column:
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x)
    return F.transform(counts, lambda x: F.coalesce(F.try_divide(x, total), F.lit(0.0)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) between two arrays of shares."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    divergence = F.aggregate(F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x)), F.lit(0.0), lambda a, x: a + x)
    return F.sqrt(F.greatest(divergence / 2, F.lit(0.0)))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (doc_id, text, lang).

    ``base_failed`` marks documents that are too short or repeat themselves.  The others are
    kept unless they hold at least ``MIN_COMPARED`` words and their characters or common words
    are mixed too differently from what is usual in their language.  A null text has no words, a null
    language is one of its own, repeated rows are judged one by one, and other columns of
    ``docs`` are ignored.
    """
    measured = stored(measure_documents(docs), "document-measures")
    compared = measured.where(F.col("n_words") >= MIN_COMPARED).select(
        "lang", F.posexplode(F.concat(_shares("char_classes"), _shares("common_words"))).alias("place", "share")
    )
    usual = compared.groupBy("lang", "place").agg(F.percentile_approx("share", 0.5, 1000).alias("share"))
    references = usual.groupBy("lang").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("place", "share"))), lambda x: x["share"]).alias("__mix")
    )
    mix = F.col("__mix")
    judged = measured.join(references.withColumnRenamed("lang", "__lang"), F.col("lang").eqNullSafe(F.col("__lang")), "left")
    judged = judged.withColumns(
        {
            "class_distance": jensen_shannon(_shares("char_classes"), F.slice(mix, 1, CONTINUED)),
            "word_distance": jensen_shannon(_shares("common_words"), F.slice(mix, CONTINUED + 1, 1000)),
            "base_failed": (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")),
        }
    )
    unusual = (F.col("class_distance") > MAX_CLASS_DISTANCE) | (F.col("word_distance") > MAX_WORD_DISTANCE)
    odd = (F.col("n_words") >= MIN_COMPARED) & F.coalesce(unusual, F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & ~odd).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "lang", "class_distance", "word_distance",
    )
