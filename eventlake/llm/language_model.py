"""Quality classifier: perplexity under a Kneser-Ney n-gram model of trusted text.

N-grams are sequences of ``ORDER`` bytes.  Documents are dealt into blocks of bounded size.
Every block lists its different n-grams with their counts in trusted text; these lists are
summed by n-gram, turned into probabilities by joins on the n-gram, and joined back to the
blocks.  The tables grow with the text, and no task or broadcast holds all of one.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.frames import broadcast_if_small, stored
from eventlake.llm.text_batches import joined, slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDER = 5
BLOCK_BYTES = 32 << 20  # text that one task counts or scores at a time; a longer text is alone
MERGED_NGRAMS = 500_000  # n-grams of slices that wait to be added up, at least
RUN_BYTES = 5  # a few words that trusted text does not use stand out in runs of so many bytes
HELD_OUT = 5  # one of so many trusted texts sets the thresholds and is not counted
QUANTILE = 0.99  # of the held-out documents' perplexities and surprises in a language
HEADROOM = 1.35  # times that perplexity is allowed in short texts, whose means vary more
SHORT_BYTES = 300  # beyond this size the logarithm of the headroom shrinks as the size grows
RUN_HEADROOM = 1.1  # times that surprise is allowed: rare but clean words are close to it, insults far above
LEAST_DOCUMENTS = 100  # held out in a language for a threshold of its own
BROADCAST_ROWS = 1_000_000  # document ids or languages, about 20 MB
_COUNTS = pa.schema([("block", pa.int64()), ("ngram", pa.int64()), ("n", pa.int64())])


def text_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """N-gram ending at each byte of the texts, as one number, with the text's position.

    Line breaks stand in front of a text's first byte.
    """
    raw, offsets = joined(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    places = np.arange(len(raw)) + (ORDER - 1) * (owner + 1)
    padded = np.full(len(raw) + (ORDER - 1) * len(texts), ord("\n"), np.int64)
    padded[places] = raw
    grams = np.zeros(len(padded), np.int64)
    for back in range(ORDER):
        grams[back:] |= padded[: len(padded) - back] << (8 * back)
    return grams[places], owner


def _summed(ngrams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams in ascending order, with the sums of their counts."""
    ngram, n = np.concatenate(ngrams), np.concatenate(counts)
    order = np.argsort(ngram, kind="stable")
    ngram, n = ngram[order], n[order]
    first = np.flatnonzero(np.concatenate([[True], ngram[1:] != ngram[:-1]])[: len(ngram)])
    return ngram[first], np.add.reduceat(n, first) if len(first) else n


def _count(block: pa.Table) -> pa.Table:
    """The different n-grams of a block, with their counts in the texts to learn from.

    Slices are added to the result as soon as they hold as many n-grams as it does, so no more
    than about twice the result is in memory.
    """
    grams, counts, waiting = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for batch in slices(block.to_batches()):
        found, owner = text_ngrams(batch.column("text"))
        learn = batch.column("learn").to_numpy(zero_copy_only=False)[owner]
        for part, weight in ((found[learn], 1), (found[~learn], 0)):
            seen, n = np.unique(part, return_counts=True)
            grams.append(seen)
            counts.append(n * weight)
            waiting += len(seen)
        if waiting > max(len(grams[0]), MERGED_NGRAMS):
            ngram, n = _summed(grams, counts)
            grams, counts, waiting = [ngram], [n], 0
    ngram, n = _summed(grams, counts)
    return pa.table([np.full(len(ngram), block["block"][0].as_py()), ngram, n], schema=_COUNTS)


def _discounts(level: DataFrame) -> list[float]:
    """What n-grams seen once, twice and more often give up for unseen ones."""
    seen = [max(n, 1) for n in level.agg(*[F.count_if(F.col("n") == k) for k in range(1, 5)]).first()]
    share = seen[0] / (seen[0] + 2 * seen[1])
    return [min(max(k - (k + 1) * share * seen[k] / seen[k - 1], 0.1), k - 0.1) for k in (1, 2, 3)]


def _suffix(length: int) -> Column:
    return F.col("ngram").bitwiseAND(F.lit((1 << 8 * length) - 1))


def ngram_probabilities(counts: DataFrame) -> DataFrame:
    """(ngram, p): probability of the last byte after the others, for every n-gram in ``counts``.

    ``counts`` (ngram, n) has one row for each n-gram, also for those never counted (n = 0).
    Interpolated modified Kneser-Ney: a shorter n-gram counts the different bytes seen in front
    of it, and what the discounts take from a context is spread by the shorter n-gram's
    probability, joined on the n-gram.  A context has at most 256 rows.
    """
    levels = [counts]
    for order in range(ORDER - 1, 0, -1):
        shorter = levels[-1].groupBy(_suffix(order).alias("ngram")).agg(F.count_if(F.col("n") > 0).alias("n"))
        levels.append(stored(shorter, f"ngrams-of-{order}"))
    lower = None
    for order, level in enumerate(reversed(levels), 1):
        once, twice, often = _discounts(level)
        n = F.col("n")
        taken = F.when(n > 2, often).when(n == 2, twice).when(n == 1, once).otherwise(0.0)
        context = Window.partitionBy(F.shiftright("ngram", 8))
        total = F.sum("n").over(context)
        shares = level.select(
            "ngram",
            _suffix(order - 1).alias("suffix"),
            F.when(total > 0, (n - taken) / total).otherwise(0.0).alias("own"),
            F.when(total > 0, F.sum(taken).over(context) / total).otherwise(1.0).alias("rest"),
        )
        if lower is None:
            shares = shares.withColumn("lower", F.lit(1 / 256))
        else:
            shares = shares.join(lower.select(F.col("ngram").alias("suffix"), F.col("p").alias("lower")), "suffix")
        lower = stored(shares.select("ngram", (F.col("own") + F.col("rest") * F.col("lower")).alias("p")), "ngram-shares")
    return lower


def _score(block: pa.Table, model: pa.Table) -> pa.Table:
    """The block's documents with perplexity and surprise; null for texts without a byte."""
    known, logs = pd.Index(model["ngram"].to_numpy()), np.log(model["p"].to_numpy())
    results = [np.zeros((2, 0))]
    for batch in slices(block.to_batches()):
        grams, owner = text_ngrams(batch.column("text"))
        sizes = np.bincount(owner, minlength=batch.num_rows)
        there, ends = sizes > 0, np.cumsum(sizes)
        sums = np.concatenate([[0.0], np.cumsum(-logs[known.get_indexer(grams)])])
        upto = np.arange(1, len(grams) + 1)
        runs = sums[upto] - sums[np.maximum(upto - RUN_BYTES, (ends - sizes)[owner])]
        found = np.full((2, batch.num_rows), np.nan)
        found[0, there] = np.exp((sums[ends] - sums[ends - sizes])[there] / sizes[there])
        if there.any():
            found[1, there] = np.maximum.reduceat(runs, (ends - sizes)[there])
        results.append(found)
    result = block.drop_columns(["block", "learn"])
    for name, values in zip(("perplexity", "surprise"), np.concatenate(results, axis=1)):
        result = result.append_column(name, pa.array(values, mask=np.isnan(values)))
    return result


def score_documents(docs: DataFrame) -> DataFrame:
    """``docs`` (id, text, learn and others) with perplexity and surprise in place of id and learn.

    The model learns from the texts whose ``learn`` is true.  ``surprise`` is that of the text's
    least likely ``RUN_BYTES`` bytes in a row: the negative logarithm of their probability.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("id", "text"), F.lit(size // BLOCK_BYTES + 1))
    dealt = docs.withColumn("block", block)
    listed = dealt.select("block", "text", "learn").groupBy("block")
    grams = stored(listed.applyInArrow(_count, "block long, ngram long, n long"), "block-ngrams")
    counts = stored(grams.groupBy("ngram").agg(F.sum("n").alias("n")), "ngram-counts")
    model = grams.join(ngram_probabilities(counts), "ngram").select(
        "block", "ngram", F.col("p").cast("float").alias("p")
    )
    kept = [f for f in docs.schema if f.name not in ("id", "learn")]
    result = T.StructType([*kept, *[T.StructField(name, T.DoubleType()) for name in ("perplexity", "surprise")]])
    rows = dealt.select(*[f.name for f in kept], "learn", "block")
    return rows.groupBy("block").cogroup(model.groupBy("block")).applyInArrow(_score, result)


def classify_quality(
    docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE, keep_text: bool = True
) -> DataFrame:
    """``docs`` (doc_id, text, lang and others) with perplexity, threshold, surprise, surprise_limit and kept.

    Trusted text is that of documents labelled good and not toxic.  The model is counted on it,
    but for one text in ``HELD_OUT``, chosen by hash.  A document is kept if neither its
    perplexity nor its surprise is too high: a few insults hardly change the mean over a long
    text, but stand out as a short run that trusted text does not use.  Both limits are the given
    quantile of the held-out documents' in its language with some headroom, for perplexity most
    in short texts; null languages and those with few held-out documents use that of all languages.
    Null and empty texts are rejected; if no text is held out, all others are kept.  Columns of
    ``docs`` named like the new ones are replaced, all others stay; without ``keep_text`` the
    text goes.
    """
    rows = docs.drop("perplexity", "threshold", "surprise", "surprise_limit", "kept")
    others = [c for c in rows.columns if c != "text"]
    packed = rows.select(F.col("doc_id").alias("id"), "text", F.struct(*others).alias("doc"))
    trusted = labels.where("quality = 1 and toxic = 0").select(F.col("doc_id").alias("id"), F.lit(True).alias("good"))
    marked = packed.join(broadcast_if_small(trusted.distinct(), BROADCAST_ROWS), "id", "left")
    good = F.coalesce("good", F.lit(False))
    held_out = F.pmod(F.xxhash64("text"), F.lit(HELD_OUT)) == 0
    size = F.octet_length("text").alias("size")
    scored = score_documents(
        marked.select("id", "text", "doc", size, (good & held_out).alias("tests"), (good & ~held_out).alias("learn"))
    )
    scored = stored(scored if keep_text else scored.drop("text"), "perplexities")

    tests = scored.where("tests")
    measures = ["perplexity", "surprise"]
    highest = [F.percentile_approx(m, quantile, 10_000).alias(f"highest_{m}") for m in measures]
    overall = tests.agg(*highest).first()
    languages = tests.groupBy(F.col("doc.lang").alias("language")).agg(*highest, F.count("perplexity").alias("n"))
    own = broadcast_if_small(languages.where(F.col("n") >= LEAST_DOCUMENTS).drop("n"), BROADCAST_ROWS)
    limited = scored.join(own, F.col("doc.lang") == F.col("language"), "left")
    threshold, limit = (F.coalesce(name, F.lit(overall[name]).cast("double")) for name in overall.asDict())
    limit *= RUN_HEADROOM
    threshold *= F.pow(F.lit(HEADROOM), SHORT_BYTES / F.greatest("size", F.lit(SHORT_BYTES)))
    columns = [F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in rows.columns if keep_text or c != "text"]
    usual = F.coalesce((F.col("perplexity") <= threshold) & (F.col("surprise") <= limit), F.lit(True))
    return limited.select(
        *columns,
        "perplexity",
        threshold.alias("threshold"),
        "surprise",
        limit.alias("surprise_limit"),
        (F.col("perplexity").isNotNull() & usual).alias("kept"),
    )
