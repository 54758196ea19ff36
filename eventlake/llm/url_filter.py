"""URL filtering: exact host-and-path rules first, a character n-gram classifier for the rest."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.frames import lower_ascii

NGRAM = 4
FEATURES = 1 << 14
MAX_TRAINING_ROWS = 20_000


class Rule(NamedTuple):
    """Applies to ``host`` and its subdomains where the URL's path starts with ``path``."""

    host: str
    path: str
    verdict: str


def url_host(url: Column) -> Column:
    """Host in ASCII lower case; empty for null and for text without ``://``."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """Path up to the query or fragment; empty for null and for text without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, named).otherwise(found)
    return found


def _ngrams(text: Column, kind: str) -> Column:
    """Character n-grams of ``text`` between markers, told apart by ``kind``."""
    marked = F.concat(F.lit("^"), text, F.lit("$"))
    starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - (NGRAM - 1), F.lit(1)))
    return F.transform(starts, lambda i: F.concat(F.lit(kind), F.substring(marked, i, F.lit(NGRAM))))


def _with_ngrams(urls: DataFrame, url: str) -> DataFrame:
    grams = F.concat(_ngrams(url_host(F.col(url)), "h:"), _ngrams(url_path(F.col(url)), "p:"))
    return urls.withColumn("__ngrams", grams)


def train_url_classifier(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> PipelineModel | None:
    """Logistic regression on hashed n-grams of labelled URLs (``url``, ``blocked`` 0 or 1).

    Training uses at most ``max_rows`` rows, chosen by the URL's hash, so a larger table does
    not make the model's training job larger.  Rows without a label are left out; without any
    labelled row there is no model.
    """
    rows = labelled.where("blocked is not null").select("url", F.col("blocked").cast("double").alias("__label"))
    rows = _with_ngrams(rows.orderBy(F.xxhash64("url"), "url", "__label").limit(max_rows), "url")
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="__ngrams", outputCol="__features")
    regression = LogisticRegression(
        featuresCol="__features",
        labelCol="__label",
        probabilityCol="__probability",
        rawPredictionCol="__raw",
        predictionCol="__prediction",
        regParam=1e-3,
        maxIter=30,
    )
    rows = rows.repartition(8).cache()
    return None if rows.isEmpty() else Pipeline(stages=[hashing, regression]).fit(rows)


def filter_urls(
    urls: DataFrame,
    rules: Sequence[Rule],
    model: PipelineModel | None,
    url: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """``urls`` with host, path, rule, block_probability and verdict (allow or block).

    The longest fitting rule decides; where none fits, the classifier does.  A null URL or one
    without ``://`` has an empty host and path and is judged by the classifier like any other.
    Without a model, URLs that no rule fits are allowed and have no block_probability.
    All rows and the columns of ``urls`` are kept; columns named like the new ones are replaced.
    """
    judged = _with_ngrams(urls.drop("host", "path", "rule", "block_probability", "verdict"), url)
    judged = judged.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    judged = judged.withColumn("__rule", longest_rule(F.col("host"), F.col("path"), rules))
    if model is None:
        scored = judged.withColumn("block_probability", F.lit(None).cast("double"))
    else:
        scored = model.transform(judged).withColumn("block_probability", vector_to_array("__probability")[1])
    learned = F.when(F.col("block_probability") >= threshold, "block").otherwise("allow")
    return scored.withColumns(
        {"rule": F.col("__rule.rule"), "verdict": F.coalesce("__rule.verdict", learned)}
    ).drop("__ngrams", "__features", "__rule", "__raw", "__probability", "__prediction")
