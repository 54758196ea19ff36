"""From raw documents to training tokens: each stage works on what the one before it kept.

Documents of low quality go, one of every group of near copies stays, passages that repeat
across the corpus are cut out, documents with benchmark text go, and the rest is tokenised.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.byte_bpe import decode_tokens, encode_texts
from eventlake.llm.decontaminate import find_benchmark_text
from eventlake.llm.frames import stored
from eventlake.llm.language_model import classify_quality
from eventlake.llm.queries import RANKS_FILE
from eventlake.llm.repeated_passages import remove_repeated_passages
from eventlake.llm.simhash import near_duplicates
from eventlake.session import configure
from eventlake.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the language model finds as fluent as trusted text."""
    labels = read_table(configure(spark), sf_dir, "labels")
    return classify_quality(docs.select(COLUMNS), labels).where("kept").select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every group of near duplicates, also where document ids repeat."""
    configure(spark)
    numbered = stored(docs.select(COLUMNS).withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(numbered.select(F.col("row").alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return numbered.join(first, "row", "left_semi").select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur elsewhere; characters cut in half go as well."""
    configure(spark)
    cleaned = remove_repeated_passages(docs.select(COLUMNS))
    rest = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    text = F.when(F.col("n_removed") > 0, rest).otherwise(F.col("text"))
    n_chars = F.when(F.col("n_removed") > 0, F.length(rest).cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumns({"text": text, "n_chars": n_chars}).select(COLUMNS)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    benchmark = read_table(configure(spark), sf_dir, "benchmark")
    return find_benchmark_text(docs.select(COLUMNS), benchmark).where("n_hit = 0").select(COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; ``exact`` says that they decode to its text."""
    configure(spark)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    encoded = encode_texts(docs.select("doc_id", "lang", "source", "text", digest.alias("digest")), ranks)
    return decode_tokens(encoded, ranks).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.sha2("decoded", 256) == F.col("digest")).alias("exact"),
    )


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark text", drop_benchmark_text),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every stage but the last is stored and reread."""
    docs = read_table(configure(spark), sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
