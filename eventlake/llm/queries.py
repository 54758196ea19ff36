"""The document operations applied to whole tables, each a function of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventlake.llm.byte_bpe import token_digests
from eventlake.llm.collocations import find_collocations
from eventlake.llm.decontaminate import contamination_report
from eventlake.llm.hilbert_shards import shard_documents
from eventlake.llm.jaccard_join import similar_documents
from eventlake.llm.language_model import classify_quality
from eventlake.llm.quality_rules import judge_quality
from eventlake.llm.repeated_passages import passage_report
from eventlake.llm.simhash import near_duplicates
from eventlake.session import configure, run_dir
from eventlake.sources.tables import read_table

# File in the tokenizer folder whose ranks the token query uses.
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(configure(spark), data_dir, "documents")


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE tokens of every document, counted and digested, and decoded again."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(_documents(spark, data_dir), os.path.join(folder, RANKS_FILE))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, repetition and text-mix rules for every document."""
    return judge_quality(_documents(spark, data_dir))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with nearly equal SimHash fingerprints."""
    return near_duplicates(_documents(spark, data_dir))


def shard_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training shards of equal row counts along a Hilbert curve, written to the shared work area."""
    docs = _documents(spark, data_dir)
    return shard_documents(docs, f"{run_dir(spark, 'shards')}/rows")


def classify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under the model of trusted text, and whether it is kept."""
    docs = _documents(spark, data_dir).select("doc_id", "text", "lang")
    return classify_quality(docs, read_table(spark, data_dir, "labels"), keep_text=False)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    return contamination_report(_documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that repeated passages cover."""
    return passage_report(_documents(spark, data_dir))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles have 80 % in common."""
    return similar_documents(_documents(spark, data_dir))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's strongest phrases of two to five words."""
    return find_collocations(_documents(spark, data_dir))
