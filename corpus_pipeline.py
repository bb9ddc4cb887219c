"""From raw documents to token ids: filter, deduplicate, decontaminate, mask secrets, encode.

Every stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is
written before the next one reads it. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spikewatch.llm.byte_pairs import encode, share_tokens
from spikewatch.llm.decontaminate import drop_contaminated
from spikewatch.llm.quality_rules import keep_good
from spikewatch.llm.queries import SPLIT_PATTERN, tokenizer_file
from spikewatch.llm.secret_scan import mask_secrets
from spikewatch.llm.simhash import drop_near_duplicates
from spikewatch.llm.staging import staged
from spikewatch.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return keep_good(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their text masked."""
    return mask_secrets(docs)


def byte_pair_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, in place of its text."""
    tokens = share_tokens(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", "lang", "source", encode(docs["text"], tokens, SPLIT_PATTERN).alias("ids"))


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", simhash_near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scan", secret_scan),
    ("byte-level BPE", byte_pair_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "pipeline")
    return docs
