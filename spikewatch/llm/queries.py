"""Corpus queries over a folder of parquet tables; each takes ``(spark, sf_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spikewatch.llm.byte_pairs import decode, encode, share_tokens
from spikewatch.llm.decontaminate import benchmark_overlaps
from spikewatch.llm.language_model import score_texts, train
from spikewatch.llm.page_text import main_texts
from spikewatch.llm.quality_rules import quality_report
from spikewatch.llm.repeats import remove_repeats
from spikewatch.llm.secret_scan import find_secrets
from spikewatch.llm.simhash import simhash_groups
from spikewatch.llm.staging import staged
from spikewatch.llm.token_alignment import TokenAligner, align_texts, link_support, share_tokenizers
from spikewatch.llm.token_files import read_token_file, write_token_file
from spikewatch.llm.url_filter import judge_urls
from spikewatch.llm.warc import payload_digest, read_warc, write_warc
from spikewatch.session import run_folder
from spikewatch.sources.tables import read_table

# How texts are split before byte pairs are merged, for the vocabularies in TOKENIZER_DIR.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    report = quality_report(read_table(spark, sf_dir, "documents"))
    return report.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def simhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    groups = simhash_groups(read_table(spark, sf_dir, "documents"), shingle_words=3, max_distance=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, and which item."""
    return benchmark_overlaps(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every candidate credential of every document, with the forest's verdict."""
    return find_secrets(read_table(spark, sf_dir, "documents"))


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    tokens = share_tokens(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    docs = read_table(spark, sf_dir, "documents")
    coded = docs.select("doc_id", encode(docs["text"], tokens, SPLIT_PATTERN).alias("ids"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), tokens), 256).alias("decoded_sha256"))


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's token ids, read them back and return where each lies, with a checksum."""
    path = run_folder(spark, "llm/tokens")
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        write_token_file(read_table(spark, sf_dir, "documents"), path, file.read(), end_id=2)
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("packed").alias("ids_crc32"))


# Hosts and paths to allow or block: (host, path, verdict).
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every page's URL and the rule behind it."""
    listed = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, sf_dir, "pages"), listed)


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back and return each record's kind and digest."""
    path = run_folder(spark, "llm/warc")
    write_warc(read_table(spark, sf_dir, "pages"), path)
    digest = F.when(F.col("payload").isNotNull(), payload_digest(F.col("payload"))).otherwise(F.col("digest"))
    return read_warc(spark, path).select("page_id", "payload_bytes", digest.alias("payload_digest"), "record_type", "refers_to")


def main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = main_texts(read_table(spark, sf_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    cut = remove_repeats(read_table(spark, sf_dir, "documents"), length=100)
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how usual its links are in the corpus."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as a, open(tokenizer_file("piece_bpe_32k.model"), "rb") as b:
        files = a.read(), b.read()
    found = align_texts(read_table(spark, sf_dir, "documents"), share_tokenizers(spark, *files))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    rows = staged(found.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "links",
                               digest.alias("groups_sha256")), "alignment")
    return link_support(rows, TokenAligner(*files).links)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How probable every document is to a model that learnt from all but about one in seven of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = read_table(spark, sf_dir, "documents")
    model = train(docs.where(~held_out))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                           F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
