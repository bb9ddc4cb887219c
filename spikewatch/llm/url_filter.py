"""Judge URLs by a list of hosts and paths, through a blocked Bloom filter and an exact join.

Every URL names its candidates: suffixes of its host with prefixes of its path,
in the sizes that listed entries have. A blocked Bloom filter of the listed entries passes the few candidates
that may be listed; an exact hash join then removes its false positives. The
filter has a fixed largest size: a longer list only lets more candidates
through to the join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.staging import staged

#: Blocks of 256 bits: 32 MB at most.
MOST_BLOCKS = 1 << 20
ODD = (0x47B6137B, 0x44974D91, 0x8824AD5B, 0xA2B7289D, 0x705495C7, 0x2DF1424B, 0x9EFC4947, 0x5C6BFB31)


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _block_and_bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each key and its eight 32-bit words with one bit each."""
    low = (hashes & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    bits = np.uint32(1) << ((low[:, None] * np.array(ODD, dtype=np.uint32)) >> np.uint32(27))
    return ((hashes >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64), bits


def build_filter(hashes: DataFrame) -> np.ndarray:
    """The Bloom filter of a column of 64-bit hashes, as (blocks, 8) words.

    Tasks build partial filters of the same fixed size, which are merged by block.
    """
    blocks = min(MOST_BLOCKS, max(1, hashes.count() // 16))

    def partial(batches):
        words = np.zeros((blocks, 8), dtype=np.uint32)
        for batch in batches:
            at, bits = _block_and_bits(batch.column(0).to_numpy().view(np.uint64), blocks)
            np.bitwise_or.at(words, at, bits)
        used = np.flatnonzero(words.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used)] + [pa.array(words[used, k].astype(np.int64)) for k in range(8)],
                                         names=["block"] + [f"w{k}" for k in range(8)])

    parts = hashes.mapInArrow(
        partial, "block long, " + ", ".join(f"w{k} long" for k in range(8)))
    merged = parts.groupBy("block").agg(*[F.bit_or(f"w{k}").alias(f"w{k}") for k in range(8)]).toPandas()
    words = np.zeros((blocks, 8), dtype=np.uint32)
    words[merged["block"].to_numpy(dtype=np.int64)] = merged.iloc[:, 1:].to_numpy(dtype=np.int64)
    return words


def passes(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Whether the filter may hold each of an array of signed 64-bit hashes."""
    at, bits = _block_and_bits(hashes.astype(np.int64).view(np.uint64), len(words))
    return ((words[at] & bits) == bits).all(axis=1)


def may_be_listed(hashes: Column, bloom: Broadcast) -> Column:
    """Positions in an array of hashes that the filter passes."""
    @F.arrow_udf("array<int>")
    def passed(lists: pa.Array) -> pa.Array:
        hit = passes(lists.flatten().to_numpy(zero_copy_only=False), bloom.value)
        ends = np.cumsum(np.concatenate([[0], lists.value_lengths().to_numpy(zero_copy_only=False)])).astype(np.int64)
        row = np.repeat(np.arange(len(lists)), np.diff(ends))
        kept = np.concatenate([[0], np.cumsum(np.bincount(row[hit], minlength=len(lists)))]).astype(np.int32)
        values = (np.arange(len(hit)) - ends[row])[hit].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(kept), pa.array(values))

    return passed(hashes)


def judge_urls(pages: DataFrame, listed: DataFrame, otherwise: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict) for every row.

    ``listed`` has (host, path, verdict). An entry fits its host and all
    subdomains where the URL's path starts with the entry's; the longest entry
    wins, and ``block`` wins over ``allow`` where one is listed with both.
    ``rule`` is NULL and the verdict is ``otherwise`` where nothing fits. A NULL
    URL, or one without ``://``, has an empty host and path. Repeated rows are
    all returned.
    """
    dots = F.length("host") - F.length(F.replace("host", F.lit("."), F.lit("")))
    entries = staged(listed.select(F.concat("host", "path").alias("rule"), (dots + 1).alias("labels"), F.length("path").alias("size"),
                                   "verdict").groupBy("rule", "labels", "size").agg(F.max("verdict").alias("verdict")), "listed_urls")
    bloom = listed.sparkSession.sparkContext.broadcast(build_filter(entries.select(F.xxhash64("rule"))))
    # The sizes of listed entries: numbers of host labels and lengths of paths, so they don't grow with the list.
    sizes = F.array(*[F.struct(F.lit(r["labels"]).alias("labels"), F.lit(r["size"]).alias("size"))
                      for r in entries.select("labels", "size").distinct().collect()]).cast("array<struct<labels: int, size: int>>")
    urls = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    fitting = F.filter(sizes, lambda n: (n["labels"] <= dots + 1) & (n["size"] <= F.length("path")))
    candidates = F.transform(fitting, lambda n: F.concat(
        F.call_function("substring_index", F.col("host"), F.lit("."), -n["labels"]), F.substring(F.col("path"), F.lit(1), n["size"])))
    distinct = urls.select("host", "path").where("host != ''").distinct().select("host", "path", candidates.alias("candidates"))
    passed = distinct.select("host", "path", "candidates", may_be_listed(
        F.transform("candidates", lambda c: F.xxhash64(c)), bloom).alias("at"))
    possible = passed.select("host", "path", F.explode(F.transform("at", lambda i: F.get("candidates", i))).alias("rule"))
    best = possible.join(entries, "rule").groupBy("host", "path").agg(
        F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("best"))
    return urls.join(best, ["host", "path"], "left").select(
        F.col("id").alias(id_col), "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
