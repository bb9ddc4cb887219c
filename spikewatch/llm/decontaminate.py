"""Find benchmark passages in documents with spaced seeds, tolerating replaced words.

A seed looks at a span of words through a fixed mask that ignores some
positions, so a replaced word at an ignored position does not hide the match.
Seeds of both sides are hashed and joined. Around every hit the two texts are
laid over each other and compared word by word.

Items of under 12 words may lose every such seed. They get runs of words
instead: a few replaced words cut an item into pieces, and the longest piece has
a length that depends on the item's alone. Documents are searched for those
lengths only that the benchmark needs.

Everything is built-in column expressions; no user function runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.quality_rules import let
from spikewatch.llm.staging import staged

# Positions that count (1) and positions that may differ (0).
MASKS = ("1101011", "11100101")
#: A passage matches where at least MIN_SHARE of WINDOW aligned words are equal.
WINDOW = 13
MIN_SHARE = 0.8
#: From this many words on, the masks find every item that MIN_SHARE allows.
LONG_ITEM = 12
#: More benchmark seeds than this are joined by a shuffle instead of a broadcast (about 24 bytes each).
BROADCAST_SEEDS = 2_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased words of a text, punctuation aside."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(F.lower(w)))


def _unbroken(n: Column) -> Column:
    """How many words in a row are sure to be left of an item of ``n`` words with as many replaced as allowed."""
    return F.floor(n / (F.floor(n * (1 - MIN_SHARE) + 1e-9) + 1)).cast("int")


def _seeds(table: DataFrame, key: str, words: Column, whole: bool, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """(key, at, seed) for every position and mask.

    ``whole`` leaves out seeds that reach past the last word. One side is
    enough, since only equal seeds meet.
    """
    def through(mask: str, w: Column) -> Column:
        at = [i for i, c in enumerate(mask) if c == "1"]
        seeds = F.transform(w, lambda _, i: F.xxhash64(F.lit(mask), *[F.get(w, i + k) for k in at]))
        return F.transform(seeds, lambda x, i: F.when(i + len(mask) <= F.size(w), x)) if whole else seeds

    def of(w: Column) -> Column:
        return F.struct(F.size(w).alias("n"), F.concat(*[through(m, w) for m in masks]).alias("seeds"))

    built = table.select(key, let(words, of).alias("s")).select(key, "s.n", "s.seeds")
    # The outer form: a plain explode first filters on the array's size, computing every seed twice.
    exploded = built.select(key, "n", F.posexplode_outer("seeds").alias("at", "seed"))
    return exploded.select(key, F.pmod("at", "n").alias(f"{key}_at"), "seed").where("seed is not null")


def _best_window(doc: Column, item: Column, shift: Column, window: int) -> Column:
    """Most equal words in any ``window`` aligned words, with ``item[i]`` laid over ``doc[i + shift]``."""
    equal = F.transform(item, lambda w, i: F.when(
        (i + shift >= 0) & (F.get(doc, F.greatest(i + shift, F.lit(0))) == w), 1).otherwise(0))
    return let(equal, lambda e: F.array_max(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(e) - (window - 1), F.lit(1))),
        lambda i: F.aggregate(F.slice(e, i, window), F.lit(0), lambda a, x: a + x))))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc id, item id, matched_words, window_words) for every document that holds words of an item.

    ``matched_words`` counts the equal words of the best aligned window;
    ``window_words`` is its length: 13, or the whole item if that is shorter.
    NULL texts and ids, and items without a word, give no rows; repeated rows
    give the rows of one.
    """
    items = benchmark.select(F.col(item_col).alias("item"), word_hashes(F.col(item_text_col)).alias("words")).where(
        "item is not null").distinct()
    pages = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where(F.col("doc").isNotNull())
    short = items.where(F.size("words").between(1, LONG_ITEM - 1)).withColumn("run", _unbroken(F.size("words")))
    runs = ["1" * r.run for r in short.select("run").distinct().collect()]  # four lengths at most
    seeds = _seeds(items, "item", F.col("words"), whole=True)
    for run in runs:
        seeds = seeds.unionByName(_seeds(short.where(F.col("run") == len(run)), "item", F.col("words"), True, (run,)))
    seeds = staged(seeds.distinct(), "benchmark_seeds")
    bounded = F.broadcast(seeds) if seeds.count() <= BROADCAST_SEEDS else seeds
    hits = _seeds(pages, "doc", word_hashes(F.col("text")), False, (*MASKS, *runs)).join(bounded, "seed")
    aligned = staged(hits.select("doc", "item", (F.col("doc_at") - F.col("item_at")).alias("shift")).distinct(),
                     "benchmark_hits")
    # Only documents with a hit are read for the word-by-word comparison.
    beside = (pages.join(aligned, "doc").join(items.withColumnRenamed("words", "item_words"), "item")
              .select("doc", "item", F.least(F.size("item_words"), F.lit(WINDOW)).alias("window_words"),
                      let(word_hashes(F.col("text")), lambda w: _best_window(
                          w, F.col("item_words"), F.col("shift"), WINDOW)).alias("matched_words")))
    best = beside.groupBy("doc", "item").agg(F.max("matched_words").alias("matched_words"),
                                             F.first("window_words").alias("window_words"))
    return best.where(F.col("matched_words") >= MIN_SHARE * F.col("window_words")).select(
        F.col("doc").alias(id_col), F.col("item").alias(item_col), "matched_words", "window_words")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage, with their columns unchanged."""
    found = staged(benchmark_overlaps(docs, benchmark, id_col, text_col).select(id_col).distinct(), "contaminated")
    return docs.join(found, id_col, "left_anti").select(docs.columns)
