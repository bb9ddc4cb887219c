"""Score texts with a two-word language model held in a log-frequency Bloom filter.

Counts are quantised, with two levels for each doubling from the least held count
on: a key of level L enters the filter L times, with the levels 1 to L. A count is read
back by probing level after level until one is missing, and stands for the mean
of all counts of its level. The filter holds four counts:

* of each word,
* of each pair of neighbouring words,
* for each word, of the held pairs that it opens,
* for each word, of its other uses plus the number of those pairs: the weight
  that smoothing gives to the words' own frequencies (Witten and Bell).

The filter holds counts from a 2^25th of all tokens on (two at least), so its size
is bounded, however large the corpus. Rarer words and pairs are not lost: a stored
table has what their exact counts add to a score, and texts find it there by a
join. A pair is known from its second use on; the first one is what the weight of
smoothing is made of.

Beside it, each text gets an exact score by single words with one added to every
count. Frequent words find their count in a table of at most 2^20 entries, the
others by the same join. Words are known by 64-bit hashes, and pairs by 32 bits of each.

Defined results: a NULL text is empty and has only its end; rows are scored one
by one, so repeated or missing ids do not matter; without any text to learn
from, every token is unknown.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from spikewatch.llm.staging import staged

HELD_SHARE = 1 << 25
FREQUENT_SHARE = 1 << 20
LEVELS_A_DOUBLING = 2
BITS_A_LEVEL = 24
AT_ONCE = 2048
BUCKETS = 1 << 12
COUNTED_AT_ONCE, BUCKETS_AT_ONCE = 1 << 21, 1 << 10
ASKED_AT_ONCE, KNOWN_BATCHES, ROWS_AT_ONCE = 1 << 20, 50, 1 << 16
WORD, PAIR, OPENED, FREE = range(4)
#: The two bits of a 64-bit word that each twelve bits of a hash choose.
TWO_BITS = np.left_shift(1, np.arange(4096, dtype=np.uint64) & 63, dtype=np.uint64) | np.left_shift(1, np.arange(4096, dtype=np.uint64) >> 6, dtype=np.uint64)


def token_hashes(texts: pa.Array | list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """One array of the token hashes of texts, and where each text ends in it.

    Tokens are runs of anything but ASCII white space, with A-Z in lower case,
    and an end after each text. The array starts with an end of its own, so the
    token before each one is always the one it follows.
    """
    texts = pc.fill_null(pa.array(texts, pa.string()) if isinstance(texts, list) else texts, "")
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = parts.flatten()
    found = pc.greater(pc.binary_length(words), 0)  # white space at either end leaves an empty part
    text = np.repeat(np.arange(len(texts)), parts.value_lengths().to_numpy())[found.to_numpy(zero_copy_only=False)]
    words = words.filter(found).dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64, len(words.dictionary))
    out = np.full(len(text) + len(texts) + 1, xxhash.xxh3_64_intdigest(" "), np.uint64)
    out[np.arange(len(text)) + text + 1] = hashes[words.indices.to_numpy()]
    return out, np.cumsum(np.bincount(text, minlength=len(texts)) + 1) + 1


def pair_keys(hashes: np.ndarray) -> np.ndarray:
    """A key of each token with the one before it."""
    return hashes[:-1] >> np.uint64(32) << np.uint64(32) | hashes[1:] >> np.uint64(32)


def _in_buckets(kind: int | np.ndarray, keys: np.ndarray, **values: np.ndarray) -> dict[str, pa.Array]:
    """Keys of words and pairs with their values, as one row of lists for each bucket of keys."""
    keys = np.where(np.equal(kind, PAIR), ~keys, keys)  # so that a word and a pair do not share a key
    bucket = ((keys ^ keys >> 31) & (BUCKETS - 1)).astype(np.uint16)
    order = np.argsort(bucket, kind="stable")
    used, starts = np.unique(bucket[order], return_index=True)
    ends = pa.array(np.append(starts, len(keys)), pa.int32())
    return {"bucket": pa.array(used, pa.int32())} | {
        name: pa.ListArray.from_arrays(ends, pa.array(x[order])) for name, x in {"keys": keys, **values}.items()}


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and pairs of texts with their counts, combined over some million tokens, as a row for each bucket."""
    parts, size = [], 0

    def counted() -> Iterator[pa.RecordBatch]:
        for kind, found in ((WORD, [h[1:] for h in parts]), (PAIR, map(pair_keys, parts))):
            keys, n = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
            columns = _in_buckets(kind, keys.view(np.int64), counts=n)
            yield pa.RecordBatch.from_pydict({"kind": pa.array(np.full(len(columns["keys"]), kind, np.int8)), **columns})
        parts.clear()

    for batch in batches:
        for at in range(0, len(batch), AT_ONCE):
            parts.append(token_hashes(batch.column(0).slice(at, AT_ONCE))[0])
            size += len(parts[-1])
            if size >= COUNTED_AT_ONCE:
                yield from counted()
                size = 0
    yield from counted()


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(kind, key, n) of every word and of pairs met twice, from rows in order of bucket."""
    last, kept = -1, [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int8)]

    def summed(keys: np.ndarray, n: np.ndarray, kind: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        keys, kind, n = keys[first], kind[order[first]], np.add.reduceat(n[order], first) if len(first) else n
        known = (kind == WORD) | (n > 1)
        return pa.RecordBatch.from_pydict({"kind": pa.array(kind[known]), "key": pa.array(np.where(kind == PAIR, ~keys, keys)[known]),
                                           "n": pa.array(n[known])})

    for batch in batches:
        for at in range(0, len(batch), BUCKETS_AT_ONCE):
            part = batch.slice(at, BUCKETS_AT_ONCE)
            each = part.column("keys").value_lengths().to_numpy()
            new = (*(part.column(c).flatten().to_numpy() for c in ("keys", "counts")), np.repeat(part.column("kind").to_numpy(), each))
            bucket = np.append(np.full(len(kept[0]), last), np.repeat(part.column("bucket").to_numpy(), each))
            last = part.column("bucket")[-1].as_py()
            rows = [np.concatenate(x) for x in zip(kept, new, strict=True)]
            kept = [x[bucket == last] for x in rows]  # the next rows may go on with this bucket
            yield summed(*(x[bucket != last] for x in rows))
    yield summed(*kept)


@dataclass
class LogCounts:
    """The filter with what each level of each kind stands for."""

    words: np.ndarray
    means: np.ndarray

    @staticmethod
    def places(keys: np.ndarray, kind: np.ndarray | int, level: np.ndarray | int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The 64-bit word and the five bits in it of each key at a level."""
        salt = np.atleast_1d(kind).astype(np.uint64) << np.uint64(8) | np.atleast_1d(level).astype(np.uint64)
        x = (keys ^ keys >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + (salt + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03)
        x = (x ^ x >> np.uint64(32)) * np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(29)
        bits = TWO_BITS[x & np.uint64(4095)] | TWO_BITS[x >> np.uint64(12) & np.uint64(4095)] | np.uint64(1) << (x >> np.uint64(24) & np.uint64(63))
        return ((x >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64), bits

    def read(self, keys: np.ndarray, kind: int) -> np.ndarray:
        """The counts of keys, 0 for those that are not held."""
        levels, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level in range(1, self.means.shape[1]):
            at, bits = self.places(keys[left], kind, level, len(self.words))
            left = left[self.words[at] & bits == bits]
            if not len(left):
                break
            levels[left] = level
        return self.means[kind, levels]


def build_log_counts(held: DataFrame) -> LogCounts:
    """The filter of (kind, key, n, level)."""
    levels = held.groupBy("kind", "level").agg(F.avg("n").alias("mean"), F.count("*").alias("keys")).collect()
    means = np.zeros((4, max((r.level for r in levels), default=0) + 1))
    for r in levels:
        means[r.kind, r.level] = r.mean
    size = max(1, sum(r.keys * r.level for r in levels) * BITS_A_LEVEL // 64)

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind, key, level = (batch.column(c).to_numpy() for c in ("kind", "key", "level"))
            each = np.repeat(np.arange(len(key)), level)
            nth = np.arange(len(each)) - np.repeat(np.cumsum(level) - level, level) + 1
            at, mask = LogCounts.places(key.view(np.uint64)[each], kind[each], nth, size)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(mask.view(np.int64))], names=["at", "mask"])

    merged = held.mapInArrow(bits, "at long, mask long").groupBy("at").agg(F.bit_or("mask").alias("mask")).toArrow()
    words = np.zeros(size, np.uint64)
    words[merged["at"].to_numpy()] = merged["mask"].to_numpy().view(np.uint64)
    return LogCounts(words, means)


@dataclass
class LanguageModel:
    """What scoring needs: the filter, and a stored table of (kind, key, n, gain).

    The table has the exact count of every word. ``gain`` is what a word or pair
    adds to the log10 of a probability that was read from the filter alone.
    """

    exact: DataFrame | None
    tokens: int
    distinct: int
    log_counts: LogCounts

    def read(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """log10 of the probability of each token but the first, given the one before, and whether the filter holds the pair.

        A word that the filter lacks is taken as met once. The distinct words and the place of each token in them come third.
        """
        words, at = np.unique(hashes, return_inverse=True)
        alone, opened, free = (self.log_counts.read(words >> np.uint64(32), kind) for kind in (WORD, OPENED, FREE))
        alone = np.maximum(alone, 1)[at[1:]] / max(self.tokens, 1)
        opened, free = opened[at[:-1]], np.maximum(free, 1)[at[:-1]]
        pairs, of = np.unique(pair_keys(hashes), return_inverse=True)
        pair = np.minimum(self.log_counts.read(pairs, PAIR)[of], opened)
        return np.log10(np.where(opened > 0, (pair + free * alone) / (opened + free), alone)), pair > 0, words, at

    def log_probabilities(self, hashes: np.ndarray) -> np.ndarray:
        """log10 of the probability of each token but the first, by the filter alone."""
        return self.read(hashes)[0]


def _with_weights(pairs: DataFrame, words: DataFrame, tokens: int) -> DataFrame:
    """Pairs with the weight for smoothing of their first word (``free``) and the uses of their second.

    A few frequent words open or close most pairs. They are looked up in memory, so
    only pairs with another word are joined, and no join meets a word with very many pairs.
    """
    frequent = words.where(F.col("uses") > tokens / FREQUENT_SHARE).select("word", "free", "uses").toArrow().sort_by("word")
    above_all = np.iinfo(np.int64).max  # so that the search for any word ends at an entry
    shared = words.sparkSession.sparkContext.broadcast(tuple(np.append(c.to_numpy(), above_all) for c in frequent.columns))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, *weights = shared.value
        for batch in batches:
            key = batch.column("key").to_numpy().view(np.uint64)
            found = []
            for word, weight in zip((key >> np.uint64(32), key & np.uint64(0xFFFFFFFF)), weights, strict=True):
                at = np.searchsorted(known, word.view(np.int64))
                found.append(pa.array(weight[at], mask=known[at] != word.view(np.int64)))
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=[*batch.schema.names, "free", "uses"])

    pairs = pairs.mapInArrow(look_up, T.StructType([*pairs.schema, *T.StructType.fromDDL("free long, uses long")]))
    for weight, word in (("free", F.shiftrightunsigned("key", 32)), ("uses", F.col("key").bitwiseAND(0xFFFFFFFF))):
        others = pairs.where(F.col(weight).isNull()).drop(weight).withColumn("word", word)
        others = others.join(words.select("word", weight), "word").drop("word")
        pairs = pairs.where(F.col(weight).isNotNull()).unionByName(others)
    return pairs


def _exact_gains(counts: DataFrame, words: DataFrame, tokens: int, least: int) -> DataFrame:
    """(kind, key, n, gain) of every word, and of the pairs that are too rare for the filter."""
    alone = F.when(F.col("uses") < least, F.log10("uses")).otherwise(0.0)
    smoothing = F.when(F.col("opened") < least, F.log10(F.col("free") / (F.col("opened") + F.col("free")))).otherwise(0.0)
    of_words = counts.where(F.col("kind") == WORD).withColumn("word", F.shiftrightunsigned("key", 32)).join(words, "word").select(
        "kind", "key", "n", (alone + smoothing).alias("gain"))
    rare = _with_weights(counts.where((F.col("kind") == PAIR) & (F.col("n") < least)).select("kind", "key", "n"), words, tokens)
    share = F.col("n") * float(tokens) / (F.col("free") * F.col("uses"))
    return of_words.unionByName(rare.select("kind", "key", F.lit(None).cast("long").alias("n"), F.log10(share + 1).alias("gain")))


def train(texts: DataFrame, text_col: str = "text") -> LanguageModel:
    """Learn from every text of a table."""
    counts = texts.select(text_col).mapInArrow(_count, "kind byte, bucket int, keys array<long>, counts array<long>")
    counts = counts.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_add_up, "kind byte, key long, n long")
    counts = staged(counts, "ngrams", free_shuffles=True)
    tokens, distinct = counts.where(F.col("kind") == WORD).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = max(2, -(-tokens // HELD_SHARE))
    pair = F.col("kind") == PAIR
    words = counts.groupBy(F.shiftrightunsigned("key", 32).alias("word")).agg(  # the few words that share 32 bits count as one
        F.sum(F.when(~pair, F.col("n"))).alias("uses"), F.sum(F.when(pair, F.col("n"))).alias("opened"),
        F.sum(F.when(pair, 1 - F.col("n")).otherwise(F.col("n"))).alias("free"))
    words = staged(words, "words")
    # A held pair has two held words, and the first one's weights are held too.
    held = words.selectExpr(f"stack(3, {WORD}Y, uses, uses, {OPENED}Y, opened, opened, {FREE}Y, free, opened) AS (kind, n, size)",
                            "word AS key").where(F.col("size") >= least)
    held = held.select("kind", "key", "n").unionByName(counts.where(pair & (F.col("n") >= least)))
    doublings = F.log2(F.greatest(F.col("n") / least, F.lit(1.0)))
    level = F.floor(LEVELS_A_DOUBLING * doublings + 1e-9).cast("int") + 1
    log_counts = build_log_counts(staged(held.withColumn("level", level), "held"))
    return LanguageModel(staged(_exact_gains(counts, words, tokens, least), "gains"), tokens, distinct, log_counts)


def _rows(schema: pa.Schema, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """A batch of some columns, with NULL in the others."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)


def _look_up(schema: pa.Schema) -> Callable:
    """A ``mapInArrow`` function that finds what is known of the keys that texts ask for.

    It reads buckets one after another, in each the known keys first, and keeps
    those of the last bucket for the next batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, kept = -1, [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        for batch in batches:
            if not len(batch):
                continue
            flat = lambda rows, name: rows.column(name).flatten().to_numpy(zero_copy_only=False)
            own = batch.filter(batch.column("n_tokens").is_valid())
            yield _rows(schema, {name: own.column("start" if name == "row" else name) for name in schema.names})
            known = batch.filter(batch.column("gains").is_valid())
            keys, n, gains = (np.concatenate([k, flat(known, c)]) for k, c in zip(kept, ("keys", "counts", "gains"), strict=True))
            bucket = np.append(np.full(len(kept[0]), last), np.repeat(
                known.column("bucket").to_numpy(), known.column("keys").value_lengths().to_numpy()))
            last = batch.column("bucket")[-1].as_py()
            kept = [x[bucket == last] for x in (keys, n, gains)]
            asked = batch.filter(batch.column("texts").is_valid())
            if not len(keys) or not len(asked):
                continue
            order = np.argsort(keys)
            wanted = flat(asked, "keys")
            at = order[np.minimum(np.searchsorted(keys, wanted, sorter=order), len(keys) - 1)]
            hit = np.flatnonzero(keys[at] == wanted)
            at = at[hit]
            row = np.repeat(asked.column("start").to_numpy(), asked.column("keys").value_lengths().to_numpy())[hit] + flat(asked, "texts")[hit]
            for k in range(0, len(hit), ROWS_AT_ONCE):
                some = at[k:k + ROWS_AT_ONCE]
                yield _rows(schema, {"row": pa.array(row[k:k + ROWS_AT_ONCE]), "n_known": pa.array((n[some] > 0).astype(np.int64)),
                                     "base": pa.array(np.log10(n[some] + 1.0)), "score": pa.array(gains[some])})

    return run


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, base_score, score) of every row.

    ``n_known`` counts the tokens seen in training, ``base_score`` is the exact
    score by single words and ``score`` the model's, both as log10 of the
    text's probability.

    What the filter and the frequent words leave open is looked up in the stored
    table. Texts ask for many keys in one row, by buckets that both sides share.
    """
    frequent = model.exact.where((F.col("kind") == WORD) & (F.col("n") > model.tokens / FREQUENT_SHARE))  # 2^20 rows at most
    frequent = frequent.select("key", "n", "gain").toArrow().sort_by("key")
    shared = docs.sparkSession.sparkContext.broadcast((
        *(frequent[c].to_numpy() for c in ("key", "n", "gain")), LanguageModel(None, model.tokens, model.distinct, model.log_counts)))
    rows = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    sums = T.StructType([rows.schema["id"], *T.StructType.fromDDL("n_tokens long, n_known long, base double, score double")])
    asked = T.StructType([*T.StructType.fromDDL(
        "bucket int, start long, keys array<long>, texts array<short>, counts array<long>, gains array<double>"), *sums])
    result = T.StructType([*T.StructType.fromDDL("row long"), *sums])
    asked_arrow, result_arrow = to_arrow_schema(asked), to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with what is known of each text, and rows of the words and pairs to look up."""
        keys, counts, gains, scorer = shared.value
        open_: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {WORD: [], PAIR: []}
        start = size = 0

        def questions() -> Iterator[pa.RecordBatch]:
            for kind, parts in open_.items():
                if parts:
                    columns = _in_buckets(kind, np.concatenate([k for k, _ in parts]), texts=np.concatenate([t for _, t in parts]))
                    yield _rows(asked_arrow, columns | {"start": pa.array(np.full(len(columns["keys"]), start))})
                    parts.clear()

        for batch in batches:
            for at in range(0, len(batch), AT_ONCE):
                part = batch.slice(at, AT_ONCE)
                number = part.column(1).to_numpy()
                if size >= ASKED_AT_ONCE or number[-1] - start >= 1 << 15:
                    yield from questions()
                    start, size = number[0], 0
                hashes, ends = token_hashes(part.column(2))
                scores, held, words, place = scorer.read(hashes)
                words = words.view(np.int64)
                n, gain = np.zeros(len(words), np.int64), np.zeros(len(words))
                if len(keys):
                    slot = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
                    hit = keys[slot] == words
                    n[hit], gain[hit] = counts[slot[hit]], gains[slot[hit]]
                n = n[place[1:]]
                starts = np.append(1, ends[:-1]) - 1
                total = lambda x: np.add.reduceat(x, starts)
                yield _rows(asked_arrow, {
                    "bucket": pa.array(number % BUCKETS, pa.int32()), "start": part.column(1), "id": part.column(0),
                    "n_tokens": pa.array(ends - 1 - starts), "n_known": pa.array(total((n > 0).astype(np.int64))),
                    "base": pa.array(total(np.log10(n + 1.0))), "score": pa.array(total(scores + gain[place[1:]]))})
                text = np.repeat((number - start).astype(np.int16), ends - 1 - starts)
                for kind, key, look in ((WORD, words[place[1:]], n == 0), (PAIR, pair_keys(hashes).view(np.int64), ~held)):
                    open_[kind].append((key[look], text[look]))
                    size += len(open_[kind][-1][0])
        yield from questions()

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while part := list(islice(batches, KNOWN_BATCHES)):
            kind, key, n, gain = (c.to_numpy() for c in pa.Table.from_batches(part).columns)
            yield _rows(asked_arrow, _in_buckets(kind, key, counts=n, gains=gain))

    exact = model.exact.select("kind", "key", F.coalesce("n", F.lit(0)).alias("n"), "gain")
    found = rows.mapInArrow(run, asked).unionByName(exact.mapInArrow(known, asked))
    found = found.repartition("bucket").sortWithinPartitions("bucket", F.col("gains").isNull()).mapInArrow(_look_up(result_arrow), result)
    found = found.groupBy("row").agg(F.first("id", ignorenulls=True).alias("id"), *(F.sum(c).alias(c) for c in sums.names[1:]))
    per_token = float(np.log10(model.tokens + model.distinct + 1))
    return found.select(F.col("id").alias(id_col), "n_tokens", "n_known",
                        (F.col("base") - F.col("n_tokens") * per_token).alias("base_score"), "score")
