"""Group spelling variants of a corpus's words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Each word points to the most frequent word near it if that is at
least twice as frequent; following these pointers gives a group's root.

Near words share their first or their last half, so words are dealt by halves.
The rest of each word is then looked up in a bit-sliced position index: for
every position and letter, a bitset over the words of one half. A word's letters
are read once; with each letter, whole bitsets move on, and the same index one
position further follows a letter that only the other word has. One set holds
the words without an error so far, the others those with one.

Defined results: missing words are ignored, an empty table gives no rows, and
equally frequent words near a word rank in code-point order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.staging import staged

#: Bits of one bitset; more words with the same half take several.
BLOCK_WORDS = 1 << 13
LETTERS = r"A-Za-zÀ-ÿ"


def word_runs(docs: DataFrame, least_length: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, word) for every run of at least ``least_length`` letters, with A-Z in lower case."""
    lower = F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lower, F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    return docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("word"))


def count_words(words: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """(word, n) for each word of a column ``word`` that is long and frequent enough."""
    return (words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


def _by_halves(words: DataFrame) -> DataFrame:
    """(key, longer, rest, word, n): each word with each half that a near word would share.

    A key names the length of the shorter of two near words and the half they
    share. A word meets words of its own length and longer ones under the first
    length, and shorter ones under the second, where it is ``longer``.
    """
    shared = """explode(flatten(transform(array(length(word), length(word) - 1), size -> array(
        named_struct('key', concat_ws('|', size, '<', substring(word, 1, size div 2)), 'longer', size < length(word),
                     'rest', substring(word, size div 2 + 1)),
        named_struct('key', concat_ws('|', size, '>', right(word, size - size div 2)), 'longer', size < length(word),
                     'rest', left(word, length(word) - size + size div 2)))))) AS half"""
    return words.selectExpr("word", "n", shared).select(
        "half.*", "word", "n")


def near_pairs(equal: list[str], longer: list[str]) -> Iterator[tuple[int, int, bool]]:
    """Pairs one error apart: (place in ``equal``, place in either list, whether that is ``longer``).

    All words of ``equal`` have the same length and those of ``longer`` one
    letter more. A pair within ``equal`` comes in both orders.
    """
    for is_longer, others in ((False, equal), (True, longer)):
        for start in range(0, len(others), BLOCK_WORDS):
            block = others[start:start + BLOCK_WORDS]
            index: list[dict[str, int]] = [defaultdict(int) for _ in range(len(block[0]) + 1)]
            for k, word in enumerate(block):
                for at, letter in enumerate(word):
                    index[at][letter] |= 1 << k
            everyone = (1 << len(block)) - 1
            for i, word in enumerate(equal):
                none, one = everyone, 0  # words that agree so far with no error and with one
                if is_longer:
                    for at, letter in enumerate(word):
                        one = (one | none) & index[at + 1].get(letter, 0)
                        none &= index[at].get(letter, 0)
                    one |= none  # the further letter is the last
                else:
                    for at, letter in enumerate(word):
                        same = index[at].get(letter, 0)
                        one = one & same | none & ~same
                        none &= same
                while one:
                    k = one.bit_length() - 1
                    one ^= 1 << k
                    yield i, start + k, is_longer


def _best_in_group(key: str, rows: list[tuple]) -> Iterable[tuple[str, int, str, int]]:
    """(word, its near words in this group, the most frequent of them, its count) for words with any."""
    equal, longer = [r for r in rows if not r[0]], [r for r in rows if r[0]]
    found: dict[str, list] = {}
    by_end = "|>|" in key
    for i, k, is_longer in near_pairs([r[1] for r in equal], [r[1] for r in longer]) if equal else ():
        a, b = equal[i], (longer if is_longer else equal)[k]
        if by_end and is_longer and b[1].startswith(a[1]):
            continue  # these two share their first half too and meet there
        for (_, _, word, _), (_, _, other, n) in ((a, b), (b, a)) if is_longer else ((a, b),):
            best = found.setdefault(word, [0, other, n])
            best[0] += 1
            if (-n, other) < (-best[2], best[1]):
                best[1:] = other, n
    return ((word, *best) for word, best in found.items())


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of rows that are sorted by key."""
    now, rows, out = None, [], []

    def flush() -> pa.RecordBatch:
        columns = list(zip(*out, strict=True)) or [(), (), (), ()]
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.string(), pa.int64(), pa.string(), pa.int64()), strict=True)], names=["word", "n_near", "best", "best_n"])

    for batch in batches:
        for key, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != now:
                if len(rows) > 1:
                    out += _best_in_group(now, rows)
                now, rows = key, []
            rows.append(row)
        yield flush()
    if len(rows) > 1:
        out += _best_in_group(now, rows)
    yield flush()


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best, best_n) of every word with a near one; ``words`` holds each ``word`` once, with its ``n``."""
    dealt = _by_halves(words).repartition("key").sortWithinPartitions("key")
    found = dealt.mapInArrow(_search, "word string, n_near long, best string, best_n long")
    order = F.struct(-F.col("best_n"), "best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min_by("best", order).alias("best"),
                                     F.max("best_n").alias("best_n"))


def variant_groups(words: DataFrame, least_ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of a table of words and their counts.

    ``form`` is the most frequent near word if it is at least ``least_ratio``
    times as frequent, and ``root`` the last word that forms lead to. Counts
    grow along that way, so its length is bounded by their logarithm, and the
    doubling of pointers by the logarithm of that.
    """
    words = staged(words.where("word IS NOT NULL").select("word", "n"), "words")
    follows = F.col("best_n") >= least_ratio * F.col("n")
    found = staged(words.join(near_words(words), "word", "left").select(
        "word", F.when(follows, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(follows, F.col("best_n")).alias("form_n")), "forms")
    links, moved = found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), True
    while moved:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        jumped = staged(links.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        moved, links = not jumped.where("moved").isEmpty(), jumped.select("word", "root")
    return found.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
