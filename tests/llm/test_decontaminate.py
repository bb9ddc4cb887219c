"""Benchmark passages planted in made-up documents, whole, edited and absent."""

import random

from spikewatch.llm import decontaminate
from spikewatch.llm.decontaminate import benchmark_overlaps, drop_contaminated


def words(rng, n):
    return [rng.choice("abcdefgh") + rng.choice("aeiou") + str(rng.randrange(40)) for _ in range(n)]


def tables(spark):
    rng = random.Random(2)
    items = [words(rng, n) for n in (15, 30, 60, 9)]
    replaced = list(items[1])
    replaced[6], replaced[17], replaced[23] = "other", "words", "here"
    rest = lambda: words(rng, 50)
    docs = {
        1: rest() + items[0] + rest(), 2: rest() + replaced, 3: items[2][10:40] + rest(), 4: items[3], 5: rest(),
        6: rest() + items[2][:8] + rest(),  # too short a piece
        7: [w for pair in zip(items[1], rest()) for w in pair],  # the words, but not side by side
    }
    rows = [(i, " ".join(w), "x", i) for i, w in docs.items()]
    rows += [(8, None, None, 0), (9, "", "", 0), (None, " ".join(items[0]), "", 0), rows[0],
             (10, ", ".join(items[0]).upper() + "!", "", 0)]
    benchmark = [(100 + i, " ".join(w)) for i, w in enumerate(items)] + [(200, None), (None, "a b c"), (201, "two words")]
    return (spark.createDataFrame(rows, "doc_id long, text string, item string, words int"),
            spark.createDataFrame(benchmark, "item_id long, text string"))


def test_passages_are_found(spark, monkeypatch):
    docs, benchmark = tables(spark)
    want = {(1, 100), (2, 101), (3, 102), (4, 103), (10, 100)}
    for limit in (decontaminate.BROADCAST_SEEDS, 0):  # with and without a broadcast
        monkeypatch.setattr(decontaminate, "BROADCAST_SEEDS", limit)
        found = benchmark_overlaps(docs, benchmark).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == sorted(want)
    assert {r.doc_id: r.matched_words for r in found}[1] == 13


def test_clean_documents_stay(spark):
    docs, benchmark = tables(spark)
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 5, 6, 7, 8, 9]
    assert drop_contaminated(docs.limit(0), benchmark).count() == 0
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def best_share(doc, item):
    """The largest share of equal words in 13 aligned words, or in the whole item if that is shorter."""
    size = min(len(item), 13)
    best = 0
    for shift in range(1 - len(item), len(doc)):
        equal = [0 <= i + shift < len(doc) and doc[i + shift] == w for i, w in enumerate(item)]
        best = max(best, *(sum(equal[i:i + size]) for i in range(len(item) - size + 1)))
    return best / size


def test_items_of_every_length_equal_brute_force(spark):
    rng = random.Random(6)
    items = {n: words(rng, n) for n in range(1, 41)}
    docs = {}
    for n, item in items.items():
        for replaced in (0, n // 5, n // 5 + 1):
            copy = list(item)
            for i in rng.sample(range(n), min(replaced, n)):
                copy[i] = f"new{i}"
            docs[len(docs)] = words(rng, 9) + copy + words(rng, 9)
    found = benchmark_overlaps(spark.createDataFrame([(i, " ".join(d)) for i, d in docs.items()], "doc_id long, text string"),
                               spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string"))
    want = {(i, n) for i, doc in docs.items() for n, item in items.items() if best_share(doc, item) >= 0.8}
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    # Of longer items, a window may lie between replaced words that break all its seeds.
    assert got <= want and not {(i, n) for i, n in want - got if n < 13}
    assert len(got) > 0.97 * len(want)
