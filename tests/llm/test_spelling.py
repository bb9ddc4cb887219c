"""Spelling variants against a brute-force comparison of all words."""

import random

import pytest

from spikewatch.llm import spelling
from spikewatch.llm.spelling import count_words, variant_groups, word_runs


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts):
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    form = {}
    for w, vs in near.items():
        best = min(vs, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


@pytest.mark.parametrize("block", [3, 1 << 13])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    pick = random.Random(4)
    words = {"".join(pick.choices("abé", k=pick.randrange(1, 9))) for _ in range(700)} | {"aaaaaaaa", "b" * 3_000, "b" * 2_999}
    counts = {w: pick.choice((3, 3, 6, 7, 12, 24, 48, 96)) for w in sorted(words)}
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 9, "x")], "word string, n long, root string")
    got = variant_groups(table).collect()
    assert {tuple(r) for r in got} == brute_force(counts) and len(got) == len(counts)
    assert variant_groups(table.limit(0)).count() == 0


def test_words_of_documents(spark):
    rows = [(1, "Straße, STRASSE! x2straße"), (1, None), (None, ""), (2, "ÉTÉ été Škoda"), (2, "word " * 200_000)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, word int")
    runs = word_runs(docs, least_length=3)
    assert {(r.word, r.n) for r in count_words(runs, 3, 1).collect()} == {
        ("straße", 2), ("strasse", 1), ("ÉtÉ", 1), ("été", 1), ("koda", 1), ("word", 200_000)}
    assert {r.word for r in count_words(runs, 5, 2).collect()} == {"straße"}
