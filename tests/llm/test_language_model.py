"""Language model scores against plain counts, with and without quantisation in the way."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spikewatch.llm import language_model
from spikewatch.llm.language_model import score_texts, train

SCHEMA = "doc_id long, text string, score string, key int"


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), " "]


def made_up_texts(n, seed):
    """Word chains in which each word has few usual followers."""
    pick = random.Random(seed)
    out = []
    for _ in range(n):
        word, words = 0, []
        for _ in range(pick.randrange(60)):
            word = (word * 7 + pick.choice((1, 1, 1, 2, 3))) % 50
            words.append(pick.choice((f"w{word}", f"W{word}")))
        out.append(pick.choice((" ", "\n")).join(words))
    return out


@pytest.mark.parametrize("frequent", [1 << 20, 20])
def test_base_scores_are_exact(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_SHARE", frequent)
    learn = [*made_up_texts(200, 1), None, "", "é É a\x1cb"]
    rows = [(i % 150 or None, t) for i, t in enumerate([*learn, "new words only", "w1 new w1", "w1 new w1", *["word"] * 3, "long " * 200_000])]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows + rows[:3]], SCHEMA)
    model = train(spark.createDataFrame([(t,) for t in learn], "text string"))
    c = Counter(w for t in learn for w in tokens(t))
    n, v = c.total(), len(c)
    want = Counter()
    for i, t in rows + rows[:3]:
        base = sum(math.log10((c[w] + 1) / (n + v + 1)) for w in tokens(t))
        want[i, len(tokens(t)), sum(c[w] > 0 for w in tokens(t)), round(base, 3)] += 1
    got = score_texts(docs, model).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 3)) for r in got) == want
    assert (model.tokens, model.distinct) == (n, v)
    assert all(r.score < 0 for r in got)


def test_probabilities_sum_to_one_and_predict(spark):
    texts = made_up_texts(3_000, 2)
    model = train(spark.createDataFrame([(t,) for t in texts], "text string"))
    read = language_model.token_hashes
    sums = []
    for before in [*(f"w{i}" for i in range(50)), "", "unseen"]:
        after = [read([f"{before} w{i}"])[0][-3:-1] for i in range(50)] + [read([before])[0][-2:]]
        sums.append(sum(10 ** model.log_probabilities(h)[0] for h in after))
    # A level spans a factor of 2 ** 0.5, and so may a sum; over all words that evens out.
    assert 0.95 < np.mean(sums) < 1.05 and 2 ** -0.5 < min(sums) and max(sums) < 2 ** 0.5
    held_out = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(made_up_texts(200, 3))], SCHEMA)
    rows = score_texts(held_out, model).collect()
    assert sum(r.score for r in rows) > 0.6 * sum(r.base_score for r in rows)  # followers are easier to tell than words


@pytest.mark.parametrize(("held", "off"), [(1, 1e-6), (300, 0.1), (1 << 25, 0.1)])
def test_words_and_pairs_too_rare_for_the_filter_count(spark, monkeypatch, held, off):
    monkeypatch.setattr(language_model, "HELD_SHARE", held)
    monkeypatch.setattr(language_model, "FREQUENT_SHARE", 100)
    learn = made_up_texts(500, 4)
    model = train(spark.createDataFrame([(t,) for t in learn], "text string"))
    used = Counter(w for t in learn for w in tokens(t))
    pairs = Counter(p for t in learn for p in zip([" ", *tokens(t)], tokens(t), strict=False))
    pairs = Counter({p: n for p, n in pairs.items() if n > 1})
    opened, followers = Counter(), Counter()
    for (a, _), n in pairs.items():
        opened[a] += n
        followers[a] += 1

    def probability(a, b):
        free = max(used[a] - opened[a] + followers[a], 1)
        return (pairs[a, b] + free * max(used[b], 1) / used.total()) / (opened[a] + free)

    texts = dict(enumerate([*learn[:50], *made_up_texts(50, 5), "w1 unseen w3"]))
    got = score_texts(spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA), model).collect()
    assert len(got) == len(texts)
    for r in got:
        text = tokens(texts[r.doc_id])
        want = sum(math.log10(probability(a, b)) for a, b in zip([" ", *text], text, strict=False))
        assert abs(r.score - want) <= off * len(text)


def test_pairs_of_frequent_words_are_weighed_without_a_join(spark, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_SHARE", 100)
    uses = {1: 500, 2: 400, 0xFFFFFFFF: 300, 7: 3, 0xFFFFFFF0: 2}  # the last two are not frequent among 1,000 tokens
    words = spark.createDataFrame([(w, n, n + 1) for w, n in uses.items()], "word long, uses long, free long")
    pairs = [(a, b) for a in uses for b in uses]
    keys = spark.createDataFrame([(int(np.uint64(a << 32 | b).astype(np.int64)), 2) for a, b in pairs], "key long, n long")
    want = sorted((uses[a] + 1, uses[b]) for a, b in pairs)
    assert sorted((r.free, r.uses) for r in language_model._with_weights(keys, words, 1_000).collect()) == want
    joined = language_model._with_weights(keys, words.where("uses > 10"), 1_000)  # nothing to join the others with
    assert sorted((r.free, r.uses) for r in joined.collect()) == [x for x in want if min(x) > 10]


def test_counts_leave_in_lists_and_add_up(monkeypatch):
    for name, value in {"BUCKETS": 8, "AT_ONCE": 50, "COUNTED_AT_ONCE": 2_000, "BUCKETS_AT_ONCE": 3}.items():
        monkeypatch.setattr(language_model, name, value)
    texts = made_up_texts(300, 6)
    sent = pa.Table.from_batches(language_model._count(iter([pa.record_batch({"text": texts})])))
    used = Counter(w for t in texts for w in tokens(t))
    pairs = Counter(p for t in texts for p in zip([" ", *tokens(t)], tokens(t), strict=False))
    assert len(sent) < len(pairs)
    got = pa.Table.from_batches(language_model._add_up(iter(sent.sort_by("bucket").to_batches()))).to_pylist()
    assert len({(r["kind"], r["key"]) for r in got}) == len(got)
    assert sorted(r["n"] for r in got if r["kind"] == language_model.WORD) == sorted(used.values())
    assert sorted(r["n"] for r in got if r["kind"] == language_model.PAIR) == sorted(n for n in pairs.values() if n > 1)


def test_counts_come_back_from_the_filter(spark):
    pick = np.random.default_rng(5)
    keys = pick.integers(0, 1 << 62, 20_000)
    n = np.minimum(pick.zipf(1.5, 20_000) + 1, 1 << 30)
    rows = [(1, int(k), int(x), int(math.log2(x))) for k, x in zip(keys, n, strict=True)]
    held = language_model.build_log_counts(spark.createDataFrame(rows, "kind byte, key long, n long, level int"))
    got = held.read(keys.astype(np.uint64), 1)
    assert (got > n / 2).all() and np.mean(got < 2 * n) > 0.99  # never too low, rarely a level too high
    assert np.mean(held.read(pick.integers(0, 1 << 62, 20_000).astype(np.uint64), 1) > 0) < 0.01


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 1)], SCHEMA)
    row = score_texts(docs, train(docs.limit(0))).collect()[0]
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0) and row.score <= 0
    assert score_texts(docs.limit(0), train(docs)).count() == 0
