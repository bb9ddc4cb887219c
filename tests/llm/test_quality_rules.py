"""Document measures against a plain Python count."""

import random
import re

from spikewatch.llm.quality_rules import keep_good, quality_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    n = len(words)
    return {"n_words": n, "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated),
            "base_failed": n < 20 or 100 * len(repeated) > 30 * n}


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "one", "a b c d e f g h", "x " * 40, "\n".join(["same line"] * 9 + ["other"]),
             "a\x0bb\x0cc\rd e   f", "\U0001f600 é <b>#|&</b>", "\n\n  end"]
    for size in (30, 60, 200):
        texts += [" ".join(rng.choices("ab", k=size)), " ".join(rng.choices(["the", "of", "rain", "#x", "\n"], k=size))]
    block = " ".join(f"w{i}" for i in range(12))
    texts += [f"{block} middle {block}", f"{block} {block} {block}", block + " the" * 3 + " " + block[3:]]
    rows = [(i, t, 1, "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, measures string")
    for r in quality_report(docs).collect():
        want = plain_measures(texts[r.doc_id])
        assert {k: r[k] for k in want} == want, texts[r.doc_id]
        assert not (r.kept and r.base_failed)


def test_only_good_documents_stay(spark):
    good = "The rain fell on the town and the people of the town stayed in for most of that long grey day in May."
    rows = [(1, good, None), (2, " ".join(w + "###" for w in good.split()), 2), (3, good.upper(), 3), (4, None, 4),
            (1, good, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    assert keep_good(docs).collect() == [docs.first()] * 2
    assert keep_good(docs.limit(0)).count() == 0
