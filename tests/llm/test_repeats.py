"""Repeated passages against a brute-force search through all strings."""

import random

import pytest

from spikewatch.llm import repeats
from spikewatch.llm.repeats import maximal_repeats, remove_repeats

LENGTH = 100


def plain_kept(rows):
    """(removed spans, kept bytes) of each (id, text), by looking every string up."""
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - LENGTH + 1):
            string = raw[i:i + LENGTH]
            if string in seen:
                gone[i:i + LENGTH] = [True] * LENGTH
            seen.add(string)
        out[doc] = (sum(g and not p for g, p in zip(gone, [False, *gone], strict=False)),
                    bytes(b for b, g in zip(raw, gone, strict=True) if not g))
    return out


def made_up_texts():
    rng = random.Random(9)
    words = lambda n: " ".join(rng.choice(["rain", "é", "the", "sun", "of", "x1", "long-word"]) + str(rng.randrange(90)) for _ in range(n))
    passage, line = words(60), words(15)[:104].ljust(104, "!")
    texts = [None, "", "short", "a" * 99, "a" * 100, "a" * 350, "ab" * 120, line, passage, passage, "é" * 120, passage[3:103]]
    for i in range(60):
        part = words(40)
        texts.append(rng.choice([part, part + passage, passage[i:] + part, part + line + part, part + " " + line + "\n" + passage[:120 + i],
                                 passage.replace("rain", "snow", 1), passage[:150] + part[:7] + passage[150:]]))
    return texts


@pytest.mark.parametrize("large", [repeats.LARGE, 2])
def test_kept_bytes_equal_brute_force(spark, monkeypatch, large):
    monkeypatch.setattr(repeats, "LARGE", large)
    rows = [(i * 7 % 1_000, t) for i, t in enumerate(made_up_texts())]
    want = plain_kept(rows)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, doc string, start int")
    got = remove_repeats(docs, LENGTH).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (len(r.removed), bytes(r.kept)) == want[r.doc_id], r.doc_id
    assert sum(len(r.kept) < r.n_bytes for r in got) > 20


def test_repeated_rows_and_no_documents(spark):
    text = "".join(chr(65 + i * i % 57) for i in range(150))
    rows = [(4, text), (4, text), (None, text), (9, text)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), LENGTH).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in got) == [(0, 150), (4, 0), (4, 0), (9, 0)]
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string"), LENGTH).count() == 0


def test_maximal_repeats_have_all_occurrences():
    texts = [b"xabcdeY", b"zabcdeY", b"qabcdW", b"abcdeY"]
    found = {(size, tuple(sorted(places))) for size, places in maximal_repeats(texts, 4)}
    assert found == {(6, ((0, 1), (1, 1), (3, 0))), (4, ((0, 1), (1, 1), (2, 1), (3, 0)))}
