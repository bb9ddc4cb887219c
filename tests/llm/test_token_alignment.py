"""Token alignment against a brute-force version on whole texts."""

import json
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spikewatch.llm.token_alignment import (
    TokenAligner, align_texts, byte_level_bytes, last_of_groups, link_support, share_tokenizers,
)


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def brute_force(files, texts):
    """Groups as text and links (pairs of ids) of each text, token by token."""
    a, b = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    names = {i: t for t, i in json.loads(files[0])["model"]["vocab"].items()}
    out = []
    for text in texts:
        if not text:
            out.append(("", []))
            continue
        a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        sides = ([(i, byte_level_bytes(names[i])) for i in a_ids],
                 [(i, bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i)
                   else b.id_to_piece(i).replace("▁", " ").encode()) for i in b_ids])
        if any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
            out.append(("", []))
            continue
        ends = []
        for side in sides:
            at, found = 0, {}
            for i, t in side:
                at += len(t)
                found[at] = i
            ends.append(found)
        groups, links, start = [], [], 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            groups.append("|".join(",".join(str(i) for e, i in found.items() if start < e <= end) for found in ends))
            links.append((ends[0][end], ends[1][end]))
            start = end
        out.append((";".join(groups), links))
    return out


def odd_texts():
    """Made-up texts of white space, marks and letters that tempt the aligner to cut in the wrong place."""
    pick = random.Random(3)
    signs = [*" \n\t\x85 ▁Ġ́'sté,.a1漢\x00", "  ", " the", "ing", " Wörter", "<|endoftext|>", "<0x0A>", "</s>"]
    return ["".join(pick.choices(signs, k=pick.randrange(1, 30))) for _ in range(3_000)]


def test_equals_brute_force(files):
    aligner = TokenAligner(*files)
    texts = [None, "", " ", "   ", "\n", "plain words only", *odd_texts()]
    for _ in range(2):  # the second time from memory
        for text, got, (groups, links) in zip(texts, aligner(texts), brute_force(files, texts), strict=True):
            assert got[0] == groups, repr(text)
            assert len(got[1]) == 4 * len(links)
            assert got[2] == sum(len(g.split("|")[0].split(",")) for g in groups.split(";") if g)


def test_corpus_counts(spark, files):
    texts = [None, "", *odd_texts()[:300], "the end", "the end", "word " * 1_000]
    ids = [None if i % 50 == 0 else i % 200 for i in range(len(texts))]  # some missing, some repeated
    docs = spark.createDataFrame([(i, t, -1, "x") for i, t in zip(ids, texts, strict=True)],
                                 "doc_id long, text string, n_best int, links string")
    found = align_texts(docs, share_tokenizers(spark, *files)).drop("groups")
    got = link_support(found, TokenAligner(*files).links).collect()
    want = brute_force(files, texts)
    counts = Counter(pair for _, links in want for pair in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    assert Counter((r.doc_id, r.n_groups, r.n_best, r.count_sum) for r in got) == Counter(
        (i, len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links))
        for i, (_, links) in zip(ids, want, strict=True))
    assert link_support(found.limit(0), TokenAligner(*files).links).count() == 0


def test_long_chain_of_overlaps():
    """A made-up text whose tokens overlap from end to end, so that they are one group."""
    import numpy as np
    a, b = np.append(np.arange(2, 4_000, 2), 4_001), np.append(np.arange(1, 4_000, 2), 4_001)
    last_a, last_b = last_of_groups(a, b)
    assert set(last_a) == set(last_b) == {len(a) - 1}
