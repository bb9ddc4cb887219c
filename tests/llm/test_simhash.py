"""SimHash groups against a brute-force comparison of all pairs."""

import random

import numpy as np
import xxhash

from spikewatch.llm.components import connected_components
from spikewatch.llm.simhash import NODE_SIZE, drop_near_duplicates, link_close, near_links, simhash_groups

SCHEMA = "doc_id long, text string, node string, rep int"


def plain_fingerprint(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ")
    words = [w for w in words.replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(bits, distance):
    """{key: smallest key reachable} for a dict of fingerprints."""
    group = {k: k for k in bits}
    changed = True
    while changed:
        changed = False
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= distance and group[b] > group[a]:
                    group[b], changed = group[a], True
    return group


def texts():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(50)]
    base = [" ".join(rng.choices(vocabulary, k=400)) for _ in range(12)]
    rows = [None, "", "  \n", "One", "one two", "ONE two three", "é É é", "a\tb\nc  d"]
    for text in base:
        rows += [text, text.upper(), text + " tail", text.replace("w7 ", "w8 ", 1)]
    return rows


def test_groups_equal_brute_force(spark):
    rows = [(i * 3, t, "x", 1) for i, t in enumerate(texts())]
    got = {r.doc_id: r for r in simhash_groups(spark.createDataFrame(rows, SCHEMA), 3, 2).collect()}
    bits = {i: plain_fingerprint(t) for i, t, *_ in rows}
    assert {i: r.bits % 2**64 for i, r in got.items()} == bits
    want = plain_groups(bits, 2)
    assert {i: r.component_id for i, r in got.items()} == want
    assert len(set(want.values())) < len(want) - 12


def test_close_fingerprints_inside_nodes():
    rng = np.random.default_rng(3)
    for n, distance in ((1, 2), (2, 2), (300, 2), (500, 3)):
        node = np.sort(rng.integers(0, 4, n))
        centre = rng.integers(0, 2**63, 4, dtype=np.uint64)
        bits = centre[rng.integers(0, 4, n)]
        for _ in range(4):
            bits = bits ^ (np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64))
        found = link_close(node, bits, distance)
        for k in range(4):
            rows = np.flatnonzero(node == k)
            want = plain_groups({int(r): int(bits[r]) for r in rows}, distance)
            assert {int(r): int(found[r]) for r in rows} == want


def test_large_nodes_are_split(spark):
    """More fingerprints share half their bits than one node may hold (made-up fingerprints)."""
    n = NODE_SIZE + 500
    chain = spark.range(n).selectExpr("id * 8 as bits", "id as rep")
    groups = connected_components(near_links(chain, 2))
    assert groups.count() == n and groups.agg({"component": "max"}).first()[0] == 0


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (5, 4)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_of_each_group_stays(spark):
    same = "the quick brown fox jumps over the lazy dog again and again"
    rows = [(5, same, "x", 1), (2, same, "y", 2), (2, same, "y", 2), (9, "other words here now", None, None),
            (None, same, "z", 3)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA), 3, 2)
    assert kept.columns == ["doc_id", "text", "node", "rep"]
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 9]
    assert drop_near_duplicates(spark.createDataFrame([], SCHEMA), 3, 2).count() == 0


def test_different_texts_that_share_an_id_stay(spark):
    texts = ["the quick brown fox jumps over the lazy dog again and again", "other words stand here now", "and a third text of its own"]
    rows = [(1, texts[0], "", 0), (1, texts[1], "", 0), (1, texts[1], "", 0), (2, texts[1], "", 0), (2, texts[2], "", 0)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA), 3, 2)
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(1, texts[0]), (1, texts[1]), (2, texts[2])])
