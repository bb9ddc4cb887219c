"""Near-duplicate documents by SimHash, linked through a Gray-order hierarchical index.

Each text gives a 64-bit fingerprint of its word shingles. Distinct
fingerprints are dealt to index nodes by a masked bit pattern that the members
of a node share. Inside a node they are sorted by Gray rank, so neighbours
agree on most bits. Every run of 2, 4, 8, ... neighbours becomes an upper node
that stores the mask of bits its members agree on and their pattern. A pair of
runs is dropped as a whole once their patterns already differ in more than the
allowed bits; only the surviving runs are split further.

Two fingerprints with at most ``d`` differing bits agree on at least two of
``d + 2`` blocks of bits, so one node per pair of blocks finds every link. A node with many members is split again on its free bits,
which bounds its size whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.components import connected_components
from spikewatch.llm.staging import staged

NODE_SIZE = 16_384
PIECE = 1 << 16
AT_ONCE = 256


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the lower-cased word shingles of a text, as a signed 64-bit integer.

    A bit is set when more than half of the shingle hashes have it. A text with
    fewer words is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, n, PIECE):
        stop = min(n, start + PIECE)
        shingles = (b" ".join(words[i:i + shingle_words]) for i in range(start, stop))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), dtype="<u8", count=stop - start)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(texts: Column, shingle_words: int) -> Column:
    """Column form of :func:`fingerprint`."""
    @F.arrow_udf("long")
    def of(batch: pa.Array) -> pa.Array:
        # A few texts at a time, since a batch of long ones would take its size again as strings.
        parts = (batch.slice(at, AT_ONCE).to_pylist() for at in range(0, len(batch), AT_ONCE))
        return pa.array([fingerprint(t, shingle_words) for part in parts for t in part], pa.int64())

    return of(texts)


def _gray_rank(bits: np.ndarray) -> np.ndarray:
    """Position of each pattern in the Gray-code order."""
    rank = bits.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of ``a[i]`` and ``b[i]``; every entry then names the smallest member of its set."""
    while True:
        low = np.minimum(parent[a], parent[b])
        high = np.maximum(parent[a], parent[b])
        open_ = low != high
        if not open_.any():
            return parent
        a, b = a[open_], b[open_]
        np.minimum.at(parent, high[open_], low[open_])
        while (parent[parent] != parent).any():
            parent = parent[parent]


def link_close(node: np.ndarray, bits: np.ndarray, distance: int) -> np.ndarray:
    """For rows sorted by node, then Gray rank: the first row each one is linked to inside its node."""
    n = len(bits)
    parent = np.arange(n)
    # Upper levels: what the members of each run agree on. Runs do not cross nodes at the pair test.
    ones, zeros, levels = bits, ~bits, [(bits, ~bits)]
    while len(ones) > 1:
        odd = len(ones) % 2
        pad = lambda x: np.append(x, x[-1]) if odd else x
        ones, zeros = pad(ones), pad(zeros)
        ones, zeros = ones[::2] & ones[1::2], zeros[::2] & zeros[1::2]
        levels.append((ones, zeros))
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        if len(a) > PIECE * 4:
            half = len(a) // 2
            stack += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        ones, zeros = levels[level]
        apart = np.bitwise_count((ones[a] & zeros[b]) | (zeros[a] & ones[b]))
        # Two runs can only meet when the last node of the left reaches the first node of the right.
        meets = node[np.minimum(((a + 1) << level) - 1, n - 1)] >= node[b << level]
        keep = (apart <= distance) & meets
        a, b = a[keep], b[keep]
        if not len(a):
            continue
        if level == 0:
            pairs = (a < b) & (node[a] == node[b])
            parent = _roots(parent, a[pairs], b[pairs])
            continue
        size = len(levels[level - 1][0])
        left = np.concatenate([2 * a, 2 * a, 2 * a + 1, 2 * a + 1])
        right = np.concatenate([2 * b, 2 * b + 1, 2 * b, 2 * b + 1])
        real = (left <= right) & (right < size) & (left < size)
        stack.append((level - 1, left[real], right[real]))
    return parent


def _link_nodes(distance: int):
    """A ``mapInPandas`` function over rows (node, bits, rep) that arrive sorted by node."""
    def links(frame: pd.DataFrame) -> pd.DataFrame:
        node, _ = pd.factorize(frame["node"])
        bits = frame["bits"].to_numpy().astype(np.int64).view(np.uint64)
        order = np.lexsort((_gray_rank(bits), node))
        rep = frame["rep"].to_numpy()[order]
        root = link_close(node[order], bits[order], distance)
        other = root != np.arange(len(root))
        return pd.DataFrame({"a": rep[other], "b": rep[root[other]]})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            held = frame if held is None else pd.concat([held, frame], ignore_index=True)
            last = held["node"].to_numpy() == held["node"].iloc[-1]
            if len(held) - last.sum() >= NODE_SIZE:  # whole nodes only; the last may go on
                yield links(held[~last])
                held = held[last]
        if held is not None and len(held):
            yield links(held)

    return run


def _nodes(distance: int, masks: list[int]) -> Column:
    """One (mask, shared pattern) name per way to agree on all blocks of bits but ``distance``."""
    return F.array(*[F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(m)).alias("pattern"))
                     for i, m in enumerate(masks)])


def _masks(free: list[int], distance: int) -> list[list[int]]:
    """Bit lists that cover every agreement: ``distance + 2`` blocks of ``free``, two at a time."""
    blocks = np.array_split(np.array(free), distance + 2)
    return [[int(b) for block in pair for b in block] for pair in combinations(blocks, 2)]


def _signed(bits: list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >= 1 << 63 else value


def near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits.

    ``distinct`` has one row (bits, rep) per fingerprint. Inside an index node,
    linked members all point at one of them, so links grow with the members
    and not with their pairs.
    """
    first = _masks(list(range(64)), distance)
    keyed = distinct.select("bits", "rep", F.explode(_nodes(distance, [_signed(m) for m in first])).alias("node"))
    sizes = keyed.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
    keyed = keyed.join(sizes, "node")
    small = keyed.where(F.col("size") <= NODE_SIZE).select(
        F.struct("node", F.lit(-1).alias("mask"), F.lit(0).cast("long").alias("pattern")).alias("node"), "bits", "rep")
    # A large node is split on the bits that its own mask leaves free.
    split = F.coalesce(*[F.when(F.col("node.mask") == i, _nodes(distance, [
        _signed(m) for m in _masks([b for b in range(64) if b not in set(mask)], distance)]))
        for i, mask in enumerate(first)])
    large = keyed.where(F.col("size") > NODE_SIZE).select(
        "node", "bits", "rep", F.explode(split).alias("part")).select(
        F.struct("node", "part.mask", "part.pattern").alias("node"), "bits", "rep")
    members = small.unionByName(large).select(F.xxhash64("node").alias("node"), "bits", "rep")
    return (members.repartition("node").sortWithinPartitions("node")
            .mapInPandas(_link_nodes(distance), "a long, b long"))


def simhash_groups(docs: DataFrame, shingle_words: int, max_distance: int,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, bits, component_id) per document; near-duplicates share the smallest id reachable.

    Two fingerprints are linked at ``max_distance`` or fewer differing bits.
    Copies share one fingerprint and are compared once. NULL and blank texts
    have fingerprint 0 and are linked like any other. Rows without an id get a
    fingerprint and the component of its other holders, or NULL if none has an
    id. Repeated rows are all returned.
    """
    prints = staged(docs.select(F.col(id_col).cast("long").alias("id"),
                                fingerprints(F.col(text_col), shingle_words).alias("bits")), "fingerprints")
    distinct = staged(prints.groupBy("bits").agg(F.min("id").alias("rep")), "distinct_fingerprints")
    groups = connected_components(near_links(distinct.where("rep is not null"), max_distance))
    named = distinct.join(groups, distinct["rep"] == groups["node"], "left").select(
        "bits", F.coalesce("component", "rep").alias("component_id"))
    return prints.join(named, "bits").select(F.col("id").alias(id_col), "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int, max_distance: int,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near-duplicates: of each group, the one with the smallest id stays.

    Columns are unchanged. Rows that share an id but not a group are judged
    apart. Rows without an id cannot be named as a copy and all stay.
    """
    # Texts are written once with their fingerprint and a row number, which names the row to keep.
    rows = staged(docs.where(F.col(id_col).isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), fingerprints(F.col(text_col), shingle_words).alias("bits"),
        F.struct(*docs.columns).alias("doc")), "fingerprints")
    # Fingerprints and not ids name the groups, as an id may belong to several.
    distinct = staged(rows.groupBy("bits").agg(F.min(F.struct(F.col("doc")[id_col].alias("id"), "row")).alias("first")),
                      "distinct_fingerprints")
    groups = connected_components(near_links(distinct.select("bits", F.col("bits").alias("rep")), max_distance))
    first = distinct.join(groups, distinct["bits"] == groups["node"], "left").groupBy(
        F.coalesce("component", "bits").alias("group")).agg(F.min("first").alias("first"))
    # The rows to keep grow with the documents, so they are never broadcast; hashing them spares sorting the texts.
    kept = rows.join(staged(first.select("first.row"), "first_of_group").hint("shuffle_hash"), "row", "left_semi")
    return kept.select("doc.*").unionByName(docs.where(F.col(id_col).isNull()))
