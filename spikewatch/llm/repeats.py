"""Remove repeated passages found with enhanced suffix arrays.

The suffix array of a whole corpus fits no machine, so it is built in parts
that cannot share a repeat. Every string of ``length`` bytes has an anchor: the
leftmost of its 32-byte substrings with the lowest hash. Equal strings have
equal anchors, so it is enough to sort the suffixes around each anchor. Strings
that follow each other and share an anchor form one region.

* Anchors that occur once hold no repeat. A Bloom filter of fixed size drops
  nearly all of them where they are read.
* Equal regions are combined before the shuffle: all but the first are repeats
  as a whole.
* For the different regions of one anchor, an enhanced suffix array (suffixes
  in order, with common prefix lengths) is scanned with a stack. Each interval
  of suffixes with a common prefix whose occurrences follow different bytes is
  a maximal repeat, with all its occurrences.
* An anchor with very many different regions is split by whole strings instead.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.staging import staged
from spikewatch.llm.url_filter import build_filter, passes

ANCHOR = 32
#: Texts are read in pieces of about this many bytes.
PIECE = 1 << 20
PLACE = ("doc", "version", "start")
#: Anchors with more different regions than this are split by whole strings.
LARGE = 4_096


def anchored_regions(data: np.ndarray, valid: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, first start, last start) of each run of strings that share an anchor.

    ``valid`` marks the starts whose strings lie inside one document.
    """
    h = data.astype(np.uint64) + np.uint64(1)
    power = np.array([0x9E3779B97F4A7C15], dtype=np.uint64)
    for step in (1, 2, 4, 8, 16):
        h = h[:-step] * power + h[step:]
        power = power * power
    h ^= h >> np.uint64(31)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    span, wide = length - ANCHOR + 1, 1
    low = np.arange(len(h), dtype=np.int32)
    while wide < span:  # the leftmost lowest hash among 2, 4, 8, ... and at last ``span`` positions
        step = min(wide, span - wide)
        left, right = low[:-step], low[step:]
        low = np.where(h[right] < h[left], right, left)
        wide += step
    starts = np.flatnonzero(valid[:len(low)])
    anchors = low[starts]
    new = np.flatnonzero(np.diff(anchors, prepend=-1))
    return h[anchors[new]].view(np.int64), starts[new], starts[np.append(new[1:], len(starts)) - 1]


def _regions(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Each piece of a string array: its bytes, and per region the piece's offset in the document, the document, the
    anchor's hash and the first and last start."""
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for at in range(int(ends[0]), int(ends[-1]), PIECE):
        stop = min(at + PIECE + length - 1, int(ends[-1]))  # strings that start in this piece end inside it
        doc = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(np.clip(ends, at, stop)))
        valid = doc[:max(0, stop - at - length + 1)] == doc[length - 1:]
        if valid.any():
            key, first, last = anchored_regions(data[at:stop], valid, length)
            yield data[at:stop], at - ends[doc[first]], doc[first], key, first, last


def _anchors(text: Column, length: int) -> Column:
    @F.arrow_udf("array<long>")
    def hashes(texts: pa.Array) -> pa.Array:
        found = [(doc, key) for _, _, doc, key, _, _ in _regions(texts, length)]
        doc, key = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.int64),) * 2
        ends = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=len(texts)))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(key))

    return hashes(text)


def _region_rows(text: Column, length: int, often: Broadcast) -> Column:
    """The regions of a text whose anchor passes the filter ``often``."""
    @F.arrow_udf("array<struct<anchor: long, start: long, region: binary>>")
    def rows(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        for data, *columns in _regions(texts, length):
            raw, kept = data.tobytes(), passes(columns[2], often.value)
            for offset, doc, key, a, b in zip(*(c[kept].tolist() for c in columns), strict=True):
                out[doc].append({"anchor": key, "start": offset + a, "region": raw[a:b + length]})
        return pa.array(out, pa.list_(pa.struct([("anchor", pa.int64()), ("start", pa.int64()), ("region", pa.binary())])))

    return rows(text)


def _common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two suffixes that agree on ``known`` bytes."""
    low, high = known, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[known:middle] == b[known:middle] else (low, middle - 1)
    return low


def maximal_repeats(texts: list[bytes], length: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """(repeat length, [(text, start), ...]) of every maximal repeat of at least ``length`` bytes."""
    suffixes = sorted((text[i:], t, i) for t, text in enumerate(texts) for i in range(len(text) - length + 1))
    places = [(t, i) for _, t, i in suffixes]
    before = [texts[t][i - 1] if i else None for t, i in places]
    stack: list[tuple[int, int]] = []  # (common prefix, first suffix) of the open intervals
    for n in range(1, len(suffixes) + 1):
        common = 0
        if n < len(suffixes):
            a, b = suffixes[n - 1][0], suffixes[n][0]
            common = _common_prefix(a, b, length) if a[:length] == b[:length] else 0
        first = n - 1
        while stack and stack[-1][0] > common:
            size, first = stack.pop()
            left = before[first:n]
            if None in left or len(set(left)) > 1:  # cannot be extended to the left with all its occurrences
                yield size, places[first:n]
        if common and (not stack or stack[-1][0] < common):
            stack.append((common, first))


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as the fewest that cover the same bytes."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], stop))
        else:
            out.append((start, stop))
    return out


def _repeated_parts(length: int):
    """A ``mapInArrow`` function over (anchor, region, doc, version, start), sorted by anchor: parts that start earlier elsewhere."""
    def parts(rows: list[tuple]) -> Iterator[tuple]:
        spans = defaultdict(list)
        for size, places in maximal_repeats([row[1] for row in rows], length):
            where = [(rows[t][2], rows[t][3], rows[t][4] + i) for t, i in places]
            first = min(where)
            for doc, version, start in (w for w in where if w != first):
                spans[doc, version].append((start, start + size))
        for key, found in spans.items():
            yield from ((*key, *span) for span in merge_spans(found))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            out: list[tuple] = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and held[-1][0] != row[0]:
                    out += parts(held) if len(held) > 1 else []
                    held = []
                held.append(row)
            yield _spans(out)
        yield _spans(list(parts(held)) if len(held) > 1 else [])

    return run


def _spans(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc", "version", "start", "stop"])


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """(doc, version, start, stop): parts of documents made of strings that also start earlier.

    ``docs`` has (doc, version, text); earlier means a smaller (doc, version) or
    an earlier start in the same one. Spans may overlap.
    """
    anchors = docs.select(F.explode_outer(_anchors(F.col("text"), length)).alias("anchor"))
    often = staged(anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1 and anchor is not null"), "anchors")
    share = lambda hashes: docs.sparkSession.sparkContext.broadcast(build_filter(hashes))
    found = docs.select("doc", "version", _region_rows(F.col("text"), length, share(often.select("anchor"))).alias("rows"))
    regions = staged(found.select("doc", "version", F.explode_outer("rows").alias("r")).select("doc", "version", "r.*").where(
        "anchor is not null").withColumn("same", F.xxhash64("region")), "regions")

    place = F.struct(*PLACE)
    first = staged(regions.groupBy("anchor", "same").agg(F.min(place).alias("first")), "first_regions")
    whole = regions.select("anchor", "same", *PLACE, F.length("region").alias("size")).join(
        first, ["anchor", "same"]).where(place != F.col("first")).select(
        *PLACE, (F.col("start") + F.col("size")).alias("stop"))

    # Only the bytes of regions that share their anchor with a different one are compared.
    sizes = first.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    several = staged(first.join(sizes, "anchor").select("anchor", "same", "first.*", "n"), "mixed_regions")
    wanted = share(several.select(F.xxhash64("anchor", "same", *PLACE)))

    @F.arrow_udf("boolean")
    def is_wanted(hashes: pa.Array) -> pa.Array:
        return pa.array(passes(hashes.to_numpy(), wanted.value))

    several = regions.where(is_wanted(F.xxhash64("anchor", "same", *PLACE))).join(
        several, ["anchor", "same", *PLACE])
    small = several.where(F.col("n") <= LARGE).select("anchor", "region", *PLACE)
    parts = small.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _repeated_parts(length), "doc long, version long, start long, stop long")
    strings = several.where(F.col("n") > LARGE).select("doc", "version", "start", "region", F.explode(
        F.sequence(F.lit(0), F.length("region") - length)).alias("i")).select(
        "doc", "version", (F.col("start") + F.col("i")).alias("start"),
        F.sha2(F.substring("region", F.col("i") + 1, F.lit(length)), 256).alias("string"))
    earliest = strings.groupBy("string").agg(F.min(F.struct(*PLACE)).alias("first"), F.count("*").alias("n"))
    split = strings.join(earliest.where("n > 1"), "string").where(F.struct(*PLACE) != F.col("first")).select(
        "doc", "version", "start", (F.col("start") + length).alias("stop"))
    return whole.unionByName(parts).unionByName(split)


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, removed, kept) per row: the spans of bytes that repeat an earlier string, and the other bytes.

    Texts are UTF-8 bytes; a NULL text is empty. Every byte of a string of
    ``length`` bytes that also starts earlier is removed: in a document with a
    smaller id, or earlier in the same one. Of rows that share an id but not the
    text, one counts as earlier; equal rows do not repeat each other. Rows
    without an id come first.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63)).alias("doc"),
                       F.pmod(F.xxhash64(text), F.lit(1 << 24)).alias("version"), text.alias("text"))
    spans = repeated_spans(rows.select("doc", "version", "text"), length).groupBy("doc", "version").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans"))

    @F.arrow_udf("struct<removed: array<struct<start: long, stop: long>>, kept: binary>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts, found, strict=True):
            raw = text.as_buffer().to_pybytes()
            removed = merge_spans([(s["start"], s["stop"]) for s in spans.as_py() or []])
            edges = [0, *(x for span in removed for x in span), len(raw)]
            out.append({"removed": [{"start": a, "stop": b} for a, b in removed],
                        "kept": b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))})
        return pa.array(out, pa.struct([("removed", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                                        ("kept", pa.binary())]))

    return rows.join(spans, ["doc", "version"], "left").select(
        id_col, F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "spans").alias("cut")).select(
        id_col, "n_bytes", "cut.removed", "cut.kept")
