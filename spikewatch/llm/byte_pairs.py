"""Byte-level BPE encoding and decoding with padded numpy matrices.

Pieces of about the same length share one matrix of token ids, padded on the
right. In each round every row merges its leftmost pair of lowest rank, found
through a hash table of pairs, and closes the gap; rows without a pair to merge
leave the matrix. Pieces of more than 256 bytes would need as many rounds as
bytes and take their merges from a heap instead, in the same order.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from spikewatch.llm.pieces import PieceEncoder, kept_with_broadcast

NO_PAIR = np.int32(2**31 - 1)
LONGEST_ROW = 256
REMEMBERED, AT_ONCE = 120_000, 256


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, by id: lines of a base64 token and its rank."""
    pairs = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    tokens = [b""] * (max(int(rank) for _, rank in pairs) + 1)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class PairTable:
    """Open-addressing hash table from a pair of ids to the id of the merged token."""

    def __init__(self, tokens: list[bytes]):
        ids = {t: i for i, t in enumerate(tokens) if t}
        pairs = [(ids[t[:k]] << 32 | ids[t[k:]], i) for t, i in ids.items() for k in range(1, len(t))
                 if t[:k] in ids and t[k:] in ids]
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.merged = np.full(1 << self.bits, NO_PAIR, dtype=np.int32)
        keys = np.array([k for k, _ in pairs], dtype=np.int64)
        merged = np.array([m for _, m in pairs], dtype=np.int32)
        slot = self._slots(keys)
        while len(keys):  # each round places one key per free slot; the others move on by one
            free = self.keys[slot] == -1
            _, first = np.unique(np.where(free, slot, -1 - np.arange(len(slot))), return_index=True)
            first = first[free[first]]
            self.keys[slot[first]], self.merged[slot[first]] = keys[first], merged[first]
            rest = np.ones(len(keys), dtype=bool)
            rest[first] = False
            keys, merged, slot = keys[rest], merged[rest], (slot[rest] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id of each merged pair, or NO_PAIR; negative ids are padding."""
        keys = left.astype(np.int64) << 32 | right
        slot = self._slots(keys)
        out = np.where(self.keys[slot] == keys, self.merged[slot], NO_PAIR)
        look = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != -1))
        while len(look):
            slot_ = slot[look] = (slot[look] + 1) & (len(self.keys) - 1)
            hit = self.keys[slot_] == keys[look]
            out[look[hit]] = self.merged[slot_[hit]]
            look = look[~hit & (self.keys[slot_] != -1)]
        return np.where((left < 0) | (right < 0), NO_PAIR, out)


class BytePairEncoder:
    """Encodes pieces of text, each split by ``pattern`` first."""

    def __init__(self, tokens: list[bytes], pattern: str):
        self.table = PairTable(tokens)
        self.split = regex.compile(pattern).findall
        self.single = np.full(256, -1, dtype=np.int32)
        for i, t in enumerate(tokens):
            if len(t) == 1:
                self.single[t[0]] = i

    def _matrix(self, rows: list[bytes]) -> list[np.ndarray]:
        width = max(map(len, rows))
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        ids = np.full((len(rows), width + 1), -1, dtype=np.int32)
        ids[np.arange(width + 1) < lengths[:, None]] = self.single[np.frombuffer(b"".join(rows), np.uint8)]
        ranks = self.table.find(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(rows), width)
        out: list[np.ndarray] = [np.empty(0, np.int32)] * len(rows)
        at, columns = np.arange(len(rows)), np.arange(width + 1)
        while len(at):
            best = ranks.argmin(axis=1)  # the first of equal ranks
            row = np.arange(len(at))
            rank = ranks[row, best]
            done = rank == NO_PAIR
            for i in np.flatnonzero(done):
                out[at[i]] = ids[i, :lengths[i]]
            ids, ranks, at, lengths, best, rank = (x[~done] for x in (ids, ranks, at, lengths, best, rank))
            if not len(at):
                break
            row = np.arange(len(at))
            ids[row, best] = rank
            # Close the gap right of the merged pair, then look its two new neighbours up.
            source = np.minimum(columns + (columns > best[:, None]), width)
            ids = np.take_along_axis(ids, source, axis=1)
            ids[:, -1] = -1
            ranks = np.take_along_axis(ranks, np.minimum(source[:, :-1], width - 1), axis=1)
            ranks[:, -1] = NO_PAIR
            lengths = lengths - 1
            ranks[row, best] = self.table.find(ids[row, best], ids[row, best + 1])
            left = np.maximum(best - 1, 0)
            found = self.table.find(ids[row, left], ids[row, left + 1])
            ranks[row, left] = np.where(best > 0, found, ranks[row, left])
            used = int(lengths.max()) + 1
            ids, ranks, columns, width = ids[:, :used], ranks[:, :used - 1], columns[:used], used - 1
            if width == 0:
                for i, k in enumerate(at):
                    out[k] = ids[i, :1]
                break
        return out

    def _long(self, piece: bytes) -> np.ndarray:
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        find = lambda a, b: self.table.find(np.array(a), np.array(b)).tolist()
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(find(ids[:-1], ids[1:])) if r != NO_PAIR]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue  # one side was merged in the meantime
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            near = [(x, after[x]) for x in (before[i], i) if x >= 0 and after[x] < len(ids)]
            for (x, y), r in zip(near, find([ids[x] for x, _ in near], [ids[y] for _, y in near]), strict=True):
                if r != NO_PAIR:
                    heapq.heappush(heap, (r, x, ids[x], ids[y]))
        return np.array([i for i in ids if i >= 0], dtype=np.int32)

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Packed little-endian 32-bit ids of each text."""
        split = [[p.encode("utf-8") for p in self.split(t)] for t in texts]
        done: dict[bytes, bytes] = dict.fromkeys(p for parts in split for p in parts)
        buckets: dict[int, list[bytes]] = {}
        for piece in done:
            buckets.setdefault(len(piece).bit_length() if len(piece) <= LONGEST_ROW else 0, []).append(piece)
        for size, rows in buckets.items():
            step = max(1, (1 << 18) >> size)
            for k in range(0, len(rows), step):
                part = rows[k:k + step]
                ids = self._matrix(part) if size else map(self._long, part)
                done.update((p, i.astype("<i4").tobytes()) for p, i in zip(part, ids, strict=True))
        return [b"".join([done[p] for p in parts]) for parts in split]


@kept_with_broadcast
def _encoder(shared: Broadcast, pattern: str) -> PieceEncoder:
    """One encoder for each Python worker, kept between batches."""
    return PieceEncoder(BytePairEncoder(shared.value, pattern), remembered=REMEMBERED)


def packed_lists(packed: list[bytes], value_type: pa.DataType = pa.int32()) -> pa.Array:
    """An Arrow list array over packed 32-bit values, without a copy for each list."""
    ends = np.cumsum([0] + [len(p) // 4 for p in packed])
    values = pa.Array.from_buffers(value_type, int(ends[-1]), [None, pa.py_buffer(b"".join(packed))])
    return pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), values).cast(pa.list_(value_type))


def share_tokens(spark: SparkSession, ranks_path: str) -> Broadcast:
    """The vocabulary of a rank file on every executor. It is read on the driver and has a fixed size."""
    return spark.sparkContext.broadcast(read_ranks(ranks_path))


def _portions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Batches a few rows at a time, so that no more results than those are in memory at once."""
    for batch in batches:
        for at in range(0, len(batch), AT_ONCE):
            yield batch.slice(at, AT_ONCE)


def encode(text: Column, tokens: Broadcast, pattern: str) -> Column:
    """Token ids of a text; ``pattern`` splits it into parts that are merged separately. NULL is empty."""
    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in _portions(batches):
            yield packed_lists(_encoder(tokens, pattern)([t or "" for t in texts.to_pylist()]))

    # Spark repeats an expression for each column that reads it unless it may give another value each time.
    return ids.asNondeterministic()(text)


def decode(ids: Column, tokens: Broadcast) -> Column:
    """The bytes that token ids stand for. An id outside the vocabulary is an error; NULL gives NULL."""
    @F.arrow_udf("binary")
    def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = tokens.value.__getitem__
        for lists in _portions(batches):
            yield pa.array((None if not x.is_valid else b"".join(map(table, x.values.to_numpy().tolist())) for x in lists),
                           pa.binary())

    return joined(ids)
