"""Align the tokens of two tokenizers over the same text.

Tokenizer A is a byte-level BPE vocabulary of the tokenizers library, B a
sentencepiece model. Both cover the same bytes: a space and then the text. Where
a token of each ends at the same byte, one group of tokens ends. Groups are
found by pointer jumping: every token points to the token of the other side that
overlaps it and reaches farthest right, and pointers double until each token
knows the last token of its group.

A and B tokens that end together are linked. The shorter of two linked tokens
is then a suffix of the longer one, so the vocabularies alone bound the number
of different links (about a hundred thousand), and a table of their counts is
small whatever the corpus.

Defined results: a text that is NULL, empty or not given back byte for byte by
both tokenizers has no tokens. Rows are judged one by one, so repeated or
missing ids and further columns do not matter.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spikewatch.llm.byte_pairs import packed_lists
from spikewatch.llm.pieces import PieceEncoder
from spikewatch.llm.token_files import library_encoder

#: A remembered word takes about 350 bytes here, for each of the two generations.
REMEMBERED = 150_000
AT_ONCE = 256
ALIGNED = "n_a long, n_b long, n_groups long, groups string, links array<int>"


def byte_level_bytes(token: str) -> bytes:
    """The bytes of a byte-level vocabulary entry, which writes every byte as a visible character."""
    return bytes(_byte_of()[c] for c in token)


@lru_cache(maxsize=1)
def _byte_of() -> dict[str, int]:
    """Visible Latin-1 characters stand for themselves, the other bytes for characters from 256 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _piece_bytes(model, i: int) -> bytes:
    """The bytes of a sentencepiece entry; none for control entries."""
    if model.is_byte(i):
        return bytes([int(model.id_to_piece(i)[3:-1], 16)])
    return b"" if model.is_control(i) else model.id_to_piece(i).replace("▁", " ").encode("utf-8")


def possible_links(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Sorted keys (A id * 2^32 + B id) of all tokens of which one ends with the other."""
    ids_a = {t: i for i, t in enumerate(a) if t}
    ids_b: dict[bytes, list[int]] = {}
    for i, t in enumerate(b):
        if t:
            ids_b.setdefault(t, []).append(i)  # a byte and a letter may be written by two entries
    keys = {i << 32 | j for t, i in ids_a.items() for k in range(len(t)) for j in ids_b.get(t[k:], ())}
    keys |= {ids_a[t[k:]] << 32 | j for t, js in ids_b.items() for k in range(len(t)) if t[k:] in ids_a for j in js}
    return np.array(sorted(keys), dtype=np.int64)


def last_of_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token of A and B, the A token that ends its group.

    Both arrays rise, and their last values are equal.
    """
    over_a, over_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    # An A token that ends with its B token ends the group and points to itself.
    itself = np.arange(len(a_ends))
    points = np.concatenate([np.where(b_ends[over_a] == a_ends, itself, len(a_ends) + over_a), over_b])
    while not np.array_equal(further := points[points], points):
        points = further
    return points[:len(a_ends)], points[len(a_ends):]


class TokenAligner:
    """Aligns texts; words between single spaces are aligned once and remembered."""

    def __init__(self, tokenizer_json: str, model_proto: bytes):
        from sentencepiece import SentencePieceProcessor

        vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
        a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            if all(c in _byte_of() for c in token):
                a[i] = byte_level_bytes(token)
        self.ids_a = library_encoder(tokenizer_json).encode
        self.model = SentencePieceProcessor(model_proto=model_proto)
        self.b = [_piece_bytes(self.model, i) for i in range(self.model.get_piece_size())]
        if any(b" " in t.lstrip(b" ") for t in self.b):
            raise ValueError("this sentencepiece model has entries that reach over the space between two words")
        self.sizes = [np.array([len(t) for t in side]) for side in (a, self.b)]
        self.links = possible_links(a, self.b)
        # How each id is written inside a group and at its end.
        self.written = [np.array([[f"{i},", f"{i}{end}"] for i in range(len(side))], dtype=object)
                        for side, end in ((a, "|"), (self.b, ";"))]
        self.align = PieceEncoder(self._pieces, opening=" ", join=self._joined, remembered=REMEMBERED)

    def _pieces(self, pieces: list[str]) -> list[tuple | None]:
        """For each piece, which starts with a space: how its groups are written, its links and token counts."""
        out: list[tuple | None] = [None] * len(pieces)
        b = self.model.encode([p[1:] for p in pieces], num_threads=1)
        entry = self.b.__getitem__
        same = [i for i, (p, ids) in enumerate(zip(pieces, b, strict=True))
                if ids and b"".join(map(entry, ids)) == p.encode("utf-8")]
        if not same:
            return out
        a = self.ids_a([pieces[i] for i in same])
        a_ids = np.frombuffer(b"".join(a), dtype="<u4").astype(np.int64)
        b_ids = np.fromiter(chain.from_iterable(b[i] for i in same), dtype=np.int64)
        a_ends, b_ends = self.sizes[0][a_ids].cumsum(), self.sizes[1][b_ids].cumsum()
        a_last, b_last = last_of_groups(a_ends, b_ends)
        ends_a, ends_b = a_last == np.arange(len(a_last)), np.append(b_last[1:] != b_last[:-1], True)
        links = np.searchsorted(self.links, a_ids[ends_a] << 32 | b_ids[ends_b]).astype(np.int32)
        # A group's A tokens are written before its B tokens.
        order = np.argsort(np.concatenate([2 * a_last, 2 * b_last + 1]), kind="stable")
        words = np.concatenate([self.written[0][a_ids, ends_a.astype(int)], self.written[1][b_ids, ends_b.astype(int)]])[order]
        a_at = np.cumsum([0] + [len(x) // 4 for x in a])
        b_at = np.cumsum([0] + [len(b[i]) for i in same])
        link_at = np.append(0, ends_a.cumsum())[a_at]
        words, packed = words.tolist(), links.tobytes()
        spans = zip(same, pairwise(a_at.tolist()), pairwise(b_at.tolist()), pairwise(link_at.tolist()), strict=True)
        for i, (a0, a1), (b0, b1), (k0, k1) in spans:
            out[i] = "".join(words[a0 + b0:a1 + b1]), packed[4 * k0:4 * k1], a1 - a0, b1 - b0
        return out

    @staticmethod
    def _joined(parts: list[tuple | None]) -> tuple[str, bytes, int, int]:
        if None in parts:
            return "", b"", 0, 0
        groups, links, n_a, n_b = zip(*parts, strict=True)
        return "".join(groups)[:-1], b"".join(links), sum(n_a), sum(n_b)

    def __call__(self, texts: list[str | None]) -> list[tuple[str, bytes, int, int]]:
        """Groups as text, packed links and the numbers of A and B tokens of each text."""
        some = iter(self.align([t for t in texts if t]))
        return [next(some) if t else ("", b"", 0, 0) for t in texts]


@lru_cache(maxsize=1)
def _worker_aligner(files: Broadcast) -> TokenAligner:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    return TokenAligner(*files.value)


def share_tokenizers(spark: SparkSession, tokenizer_json: str, model_proto: bytes) -> Broadcast:
    """Both vocabularies on every executor: the text of A's file and the bytes of B's."""
    return spark.sparkContext.broadcast((tokenizer_json, model_proto))


def align_texts(docs: DataFrame, files: Broadcast, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id with the alignment of its text.

    ``groups`` lists the token ids of each group as ``a1,a2|b1;a3|b2,b3``;
    ``links`` numbers each link within the possible ones.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), AT_ONCE):  # groups are several times as long as their text
                part = batch.slice(at, AT_ONCE)
                groups, links, n_a, n_b = zip(*_worker_aligner(files)(part.column(1).to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
                     pa.array([len(x) // 4 for x in links], pa.int64()), pa.array(groups, pa.string()), packed_lists(links)],
                    names=[id_col, "n_a", "n_b", "n_groups", "groups", "links"])

    rows = docs.select(id_col, text_col)
    return rows.mapInArrow(run, T.StructType([rows.schema[0], *T.StructType.fromDDL(ALIGNED)]))


def count_links(rows: DataFrame, n_possible: int) -> np.ndarray:
    """How often each possible link occurs in a column ``links``, over all rows."""
    def partial(batches):
        counts = np.zeros(n_possible, dtype=np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_possible)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["link", "n"])

    found = rows.select("links").mapInArrow(partial, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_possible, dtype=np.int64)
    counts[found["link"].to_numpy()] = found["n"].to_numpy()
    return counts


def link_support(rows: DataFrame, possible: np.ndarray) -> DataFrame:
    """``rows`` with ``n_best`` and ``count_sum`` in place of ``links``.

    ``count_sum`` adds up how often each of a row's links occurs in all rows.
    ``n_best`` counts the links that no other link of the same B token exceeds.
    The rows are read twice, so they should be stored.
    """
    counts = count_links(rows, len(possible))
    b_ids = possible & 0xFFFFFFFF
    most = np.zeros(int(b_ids.max(initial=-1)) + 1, dtype=np.int64)
    np.maximum.at(most, b_ids, counts)
    shared = rows.sparkSession.sparkContext.broadcast((counts, counts == most[b_ids]))

    @F.arrow_udf("n_best long, count_sum long")
    def support(links: pa.Array) -> pa.Array:
        counts, best = shared.value
        at, ends = links.flatten().to_numpy(), np.append(0, np.cumsum(links.value_lengths().to_numpy()))
        sums = [np.append(0, np.cumsum(x[at], dtype=np.int64)) for x in (best, counts)]
        return pa.StructArray.from_arrays([pa.array(s[ends[1:]] - s[ends[:-1]]) for s in sums], names=["n_best", "count_sum"])

    return rows.withColumn("support", support.asNondeterministic()("links")).select(
        *[c for c in rows.columns if c != "links"], "support.*")
