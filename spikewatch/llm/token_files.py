"""Token ids of a corpus as compressed files with random access to single documents.

A token file is a Parquet table of blocks in ascending order of document id.
Each document's ids are packed as little-endian 32-bit integers and compressed
alone, with one shared zstandard dictionary trained on such arrays, so a short
document is read without its neighbours and still compresses well. A block
holds the frames one after another, the offset of each, the ids and lengths of
its documents and the hash of the dictionary, which lies beside the blocks.

Defined results: a NULL text is empty and holds the end id alone; rows without
an id come first; rows that repeat an id follow each other in order of text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spikewatch.llm.pieces import PieceEncoder

BLOCK_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10
#: The dictionary is trained on at most this many documents of at most this many characters.
TRAINING_DOCUMENTS, TRAINING_CHARACTERS = 1_000, 20_000
WORDS_AT_ONCE = 20_000
REMEMBERED = 400_000

BLOCK = ("shard int, shard_start long, first_id long, last_id long, n_tokens long, doc_ids array<long>, "
         "counts array<long>, offsets array<long>, dictionary string, frames binary")


def library_encoder(tokenizer_json: str) -> PieceEncoder:
    """Packed ids by the tokenizers library, without special tokens.

    Pieces with one space, at their start, are encoded many in one string, since a call costs
    more than a short word. No token reaches across the space before a word, so
    the tokens that start with a space tell where each word's ids begin.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    vocabulary = tokenizer.get_vocab()
    opens_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    opens_word[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True  # how the vocabulary writes a space

    def ids_of(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, dtype="<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(pieces: list[str]) -> list[bytes]:
        out = dict.fromkeys(pieces, b"")
        words = [p for p in out if p[:1] == " " and p.rfind(" ") == 0 and not (p[1:2].isspace() or p[-1].isspace())]
        for at in range(0, len(words), WORDS_AT_ONCE):
            part = words[at:at + WORDS_AT_ONCE]
            ids = ids_of(["".join(part)])[0]
            ends = (4 * np.append(np.flatnonzero(opens_word[ids]), len(ids))).tolist()
            packed = ids.tobytes()
            out.update(zip(part, [packed[i:j] for i, j in pairwise(ends)], strict=True))
        others = [p for p, ids in out.items() if p and not ids]
        for at in range(0, len(others), 256):
            part = others[at:at + 256]
            out.update(zip(part, [ids.tobytes() for ids in ids_of(part)], strict=True))
        return [out[p] for p in pieces]

    return PieceEncoder(encode, remembered=REMEMBERED)


@lru_cache(maxsize=1)
def _worker_encoder(tokenizer: Broadcast) -> PieceEncoder:
    return library_encoder(tokenizer.value)


def train_dictionary(arrays: list[bytes]) -> bytes:
    """A zstandard dictionary for serialised id arrays; empty if there are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def _dictionary(raw: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(raw) if raw else None


def _blocks(tokenizer: Broadcast, raw: bytes, end_id: int) -> Callable:
    """A ``mapInArrow`` function from sorted (id, text) to blocks."""
    name, end = hashlib.sha256(raw).hexdigest(), np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(raw)).compress
        encoder, shard, before = _worker_encoder(tokenizer), TaskContext.get().partitionId(), 0
        ids, counts, frames, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            known = [i for i in ids if i is not None]
            row = {"shard": shard, "shard_start": before, "first_id": min(known, default=None),
                   "last_id": max(known, default=None), "n_tokens": sum(counts), "doc_ids": ids, "counts": counts,
                   "offsets": np.cumsum([0] + [len(f) for f in frames]).tolist(), "dictionary": name,
                   "frames": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], schema=BLOCK_ARROW)

        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc, packed in zip(part.column(0).to_pylist(), encoder(texts), strict=True):
                    ids.append(doc)
                    counts.append(len(packed) // 4 + 1)
                    frames.append(squeeze(packed + end))
                    size += len(frames[-1])
                    if size >= BLOCK_BYTES:
                        yield block()
                        before += sum(counts)
                        ids, counts, frames, size = [], [], [], 0
        if ids:
            yield block()

    return run


_LONGS = pa.list_(pa.int64())
BLOCK_ARROW = pa.schema([
    ("shard", pa.int32()), ("shard_start", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()),
    ("n_tokens", pa.int64()), ("doc_ids", _LONGS), ("counts", _LONGS), ("offsets", _LONGS),
    ("dictionary", pa.string()), ("frames", pa.binary())])


def write_token_file(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id",
                     text_col: str = "text") -> None:
    """Encode every document, append ``end_id`` and write the ids in ascending order of document id."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sample = rows.where(F.length("text").between(1, TRAINING_CHARACTERS)).limit(TRAINING_DOCUMENTS).collect()
    raw = train_dictionary(library_encoder(tokenizer_json)([r.text for r in sample]))
    spark.createDataFrame([(hashlib.sha256(raw).hexdigest(), bytearray(raw))], "dictionary string, bytes binary").coalesce(
        1).write.parquet(f"{path}/dictionary")
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    blocks = ordered.mapInArrow(_blocks(spark.sparkContext.broadcast(tokenizer_json), raw, end_id), BLOCK)
    blocks.write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_token_file(spark: SparkSession, path: str, only: list[int] | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, packed) of every document, or of those in ``only``.

    ``start`` counts the ids of all documents before; ``packed`` holds the ids
    as little-endian 32-bit integers. With ``only``, other blocks are skipped
    and other frames stay compressed.
    """
    raw = {r.dictionary: bytes(r.bytes) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row for each written partition.
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    if only is not None:
        blocks = blocks.where(F.arrays_overlap("doc_ids", F.array(*[F.lit(i).cast("long") for i in only])))
    wanted = None if only is None else set(only)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = {name: zstandard.ZstdDecompressor(dict_data=_dictionary(d)).decompress for name, d in raw.items()}
        for batch in batches:
            for row in batch.to_pylist():
                starts = np.cumsum([row["start"]] + row["counts"])
                at = [i for i, doc in enumerate(row["doc_ids"]) if wanted is None or doc in wanted]
                for k in range(0, len(at), 256):
                    part, ends = at[k:k + 256], row["offsets"]
                    packed = [expand[row["dictionary"]](row["frames"][ends[i]:ends[i + 1]]) for i in part]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([row["doc_ids"][i] for i in part], pa.int64()), pa.array(starts[part], pa.int64()),
                        pa.array([row["counts"][i] for i in part], pa.int64()), pa.array(packed, pa.binary())],
                        names=["doc_id", "start", "n_tokens", "packed"])

    placed = blocks.join(F.broadcast(shards), "shard").select(
        (F.col("before") + F.col("shard_start")).alias("start"), "doc_ids", "counts", "offsets", "dictionary", "frames")
    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, packed binary")
