"""Byte-pair encoding against the tiktoken library, and the way back."""

import os
import random

import pyarrow as pa
import pytest
import tiktoken

from spikewatch.llm import byte_pairs, pieces
from spikewatch.llm.queries import SPLIT_PATTERN

SCHEMA = "doc_id long, text string, ids string"


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def odd_texts():
    rng = random.Random(8)
    texts = [None, "", " ", "   ", "a", " a", "a ", "a  b", "a   b \n c", "\n\n x", "it's 's ' s", "x  y　 z",
             "a\x1c b \x1c c", "é \U0001f600\U0001f600 中文字", "<|endoftext|> x", "ab" * 400,
             "z" * 3000, " " * 700, "1234567890" * 60, "\t tab\t\ttab \r\n end  "]
    alphabet = ["a", "b", " ", "  ", "\n", "the", "ing", "é", "'", "s", "9", "!", " ", "\x85", "ß"]
    return texts + ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(300)]


def test_ids_equal_the_library(spark, ranks_path, monkeypatch):
    tokens = byte_pairs.share_tokens(spark, ranks_path)
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(tokens.value)})
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, None, "x")], SCHEMA)
    coded = docs.select("doc_id", byte_pairs.encode(docs["text"], tokens, SPLIT_PATTERN).alias("ids"))
    for r in coded.select("*", byte_pairs.decode(coded["ids"], tokens).alias("back")).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text), repr(text)
        assert bytes(r.back) == text.encode()
    assert coded.limit(0).count() == 0


def test_results_leave_a_few_rows_at_a_time(spark, ranks_path, monkeypatch):
    made, arrow_udf = [], byte_pairs.F.arrow_udf
    monkeypatch.setattr(byte_pairs.F, "arrow_udf", lambda kind: lambda f: made.append(f) or arrow_udf(kind)(f))
    tokens = byte_pairs.share_tokens(spark, ranks_path)
    byte_pairs.encode(byte_pairs.F.col("text"), tokens, SPLIT_PATTERN)
    byte_pairs.decode(byte_pairs.F.col("ids"), tokens)
    texts = odd_texts() * 3
    coded = list(made[0](iter([pa.array(texts)])))
    back = list(made[1](iter([pa.concat_arrays(coded)])))
    assert max(map(len, coded + back)) <= byte_pairs.AT_ONCE < len(texts)
    assert [b for part in back for b in part.to_pylist()] == [(t or "").encode() for t in texts]


def test_a_full_memory_starts_afresh(ranks_path, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 7)
    monkeypatch.setattr(pieces, "AT_ONCE", 50)
    encoder = byte_pairs.BytePairEncoder(byte_pairs.read_ranks(ranks_path), SPLIT_PATTERN)
    texts = [t or "" for t in odd_texts()]
    assert pieces.PieceEncoder(encoder)(texts) == encoder(texts)
