"""Token files: an exact round trip against the tokenizers library."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from spikewatch.llm import token_files
from spikewatch.llm.token_files import read_token_file, write_token_file
from spikewatch.session import run_folder


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_BYTES", 2_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [None, "", " ", "a  b\n\nc", "é \U0001f600 x", "word " * 5_000] + [f"text {i} of   many, {i * i}!" for i in range(400)]
    rows = [((i * 37) % 1_000, t, "x", 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string, counts int")
    folder = run_folder(spark, "tokens")
    with open(path, encoding="utf-8") as file:
        write_token_file(docs, folder, file.read(), end_id=2)
    got = {r.doc_id: r for r in read_token_file(spark, folder).collect()}
    assert len(got) == len(rows)
    start = 0
    for doc, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        r = got[doc]
        assert (r.start, r.n_tokens) == (start, len(ids)), text
        assert zlib.crc32(r.packed) == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)
    one = read_token_file(spark, folder, only=[37, 999_999]).collect()
    assert [(r.doc_id, r.start) for r in one] == [(37, got[37].start)]


def test_pieces_encode_like_whole_texts():
    """Made-up texts of white space, marks and letters that tempt the encoder to cut in the wrong place."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    library = Tokenizer.from_str(tokenizer)
    library.encode_special_tokens = True
    pick = random.Random(5)
    signs = [*" \n\t\r\x1c\x85\u00a0\u0120\u200b\u0301'sté,.a1漢", "  ", " the", "<|endoftext|>"]
    texts = ["".join(pick.choices(signs, k=pick.randrange(40))) for _ in range(5_000)]
    want = [np.array(e.ids, dtype="<u4").tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
    assert token_files.library_encoder(tokenizer)(texts) == want


def test_repeated_missing_and_no_documents(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    for rows, want in (([(3, "b"), (None, "x"), (3, "a")], [(None, 0, 2), (3, 2, 2), (3, 4, 2)]), ([], [])):
        folder = run_folder(spark, "tokens")
        write_token_file(spark.createDataFrame(rows, "doc_id long, text string"), folder, tokenizer, end_id=2)
        got = read_token_file(spark, folder).orderBy("start").collect()
        assert [(r.doc_id, r.start, r.n_tokens) for r in got] == want
