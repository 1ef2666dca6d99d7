"""Packing: every token in one piece, lengths that need no padding, and ids as the tokenizer gives them."""

import os
import zlib

import numpy as np
import pytest
import tokenizers

from gridledger.llm import packing

TEXTS = ["Hello world", None, "", "x", "a b c　d \x1c\x85 e\n\n  f's", "naïve 中文 text <|endoftext|> 123",
         "word " * 5000, " " * 1500000, "word " * 5000]


@pytest.fixture(scope="module")
def plain():
    found = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def test_pieces_hold_every_token_once(spark, plain):
    docs = spark.createDataFrame([(k, t, 7) for k, t in enumerate(TEXTS)], "doc_id long, text string, length int")
    rows = packing.pack_documents(docs).collect()
    by_doc = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert len(r.ids) == 4 * r.length and r.length & (r.length - 1) == 0 and r.length <= 2048 and r.offset == 0
        assert r.start == len(by_doc.setdefault(r.doc_id, []))
        by_doc[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        assert r.sequence_id >> packing.ROW_BITS == r.length.bit_length() - 1
    assert by_doc == {k: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for k, t in enumerate(TEXTS)}
    assert all(r.doc_tokens == len(by_doc[r.doc_id]) for r in rows)
    assert len({r.sequence_id for r in rows}) == len(rows)


def test_documents_of_a_table(spark, sf0001, plain):
    texts = dict(packing.read(spark, sf0001, "documents").select("doc_id", "text").collect())
    found = packing.packed_documents(spark, sf0001).collect()
    for r in found:
        if r.start == 0:
            ids = np.array([*plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
            assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[:r.length].tobytes())
    assert {r.doc_id for r in found} == set(texts)


def test_lengths():
    assert packing.binary_lengths(4096 + 13, 2048) == [2048, 2048, 8, 4, 1]
    assert packing.binary_lengths(2048, 2048) == [2048]


def test_odd_limits(spark):
    none = spark.createDataFrame([], "doc_id string, text string")
    assert packing.pack_documents(none).count() == 0
    with pytest.raises(ValueError):
        packing.pack_documents(none, longest=1000)
