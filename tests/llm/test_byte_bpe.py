"""Byte-level tokens against the reference library, on odd texts."""

import numpy as np
import pytest

from gridlens.llm.byte_bpe import WORD, decode_bytes, default_ranks, encode_bytes, load_ranks, long_starts, split_words

#: Made up for the tests: runs that are no words, words of many bytes, and characters outside Latin-1.
ODD = ["a" * 320, "ab" * 3000, "é" * 100, "日本語" * 50, " " * 70 + "y\n\n  ", "\u0085 a'll 'S \xa0", ". . ...", "😀😀👍🏽 ½ Ⅷ"]


@pytest.fixture(scope="module")
def library():
    tokens = load_ranks(default_ranks())
    return pytest.importorskip("tiktoken").Encoding("own", pat_str=WORD.pattern, mergeable_ranks=tokens, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, docs, library):
    more = spark.createDataFrame([(100 + i, t, None, i, "") for i, t in enumerate(ODD)], docs.schema)
    rows = docs.union(more).union(more.limit(1)).withColumnRenamed("kept", "decoded")
    texts = {r.doc_id: r.text or "" for r in rows.collect()}
    encoded = encode_bytes(rows)
    assert encoded.columns == ["doc_id", "source", "size", "token_ids"]
    found = encoded.withColumn("back", decode_bytes()).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode_ordinary(texts[r.doc_id])
        assert bytes(r.back).decode() == texts[r.doc_id]
    together = encode_bytes(rows, decoded=True).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in together} == texts


def test_no_rows(no_docs):
    assert encode_bytes(no_docs).count() == 0


def test_every_token_encodes_to_itself(library):
    """What lets the fold take runs by rank."""
    tokens = load_ranks(default_ranks())
    assert all(long_starts(t, tokens) == [0] for t in tokens)


def test_words_join_to_the_text():
    for text in [*ODD, "", "l'été: 12 ans, x's\r\n", "\t tab"]:
        assert "".join(split_words(text)) == text and split_words(text) == WORD.findall(text)
