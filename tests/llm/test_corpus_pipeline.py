"""Stages of the corpus pipeline, one after the other."""

import os

import numpy as np
from tokenizers import Tokenizer

from corpus_pipeline import cut_repeats, keep_one_copy, run

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = """the and of to in is that it was for with as on river stone garden winter letter window market bridge morning
evening summer teacher village kitchen journey mountain harbour music paper silver yellow simple quiet narrow early""".split()


def test_whole_pipeline_from_rows_to_token_ids(spark, scratch):
    rng = np.random.default_rng(2)

    def prose(n: int) -> str:
        return " ".join(rng.choice(WORDS, n)) + "."

    # Made up for the test: prose, a copy, a near copy, a passage that two texts share, and rows without any prose.
    a, b, c, d, shared = prose(150), prose(200), prose(120), prose(90), prose(45)
    texts = [a, a, b, b + " end", f"{c} {shared}", f"{d} {shared}", None, "", "### $$$ " * 60]
    docs = spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t)) for i, t in enumerate(texts)], SCHEMA)
    docs.write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: list(r.token_ids) for r in run(spark, scratch).collect()}
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = {i: plain.encode(t, add_special_tokens=False).ids for i, t in ((0, a), (2, b), (4, c), (5, d))}
    assert found == expected


def test_pipeline_over_an_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert run(spark, scratch).count() == 0


def test_repeated_rows_and_missing_ids_keep_one_text(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(80)) for name in "abcd")
    rows = [(1, a), (1, a), (None, b), (None, b), (None, b + " end"), (2, c), (3, c), (3, d), (4, d + " end"), (None, a)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    kept = cut_repeats(spark, keep_one_copy(spark, docs, ""), "").collect()
    found = sorted((r.doc_id or 0, r.text.removesuffix(" end")) for r in kept)
    assert found == [(0, b), (1, a), (2, c), (3, d)]
