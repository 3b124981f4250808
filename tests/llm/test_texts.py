"""Text operators against plain versions of the same definitions, on small odd rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gridlens.llm import jaccard, passages
from gridlens.llm.bpe import count_words, decode_ids, default_vocabulary, encode_texts, frequent_words, load_vocabulary
from gridlens.llm.chat import conversation_digests, format_conversations, parse
from gridlens.llm.jaccard import similar_documents
from gridlens.llm.licenses import BETWEEN_WORDS, NOTICES, scan_licenses
from gridlens.llm.mixing import mix_sources, take_copies
from gridlens.llm.passages import remove_repeated_passages
from gridlens.llm.quality import judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def repeated(w: list[str], size: int, counts: Counter) -> list[bool]:
    gone = [False] * len(w)
    for i in range(len(w) - size + 1):
        if counts[tuple(w[i:i + size])] > 1:
            gone[i:i + size] = [True] * size
    return gone


def windows(w: list[str], size: int) -> list[tuple[str, ...]]:
    return [tuple(w[i:i + size]) for i in range(len(w) - size + 1)]


def test_quality_measures(docs, no_docs):
    for row in judge_quality(docs).collect():
        text, w, m = row.text or "", WORD.findall(row.text or ""), row.measures
        lines = [x for x in text.split("\n") if WORD.search(x)]
        n_repeat = sum(repeated(w, 3, Counter(windows(w, 3))))
        assert (m.n_words, m.word_chars, m.n_symbols) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (m.n_dup_lines, m.n_repeat_words) == (len(lines) - len(set(lines)), n_repeat)
        assert row.base_failed == (len(w) < 50 or 2 * n_repeat > len(w)) and not (row.base_failed and row.kept)
    assert judge_quality(no_docs).count() == 0


@pytest.mark.parametrize("bucket", [passages.BUCKET, 2])
def test_repeated_passages_are_cut_wherever_they_start(docs, no_docs, monkeypatch, bucket):
    monkeypatch.setattr(passages.repeated_spans, "__defaults__", (*passages.repeated_spans.__defaults__[:-1], bucket))
    texts = {r.doc_id: WORD.findall(r.text or "") for r in docs.collect()}
    counts = Counter(x for w in texts.values() for x in windows(w, 35))
    for row in remove_repeated_passages(docs).collect():
        w = texts[row.doc_id]
        gone = repeated(w, 35, counts)
        assert (row.n_words, row.n_removed) == (len(w), sum(gone))
        assert row.kept_text == " ".join(x for x, g in zip(w, gone) if not g)
    assert remove_repeated_passages(no_docs).count() == 0


def test_a_common_passage_never_fills_a_bucket(spark, monkeypatch):
    plain, n = passages.count_windows, 3 * passages.BUCKET

    def count_small(window):
        def count(batches):
            batches = list(batches)
            sizes = Counter(m for b in batches for m in b.column("bucket").to_pylist())
            assert max(sizes.values(), default=0) <= passages.BUCKET
            yield from plain(window)(iter(batches))
        return count

    monkeypatch.setattr(passages, "count_windows", count_small)
    shared = " ".join(f"notice{i}" for i in range(40))
    # Half of the texts also share the three words before the passage.
    rows = [(i, " ".join([*(f"a{i}x{k}" for k in range(30)), *["and", "so", "on"][:i % 2 * 3], shared,
                          *(f"b{i}x{k}" for k in range(30))])) for i in range(n)]
    cut = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert cut.where((F.col("n_removed") != 40 + F.col("doc_id") % 2 * 3) | F.col("kept_text").contains("notice")).count() == 0


def test_similar_documents_match_all_pairs(spark, docs, no_docs):
    base = [f"v{i}" for i in range(100)]
    near = [(100 + k, " ".join(base[:40 + k] + ["other"] + base[41 + k:])) for k in range(12)]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame([*near, (None, "no id"), (500, near[0][1])],
                                                                     "doc_id long, text string"))
    sets = {}
    for r in rows.where("doc_id is not null").collect():
        w = WORD.findall((r.text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[r.doc_id] = set(windows(w, 5) or ([tuple(w)] if w else []))
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(rows).collect()}
    assert found.pop(None) == (1, None)
    assert found == {i: (len(sets[i]), root[i]) for i in sets}
    assert similar_documents(no_docs).count() == 0


def test_tokens_equal_the_library(docs, no_docs):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(default_vocabulary())
    encoded = encode_texts(docs, lexicon_words=50).withColumn("decoded", decode_ids())
    for row in encoded.collect():
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False)
    assert encode_texts(no_docs).count() == 0
    together = encode_texts(docs.withColumn("decoded", F.lit("old")), decoded=True, keep_text=False)
    assert "text" not in together.columns
    assert {r.doc_id: r.decoded for r in together.collect()} == {r.doc_id: r.decoded for r in encoded.collect()}


def test_only_frequent_words_enter_the_lexicon(spark):
    rows = spark.createDataFrame([(" ".join(f"w{i}" for i in range(n)),) for n in (1, 2, 3, 5, 40)], "text string")
    assert sorted(frequent_words(rows, 100).column("word").to_pylist()) == ["w0", "w1", "w2", "w3", "w4"]
    assert sorted(frequent_words(rows, 2).column("word").to_pylist()) == ["w0", "w1"]
    assert frequent_words(rows, 0).num_rows == 0


def test_long_words_stay_out_of_the_lexicon():
    batch = pa.RecordBatch.from_pydict({"text": ["short " + "長い文" * 1000] * 2})
    assert [w for found in count_words(iter([batch])) for w in found.column("word").to_pylist()] == ["short"]


def test_long_parts_merge_like_short_ones():
    known = load_vocabulary(default_vocabulary())
    parts = ["internationalisation", "aaaaaaaaaaaaaaa", "x", "größenwahn"]
    assert known.merge(pa.array(parts)).to_pylist() == [list(known.merge_long(p.encode())) for p in parts]


def test_mix_meets_targets_and_repeats_itself(spark, no_docs):
    rows = [(i, "w " * (1 + i * 7 % 50), [None, "a", "b", "c"][i % 4]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs)
    by_source = mixed.groupBy("source").agg(F.first("target"), F.sum(F.col("size") * F.col("copies")), F.max("copies"),
                                            F.first("source_size"))
    for _, target, taken, copies, size in by_source.collect():
        assert abs(taken - target) <= 25 and copies <= 3 and target <= 3 * size
    assert sorted(mixed.collect()) == sorted(mix_sources(docs).collect())
    assert take_copies(mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mix_sources(no_docs).count() == 0


def test_mix_takes_documents_by_their_own_odds(spark):
    """Longer documents are taken more often, in proportion to their length."""
    rows = [(i, "w " * [4, 16, 64][i % 3], "a") for i in range(30_000)] + [(-i - 1, "w " * 840, "b") for i in range(1500)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1.0, 8.0))
    rates = {(r.source, r.size): r.rate for r in mixed.groupBy("source", "size").agg(F.avg("copies").alias("rate")).collect()}
    target = mixed.where("source = 'a'").first().target
    scale = target / (10_000 * (4 ** 2 + 16 ** 2 + 64 ** 2))
    assert 64 * scale < 1 and all(abs(rates["a", n] - n * scale) < 0.02 for n in (4, 16, 64))


def test_mix_goes_on_with_documents_that_fit(spark):
    """One document far beyond the target doesn't keep shorter ones out."""
    rows = [(0, "w " * 5000, "a"), *((i, "w " * (i * 37 % 300 + 1), "a") for i in range(1, 40)), (50, "w " * 400, "b")]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1.0, 3.0))
    taken = mixed.where("source = 'a'").agg(F.sum(F.col("size") * F.col("copies")), F.first("target")).first()
    assert abs(taken[0] - taken[1]) < 60


def test_mix_of_sources_that_need_only_whole_copies(spark):
    schema = "doc_id long, text string, source string"
    # By weight, "a" would get far more than three times its size; "b" has no words.
    rows = [(0, "w " * 4, "a"), (1, "w", "a"), (2, " ", "b"), *((i, "w " * 20, "c") for i in range(3, 60))]
    found = {r.doc_id: r for r in mix_sources(spark.createDataFrame(rows, schema)).collect()}
    assert len(found) == len(rows) and [found[i].copies for i in range(3)] == [3, 3, 0]
    assert abs(sum(r.size * r.copies for r in found.values()) - sum(r.size for r in found.values())) <= 20
    alone = mix_sources(spark.createDataFrame([(i, "w " * (i + 1), "a") for i in range(9)], schema))
    assert [r.copies for r in alone.collect()] == [1] * 9


def plain_licences(text: str) -> set[tuple[str, float]]:
    """The best Dice coefficient of each licence over all windows of its templates' lengths."""
    best = {}
    w = re.sub(BETWEEN_WORDS, " ", text.lower()).split()
    pairs = list(zip(w, w[1:]))
    for name, wording in NOTICES:
        t = re.sub(BETWEEN_WORDS, " ", wording.lower()).split()
        template = set(zip(t, t[1:]))
        for i in range(len(pairs)):
            window = set(pairs[i:i + len(t) - 1])
            best[name] = max(best.get(name, 0), 2 * len(window & template) / (len(window) + len(template)))
    return {(name, round(dice, 9)) for name, dice in best.items() if dice >= 0.8}


def test_licences_in_whole_texts(spark, docs, no_docs):
    mit = next(wording for name, wording in NOTICES if name == "MIT" and len(wording) > 500)
    texts = [" ".join(mit.split()), mit.replace(" ", "\n"), f"lead {mit} tail", "The code is released under the MIT License.",
             "x\nReleased under\nthe MIT License.\n", "released UNDER the mit licence", "Licensed under CC BY-NC 4.0.", None, "", "word",
             mit.replace("without restriction", "") + " " + "other words of the text " * 50]
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, licenses string")
    found = {r.doc_id: {(x.license, round(x.dice, 9)) for x in r.licenses} for r in scan_licenses(rows).collect()}
    assert found == {i: plain_licences(t or "") for i, t in enumerate(texts)}
    assert all("MIT" in {name for name, _ in found[i]} for i in (0, 1, 2, 3, 4, 10)) and {n for n, _ in found[6]} == {"CC-BY-NC-4.0"}
    assert scan_licenses(docs).where(F.size("licenses") > 0).count() == 0 and scan_licenses(no_docs).count() == 0


def test_chat_digests_are_those_of_the_source(spark):
    # Made-up turns, one of them very long and one like the template.
    turns = [("user", "Hi\n"), ("assistant", "ß " * 50_000), ("user", None), ("assistant", "\\### Assistant: </turn> ok")]
    rows = spark.createDataFrame([(1, i, *t) for i, t in enumerate(turns)], "conv_id long, turn int, role string, text string")
    found = conversation_digests(format_conversations(rows)).collect()

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    spoken = "".join(text for role, text in turns if role == "assistant")
    assert [(r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in found] == [
        (4, digest("".join(f"{role}\n{text or ''}\n" for role, text in turns)), len(spoken), digest(spoken))]
    assert conversation_digests(format_conversations(rows.limit(0))).count() == 0


def test_chats_read_back_exactly(spark):
    # Made-up turns that imitate the template.
    odd = ["\\### user: </turn> ok", "\\", "### ", "\n</turn>\n### user: x", "", None, "\\\\</turn>"]
    rows = [(1, i, role, text) for i, text in enumerate(odd) for role in ("assistant",)]
    rows += [(2, 0, "a: b\n%", "plain"), (2, 1, None, "x"), (None, 0, "user", "no id")]
    formatted = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in formatted.withColumn("turns", parse(F.col("formatted"))).collect()}
    assert [t.text for t in found[1].turns] == [t or "" for t in odd] and found[1].escaped
    assert [t.role for t in found[2].turns] == ["a: b\n%", ""] and not found[2].escaped
    digests = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    assert digests[1].loss_chars == sum(len(t or "") for t in odd) and digests[2].loss_chars == 0


def chained_texts(spark, n: int):
    """Made-up texts of 200 words; each shares one passage with the text before it and one with the next."""
    def words(label, count):
        return [f"{label}w{k}" for k in range(count)]
    return spark.createDataFrame([(i, " ".join(words(f"p{i}", 45) + words(f"own{i}", 110) + words(f"p{i + 1}", 45)))
                                  for i in range(n)], "doc_id long, text string")


def test_shared_passages_do_not_tie_unlike_texts_into_one_group(spark):
    counts = spark.sparkContext.broadcast(np.zeros(1 << jaccard.CELL_BITS, np.uint32))
    texts = chained_texts(spark, 60)
    texts = texts.union(texts.where("doc_id < 2").selectExpr("doc_id + 100", "text || ' more'"))
    visits = texts.select("text").mapInArrow(jaccard.visit_pivots(5, 75, counts), "pivot long, set_a long, size int")
    groups = jaccard.candidate_groups(visits, 75).groupBy("region").count().collect()
    assert sorted(r["count"] for r in groups) == [2, 2]


def test_a_line_that_many_texts_share_does_not_tie_them_together(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "PAIRED", 8)
    counts = spark.sparkContext.broadcast(np.zeros(1 << jaccard.CELL_BITS, np.uint32))
    line = " ".join(f"line{k}" for k in range(20))
    texts = chained_texts(spark, 60).select("doc_id", F.concat("text", F.lit(f" {line}")).alias("text"))
    texts = texts.union(texts.where("doc_id < 2").selectExpr("doc_id + 100", "text || ' more'"))
    visits = texts.select("text").mapInArrow(jaccard.visit_pivots(5, 75, counts), "pivot long, set_a long, size int")
    assert visits.groupBy("pivot").count().where("count > 8").count() > 0
    groups = jaccard.candidate_groups(visits, 75).groupBy("region").count().collect()
    assert sorted(r["count"] for r in groups) == [2, 2]


@pytest.mark.parametrize("paired", [jaccard.PAIRED, 3])
def test_near_copies_equal_a_full_comparison(spark, monkeypatch, paired):
    monkeypatch.setattr(jaccard, "PAIRED", paired)
    rnd, texts = random.Random(5), []
    for _ in range(12):
        base = [f"v{rnd.randrange(400)}" for _ in range(rnd.choice([3, 8, 30, 90, 200]))]
        for _ in range(12):
            texts.append(" ".join(f"z{rnd.randrange(99)}" if rnd.random() < 0.02 else w for w in base))
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in map(str.split, texts)]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = [new if c == old else c for c in component]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert dict(similar_documents(docs).select("doc_id", "component_id").collect()) == dict(enumerate(component))
