"""URL verdicts, archives and near vectors on small odd rows."""

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from gridlens.llm import vectors
from gridlens.llm.url_filter import judge_urls
from gridlens.llm.vectors import near_vectors
from gridlens.llm.warc import archive_pages, archived_pages, read_warc


def test_url_rules_and_terms(spark):
    cases = {
        "http://WWW.Example.com/en/1?x": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "https://x.net/fr/a#b": ("x.net", "/fr/a", "net/fr/", "block"),
        "http://free-casino.org/": ("free-casino.org", "/", None, "block"),
        "http://essex.org/free": ("essex.org", "/free", None, "allow"),
        "http://click.org/free": ("click.org", "/free", None, "block"),
        "http://a.org/x%20casino": ("a.org", "/x%20casino", None, "block"),
        "no scheme": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    rows = spark.createDataFrame([(u, "old") for u in cases], "url string, host string")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(rows).collect()}
    assert found == cases


def test_archive_stores_equal_payloads_once(spark, scratch):
    rows = [(3, "http://a/", "same"), (1, "http://b/\n", "same"), (2, None, None), (4, "http://c/", "other é"), (5, "u", "")]
    archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/warc")
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in archived_pages(spark, f"{scratch}/warc").collect()}
    assert found == {1: (4, "response", None), 3: (4, "revisit", 1), 2: (0, "response", None), 5: (0, "revisit", 2),
                     4: (8, "response", None)}
    records = read_warc(spark, f"{scratch}/warc")
    assert records.where("record_type = 'revisit'").count() == 2
    assert records.where(F.col("target_uri").startswith("http://c")).first().payload.decode() == "other é"


def test_archived_digests_and_long_payloads(spark, scratch):
    pages = {1: "é" * 300_000, 2: "\r\n\r\nWARC/1.0\r\n", 3: "", 4: "a\0b"}
    archive_pages(spark.createDataFrame([(i, f"http://{i}/", t) for i, t in pages.items()], "page_id long, url string, html string"),
                  f"{scratch}/warc")
    found = {r.page_id: (r.payload_bytes, r.payload_digest) for r in archived_pages(spark, f"{scratch}/warc").collect()}
    assert found == {i: (len(t.encode()), base64.b32encode(hashlib.sha1(t.encode()).digest()).decode()) for i, t in pages.items()}
    archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert archived_pages(spark, f"{scratch}/none").count() == 0


def test_near_vectors_match_a_full_comparison(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    x = np.concatenate([centres[rng.integers(30, size=900)] + rng.normal(size=(900, 16)) * 0.12, centres])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    rows += [(2000, rows[0][1], 0), (2001, None, 0), (2002, [0.0] * 16, 0), (2003, [float("nan")] * 16, 0), (2004, rows[0][1], None)]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    expected = near.sum(1) - 1 + near[:, 0]
    assert len(found) == len(rows)
    n_links = np.array([found[i].n_links for i in range(len(x))])
    assert (n_links <= expected).all() and n_links.sum() >= 0.9 * expected.sum()
    assert found[2000].component_id == 0 and not found[2000].kept
    assert all(found[i].n_links == 0 and found[i].kept for i in range(2001, 2005))


def components(linked: np.ndarray) -> list[int]:
    """The smallest row reachable from each row of a link matrix."""
    root = np.arange(len(linked))
    while True:
        least = np.where(linked, root, len(root)).min(1)
        if (least == root).all():
            return root.tolist()
        root = least


def test_a_large_near_group_is_counted_and_not_spread(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD", 100)
    monkeypatch.setattr(vectors, "CORE", 150)
    rng = np.random.default_rng(6)
    centre = rng.normal(size=16)
    centre /= np.linalg.norm(centre)
    # Made up for the test: a hot group with a few vectors at its edge, and unrelated ones.
    noise = np.concatenate([np.full(700, 0.012), np.linspace(0.02, 0.09, 120)])[:, None]
    x = np.concatenate([centre + rng.normal(size=(820, 16)) * noise, rng.normal(size=(400, 16))])
    x = np.concatenate([x, x[:3]])[rng.permutation(1223)]
    frame = spark.createDataFrame([(i, v.tolist(), "a") for i, v in enumerate(x)], "vec_id long, embedding array<double>, label string")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.98
    found = near_vectors(frame).orderBy("vec_id").collect()
    assert [r.n_links for r in found] == (linked.sum(1) - 1).tolist()
    assert [r.component_id for r in found] == components(linked)
    reach = vectors.link_length(0.98)
    centroids = vectors.unite_near_groups(unit, vectors.fit_centroids(unit, 13), reach)
    assert (((centroids - centre) ** 2).sum(1) < reach ** 2).sum() == 1
    assert near_vectors(frame.limit(0)).count() == 0


def test_very_large_and_small_vectors_link(spark):
    rows = [(1, [1e200, 2e200], 0), (2, [1e-200, 2e-200], 0), (3, [1.0, 2.0], 0), (4, [-1.0, 2.0], 0)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: r.n_links for r in found} == {1: 2, 2: 2, 3: 2, 4: 0}


def test_links_across_shard_borders_are_found(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD", 40)
    x = np.random.default_rng(5).normal(size=(600, 3))
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    found = {r.vec_id: r.n_links for r in near_vectors(spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert [found[i] for i in range(len(x))] == ((unit @ unit.T >= 0.98).sum(1) - 1).tolist()
