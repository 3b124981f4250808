"""The manifest against a plain recursive version."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from gridlens.llm.manifest import prove_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def build(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for every node its siblings from the bottom up."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            first = place // 3 * 3
            path.extend(x for k, x in enumerate(nodes[first:first + 3], first) if k != place)
        nodes = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        places = [p // 3 for p in places]
    return nodes[0], paths


@pytest.mark.parametrize("sizes", [
    {None: 1, "": 3, "a": 40, "é": 9, "b": 10, "z": 2, "Z": 27},
    # Several blocks in one source, and more sources than a block holds.
    {"a": 2000, "b": 729, "c": 730, **{f"s{i}": 1 for i in range(740)}}])
def test_proofs_match_a_plain_version(spark, sizes):
    rows, number = [], 0
    for source, size in sizes.items():
        for k in range(size):
            number += 1
            text = [None, "", "é\nline\n", "one line"][k % 4]
            rows.append((number * 7 % 5003, source, None if k % 3 else "pt", k, text, "old"))
    rows += [rows[3], (None, "a", None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = prove_documents(docs, {"text": F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
                                   .otherwise(F.col("text"))}).collect()

    def leaf(row: tuple, text: str | None) -> str:
        values = [*row[:4], text]
        return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    trees = {}
    for source in sorted(sizes, key=lambda s: b"" if s is None else b"=" + s.encode()):
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4])))
        trees[source] = (own, *build([leaf(r, r[4]) for r in own]))
    root, tops = build([subroot for _, subroot, _ in trees.values()])
    expected = []
    for (own, subroot, paths), top in zip(trees.values(), tops):
        for row, path in zip(own, paths):
            changed = row[0] is not None and row[0] % 2 == 0 and "\n" in (row[4] or "")
            expected.append((row[0] or 0, leaf(row, row[4]), subroot, root, h(*path, *top), not changed))
    assert sorted((r.doc_id or 0, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found) == sorted(expected)
    assert all((r.folded_root == root) == r.verified for r in found)


def test_empty_and_single_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prove_documents(empty).count() == 0
    one = prove_documents(spark.createDataFrame([(1, None, None, None, None, None)], SCHEMA)).first()
    assert one.leaf == one.subroot == one.root == one.folded_root == h("1:1----") and one.proof_sha256 == h()
