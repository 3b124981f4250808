"""A Merkle manifest of a dataset: one digest for all rows, and for each row the digests that prove it.

Rows are leaves, ordered within their source. Runs of three neighbours are hashed together level by level
until one digest is left per source, and the sources' digests are joined in the same way. Six levels are
built at a time, in blocks of 729 nodes whose lists of children are stored under their digest.

Proofs are found from the top. A request for a block carries the siblings met so far; its digest leads to the
block's children, and the digits of each child's rank say which sibling to leave out at every level. The
segments of a path, found from the root down, are joined in reverse. Requests for leaves stay in their
block's task, so no proof is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.session import reliable_checkpoint

RUN = 3
LEVELS = 6
BLOCK = RUN ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: For each level from the leaf up: the place among the siblings, and their digests one after another.
PATH = "array<struct<at:int,others:string>>"


def digest(texts: list[str]) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def leaf_digest(values: list[Column]) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and the value; null as a dash."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, values)), 256)


def fold_block(nodes: list[str], whole: bool) -> list[list[str]]:
    """The levels of a block from its nodes up. The only block of a tree is `whole` and ends at its root."""
    levels = [nodes]
    while len(levels[-1]) > 1 if whole else len(levels) <= LEVELS:
        last = levels[-1]
        levels.append([digest(last[i:i + RUN]) for i in range(0, len(last), RUN)])
    return levels


def path_in_block(levels: list[list[str]], place: int) -> list[dict]:
    """The siblings of a node's ancestors: found from the block's root down by digits of rank, then reversed."""
    path = []
    for depth in range(len(levels) - 2, -1, -1):
        node = place // RUN ** depth
        run = levels[depth][node // RUN * RUN:node // RUN * RUN + RUN]
        path.append({"at": node % RUN, "others": "".join(run[:node % RUN] + run[node % RUN + 1:])})
    return path[::-1]


def fold_path(node: str, path: list[dict]) -> str:
    """The root that a node and its siblings lead to."""
    for step in path:
        cut = 64 * step["at"]
        node = sha256((step["others"][:cut] + node + step["others"][cut:]).encode()).hexdigest()
    return node


def number_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ordered nodes -> adds `rank`, counted anew from 0 in each tree of this partition."""
    tree, rank = None, 0
    for batch in batches:
        ranks = []
        for name in batch.column("tree").to_pylist():
            tree, rank = (tree, rank + 1) if name == tree else (name, 0)
            ranks.append(rank)
        yield batch.append_column("rank", pa.array(ranks, pa.int64()))


def ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds `rank` within `tree` by `order`, however many nodes one tree holds. Drops no row.

    Nodes are sorted over all partitions. Only the first tree of a partition can go on from the ones
    before, so one number per partition is all that has to be carried over.
    """
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    schema = ordered.withColumns({"part": F.spark_partition_id(), "rank": F.lit(None).cast("long")}).schema
    numbered = reliable_checkpoint(ordered.withColumn("part", F.spark_partition_id()).mapInArrow(number_nodes, schema))
    ends = numbered.groupBy("part").agg(F.min("tree").alias("first"), F.max(F.struct("tree", "rank")).alias("last"))
    carried, tree, count = [], None, 0
    for part, first, last in ends.orderBy("part").collect():
        count = count if first == tree else 0
        carried.append((part, first, count))
        count = last["rank"] + 1 + (count if last["tree"] == first else 0)
        tree = last["tree"]
    before = nodes.sparkSession.createDataFrame(carried, "part int, tree string, before long")
    return (numbered.join(F.broadcast(before), ["part", "tree"], "left")
            .withColumn("rank", F.col("rank") + F.coalesce("before", F.lit(0))).drop("part", "before"))


def grow(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of every stage of all trees, from the bottom up: tree, block, digest and their nodes in order.

    `nodes` has tree, rank, digest and what is to be kept of the node.
    """
    stages = []
    kept = [c for c in nodes.columns if c not in ("tree", "rank")]
    while True:
        block = F.floor(F.col("rank") / BLOCK)
        packed = nodes.groupBy("tree", block.alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("rank", *kept))).alias("nodes"))
        schema = packed.withColumn("digest", F.lit("")).schema

        def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                roots = []
                for number, members in zip(batch.column("block").to_pylist(), batch.column("nodes")):
                    digests = members.values.field("digest").to_pylist()
                    roots.append(fold_block(digests, number == 0 and len(digests) < BLOCK)[-1][0])
                yield batch.append_column("digest", pa.array(roots, pa.string()))

        stages.append(reliable_checkpoint(packed.mapInArrow(fold, schema)))
        nodes = stages[-1].select("tree", F.col("block").alias("rank"), "digest")
        kept = ["digest"]
        if nodes.where("rank > 0").isEmpty():
            return stages


def descend(requests: DataFrame, stage: DataFrame) -> DataFrame:
    """Requests for blocks (tree, block, digest, path, root) -> requests for their nodes, with longer paths."""
    schema = f"tree string, block long, digest string, path {PATH}, root string"

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                nodes = [n["digest"] for n in row["nodes"]]
                levels = fold_block(nodes, row["block"] == 0 and len(nodes) < BLOCK)
                yield pa.RecordBatch.from_pylist(
                    [{"tree": row["tree"], "block": n["rank"], "digest": n["digest"], "root": row["root"],
                      "path": path_in_block(levels, i) + row["path"]} for i, n in enumerate(row["nodes"])],
                    pa.schema([("tree", pa.string()), ("block", pa.int64()), ("digest", pa.string()),
                               ("path", pa.list_(pa.struct([("at", pa.int32()), ("others", pa.string())]))),
                               ("root", pa.string())]))

    return requests.join(stage, ["tree", "block", "digest"]).mapInArrow(follow, schema)


def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of leaves with the path above them -> every leaf with its proof, checked against what is there now."""
    for batch in batches:
        for row in batch.to_pylist():
            nodes = row["nodes"]
            levels = fold_block([n["digest"] for n in nodes], row["block"] == 0 and len(nodes) < BLOCK)
            found = []
            for i, node in enumerate(nodes):
                path = path_in_block(levels, i) + row["path"]
                folded = fold_path(node["now"], path)
                found.append({"doc_id": node["doc_id"], "leaf": node["digest"], "subroot": row["subroot"],
                              "root": row["root"], "proof_sha256": digest([s["others"] for s in path]),
                              "folded_root": folded, "verified": folded == row["root"]})
            names = ("leaf", "subroot", "root", "proof_sha256", "folded_root")
            yield pa.RecordBatch.from_pylist(found, pa.schema(
                [("doc_id", batch.schema.field("nodes").type.value_type.field("doc_id").type),
                 *((name, pa.string()) for name in names), ("verified", pa.bool_())]))


def prove_documents(docs: DataFrame, now: dict[str, Column] | None = None) -> DataFrame:
    """leaf, subroot, root, proof_sha256, folded_root and verified for every row, by doc_id.

    `docs` has doc_id, source, lang, n_chars and text. `now` gives the present value of columns that may have
    changed since the manifest was made; the proof is folded from them and fails for rows that differ. Rows
    without a source form one, and within a source rows without a doc_id come first. Rows with the same doc_id
    are ordered by digest, so equal rows have leaves of their own and rerunning gives the same root. An
    empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    present = [(now or {}).get(c, F.col(c)) for c in FIELDS]
    leaves = reliable_checkpoint(docs.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), "doc_id",
        leaf_digest([F.col(c) for c in FIELDS]).alias("digest"), leaf_digest(present).alias("now")))
    schema = (f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
              "verified boolean")
    if leaves.isEmpty():
        return docs.sparkSession.createDataFrame([], schema)
    trees = grow(ranked(leaves, ["doc_id", "digest", "now"]).select("tree", "rank", "digest", "doc_id", "now"))
    subroots = ranked(trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), ["source"])
    top = grow(subroots.select("tree", "rank", "digest", "source"))
    requests = top[-1].select("tree", "block", "digest", F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    for stage in reversed(top):
        requests = descend(requests, stage)
    names = subroots.select(F.col("rank").alias("block"), F.col("source").alias("tree"))
    requests = (requests.drop("tree").join(names, "block").withColumn("block", F.lit(0).cast("long"))
                .withColumn("subroot", F.col("digest")))
    roots = requests.select("tree", "subroot")
    for stage in reversed(trees[1:]):
        requests = descend(requests, stage)
    leaves = requests.drop("subroot").join(trees[0], ["tree", "block", "digest"]).join(roots, "tree")
    return leaves.select("block", "nodes", "path", "root", "subroot").mapInArrow(verify, schema)
