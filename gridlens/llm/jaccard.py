"""Joining documents whose sets of word n-grams are close in Jaccard distance, exactly.

Jaccard distance (one minus shared over united n-grams) is a metric on sets. The first pivots are
single n-grams: a document is equally near to every n-gram that it holds, so it is replicated to the
regions of all of them that its threshold window needs. For a similarity t that is
size - ceil(t * size) + k n-grams, taken in one order for all documents: two documents within reach
always meet in k regions. Rare n-grams come first, so unrelated documents seldom meet. Regions that
overlap form one group, and each group is joined in turn with its documents as pivots.

Rarity is read from a table of word counts of fixed size. It steers the order alone: whatever it
holds, every link is found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.llm.passages import TEXT_KEY, text_key
from gridlens.llm.words import mix, read_words, run_hashes, small_batches, whole_groups
from gridlens.operators.components import connected_components
from gridlens.session import reliable_checkpoint

SHINGLE = 5
#: Two documents link when PERCENT / 100 of their united n-grams are shared.
PERCENT = 75
#: Word counts are kept in 2 ** CELL_BITS cells, 4 MB in all.
CELL_BITS = 20
#: One pivot more is visited for so many n-grams, and sets that share too few are pruned so many times.
EXTRA = 20
PRUNINGS = 2
#: Up to so many sets, the visitors of a pivot are told apart pair by pair.
PAIRED = 64


def tally_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of a task's texts, counted in the cells of their hashes."""
    cells = np.zeros(1 << CELL_BITS, np.int64)
    for batch in small_batches(batches, "text"):
        hashes = read_words(batch.column("text"), lower=True).hashes
        np.add.at(cells, (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64), 1)
    used = np.flatnonzero(cells)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(cells[used])], ["cell", "n"])


def word_counts(texts: DataFrame) -> np.ndarray:
    """How often the words of each cell occur in all texts, as one table of fixed size."""
    counted = texts.mapInArrow(tally_words, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found, counts = counted.toArrow(), np.zeros(1 << CELL_BITS, np.uint32)
    counts[found.column("cell").to_numpy()] = np.minimum(found.column("n").to_numpy(), 2 ** 32 - 1)
    return counts


def shingle_sets(texts: pa.Array, size: int, counts: np.ndarray | None = None) -> Iterator[tuple]:
    """For each text its distinct shingle hashes and, given word counts, that of each one's rarest word."""
    w = read_words(texts, lower=True)
    n = max(0, len(w.starts) - size + 1)
    grams = run_hashes(w.hashes, np.arange(n), np.arange(n) + size)
    rarest = None
    if counts is not None:
        each = counts[(w.hashes >> np.uint64(44)).astype(np.int64)]
        rarest = each[:n].copy()
        for k in range(1, size):
            np.minimum(rarest, each[k:k + n], out=rarest)
    for first, end in zip(w.first[:-1].tolist(), w.first[1:].tolist()):
        if end - first >= size:
            own, at = np.unique(grams[first:end - size + 1], return_index=True)
            yield own, rarest[first + at] if counts is not None else None
        elif end > first:
            whole = np.array([first]), np.array([end])
            yield run_hashes(w.hashes, *whole), each[first:end].min(keepdims=True) if counts is not None else None
        else:
            yield np.zeros(0, np.uint64), np.zeros(0, np.uint32)


def set_key(own: np.ndarray) -> tuple[int, int]:
    """128 bits that stand for a set, whatever its order."""
    return int(mix(own).sum(dtype=np.uint64)), int(mix(own ^ np.uint64(len(own))).sum(dtype=np.uint64))


def sketch_texts(size: int):
    """doc_id, text_key, text -> the size of each text's set and a key that only equal sets share."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            sets = [own for own, _ in shingle_sets(batch.column("text"), size)]
            keys = np.array([set_key(own) if len(own) else (0, 0) for own in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array([len(own) for own in sets], pa.int64()),
                 pa.array(keys[:, 0].copy()), pa.array(keys[:, 1].copy())],
                ["doc_id", "text_key", "n_shingles", "set_a", "set_b"])
    return sketch


def visit_pivots(size: int, percent: int, counts):
    """text -> every set with the pivots that it must visit, once per task.

    A few pivots more than the threshold asks for are visited, so that sets within reach share
    `need` pivots instead of one.
    """
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in small_batches(batches, "text"):
            pivots, sets, sizes = [], [], []
            for own, rarest in shingle_sets(batch.column("text"), size, counts.value):
                if not len(own) or (key := set_key(own)[0]) in seen:
                    continue
                seen.add(key)
                need = 1 + len(own) // EXTRA
                pivots.append(own[np.lexsort((own, rarest))[:len(own) - -(-percent * len(own) // 100) + need]])
                sets.append(key)
                sizes.append(len(own))
            if pivots:
                n = [*map(len, pivots)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(pivots).view(np.int64)),
                     pa.array(np.repeat(np.array(sets, np.uint64).view(np.int64), n)),
                     pa.array(np.repeat(np.array(sizes, np.int32), n))], ["pivot", "set_a", "size"])
    return visit


def shared_pivots(visits: DataFrame) -> DataFrame:
    """The visits to pivots that several sets visit, with the smallest of these sets and their number."""
    region = Window.partitionBy("pivot")
    return (visits.withColumns({"first": F.min("set_a").over(region), "last": F.max("set_a").over(region),
                                "visitors": F.count("*").over(region)})
            .where("first < last").drop("last"))


def possible_links(shared: DataFrame, percent: int) -> DataFrame:
    """a, b: sets that may be within reach of each other, or meet at many pivots with many visitors each.

    All sets visit their pivots in one order. Of two sets, take the one whose pivots end first: what both
    share is among the pivots they have in common or among its n-grams that are not pivots. Texts that have
    only a passage in common mostly share too little for that, so they don't tie their groups together.

    At a pivot with many visitors pairs aren't counted. Two sets within reach that meet at other pivots too
    are found there, as if they also met at all crowded pivots that both can have. Those that meet nowhere
    else have enough crowded pivots each to be within reach by these alone; only such sets are tied there.
    """
    busy = shared.where(F.col("visitors") > PAIRED)
    crowds = busy.groupBy("set_a").agg(F.count("*").cast("int").alias("crowded"))
    packed = (busy.join(crowds, "set_a").where(f"crowded > size div {EXTRA}")
              .select(F.col("set_a").alias("a"), F.min("set_a").over(Window.partitionBy("pivot")).alias("b")))
    visitors = F.sort_array(F.collect_list(F.struct("set_a", "size", F.coalesce("crowded", F.lit(0)).alias("crowded"))))
    meetings = (shared.where(F.col("visitors") <= PAIRED).join(crowds, "set_a", "left")
                .groupBy("pivot").agg(visitors.alias("sets")).groupBy("sets").agg(F.count("*").alias("pivots")))
    pairs = (meetings.select("sets", "pivots", F.posexplode("sets").alias("at", "x"))
             .select("pivots", "x", F.explode(F.slice("sets", F.col("at") + 2, PAIRED)).alias("y"))
             .groupBy("x", "y").agg(F.sum("pivots").alias("common")))
    common = F.col("common") + F.least("x.crowded", "y.crowded")
    others = [F.expr(f"({percent} * {s}.size + 99) div 100 - 1 - {s}.size div {EXTRA}") for s in "xy"]
    near = (100 + percent) * (common + F.greatest(*others)) >= percent * (F.col("x.size") + F.col("y.size"))
    alike = 100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size")
    return packed.union(pairs.where(near & alike).select("x.set_a", "y.set_a"))


def candidate_groups(visits: DataFrame, percent: int) -> DataFrame:
    """set_a, region: the sets that may have others within reach, in groups that no link crosses.

    Sets that share too few pivots are left out, which leaves others with too few in turn.
    """
    shared = reliable_checkpoint(shared_pivots(visits).select("pivot", "set_a", "size").distinct())
    for _ in range(PRUNINGS):
        enough = shared.groupBy("set_a", "size").count().where(f"count > size div {EXTRA}").select("set_a")
        shared = reliable_checkpoint(shared_pivots(
            shared.select("pivot", "set_a", "size").join(enough, "set_a", "left_semi")))
    return connected_components(possible_links(shared, percent)).toDF("set_a", "region")


def link_group(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of its component among sets within reach of each other.

    Documents become pivots one after another until all that is left belongs to the largest component:
    every pair then is either inside it or was compared. A pivot is compared through the lists of
    documents that hold its shingles, so documents far from it cost nothing.
    """
    sizes = np.array([len(s) for s in sets])
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts, held_by = np.cumsum(sizes) - sizes, np.bincount(flat)
    owners = np.repeat(np.arange(len(sets)), sizes)[np.argsort(flat, kind="stable")]
    lists = np.cumsum(held_by) - held_by
    component, members = np.arange(len(sets)), np.ones(len(sets), np.int64)
    done, largest = np.zeros(len(sets), bool), 0
    while len(left := np.flatnonzero(~done & (component != largest))):
        for i in left.tolist():
            if component[i] == largest:
                continue
            done[i] = True
            own = flat[starts[i]:starts[i] + sizes[i]]
            own = own[held_by[own] > 1]
            n = held_by[own]
            both = np.bincount(owners[np.arange(n.sum()) + np.repeat(lists[own] - np.cumsum(n) + n, n)],
                               minlength=len(sets))
            near = 100 * both >= percent * (sizes + sizes[i] - both)
            near[i] = True
            touched = np.unique(component[near])
            if len(touched) > 1:
                component[np.isin(component, touched)] = touched[0]
                members[touched[0]] = members[touched].sum()
            if members[touched[0]] > members[largest] or largest in touched:
                largest = int(touched[0])
    return component


def join_groups(size: int, percent: int):
    """Whole groups of documents -> each one's smallest doc_id within reach over any number of links."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "region"):
            region, ids = table.column("region").to_numpy(), table.column("doc_id").to_numpy()
            sets = [own for batch in small_batches(iter(table.to_batches()), "text")
                    for own, _ in shingle_sets(batch.column("text"), size)]
            cuts = [0, *(np.flatnonzero(np.diff(region)) + 1).tolist(), len(ids)]
            least = ids.copy()
            for a, b in zip(cuts, cuts[1:]):
                component = link_group(sets[a:b], percent)
                smallest = np.full(b - a, np.iinfo(np.int64).max)
                np.minimum.at(smallest, component, ids[a:b])
                least[a:b] = smallest[component]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(least)], ["lead", "component_id"])
    return join


def similar_documents(docs: DataFrame, text: str = "text", size: int = SHINGLE,
                      percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable over links, for every row.

    Texts shorter than a shingle count as one shingle; null and blank texts have none and link with
    nothing. Rows with equal sets link. Rows without a doc_id link with nothing and have no component.
    """
    spark: SparkSession = docs.sparkSession
    texts = docs.select("doc_id", text_key(F.col(text)).alias("text_key"), F.col(text).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = spark.sparkContext.broadcast(word_counts(texts.select("text")))
    visits = texts.where("doc_id is not null").select("text").mapInArrow(
        visit_pivots(size, percent, counts), "pivot long, set_a long, size int")
    groups = candidate_groups(visits, percent)
    sketches = reliable_checkpoint(texts.mapInArrow(
        sketch_texts(size), f"doc_id {kind}, text_key {TEXT_KEY}, n_shingles long, set_a long, set_b long"))
    sets = (sketches.where("doc_id is not null and n_shingles > 0").groupBy("set_a", "set_b")
            .agg(F.min(F.struct("doc_id", "text_key")).alias("lead")))
    members = sets.join(groups, "set_a").select("lead.*", "region")
    joined = (texts.join(members, ["doc_id", "text_key"]).select("region", "doc_id", "text")
              .repartition("region").sortWithinPartitions("region")
              .mapInArrow(join_groups(size, percent), "lead long, component_id long").distinct())
    found = sets.select("set_a", "set_b", F.col("lead.doc_id").alias("lead")).join(joined, "lead", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "lead", "doc_id"))
    return (sketches.select("doc_id", "n_shingles", "set_a", "set_b").join(found, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id")))
