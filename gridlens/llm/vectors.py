"""Near-duplicate vectors from a robust-pruned flat graph, built in parts.

Vectors are dealt to overlapping shards by their nearest centroids. Each shard builds a graph whose
edges are pruned so that a few, well spread neighbours remain; a vector's neighbours from all its
shards are united. Every vector is then searched for in its home shard: a greedy walk from the medoid
finds its surroundings, and the search widens along edges as long as it meets vectors in reach. A
sample of searches is compared with a full scan of the shard, and where one missed a link the whole
shard is scanned. All links are verified in double precision.

A large group of near vectors gets one centroid. Vectors within half a link's length of their centroid form its core:
all of them link with each other, so they are counted and not compared. Only vectors outside a core are indexed;
the core is compared with those of them that are near enough, in as many tasks as it needs.

Equal vectors are handled once. Centroids are fitted on a bounded sample; all vectors are indexed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.operators.components import connected_components
from gridlens.session import reliable_checkpoint

LEAST_COSINE = 0.98
#: Vectors that the centroids are fitted on, and the number of vectors a shard should hold.
SAMPLE = 20_000
SHARD = 2048
#: Vectors of a core that are compared with the vectors around it in one task.
CORE = 16_384
#: Covers rounding where a vector lies as far from a border as a link can reach.
ROUNDING = 1e-7
#: Most neighbours of a vector in one shard, and how much shorter a detour must be to replace an edge.
DEGREE = 24
SPREAD = 1.2
#: Searches of a shard that are compared with a full scan.
AUDITED = 64
BLOCK = 256


def unit_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows of length one, in double precision."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = flat.flatten().to_numpy().astype(np.float64).reshape(len(flat), -1)
    # The largest component first: the squares of very large or small ones don't fit a double.
    x = x / np.abs(x).max(axis=1, keepdims=True, initial=np.finfo(float).tiny)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_centroids(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centroids of `x` by k-means from evenly spaced rows."""
    centroids = x[np.linspace(0, len(x) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        norms = (centroids ** 2).sum(1) / 2
        nearest = np.concatenate([(x[i:i + BLOCK] @ centroids.T - norms).argmax(1) for i in range(0, len(x), BLOCK)])
        for c in np.unique(nearest):
            centroids[c] = x[nearest == c].mean(0)
    return centroids


def unite_near_groups(x: np.ndarray, centroids: np.ndarray, reach: float) -> np.ndarray:
    """The centroids, with only one left in each group of near vectors that would fill more than a shard."""
    centroids = centroids.copy()
    held = sum(((((c := x[i:i + BLOCK]) ** 2).sum(1)[:, None] + (centroids ** 2).sum(1) - 2 * c @ centroids.T)
                <= reach ** 2 / 4).sum(0) for i in range(0, len(x), BLOCK))
    united = np.zeros(len(centroids), bool)
    for i in np.argsort(-held, kind="stable")[:(held * len(centroids) > len(x)).sum()]:
        if not united[i]:
            near = ((centroids - centroids[i]) ** 2).sum(1) <= reach ** 2
            near[i] = False
            united |= near
            centroids[i] = x[((x - centroids[i]) ** 2).sum(1) <= reach ** 2].mean(0)
    return centroids[~united]


def pruned_graph(x: np.ndarray) -> np.ndarray:
    """For each row up to DEGREE neighbours (-1: none), none of them much nearer to another one.

    Candidates are the nearest rows and some far ones, nearest first; one is left out if a neighbour
    kept before lies SPREAD times nearer to it than the row itself does.
    """
    n = len(x)
    width = min(n - 1, 3 * DEGREE)
    graph = np.full((n, DEGREE), -1, np.int64)
    far = np.random.default_rng(n).integers(0, n, 8)
    for first in range(0, n if width > 0 else 0, BLOCK):
        rows = np.arange(first, min(n, first + BLOCK))
        near = x[rows] @ x.T
        near[np.arange(len(rows)), rows] = -2
        top = np.argpartition(-near, width - 1, axis=1)[:, :width]
        top = np.concatenate([top, np.broadcast_to(far, (len(rows), len(far)))], axis=1)
        distance = 1 - np.take_along_axis(near, top, 1)
        order = np.argsort(distance, axis=1, kind="stable")
        top, distance = np.take_along_axis(top, order, 1), np.take_along_axis(distance, order, 1)
        between = 1 - np.einsum("rid,rjd->rij", x[top], x[top])
        open_, count = (distance < 2.5) & (top != rows[:, None]), np.zeros(len(rows), int)
        for j in range(top.shape[1]):
            taken = np.flatnonzero(open_[:, j] & (count < DEGREE))
            graph[rows[taken], count[taken]] = top[taken, j]
            count[taken] += 1
            open_[taken] &= SPREAD * between[taken, j] > distance[taken]
    return graph


def search(x: np.ndarray, graph: np.ndarray, medoid: int, rows: np.ndarray, least: float) -> np.ndarray:
    """Which vectors lie in reach of each row, as pairs (row number in `rows`, vector)."""
    at = np.full(len(rows), medoid)
    best = np.einsum("rd,rd->r", x[rows], x[at])
    moving = np.arange(len(rows))
    while len(moving):
        options = graph[at[moving]]
        cosine = np.where(options >= 0, np.einsum("rd,rjd->rj", x[rows[moving]], x[options]), -2)
        step = cosine.argmax(1)
        cosine = cosine[np.arange(len(moving)), step]
        better = cosine > best[moving]
        moving, step = moving[better], step[better]
        best[moving], at[moving] = cosine[better], graph[at[moving], step]
    n = len(x)
    # A row is itself in the graph, so the search widens from where the walk ended and from the row.
    found = frontier = np.unique(np.concatenate([np.arange(len(rows)) * n + at, np.arange(len(rows)) * n + rows]))
    while len(frontier):
        query, node = np.divmod(frontier, n)
        options = graph[node]
        pairs = np.unique((query[:, None] * n + options)[options >= 0])
        pairs = pairs[~np.isin(pairs, found, assume_unique=True)]
        query, node = np.divmod(pairs, n)
        frontier = pairs[np.einsum("rd,rd->r", x[rows[query]], x[node]) >= least]
        found = np.union1d(found, frontier)
    return np.stack(np.divmod(found, n))


def scan(x: np.ndarray, rows: np.ndarray, least: float) -> np.ndarray:
    """The pairs of `search`, from a full scan."""
    return np.stack(np.nonzero(x[rows] @ x.T >= least))


def link_shard(x: np.ndarray, graph: np.ndarray, home: np.ndarray, copies: np.ndarray,
               least: float) -> tuple[np.ndarray, np.ndarray]:
    """For the rows in `home`: how many vectors they link with, copies counted, and for all rows a component."""
    medoid = int((x @ x.mean(0)).argmax())

    def linked(rows: np.ndarray, full: bool) -> np.ndarray:
        query, node = scan(x, rows, least) if full else search(x, graph, medoid, rows, least)
        keep = (node != rows[query]) & (np.einsum("rd,rd->r", x[rows[query]], x[node]) >= least)
        return np.stack([query[keep], node[keep]])

    audited = home[np.linspace(0, len(home) - 1, min(AUDITED, len(home))).astype(int)]
    full = linked(audited, False).shape != linked(audited, True).shape
    links, component = np.zeros(len(home), np.int64), np.arange(len(x))
    for first in range(0, len(home), BLOCK):
        rows = home[first:first + BLOCK]
        query, node = linked(rows, full)
        links[first:first + BLOCK] = np.bincount(query, copies[node], len(rows))
        order = np.argsort(query, kind="stable")
        bounds = np.searchsorted(query[order], np.arange(len(rows) + 1))
        for i in np.flatnonzero(np.diff(bounds)).tolist():
            touched = np.append(component[node[order[bounds[i]:bounds[i + 1]]]], component[rows[i]])
            least_one = touched.min()
            if (touched != least_one).any():
                component[np.isin(component, touched)] = least_one
    return links, component


def link_length(least: float) -> float:
    """How far apart linked vectors of length one can be."""
    return max(0.0, 2 - 2 * least) ** 0.5


def compare_core(least: float):
    """A part of a core and all vectors around it -> their links with each other, copies counted."""
    def compare(table: pa.Table) -> pa.Table:
        core, home = (table.column(c).to_numpy() for c in ("core", "home"))
        x, copies = unit_rows(table.column("embedding")), table.column("copies").to_numpy()
        inner, outer = np.flatnonzero(core), np.flatnonzero(~core)
        n, linked = np.zeros(len(x), np.int64), core.copy()
        for rows in (inner[i:i + BLOCK] for i in range(0, len(inner), BLOCK)):
            near = x[rows] @ x[outer].T >= least
            n[rows] = near @ copies[outer]
            n[outer] += copies[rows] @ near
            linked[outer] |= near.any(0)
        # Vectors from other shards are counted there.
        n[~home] = 0
        return pa.table({"rep": table.column("rep"), "n": n, "near": table.column("first")}).filter(pa.array(linked))
    return compare


def near_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """n_links, component_id and kept for every row of vec_id, embedding and label.

    Only vectors with equal labels are compared. A vector that is null, zero or holds null or
    non-finite components, or has no label or no vec_id, links with nothing and is kept. All usable
    vectors must have the same length.
    """
    usable = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("embedding", lambda v: v != 0))
    kinds = reliable_checkpoint(usable.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("copies")))
    sample = kinds.orderBy(F.xxhash64("rep"), "rep").select("embedding").limit(SAMPLE).toArrow()
    rows = kinds.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    if not rows:
        found = kinds.select("label", "embedding", "rep", F.lit(0).cast("long").alias("n"), F.col("rep").alias("root"))
    else:
        x = unit_rows(sample.column("embedding"))
        centroids = fit_centroids(x, min(-(-rows // SHARD), len(x)))
        found = shard_links(kinds, unite_near_groups(x, centroids, link_length(least)), least)
    own = usable.join(found, ["label", "embedding"]).select("vec_id", "n", "root").distinct()
    return (vectors.select("vec_id").join(own, "vec_id", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id"),
        F.coalesce(F.col("root") == F.col("vec_id"), F.lit(True)).alias("kept")))


def shard_links(kinds: DataFrame, centroids: np.ndarray, least: float) -> DataFrame:
    """label, embedding, rep, n (linked vectors) and root (smallest rep of the component) of distinct vectors."""
    centroids = kinds.sparkSession.sparkContext.broadcast(centroids)
    # A vector also goes to every shard with a border in this reach.
    reach = link_length(least)

    def place(batches):
        c = centroids.value
        norms = (c ** 2).sum(1)
        for batch in (b.slice(first, BLOCK) for b in batches for first in range(0, b.num_rows, BLOCK)):
            far = norms / 2 - unit_rows(batch.column("embedding")) @ c.T
            home = far.argmin(1)
            gaps = np.sqrt(np.maximum(norms[home][:, None] + norms - 2 * c[home] @ c.T, 0))
            row, shard = np.nonzero(far - far.min(1, keepdims=True) <= reach * gaps + ROUNDING)
            taken, own = batch.take(pa.array(row)), home[row] == shard
            away = np.sqrt(np.maximum(1 + 2 * far[row, shard], 0))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, *map(pa.array, (shard, own, own & (away <= reach / 2 - ROUNDING), away <= 1.5 * reach + ROUNDING))],
                [*batch.schema.names, "shard", "home", "core", "around"])

    def build(table: pa.Table) -> pa.Table:
        rep = table.column("rep").to_numpy()
        graph = pruned_graph(unit_rows(table.column("embedding")))
        neighbours = [rep[own[own >= 0]] for own in graph]
        return pa.table({"rep": rep, "edges": pa.array(neighbours, pa.list_(pa.int64()))})

    def find(table: pa.Table) -> pa.Table:
        table = table.sort_by("rep")
        rep, x = table.column("rep").to_numpy(), unit_rows(table.column("embedding"))
        edges = table.column("edges").combine_chunks()
        owner, other = edges.value_parent_indices().to_numpy(), edges.flatten().to_numpy()
        place = np.minimum(np.searchsorted(rep, other), len(rep) - 1)
        here = rep[place] == other
        owner, place = owner[here], place[here]
        order = np.argsort(owner, kind="stable")
        count = np.bincount(owner, minlength=len(rep))
        graph = np.full((len(rep), max(1, count.max())), -1, np.int64)
        graph[owner[order], np.arange(len(owner)) - (np.cumsum(count) - count)[owner[order]]] = place[order]
        home = np.flatnonzero(table.column("home").to_numpy())
        if not len(home):
            return pa.table({"rep": rep[:0], "n": rep[:0], "near": rep[:0]})
        links, component = link_shard(x, graph, home, table.column("copies").to_numpy(), least)
        n = np.full(len(rep), -1)
        n[home] = links
        return pa.table({"rep": rep, "n": n, "near": rep[component]})

    kind = kinds.schema["label"].dataType.simpleString()
    placed = reliable_checkpoint(kinds.mapInArrow(place, f"label {kind}, embedding array<double>, rep long, copies long, "
                                                         "shard long, home boolean, core boolean, around boolean"))
    rest = placed.where("not core").drop("core", "around")
    edges = (rest.groupBy("label", "shard").applyInArrow(build, "rep long, edges array<long>").groupBy("rep")
             .agg(F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges")))
    links = "rep long, n long, near long"
    searched = rest.join(edges, "rep").groupBy("label", "shard").applyInArrow(find, links)
    cores = placed.where("around").groupBy("label", "shard").agg(
        F.sum(F.when(F.col("core"), F.col("copies"))).alias("members"), F.min(F.when(F.col("core"), F.col("rep"))).alias("first"),
        F.ceil(F.count_if("core") / CORE).alias("parts"), F.count_if(~F.col("core")).alias("others")).where("parts > 0")
    near = placed.where("around").join(cores, ["label", "shard"])
    within = near.where("core").select("rep", (F.col("members") - F.col("copies")).alias("n"), F.col("first").alias("near"))
    part = F.when(F.col("core"), F.array(F.pmod(F.xxhash64("rep"), "parts"))).otherwise(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    across = (near.where("others > 0").withColumn("part", F.explode(part)).groupBy("label", "shard", "part")
              .applyInArrow(compare_core(least), links))
    links = reliable_checkpoint(searched.union(within).union(across))
    roots = connected_components(links.select("rep", "near")).toDF("rep", "root")
    counted = links.groupBy("rep").agg(F.sum(F.greatest("n", F.lit(0))).alias("n")).join(roots, "rep", "left")
    return kinds.join(counted, "rep").select("label", "embedding", "rep", (F.col("n") + F.col("copies") - 1).alias("n"),
                                             F.coalesce("root", "rep").alias("root"))
