"""Removing long passages that occur more than once, by super-k-mer partitioning.

A window is a fixed number of consecutive words. Its minimiser is the run of few words inside it with
the smallest hash. Consecutive windows that share a minimiser form a piece, which travels as one
string to its minimiser's bucket: equal windows always meet there. Pieces are first counted by hash:
a piece alone in its bucket repeats nothing, identical pieces repeat entirely, and only different
pieces with the same minimiser are sent as text, once each, to have their windows sorted and counted.
A crowded bucket is halved: windows that lie more to the left of the minimiser also share the words before
it, the others those after it, and these words name the two new buckets. Halving goes on until buckets are
small or their windows share every word, so texts that only have a common passage part early.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.words import Words, read_words, run_hashes, small_batches, whole_groups
from gridlens.session import reliable_checkpoint

WINDOW = 35
MINIMISER = 8
#: Different pieces that are sorted together; a bucket with more is halved.
BUCKET = 2048
PIECE_COLUMNS = ["bucket", "minimiser", "content", "skip", "packed", "low", "high"]
TEXT_KEY = "struct<a:bigint,b:bigint>"


def text_key(text: Column) -> Column:
    """128 bits that stand for a text."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` neighbouring values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def pieces(w: Words, window: int, minimiser: int) -> tuple[np.ndarray, ...]:
    """text number, minimiser hash, first word and number of windows of every piece of a batch."""
    n = len(w.starts) - window + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, np.int64))
    at = np.arange(len(w.starts) - minimiser + 1)
    grams = run_hashes(w.hashes, at, at + minimiser)
    least = sliding_min(grams, window - minimiser + 1)
    text = np.searchsorted(w.first, np.arange(n), side="right") - 1
    whole = np.arange(n) + window <= w.first[text + 1]
    new = np.ones(n, bool)
    # The same value goes on unless its leftmost occurrence has just been left behind.
    new[1:] = (least[1:] != least[:-1]) | (grams[:n - 1] == least[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new & whole)
    bounds = np.flatnonzero(np.append(new | ~whole, True))
    last = bounds[np.searchsorted(bounds, first, side="right")]
    return text[first], least[first], first, last - first


def find_pieces(window: int, minimiser: int):
    """text_key, text -> the pieces of every text, without their words."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            w = read_words(batch.column("text"))
            text, least, first, windows = pieces(w, window, minimiser)
            if len(first):
                content = run_hashes(w.hashes, first, first + windows + window - 1)
                yield pa.RecordBatch.from_arrays([
                    batch.column("text_key").take(pa.array(text)), pa.array(least.view(np.int64)),
                    pa.array(content.view(np.int64)), pa.array(first - w.first[text]), pa.array(windows),
                ], ["text_key", "minimiser", "content", "first", "windows"])
    return find


def pack_pieces(window: int):
    """Texts with the places of some pieces -> those pieces with their words as one string each.

    Copies of a text mostly arrive one after another; only the first of them is packed.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in small_batches(batches, "text"):
            keys = batch.column("text_key").to_pylist()
            batch = batch.filter(pa.array([key != before for key, before in zip(keys, [last, *keys])]))
            last = keys[-1]
            w = read_words(batch.column("text"))
            places = batch.column("places")
            text = places.value_parent_indices().to_numpy()
            flat = places.flatten()
            start = w.first[text] + flat.field("first").to_numpy()
            end = start + flat.field("windows").to_numpy() + window - 1
            packed = [w.text(a, b) for a, b in zip(start.tolist(), end.tolist())]
            yield pa.RecordBatch.from_arrays([
                flat.field("minimiser"), flat.field("minimiser"), flat.field("content"),
                pa.array(np.zeros(len(packed), np.int64)), pa.array(packed, pa.binary()), flat.field("crowded")],
                ["bucket", "minimiser", "content", "skip", "packed", "crowded"])
    return pack


def halve_buckets(window: int, minimiser: int):
    """Pieces whose windows begin `low` to `high` words before the minimiser -> the same windows in two buckets each."""
    def halve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "packed"):
            w = read_words(batch.column("packed"))
            grams = np.arange(len(w.starts) - minimiser + 1)
            hashes = run_hashes(w.hashes, grams, grams + minimiser)
            owner = np.searchsorted(w.first, grams, side="right") - 1
            hits = np.flatnonzero(hashes == batch.column("minimiser").to_numpy().view(np.uint64)[owner])
            at = hits[np.unique(owner[hits], return_index=True)[1]]
            low, high = batch.column("low").to_numpy(), batch.column("high").to_numpy()
            middle = (low + high) // 2
            for least, most in ((low, middle), (middle + 1, high)):
                start = np.maximum(w.first[:-1], at - most)
                end = np.minimum(w.first[1:], at - least + window)
                some = np.flatnonzero(end - start >= window)
                start, end, least, most = start[some], end[some], least[some], most[some]
                shared = run_hashes(w.hashes, at[some] - least, at[some] - most + window)
                rows = batch.take(pa.array(some))
                packed = [w.text(a, b) for a, b in zip(start.tolist(), end.tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(shared.view(np.int64)), rows.column("minimiser"), rows.column("content"),
                    pa.array(rows.column("skip").to_numpy() + start - w.first[some]), pa.array(packed, pa.binary()),
                    pa.array(least), pa.array(most)], PIECE_COLUMNS)
    return halve


def count_windows(window: int):
    """Whole buckets of packed pieces -> the runs of windows in each that occur in another piece too."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in whole_groups(batches, "bucket"):
            pieces_in = bucket.select(["content", "skip"]).append_column("row", pa.array(range(len(bucket)), pa.int64()))
            bucket = bucket.take(pieces_in.group_by(["content", "skip"]).aggregate([("row", "min")]).column("row_min"))
            # Large offsets, so that any number of bytes fits one array.
            w = read_words(bucket.column("packed").cast(pa.large_binary()).combine_chunks())
            windows = np.diff(w.first) - window + 1
            piece = np.repeat(np.arange(len(windows)), windows)
            first = np.cumsum(windows) - windows
            offset = np.arange(len(piece)) - first[piece]
            start = w.first[piece] + offset
            hashes = run_hashes(w.hashes, start, start + window)
            order = np.argsort(hashes, kind="stable")
            equal = np.diff(hashes[order]) == 0
            again = np.zeros(len(piece), bool)
            again[order[1:][equal]] = again[order[:-1][equal]] = True
            edge = np.ones(len(piece), bool)
            edge[1:] = (again[1:] != again[:-1]) | (piece[1:] != piece[:-1])
            runs = np.flatnonzero(edge)
            ends = np.append(runs[1:], len(piece))
            keep = again[runs]
            runs, ends = runs[keep], ends[keep]
            owner = pa.array(piece[runs])
            skip = bucket.column("skip").to_numpy()[piece[runs]]
            yield pa.RecordBatch.from_arrays([
                bucket.column("minimiser").combine_chunks().take(owner),
                bucket.column("content").combine_chunks().take(owner),
                pa.array(skip + offset[runs]), pa.array(ends - runs)], ["minimiser", "content", "skip", "run"])
    return count


def sorted_buckets(packed: DataFrame, window: int) -> DataFrame:
    """minimiser, content, skip and run: the repeated windows of pieces in buckets that fit a task each."""
    return (packed.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(count_windows(window), "minimiser long, content long, skip long, run long"))


def crowded_buckets(packed: DataFrame, window: int, minimiser: int, bucket: int) -> DataFrame:
    """The same for buckets of any size, halved until each has at most `bucket` pieces or all its windows are equal."""
    crowded = packed.withColumns({"low": F.lit(0).cast("long"), "high": F.lit(window - minimiser).cast("long")})
    found, schema = [], crowded.schema
    for halvings in range((window - minimiser).bit_length(), 0, -1):
        halves = reliable_checkpoint(crowded.mapInArrow(halve_buckets(window, minimiser), schema))
        sizes = halves.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
        halves = halves.join(sizes, "bucket")
        if halvings == 1:
            found.append(halves.select("minimiser", "content", "skip", F.lit(1).cast("long").alias("run")))
            break
        found.append(sorted_buckets(halves.where(F.col("n") <= bucket), window))
        crowded = halves.where(F.col("n") > bucket).select(*PIECE_COLUMNS)
        if crowded.isEmpty():
            break
    return reduce(DataFrame.union, found)


def repeated_spans(docs: DataFrame, text: str = "text", window: int = WINDOW, minimiser: int = MINIMISER,
                   bucket: int = BUCKET) -> DataFrame:
    """text_key, spans: the word ranges (first, end) of each text that lie in repeated windows.

    Texts without such a window have no row. A text that occurs twice repeats all its windows.
    """
    texts = docs.select(text_key(F.col(text)).alias("text_key"), F.col(text).alias("text")).where("text is not null")
    found = texts.mapInArrow(find_pieces(window, minimiser),
                             f"text_key {TEXT_KEY}, minimiser long, content long, first long, windows long")
    shared = found.groupBy("minimiser").agg(F.count("*").alias("n")).where("n > 1").select("minimiser")
    found = reliable_checkpoint(found.join(shared, "minimiser").groupBy(*found.columns).agg(F.count("*").alias("n")))
    kinds = found.groupBy("minimiser", "content").agg(
        F.sum("n").alias("n"), F.min(F.struct("text_key", "first", "windows")).alias("place"))
    several = kinds.groupBy("minimiser").agg(F.count("*").alias("kinds")).where("kinds > 1").select(
        "minimiser", (F.col("kinds") > bucket).alias("crowded"))
    places = (kinds.join(several, "minimiser")
              .groupBy("place.text_key").agg(F.collect_list(F.struct(
                  "place.first", "place.windows", "minimiser", "content", "crowded")).alias("places")))
    packed = (texts.join(places, "text_key").select("text_key", "text", "places")
              .mapInArrow(pack_pieces(window), "bucket long, minimiser long, content long, skip long, packed binary, "
                                               "crowded boolean"))
    if several.where("crowded").isEmpty():
        partly = sorted_buckets(packed, window)
    else:
        packed = reliable_checkpoint(packed)
        crowded = packed.where("crowded").drop("crowded").dropDuplicates(["minimiser", "content"])
        partly = sorted_buckets(packed.where("not crowded"), window).union(
            crowded_buckets(crowded, window, minimiser, bucket))
    fully = kinds.where("n > 1").select("minimiser", "content", F.lit(0).cast("long"), F.col("place.windows"))
    start = F.col("first") + F.col("skip")
    span = F.struct(start.alias("first"), (start + F.col("run") + window - 1).alias("end"))
    spans = found.join(partly.union(fully), ["minimiser", "content"]).select("text_key", span.alias("span"))
    return reliable_checkpoint(spans.groupBy("text_key").agg(F.sort_array(F.collect_set("span")).alias("spans")))


def cut_spans(text: str):
    """Rows with `_spans` -> the rows with the text without those words, and how many it had and lost."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for own, spans in zip(batch.column(text).to_pylist(), batch.column("_spans").to_pylist()):
                w = (own or "").encode().split()
                gone = np.zeros(len(w), bool)
                for span in spans or ():
                    gone[span["first"]:span["end"]] = True
                n_words.append(len(w))
                n_removed.append(int(gone.sum()))
                kept.append(b" ".join([x for x, g in zip(w, gone.tolist()) if not g] if n_removed[-1] else w))
            rest = batch.drop_columns(["_spans"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()),
                 pa.array(n_removed, pa.int64())], [*rest.schema.names, "kept_text", "n_words", "n_removed"])
    return cut


def remove_repeated_passages(docs: DataFrame, text: str = "text", window: int = WINDOW,
                             minimiser: int = MINIMISER) -> DataFrame:
    """Adds kept_text, n_words and n_removed: every word of a repeated window is removed.

    Windows are judged on the texts as they came, so all occurrences go. The kept words are joined by
    one space. Null and blank texts have no words and an empty kept_text. Columns of `docs` with these
    names are replaced.
    """
    spans = repeated_spans(docs, text, window, minimiser).toDF("_key", "_spans")
    rows = docs.drop("kept_text", "n_words", "n_removed")
    schema = rows.withColumns({"kept_text": F.lit(""), "n_words": F.lit(None).cast("long"),
                               "n_removed": F.lit(None).cast("long")}).schema
    return (rows.withColumn("_key", text_key(F.col(text))).join(spans, "_key", "left").drop("_key")
            .mapInArrow(cut_spans(text), schema))
