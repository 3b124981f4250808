"""BPE encoding and decoding of whole texts with a lexicon of frequent words.

The words of all texts are counted, the most frequent ones are encoded once and compiled into a
transducer lexicon that the executors memory-map. All other words are merged pair by pair, by rank.
The result equals that of the `tokenizers` library for a vocabulary with word ends: text is brought to
NFC and lower case and split into contractions, runs of letters, single digits and runs of symbols.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.lexicon import Lexicon, compile_lexicon, string_bytes
from gridlens.llm.words import small_batches
from gridlens.session import checkpoint_dir, reliable_checkpoint

#: How the vocabulary's tokenizer splits normalised words into parts; a line feed ends a word.
PART = regex.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
WHITE = regex.compile(r"\p{White_Space}+")
#: Controls that Arrow takes for white space and Unicode doesn't.
CONTROLS = "[\x1c-\x1f]"
WORD_END = "</w>"
LEXICON_WORDS = 262_144
#: Levels of frequency for each doubling.
LEVELS = 32
#: Words of more bytes stay out of the lexicon, which is compiled on the driver; executors merge them.
LEXICON_WORD_BYTES = 32
#: Words that a task counts at a time.
COUNTED_WORDS = 2_000_000
#: Bytes of text that are encoded at a time.
BATCH_BYTES = 2 << 20
#: Parts that are merged at a time.
MERGED_PARTS = 8192
#: Parts of more bytes are merged with a queue.
LONG_PART = 48
NO_MERGE = 2 ** 62
IDS = pa.list_(pa.int32())


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """tokens by id, special tokens, the ids of each byte inside and at the end of a part, and merges."""

    tokens: list[str]
    special: dict[str, int]
    inside: list[int]
    at_end: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    #: The merges as arrays: sorted pairs, their ranks, and the new id of each rank.
    pairs: tuple[np.ndarray, np.ndarray, np.ndarray]
    #: Cuts special tokens out of a word.
    splitter: re.Pattern

    def parts(self, words: list[str]) -> list[str]:
        """The normalised parts and special tokens of words without white space, a line feed after each word."""
        found = []
        for piece in self.splitter.split("\n".join([*words, ""])):
            if piece in self.special:
                found.append(piece)
            else:
                # Lower-casing here knows no final form of sigma.
                plain = piece if piece.isascii() else unicodedata.normalize("NFC", piece).replace("Σ", "σ")
                found += PART.findall(plain.lower())
        return found

    def encode(self, words: pa.Array) -> pa.Array:
        """The ids of every word, one list per word."""
        parts = pa.array(self.parts(words.to_pylist()), pa.string()).dictionary_encode()
        different = parts.dictionary
        known = {"\n": (), **{token: (i,) for token, i in self.special.items()}}
        short = pc.and_(pc.less_equal(pc.binary_length(different), LONG_PART),
                        pc.invert(pc.is_in(different, pa.array(known, pa.string()))))
        others = [known[p] if p in known else self.merge_long(p.encode())
                  for p in different.filter(pc.invert(short)).to_pylist()]
        ids = either(short, self.merge(different.filter(short)), pa.array(others, IDS)).take(parts.indices)
        ends = np.flatnonzero(parts.indices.to_numpy() == pc.index(different, "\n").as_py()) + 1
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(np.append(0, ends))), ids.values)

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, or NO_MERGE."""
        key = (a << 32) + b
        at = np.minimum(np.searchsorted(self.pairs[0], key), len(self.pairs[0]) - 1)
        return np.where((self.pairs[0][at] == key) & (a >= 0) & (b >= 0), self.pairs[1][at], NO_MERGE)

    def merge(self, parts: pa.Array) -> pa.Array:
        """The ids of many parts: their bytes, merged pair by pair, lowest rank first, then leftmost."""
        lengths = pc.binary_length(parts).to_numpy()
        order = np.argsort(lengths, kind="stable")
        merged = [self.merge_similar(parts.take(pa.array(order[i:i + MERGED_PARTS])))
                  for i in range(0, len(order), MERGED_PARTS)]
        return pa.concat_arrays([*merged, pa.array([], IDS)]).take(pa.array(np.argsort(order)))

    def merge_similar(self, parts: pa.Array) -> pa.Array:
        """The same for parts of similar lengths. Each round merges one pair in every part that still has one."""
        starts, lengths, data = string_bytes(parts)
        width = lengths.max() + 1
        ids = np.full((len(parts), width), -1, np.int64)
        ids[np.arange(width) < lengths[:, None]] = np.array(self.inside)[data[starts[0]:starts[-1] + lengths[-1]]]
        ids[np.arange(len(parts)), lengths - 1] = np.array(self.at_end)[data[starts + lengths - 1]]
        ranks = np.full_like(ids, NO_MERGE)
        ranks[:, :-1] = self.rank(ids[:, :-1], ids[:, 1:])
        result, alive, columns = ids.copy(), np.arange(len(parts)), np.arange(width)
        while True:
            at = ranks.argmin(1)
            best = np.take_along_axis(ranks, at[:, None], 1)[:, 0]
            on = best != NO_MERGE
            result[alive[~on]] = ids[~on]
            if not on.any():
                break
            alive, ids, ranks, at, best = alive[on], ids[on], ranks[on], at[on], best[on]
            rows = np.arange(len(alive))
            shifted = np.minimum(columns + (columns > at[:, None]), width - 1)
            ids, ranks = np.take_along_axis(ids, shifted, 1), np.take_along_axis(ranks, shifted, 1)
            ids[rows, at] = self.pairs[2][best]
            ranks[rows, at] = self.rank(ids[rows, at], ids[rows, at + 1])
            before = np.flatnonzero(at > 0)
            left = at[before] - 1
            ranks[before, left] = self.rank(ids[before, left], ids[before, left + 1])
        used = result >= 0
        bounds = np.append(0, np.cumsum(used.sum(1))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(result[used].astype(np.int32)))

    def merge_long(self, part: bytes) -> tuple[int, ...]:
        """The same merges for one part from a queue, in time near to its length."""
        ids = [*(self.inside[b] for b in part[:-1]), self.at_end[part[-1]]]
        n, merges = len(ids), self.merges
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue: list[tuple] = []

        def offer(i: int, pair: tuple[int, int]) -> None:
            if pair in merges:
                rank, new = merges[pair]
                heapq.heappush(queue, (rank, i, new, pair))

        for i, pair in enumerate(zip(ids, ids[1:])):
            offer(i, pair)
        while queue:
            _, i, new, pair = heapq.heappop(queue)
            j = after[i]
            if j >= n or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j] = new, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                offer(i, (new, ids[k]))
            if before[i] >= 0:
                offer(before[i], (ids[before[i]], new))
        return tuple(i for i in ids if i >= 0)


def either(mask: pa.Array, where_true: pa.Array, where_false: pa.Array) -> pa.Array:
    """The rows of two arrays in the order in which `mask` asks for one or the other."""
    chosen = mask.to_numpy(zero_copy_only=False)
    at = np.where(chosen, np.cumsum(chosen) - 1, len(where_true) + np.cumsum(~chosen) - 1)
    return pa.concat_arrays([where_true, where_false]).take(pa.array(at))


def split_words(texts: pa.Array) -> pa.Array:
    """The words of every text, split at Unicode white space; there can be empty ones at both ends."""
    texts = texts.fill_null("")
    if pc.any(pc.match_substring_regex(texts, CONTROLS)).as_py():
        return pa.array([WHITE.split(text) for text in texts.to_pylist()], pa.list_(pa.string()))
    return pc.utf8_split_whitespace(texts)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """Reads a `tokenizers` file of a byte-level BPE with word ends."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    ids = dict(stored["model"]["vocab"])
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    by_id = {i: t for t, i in (ids | special).items()}
    symbols = byte_symbols()
    merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(stored["model"]["merges"])}
    pairs = np.array([(a << 32) + b for a, b in merges], np.int64)
    order, made = np.argsort(pairs), np.array([new for _, new in merges.values()], np.int64)
    return Vocabulary([by_id.get(i, "") for i in range(max(by_id) + 1)], special, [ids[s] for s in symbols],
                      [ids[s + WORD_END] for s in symbols], merges, (pairs[order], order, made),
                      re.compile("(" + "|".join(map(re.escape, special)) + ")"))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """text -> words short enough for the lexicon with their counts; a word may come several times from a task."""
    waiting: list[pa.Array] = []

    def flush() -> pa.RecordBatch:
        found = pa.chunked_array(waiting, pa.string()).value_counts()
        waiting.clear()
        return pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])

    for batch in small_batches(batches, "text"):
        found = split_words(batch.column("text")).flatten()
        waiting.append(found.filter(pc.less_equal(pc.binary_length(found), LEXICON_WORD_BYTES)))
        if sum(map(len, waiting)) > COUNTED_WORDS:
            yield flush()
    yield flush()


def frequent_words(texts: DataFrame, most: int) -> pa.Table:
    """The most frequent short words of all texts, `most` at most; those that occur once are never among them.

    Words are counted by level of frequency first, so that only the chosen ones leave their tasks.
    """
    level = F.floor(F.log2("n") * LEVELS)
    counted = reliable_checkpoint(texts.mapInArrow(count_words, "word string, n long").groupBy("word")
                                  .agg(F.sum("n").alias("n")).where("n > 1").select("word", level.alias("level")))
    chosen, lowest = 0, None
    for row in counted.groupBy("level").count().orderBy(F.desc("level")).collect():
        chosen += row["count"]
        if chosen > most:
            break
        lowest = row["level"]
    return counted.where(F.col("level") >= F.lit(lowest)).select("word").toArrow()


def build_lexicon(texts: DataFrame, vocabulary: Vocabulary, size: int) -> str:
    """Compiles the most frequent short words of all texts; returns the name of the file sent to executors."""
    spark = texts.sparkSession
    frequent = frequent_words(texts, size)
    words = frequent.column("word").combine_chunks()
    entries: dict[bytes, tuple[int, ...]] = {}
    for first in range(0, len(words), 16384):
        some = words.slice(first, 16384)
        entries.update(zip(some.cast("binary").to_pylist(), map(tuple, vocabulary.encode(some).to_pylist())))
    flat = compile_lexicon(entries)
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    store, folder = fs.FileSystem.from_uri(checkpoint_dir(spark))
    with store.open_output_stream(f"{folder}/{name}") as file:
        np.save(file, flat)
    spark.sparkContext.addFile(f"{checkpoint_dir(spark)}/{name}")
    return name


def join_tokens(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The tokens of each list of ids, joined by one space."""
    bounds = ids.offsets.to_numpy()
    words = pa.ListArray.from_arrays(pa.array(bounds - bounds[0]), tokens.take(ids.flatten()))
    return pc.if_else(ids.is_null(), pa.scalar(None, pa.string()), pc.binary_join(words, " "))


def encode_batches(vocabulary, lexicon_file: str, text: str, columns: list[str]):
    """Rows with texts -> `columns`: those of the rows, token_ids and, if asked for, decoded."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(np.load(SparkFiles.get(lexicon_file), mmap_mode="r"))
        tokens = pa.array(vocabulary.value.tokens, pa.string())
        for batch in small_batches(batches, text, BATCH_BYTES):
            texts = split_words(batch.column(text))
            words = texts.flatten().dictionary_encode()
            numbers = lexicon.numbers(*string_bytes(words.dictionary))
            known = pa.array(numbers >= 0)
            unseen = vocabulary.value.encode(words.dictionary.filter(pc.invert(known)))
            ids = either(known, lexicon.outputs(numbers[numbers >= 0]), unseen).take(words.indices)
            bounds = ids.offsets.take(pc.subtract(texts.offsets, texts.offsets[0]))
            made = {"token_ids": pa.ListArray.from_arrays(bounds, ids.values)}
            if "decoded" in columns:
                made["decoded"] = join_tokens(made["token_ids"], tokens)
            yield pa.RecordBatch.from_arrays([made[c] if c in made else batch.column(c) for c in columns], columns)
    return encode


def encode_texts(docs: DataFrame, text: str = "text", vocabulary: str | None = None,
                 lexicon_words: int = LEXICON_WORDS, decoded: bool = False, keep_text: bool = True) -> DataFrame:
    """Adds `token_ids` to every row; null and empty texts have none.

    With `decoded`, a column of that name holds what the ids decode to. Without `keep_text`, the text is left
    out, which spares its way back from Python. Columns with the names of added ones are replaced.
    """
    known = load_vocabulary(vocabulary or default_vocabulary())
    name = build_lexicon(docs.select(F.col(text).alias("text")), known, lexicon_words)
    known = docs.sparkSession.sparkContext.broadcast(known)
    added = {"token_ids": F.lit(None).cast("array<int>"), **({"decoded": F.lit(None).cast("string")} if decoded else {})}
    rest = docs.drop(*(c for c in added if c != text))
    schema = (rest if keep_text else rest.drop(text)).withColumns(added).schema
    return rest.mapInArrow(encode_batches(known, name, text, schema.fieldNames()), schema)


def decode_ids(ids: str = "token_ids", vocabulary: str | None = None):
    """The text that token ids stand for: the tokens joined by one space, special ones included."""
    known = load_vocabulary(vocabulary or default_vocabulary()).tokens

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(known, pa.string())
        for batch in batches:
            yield join_tokens(batch, tokens)

    return decode(ids)
