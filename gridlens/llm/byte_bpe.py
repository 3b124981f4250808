"""Byte-level BPE encoding and decoding, with the merges of each distinct word folded inside Spark.

Texts are split into words in chunks. A chunk keeps its rows with numbers in place of words, and lists its
distinct words once. The words of all chunks meet by hash, and higher-order functions merge each one's
bytes: every run of its bytes that is a token is looked up in a literal rank map, and a fold takes these
runs by rank and joins the two pieces that make up each. What comes back to a chunk is one whole number
per word, whose bits say where its tokens begin. Decoding joins the bytes of the tokens.

Taking runs by rank equals merging pair by pair for vocabularies whose tokens all encode to themselves,
as those that training produces do.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.text import let
from gridlens.llm.words import small_batches
from gridlens.session import checkpoint_dir

#: How texts are split; words are merged separately.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The same for texts of Latin-1 characters alone, their letters, numbers and spaces written out: far faster.
LETTER, NUMBER, SPACE = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
LATIN_WORD = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{LETTER}]+| ?[{NUMBER}]+| ?[^{SPACE}{LETTER}{NUMBER}]+"
                        rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
CHUNK_BYTES = 32 << 20
#: Bytes of text whose words are Python strings at the same time.
SLICE_BYTES = 1 << 20
#: Longest word whose token starts fit a whole number; a priority queue merges longer ones.
FOLDED_BYTES = 62
#: Cells of the rank map, and of the bytes that tell quickly that a run is no token.
CELLS = 1 << 17
MARKS = 1 << 20


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@lru_cache(maxsize=2)
def load_ranks(path: str) -> dict[bytes, int]:
    """Tokens with their ranks, which are also their ids, from lines of base64 text and number."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def hashed(tokens: dict[bytes, int]) -> list[bytes | None]:
    """The tokens in cells: each is in one of the two cells that its checksum names."""
    cells: list[bytes | None] = [None] * CELLS
    for token in tokens:
        sums = zlib.crc32(token)
        at = sums % CELLS
        for _ in range(500):
            cells[at], token = token, cells[at]
            if token is None:
                break
            sums = zlib.crc32(token)
            at = (sums >> 12) % CELLS if at == sums % CELLS else sums % CELLS
        else:
            raise ValueError("the vocabulary is too large for the rank map")
    return cells


def token_starts(word: Column, tokens: dict[bytes, int]) -> Column:
    """Where the tokens of a word of 1 to 62 bytes begin, as bits of a long; its end is marked too."""
    cells = hashed(tokens)
    rows = [[base64.b64encode(t).decode() if t else None, tokens.get(t)] for t in cells]
    known = F.from_json(F.lit(json.dumps([t for t, _ in rows])), "array<binary>")
    ranks = F.from_json(F.lit(json.dumps([r for _, r in rows])), "array<int>")
    marks = np.zeros(MARKS, np.uint8)
    marks[[zlib.crc32(t) % MARKS for t in tokens]] = 1
    # For a run from i to j, at 64 * i + j: both ends, and all places between them.
    runs = [(i, j) for i in range(64) for j in range(64)]
    ends = F.from_json(F.lit(json.dumps([(1 << i | 1 << j) if i < j < 63 else 0 for i, j in runs])), "array<bigint>")
    between = F.from_json(F.lit(json.dumps([(1 << j) - (2 << i) if i < j < 63 else 0 for i, j in runs])),
                          "array<bigint>")

    def may_be_token(run: Column) -> Column:
        return F.substring(F.lit(marks.tobytes()), (F.crc32(run) % MARKS + 1).cast("int"), F.lit(1)) == F.lit(b"\x01")

    def rank(run: Column) -> Column:
        def either(sums: Column) -> Column:
            one, two = (sums % CELLS).cast("int"), (F.shiftright(sums, 12) % CELLS).cast("int")
            return F.when(F.get(known, one) == run, F.get(ranks, one)).when(F.get(known, two) == run, F.get(ranks, two))
        return let(F.crc32(run), either)

    def found(i: Column) -> Column:
        def run(j: Column) -> Column:
            return F.substring(word, i + 1, j - i)
        near = F.filter(F.sequence(i + 2, F.length(word)), lambda j: may_be_token(run(j)))
        return F.transform(near, lambda j: rank(run(j)).cast("long") * 4096 + i * 64 + j)

    def join(starts: Column, run: Column) -> Column:
        place = run.bitwiseAND(4095).cast("int")
        inner = starts.bitwiseAND(F.get(between, place))
        fits = (starts.bitwiseAND(F.get(ends, place)) == F.get(ends, place)) & (F.bit_count(inner) == 1)
        return F.when(fits, starts - inner).otherwise(starts)

    firsts = F.when(F.length(word) > 1, F.sequence(F.lit(0), F.length(word) - 2)).otherwise(F.array().cast("array<int>"))
    by_rank = F.sort_array(F.filter(F.flatten(F.transform(firsts, found)), lambda run: run.isNotNull()))
    every_byte = F.call_function("shiftleft", F.lit(2).cast("long"), F.length(word)) - 1
    return F.aggregate(by_rank, every_byte, join)


def long_starts(word: bytes, tokens: dict[bytes, int]) -> list[int]:
    """Where the tokens of a long word begin, merged from a queue in time near to its length."""
    n = len(word)
    after, before = list(range(1, n + 2)), list(range(-1, n))
    queue: list[tuple[int, int, int]] = []

    def offer(i: int) -> None:
        if i >= 0 and after[i] < n and (rank := tokens.get(word[i:after[after[i]]])) is not None:
            heapq.heappush(queue, (rank, i, after[after[i]]))

    for i in range(n):
        offer(i)
    while queue:
        _, i, end = heapq.heappop(queue)
        if after[i] >= n or after[i] < 0 or after[after[i]] != end:
            continue
        after[after[i]], after[i] = -1, end
        before[end] = i
        offer(before[i])
        offer(i)
    return [i for i in range(n) if after[i] >= 0]


def split_words(text: str) -> list[str]:
    """The words of a text; joined, they are the text."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return WORD.findall(text)
    return LATIN_WORD.findall(text)


def number_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of all texts, the most frequent first, each word's number, and how many words a text has."""
    coded, counts = [], []
    for batch in small_batches(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text", SLICE_BYTES):
        words = [split_words(own or "") for own in batch.column("text").to_pylist()]
        counts += map(len, words)
        coded.append(pa.array(chain.from_iterable(words), pa.string()).dictionary_encode())
    together = pa.chunked_array(coded, pa.dictionary(pa.int32(), pa.string())).unify_dictionaries()
    distinct = together.chunk(0).dictionary if coded else pa.array([], pa.string())
    numbers = np.concatenate([np.zeros(0, np.int32), *(part.indices.to_numpy() for part in together.chunks)])
    order = np.argsort(-np.bincount(numbers, minlength=len(distinct)), kind="stable")
    place = np.empty(len(order), np.uint32)
    place[order] = np.arange(len(order))
    return distinct.take(pa.array(order)).cast(pa.binary()), place[numbers], np.array(counts, np.int32)


def split_chunks(text: str):
    """Rows -> one row per chunk: its rows without texts, the numbers of their words, and its distinct words."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 20
        for batch in small_batches(batches, text, CHUNK_BYTES):
            distinct, numbers, counts = number_words(batch.column(text))
            rows = batch.drop_columns([text]).append_column("_words", pa.array(counts))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema) as file:
                file.write_batch(rows)
            # All first bytes, then all second ones and so on: mostly zeros at the end, so it packs well.
            planes = numbers.view(np.uint8).reshape(-1, 4).T.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([chunk]), pa.array([sink.getvalue().to_pybytes()], pa.binary()), pa.array([planes], pa.binary()),
                 pa.ListArray.from_arrays(pa.array([0, len(distinct)], pa.int32()), distinct)],
                ["chunk", "rows", "numbers", "words"])
            chunk += 1
    return split


def gather_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words in order with their places -> neighbouring equal words once, with a list of places."""
    for batch in batches:
        runs = pc.run_end_encode(batch.column("word"))
        at = pa.StructArray.from_arrays([batch.column("chunk"), batch.column("place")], ["chunk", "place"])
        bounds = pa.concat_arrays([pa.array([0], pa.int32()), runs.run_ends])
        yield pa.RecordBatch.from_arrays([runs.values, pa.ListArray.from_arrays(bounds, at)], ["word", "at"])


def binary_runs(ends: np.ndarray, data: pa.Buffer) -> pa.Array:
    """Neighbouring runs of bytes, given where the first begins and each ends."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), data])


def word_tokens(words: pa.Array, starts: np.ndarray, tokens: dict[bytes, int]) -> pa.Array:
    """The ids of every word, one list per word. `starts` has bits as `token_starts` gives them, 0 for long words."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1].astype(np.int64)
    bits = np.unpackbits(starts.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    bits[np.arange(len(words)), np.where(starts > 0, np.diff(offsets), 63)] = 0
    word, place = np.nonzero(bits)
    long = [(i, p) for i in np.flatnonzero(starts == 0).tolist() for p in long_starts(words[i].as_py(), tokens)]
    if long:
        more = np.array(long)
        word, place = np.append(word, more[:, 0]), np.append(place, more[:, 1])
    begins = np.sort(offsets[word] + place)
    pieces = binary_runs(np.append(begins, offsets[-1]), words.buffers()[2])
    ids = pc.index_in(pieces, pa.array(tokens, pa.binary()))
    ids = pa.array(np.fromiter(tokens.values(), np.int32, len(tokens))).take(ids)
    bounds = np.append(0, np.cumsum(np.bincount(word, minlength=len(words))))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), ids)


def decode_lists(ids: pa.Array, ends: np.ndarray, tokens: dict[bytes, int]) -> pa.Array:
    """The bytes that neighbouring runs of ids stand for."""
    table: list[bytes] = [b""] * (max(tokens.values()) + 1)
    for token, rank in tokens.items():
        table[rank] = token
    pieces = pa.array(table, pa.binary()).take(ids)
    at = np.frombuffer(pieces.buffers()[1], np.int32) if len(pieces) else np.zeros(1, np.int32)
    return binary_runs(at[ends], pieces.buffers()[2] or pa.py_buffer(b""))


def join_chunks(tokens, decoded: bool, columns: list[str]):
    """The file of a chunk and the token starts of its words -> its rows with token ids."""
    def assemble(file: pa.Table, found: pa.Table) -> pa.Table:
        store, path = fs.FileSystem.from_uri(file.column("path")[0].as_py())
        stored = pq.read_table(path, filesystem=store, filters=[("chunk", "=", file.column("chunk")[0].as_py())])
        rows = pa.ipc.open_stream(stored.column("rows")[0].as_py()).read_all().combine_chunks()
        words = stored.column("words").combine_chunks().flatten()
        starts = np.zeros(len(words), np.int64)
        starts[found.column("place").to_numpy()] = found.column("starts").fill_null(0).to_numpy()
        planes = np.frombuffer(stored.column("numbers")[0].as_py(), np.uint8).reshape(4, -1)
        numbers = np.ascontiguousarray(planes.T).view(np.uint32)[:, 0]
        ids = word_tokens(words, starts, tokens.value).take(pa.array(numbers))
        ends = ids.offsets.to_numpy()[np.append(0, np.cumsum(rows.column("_words")))]
        flat = ids.flatten()
        made = [binary_runs(4 * ends, flat.buffers()[1] or pa.py_buffer(b""))]
        if decoded:
            made.append(decode_lists(flat, ends, tokens.value))
        return pa.Table.from_arrays([*rows.drop_columns(["_words"]).columns, *made], columns)
    return assemble


def encode_bytes(docs: DataFrame, text: str = "text", ranks: str | None = None, decoded: bool = False) -> DataFrame:
    """Every row with `token_ids` in place of its text: ids as little-endian unsigned 32-bit numbers, packed.

    With `decoded`, a column of that name holds the bytes that the ids stand for. Null and empty texts have
    no tokens. Columns of `docs` with these names are replaced. `ranks` is a file of tokens with ranks.
    """
    spark = docs.sparkSession
    tokens = load_ranks(ranks or default_ranks())
    rows = docs.drop("token_ids", "decoded")
    folder = f"{checkpoint_dir(spark)}/chunks-{uuid.uuid4().hex}"
    rows.mapInArrow(split_chunks(text), "chunk long, rows binary, numbers binary, words array<binary>").write.parquet(
        folder, compression="zstd")
    chunks = spark.read.parquet(folder)
    places = (chunks.select(F.posexplode("words").alias("place", "word"), "chunk").repartition("word")
              .sortWithinPartitions("word")
              .mapInArrow(gather_places, "word binary, at array<struct<chunk:bigint,place:int>>"))
    short = F.length("word") <= FOLDED_BYTES
    found = (places.select("at", F.when(short, token_starts(F.col("word"), tokens)).alias("starts"))
             .select(F.inline("at"), "starts"))
    files = chunks.select("chunk", F.col("_metadata.file_path").alias("path"))
    kept = rows.drop(text)
    added = {"token_ids": F.lit(b""), **({"decoded": F.lit(b"")} if decoded else {})}
    schema = kept.withColumns({c: F.when(F.rand() < 2, v) for c, v in added.items()}).schema
    return files.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(
        join_chunks(spark.sparkContext.broadcast(tokens), decoded, schema.fieldNames()), schema)


def decode_bytes(ids: str = "token_ids", ranks: str | None = None) -> Column:
    """The bytes that packed token ids stand for; null stays null."""
    tokens = load_ranks(ranks or default_ranks())

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        lengths = pc.binary_length(packed).fill_null(0).to_numpy(zero_copy_only=False) // 4
        flat = np.frombuffer(b"".join(packed.fill_null(b"").to_pylist()), "<u4").astype(np.int32)
        made = decode_lists(pa.array(flat), np.append(0, np.cumsum(lengths)), tokens)
        return pc.if_else(packed.is_null(), pa.scalar(None, pa.binary()), made)

    return decode(ids)
