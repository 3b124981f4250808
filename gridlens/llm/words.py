"""Words of whole Arrow batches as NumPy arrays: where each word lies and a 64-bit hash of it.

All texts of a batch are handled at once. A run of values is hashed as a polynomial modulo 2**64 from
prefix sums, so the hash of any run of words costs the same whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
BASE = 0x9E3779B97F4A7C15
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over all output bits."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=U) * U(BASE))
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]


@lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first `n` powers of the base and of its inverse, modulo 2**64."""
    up, down = np.full(n, BASE, U), np.full(n, pow(BASE, -1, 2 ** 64), U)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=U), np.cumprod(down, dtype=U)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of `values[start:end]` for every run; equal runs have equal hashes wherever they lie."""
    up, down = powers(1 << max(16, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, U)
    np.cumsum(values * up[:len(values)], dtype=U, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """The words of a batch: byte range and hash of each, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def text(self, start: int, end: int) -> bytes:
        """The bytes from word `start` up to the end of word `end - 1`."""
        return self.data[self.starts[start]:self.ends[end - 1]].tobytes()


def read_words(texts: pa.Array, lower: bool = False) -> Words:
    """Splits texts at ASCII white space; null is empty. With `lower`, A-Z hash as a-z."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    seams = offsets[1:-1]
    seams = seams[inside[seams] & inside[seams + 1]]
    starts[seams] = ends[seams] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    values = (LOWER_VALUES if lower else BYTE_VALUES)[data]
    return Words(data, starts, ends, run_hashes(values, starts, ends), np.searchsorted(starts, offsets))


def small_batches(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `size` bytes of text; a longer text is a batch of its own."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows that arrive sorted by `key`, in tables that never cut a key's rows apart."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        change = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        last = int(change[-1]) if len(change) else 0
        if waiting and waiting[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        if last:
            yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)
