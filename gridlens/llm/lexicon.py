"""A word lexicon as a minimal acyclic transducer in one flat array that can be memory-mapped.

Words share their prefixes and suffixes. Every transition counts the words that sort before it, so the
sum along a path is the word's number, and the number leads to the word's token ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

END = 256


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The start and length of every string, and the bytes that they point into."""
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int32)[strings.offset:strings.offset + len(strings) + 1] if offsets else np.zeros(1)
    bounds = bounds.astype(np.int64)
    return bounds[:-1], np.diff(bounds), np.frombuffer(data or b"", np.uint8)


def compile_lexicon(entries: dict[bytes, tuple[int, ...]]) -> np.ndarray:
    """Words with their ids -> three header cells, the transitions (key, target, before) and the ids.

    States are built from sorted words; a state that no later word can change is replaced by an equal
    one that exists already. A transition's key is its state times 512 plus the byte, or END.
    """
    words = sorted(entries)
    path: list[dict] = [{}]
    known: dict[tuple, int] = {}
    sizes: list[int] = []

    def settle(depth: int, word: bytes) -> None:
        while len(path) > depth + 1:
            state = path.pop()
            form = tuple(state.items())
            if form not in known:
                known[form] = len(sizes)
                sizes.append(sum(sizes[t] if s != END else 1 for s, t in form))
            path[-1][word[len(path) - 1]] = known[form]

    last = b""
    for word in words:
        common = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        settle(common, last)
        path.extend({} for _ in word[common:])
        path[-1][END] = -1
        last = word
    settle(0, last)
    root = tuple(path[0].items())
    rows = []
    for form, state in [*known.items(), (root, len(sizes))]:
        before = 0
        for symbol, target in form:
            rows.append((state * 512 + symbol, target, before))
            before += sizes[target] if symbol != END else 1
    edges = np.array(sorted(rows), np.int64).reshape(-1, 3)
    ids = [entries[w] for w in words]
    bounds = np.cumsum([0, *map(len, ids)])
    return np.concatenate([[len(edges), len(words), len(sizes)], edges.T.ravel(), bounds,
                           np.array([i for own in ids for i in own], np.int64)])


class Lexicon:
    """Looks up many words at once in a compiled lexicon."""

    def __init__(self, flat: np.ndarray):
        flat = flat.view(np.ndarray)
        n, words, self.root = (int(x) for x in flat[:3])
        self.keys, self.targets, self.before = flat[3:3 + 3 * n].reshape(3, n)
        self.bounds = flat[3 + 3 * n:4 + 3 * n + words]
        self.ids = flat[4 + 3 * n + words:]

    def numbers(self, starts: np.ndarray, lengths: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Each word's number, or -1 where the lexicon hasn't got it. Word i is data[starts[i]:][:lengths[i]]."""
        found = np.full(len(starts), -1, np.int64)
        data = np.append(data, np.uint8(0))
        alive, state = np.arange(len(starts)), np.full(len(starts), self.root)
        number, depth = np.zeros(len(starts), np.int64), 0
        while len(alive) and len(self.keys):
            ended = lengths[alive] == depth
            key = state * 512 + np.where(ended, END, data[np.minimum(starts[alive] + depth, len(data) - 1)])
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            fits = self.keys[edge] == key
            number += self.before[edge]
            found[alive[fits & ended]] = number[fits & ended]
            on = fits & ~ended
            alive, state, number, depth = alive[on], self.targets[edge[on]], number[on], depth + 1
        return found

    def outputs(self, numbers: np.ndarray) -> pa.Array:
        """The ids of the words with these numbers, one list per word."""
        starts = self.bounds[numbers]
        lengths = self.bounds[numbers + 1] - starts
        ends = np.cumsum(lengths)
        ids = self.ids[np.arange(lengths.sum()) + np.repeat(starts - ends + lengths, lengths)]
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(ids.astype(np.int32)))
