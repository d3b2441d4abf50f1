"""Encode texts through a table of their distinct chunks.

Where a tokenizer never joins two chunks of a text, a chunk has the same ids
wherever it stands.  Each distinct chunk is then encoded once, and the ids of
a text are put together by position.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain, islice

import numpy as np
import pandas as pd

from lumen.llm.words import RunHasher, codes

#: A full table is emptied, so that memory stays bounded; its chunks are then encoded again.
LIMIT = 1_000_000


class ChunkTable:
    """``split`` cuts a text into chunks, ``encode`` gives the ids of a list of chunks."""

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], list[list[int]]],
                 limit: int = LIMIT) -> None:
        self.split, self.encode, self.limit = split, encode, limit
        self._empty()

    def _empty(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's ids begin (and the last ones end)."""
        if len(self.numbers) > self.limit:
            self._empty()
        numbers, known = self.numbers, len(self.numbers)
        chunks: list[int] = []
        bounds = [0]
        for text in texts:
            chunks += [numbers.setdefault(c, len(numbers)) for c in self.split(text)]
            bounds.append(len(chunks))
        self.learn(list(islice(numbers, known, None)))
        return self.ids_of(np.array(chunks, np.int64), np.array(bounds))

    def learn(self, chunks: list[str]) -> None:
        """Encode chunks that are new to the table."""
        if chunks:
            new = self.encode(chunks)
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(new), np.int32)])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in new])])

    def ids_of(self, at: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a row of chunk numbers, and where those of the texts begin whose chunks begin at ``bounds``."""
        starts, counts = self.ends[at], self.ends[at + 1] - self.ends[at]
        before = np.zeros(len(at) + 1, np.int64)
        np.cumsum(counts, out=before[1:])
        flat = self.ids[np.arange(before[-1]) + np.repeat(starts - before[:-1], counts)]
        return flat, before[bounds]


class HashedChunkTable(ChunkTable):
    """Chunk table that knows chunks by 64-bit hashes of their bytes, found with numpy instead of a loop over chunks.

    ``starts`` gives the places where chunks begin in the texts' joined bytes
    (UTF-8), from these and the texts' offsets; every text that is not empty begins one.
    """

    def __init__(self, starts: Callable[[np.ndarray, np.ndarray], np.ndarray],
                 encode: Callable[[list[str]], list[list[int]]], limit: int = LIMIT) -> None:
        super().__init__(str.split, encode, limit)
        self.starts, self.hasher, self.codes = starts, RunHasher(), codes(fold_case=False, keep_space=True)

    def _empty(self) -> None:
        super()._empty()
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # in order of the hashes

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.hashes) > self.limit:
            self._empty()
        parts = [text.encode() for text in texts]
        joined = b"".join(parts)
        data, offsets = np.frombuffer(joined, np.uint8), np.cumsum([0, *map(len, parts)])
        starts = self.starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        which, distinct = pd.factorize(self.hashes_of(data, starts, ends))
        example = np.zeros(len(distinct), np.int64)
        example[which] = np.arange(len(which))
        at, new = self.find(distinct)
        chosen = example[new]
        self.learn([joined[a:b].decode() for a, b in zip(starts[chosen].tolist(), ends[chosen].tolist())])
        return self.ids_of(at[which], np.searchsorted(starts, offsets))

    def hashes_of(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of all chunks, so many at a time that the numbers behind their bytes stay in the processor's cache."""
        found = [np.zeros(0, np.uint64)]
        for few in slices(len(starts), 8192):
            own, end = starts[few], ends[few][-1]
            found.append(self.hasher(self.codes[data[own[0]:end]], own - own[0]))
        return np.concatenate(found)

    def find(self, distinct: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chunk number of each hash, and which of the hashes are new; these get the next numbers."""
        order = np.argsort(distinct)
        ordered = distinct[order]
        near = np.searchsorted(self.hashes, ordered)
        known = np.append(self.hashes, np.uint64(0))[near] == ordered
        known &= near < len(self.hashes)
        at, new = np.zeros(len(distinct), np.int64), order[~known]
        at[order[known]] = self.places[near[known]]
        at[new] = len(self.hashes) + np.arange(len(new))
        self.places = np.insert(self.places, near[~known], at[new])
        self.hashes = np.insert(self.hashes, near[~known], ordered[~known])
        return at, new


def slices(count: int, size: int = 256) -> list[slice]:
    """A few hundred texts at a time keep the lists of chunks small."""
    return [slice(a, a + size) for a in range(0, count, size)]
