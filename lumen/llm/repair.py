"""Re-Pair grammar compression of token ids.

A frequent pair of neighbouring symbols becomes one new symbol, again and
again.  What is stored are the rules (the pair behind each new symbol), the
length each symbol expands to, and the shortened row of symbols.  No rule
reaches over the end of a document, so one document can be decoded alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

#: Symbols take 16 bits, a pair of them 32.
SYMBOLS = 1 << 16
_SLOT_BITS = 18


def _slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint32(0x9E3779B1)) >> np.uint32(32 - _SLOT_BITS)


@dataclass
class Grammar:
    """``rules[k]`` is the pair behind symbol ``first + k``; ``rounds`` says where each round's rules end."""

    first: int
    rules: np.ndarray
    rounds: np.ndarray

    @cached_property
    def sizes(self) -> np.ndarray:
        """Number of ids that each symbol stands for."""
        sizes = np.ones(self.first + len(self.rules), np.int64)
        for begin, end in zip([0, *self.rounds], self.rounds):
            sizes[self.first + begin:self.first + end] = sizes[self.rules[begin:end]].sum(1)
        return sizes

    @cached_property
    def spelled(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids behind every symbol, one symbol after the other, and where each one's ids begin."""
        begins = np.cumsum(self.sizes) - self.sizes
        ids = np.zeros(self.sizes.sum(), np.uint32)
        ids[:self.first] = np.arange(self.first)
        for begin, end in zip([0, *self.rounds], self.rounds):
            left, right = self.rules[begin:end].T
            for part, at in ((left, begins[self.first + begin:self.first + end]),
                             (right, begins[self.first + begin:self.first + end] + self.sizes[left])):
                ids[_runs(at, self.sizes[part])] = ids[_runs(begins[part], self.sizes[part])]
        return ids, begins

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids behind any run of symbols."""
        ids, begins = self.spelled
        return ids[_runs(begins[symbols], self.sizes[symbols])]


def _runs(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indexes of ``counts`` places in a row from each begin on."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + counts, counts)


def compress(ids: np.ndarray, ends: np.ndarray, first: int, least: int = 16) -> tuple[Grammar, np.ndarray, np.ndarray]:
    """Grammar, shortened row, and where each document ends in it.

    ``ends`` are the documents' ends in ``ids``, each after at least one id;
    ids lie below ``first``, and new symbols from there on.
    Each round counts all pairs and replaces those that occur at least a sixteenth as
    often as the most frequent one, from left to right where they overlap.
    This ends when no pair occurs ``least`` times or no symbol is left.
    """
    row = ids.astype(np.uint32)
    last = np.zeros(len(row), bool)
    last[np.asarray(ends, np.int64) - 1] = True
    rules, marks, free = [np.zeros((0, 2), np.uint32)], [], SYMBOLS - first
    while free > 0:
        pairs = (row[:-1] << np.uint32(16)) | row[1:]
        seen, counts = np.unique(pairs[~last[:-1]], return_counts=True)
        often = np.flatnonzero(counts >= max(least, counts.max(initial=0) // 16))
        chosen = seen[often[np.argsort(-counts[often], kind="stable")[:free]]]
        if not len(chosen):
            break
        chosen = chosen[np.sort(np.unique(_slots(chosen), return_index=True)[1])]  # one a slot; others wait for the next round
        # an empty slot holds a pair that belongs elsewhere, so nothing matches there
        table, number = np.full(1 << _SLOT_BITS, chosen[0]), np.zeros(1 << _SLOT_BITS, np.uint32)
        table[_slots(chosen)] = chosen
        number[_slots(chosen)] = SYMBOLS - free + np.arange(len(chosen))
        places = np.flatnonzero((table[_slots(pairs)] == pairs) & ~last[:-1])
        begins = np.diff(places, prepend=-2) > 1  # of places in a row, every other one
        run = np.maximum.accumulate(np.where(begins, np.arange(len(places)), 0))
        places = places[(np.arange(len(places)) - run) & 1 == 0]
        row[places] = number[_slots(pairs[places])]
        last[places] = last[places + 1]
        keep = np.ones(len(row), bool)
        keep[places + 1] = False
        left = np.flatnonzero(keep)  # places are quicker than a mask, for two rows
        row, last = row[left], last[left]
        rules.append(np.stack([chosen >> np.uint32(16), chosen & np.uint32(0xFFFF)], 1))
        free -= len(chosen)
        marks.append(SYMBOLS - first - free)
    return Grammar(first, np.concatenate(rules), np.array(marks, np.int64)), row.astype(np.uint16), np.flatnonzero(last) + 1
