"""Hashes of the words of many texts at once, with numpy instead of a loop over words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
BLOCK = 1 << 20


def codes(fold_case: bool = True, keep_space: bool = False) -> np.ndarray:
    """One random number per byte; A-Z count as a-z if ``fold_case``, white space as nothing unless ``keep_space``."""
    table = _CODES.copy()
    if fold_case:
        table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    if not keep_space:
        table[SPACE] = 0
    return table


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def powers(count: int, base: int = _BASE) -> np.ndarray:
    """base ** 0, 1, 2 ... modulo 2 ** 64."""
    steps = np.full(count, base % 2**64, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class RunHasher:
    """Hashes runs of bytes of one buffer: equal runs get equal hashes at any place."""

    def __init__(self) -> None:
        self.up = self.down = np.zeros(0, np.uint64)

    def __call__(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hash of ``values`` from each start to the next one (``values`` are byte codes)."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        if len(self.up) < len(values):
            size = max(len(values), BLOCK)
            self.up, self.down = powers(size), powers(size, pow(_BASE, -1, 2**64))
        return mixed(np.add.reduceat(values * self.up[:len(values)], starts) * self.down[starts])


def blocks(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes of about a megabyte of whole texts, each followed by a newline, and the texts' offsets."""
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode() + b"\n")
        size += len(held[-1])
        if size >= BLOCK:
            yield _joined(held)
            held, size = [], 0
    if held:
        yield _joined(held)


def _joined(held: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.zeros(len(held) + 1, np.int64)
    np.cumsum([len(x) for x in held], out=offsets[1:])
    return np.frombuffer(b"".join(held), np.uint8), offsets


def run_starts(kinds: np.ndarray) -> np.ndarray:
    """Where a new kind begins; kind 0 (white space) starts no run."""
    new = np.empty(len(kinds), bool)
    new[:1] = True
    np.not_equal(kinds[1:], kinds[:-1], out=new[1:])
    return np.flatnonzero(new & (kinds != 0))
