"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return.  Texts are handled in blocks of about half a megabyte, so each
array stays in a core's cache and memory follows the longest text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_IS_BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd base and of its inverse, modulo 2^64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


@dataclass
class Block:
    """Some whole texts, each followed by a line feed, and their words.

    ``first`` is the number of the block's first text; ``data`` its bytes;
    ``bounds`` the start of every text and the end of the last; ``starts`` and
    ``ends`` the words' bytes; ``doc`` each word's text, counted from 0.
    """

    first: int
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.bounds) - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span of bytes; equal spans have equal hashes."""
        size = 1 << max(2 * BLOCK_BYTES, len(self.data)).bit_length() - 1
        size = size if size >= len(self.data) else 2 * size
        powers, inverses = _powers(size)
        if not hasattr(self, "_sums"):
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((self.data + np.uint64(1)) * powers[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))

    def words(self) -> np.ndarray:
        return self.hashes(self.starts, self.ends)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sums of a value per byte for each text."""
        total = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "bui" else np.float64)
        np.cumsum(values, out=total[1:])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


def blocks(texts: Iterable[str | None], lower: bool = False) -> Iterator[Block]:
    """Cut ``texts`` into blocks; null texts are empty."""
    held: list[bytes] = []
    size = first = 0
    for text in texts:
        held.append((text or "").encode())
        size += len(held[-1]) + 1
        if size >= BLOCK_BYTES:
            yield _block(first, held, lower)
            first, held, size = first + len(held), [], 0
    if held:
        yield _block(first, held, lower)


def _block(first: int, texts: list[bytes], lower: bool) -> Block:
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    data = _LOWER[data] if lower else data
    bounds = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    blank = _IS_BLANK[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], blank])))
    starts, ends = edges[::2], edges[1::2]
    return Block(first, data, bounds, starts, ends, np.searchsorted(bounds, starts, side="right") - 1)
