"""Whole Arrow text columns as numpy arrays: bytes, word spans and word hashes.

Texts are handled in blocks of about ``BLOCK_BYTES`` so a task's working memory does
not depend on the batch size; a text longer than a block forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
#: Most texts of a block, so that their numbers fit 16 bits.
BLOCK_TEXTS = (1 << 16) - 1

#: White space that separates words: blank and the control characters 0x09 to 0x0D.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: A-Z to a-z, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C1B  # odd, so its powers have inverses modulo 2**64
_BYTE_CODE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)[LOWER]
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        n = max(n, BLOCK_BYTES + 1)
        with np.errstate(over="ignore"):
            up = np.full(n, _BASE, np.uint64)
            down = np.full(n, pow(_BASE, -1, 2**64), np.uint64)
            up[0] = down[0] = 1
            _powers = (np.multiply.accumulate(up), np.multiply.accumulate(down))
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes with every input bit spread over all output bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``codes``, equal for equal spans wherever they stand."""
    up, down = powers(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[: len(codes)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of rows; a null text is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), row + BLOCK_TEXTS, len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and per text the index of its first word (one more at the end)."""
    inside = np.concatenate(([False], ~SPACE[data], [False]))
    left, right = inside[:-1], inside[1:]
    cut = np.zeros(len(left), bool)
    cut[offsets] = True  # a word never spans two texts
    starts = np.flatnonzero(right & (cut | ~left))
    return starts, np.flatnonzero(left & (cut | ~right)), np.searchsorted(starts, offsets)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z lower-cased, and per text the index of its first word."""
    starts, ends, first = word_spans(data, offsets)
    return span_hashes(_BYTE_CODE[data], starts, ends), first


def key_counts(keys: Iterator[np.ndarray], limit: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct keys with their counts; handed on whenever more than ``limit`` are held."""
    parts, held = [], 0
    for some in keys:
        parts.append(np.unique(some, return_counts=True))
        held += len(parts[-1][0])
        if held > 2 * limit:
            parts = [_summed(parts)]
            held = len(parts[0][0])
            if held > limit:
                yield parts.pop()
                held = 0
    if parts:
        yield _summed(parts)


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts
