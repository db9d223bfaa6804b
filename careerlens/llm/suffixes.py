"""Sampled suffixes of a text, chosen by content.

Every string of ``length`` bytes has one anchor: the leftmost of its
``ANCHOR_BYTES``-byte parts with the least hash.  Neighbouring strings mostly share
their anchor, so a text is described by one suffix per anchor, about one in
150 bytes, and equal strings have equal anchors wherever they stand.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import repeat

import numpy as np
import xxhash

ANCHOR_BYTES = 100
#: Strings of a text handled at once; bounds memory for very long texts.
PIECE = 1 << 20
PLACE = np.uint64((1 << 28) - 1)
MULTIPLIER = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte value; powers of the multiplier and of its inverse."""
    of_byte = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
    powers = []
    for factor in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64)):
        steps = np.full(size, factor, dtype=np.uint64)
        steps[0] = 1
        powers.append(np.multiply.accumulate(steps))
    return of_byte, *powers


def _rolling_hashes(piece: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width``-byte part, from differences of one running sum."""
    of_byte, powers, inverse = _tables(PIECE + 4096)
    sums = np.zeros(len(piece) + 1, dtype=np.uint64)
    np.cumsum(of_byte[piece] * powers[: len(piece)], out=sums[1:])
    mixed = (sums[width:] - sums[:-width]) * inverse[: len(piece) - width + 1]
    return (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, by doubling."""
    count, span = len(values) - width + 1, 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:count], values[width - span: width - span + count])


def sample_suffixes(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``anchor`` and ``content`` hashes, ``start`` and ``strings`` per sampled suffix.

    A suffix stands for the ``strings`` strings of ``length`` bytes that start
    at ``start`` and after; ``content`` hashes all bytes that they cover.
    """
    total = len(text) - length + 1
    anchors, contents, starts, counts = [], [], [], []
    for at in range(0, total, PIECE):
        end = min(at + PIECE, total)
        piece = np.frombuffer(text, dtype=np.uint8, count=end - at + length - 1, offset=at)
        hashes = _rolling_hashes(piece, ANCHOR_BYTES)
        placed = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64)
        place = (_window_least(placed, length - ANCHOR_BYTES + 1) & PLACE).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        after = np.append(first[1:], end - at)
        view = memoryview(text)[at: end + length - 1]
        parts = (view[a:b] for a, b in zip(first.tolist(), (after + length - 1).tolist()))
        contents.append(np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(first)))
        anchors.append(hashes[place[first]])
        starts.append(first + at)
        counts.append(after - first)
    if not anchors:
        return (np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    return tuple(map(np.concatenate, (anchors, contents, starts, counts)))


def hash_strings(text: bytes, start: int, strings: int, length: int) -> np.ndarray:
    """A hash of each of the ``strings`` strings of ``length`` bytes from ``start`` on."""
    view = memoryview(text)
    parts = (view[s: s + length] for s in range(start, start + strings))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, parts, repeat(0)), np.uint64, strings)
