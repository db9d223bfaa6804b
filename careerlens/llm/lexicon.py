"""A minimal acyclic automaton from words to token ids.

Words that share endings share states, so a vocabulary's frequent words fit
in a few hundred kilobytes.  The automaton numbers its words in sorted order;
the number of a word is the sum of the counts passed on the way through, and
points at the word's ids.
"""

from __future__ import annotations

import mmap
import tempfile
from array import array
from collections.abc import Iterable

SINGLE_BYTES = [bytes([b]) for b in range(256)]


def compile_lexicon(entries: Iterable[tuple[bytes, list[int]]]) -> bytes:
    """Compile distinct words, each with its ids, into one block of bytes.

    States are made minimal as soon as no later word can change them: a state
    equal to an earlier one (same ending, same labels, same targets) is
    replaced by it.
    """
    entries = sorted(entries)
    first, labels, targets, passed, finals, sizes = array("I"), bytearray(), array("I"), array("I"), bytearray(), []
    known: dict[tuple, int] = {}

    def settle(final: bool, edges: list[tuple[int, int]]) -> int:
        key = (final, tuple(edges))
        if key not in known:
            known[key] = len(first)
            first.append(len(labels))
            finals.append(final)
            words = int(final)
            for label, target in edges:
                labels.append(label)
                targets.append(target)
                passed.append(words)
                words += sizes[target]
            sizes.append(words)
        return known[key]

    path: list[tuple[bool, list]] = [(False, [])]  # open states along the last word
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            state = settle(*path.pop())
            path[-1][1].append((last[len(path) - 1], state))

    for word, _ in entries:
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(shared)
        path.extend((i + 1 == len(word), []) for i in range(shared, len(word)))
        last = word
    close(0)
    root = settle(*path.pop())
    first.append(len(labels))
    starts, ids = array("I", [0]), array("I")
    for _, of_word in entries:
        ids.extend(of_word)
        starts.append(len(ids))
    parts = [first, targets, passed, starts, ids]
    head = array("I", [root, *map(len, parts), len(finals), len(labels)])
    return b"".join([head.tobytes(), *(p.tobytes() for p in parts), bytes(finals), bytes(labels)])


class Lexicon:
    """Looks words up in a compiled lexicon through a memory map."""

    def __init__(self, compiled: bytes):
        self._file = tempfile.TemporaryFile()
        self._file.write(compiled)
        self._file.flush()
        self._map = mmap.mmap(self._file.fileno(), 0, access=mmap.ACCESS_READ)
        head = memoryview(self._map)[: 8 * 4].cast("I")
        self._root, at, parts = head[0], 8 * 4, []
        for length in head[1:6]:
            parts.append(memoryview(self._map)[at: at + 4 * length].cast("I"))
            at += 4 * length
        self._first, self._targets, self._passed, self._starts, self._ids = parts
        self._finals = memoryview(self._map)[at: at + head[6]]
        self._labels = at + head[6]

    def get(self, word: bytes) -> list[int] | None:
        """The ids of a word, or None if the lexicon lacks it."""
        state, number, base = self._root, 0, self._labels
        first, targets, passed, find = self._first, self._targets, self._passed, self._map.find
        for label in map(SINGLE_BYTES.__getitem__, word):
            edge = find(label, base + first[state], base + first[state + 1]) - base
            if edge < 0:
                return None
            number += passed[edge]
            state = targets[edge]
        return self._ids[self._starts[number]: self._starts[number + 1]].tolist() if self._finals[state] else None
