"""Counts word sequences of any amount of text in bounded memory.

A sequence is a row of four word ids, with zeros after its last word. It is counted once, at its full length; the counts
of its beginnings are sums over a subtree, because the sequences are kept in the order of their first two words, then the third, then the fourth.

:class:`PhraseTrie` is a shallow trie over the ids of the first two words. Its leaves are containers, in which equal
sequences are added up; a container that outgrows its limit bursts into 16 smaller ones. When the whole trie is full, its largest
subtrees leave it as sorted runs. :func:`merge_runs` merges the runs of one range of first words and gives the frequent sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from trainlytics.llm.words import mix

WORDS = 4
#: Sequences in a container before it bursts, and in the trie before subtrees leave it.
CONTAINER_ROWS = 1 << 17
TRIE_ROWS = 1 << 21
#: Sequences in one block of a run, and in a merge before finished ones are given out.
BLOCK_ROWS = 1 << 15
MERGE_ROWS = 1 << 20
#: No block spans two of these equal parts of all first words, so a merge can finish one part before it reads the next.
CELL_BITS = 12

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FAN_BITS = 4

Counted = tuple[np.ndarray, np.ndarray, np.ndarray]


def pair_key(rows: np.ndarray) -> np.ndarray:
    """A 64-bit key of the first two words; all sequences that begin with them stand together."""
    return mix(rows[:, 0] * _FACTOR + rows[:, 1])


def add_up(parts: list[Counted]) -> Counted:
    """(keys, sequences, counts) of all parts, in order and with equal sequences added up."""
    key, rows, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.lexsort((rows[:, 3], rows[:, 2], key))
    key, rows, counts = key[order], rows[order], counts[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (rows[1:, 2] != rows[:-1, 2]) | (rows[1:, 3] != rows[:-1, 3])
    first = np.flatnonzero(new)
    return key[first], rows[first], np.add.reduceat(counts, first) if len(first) else counts


class PhraseTrie:
    """A container, or the node that replaced it when it burst."""

    def __init__(self, depth: int = 0):
        self.depth = depth
        self.parts: list[Counted] = []
        self.children: list[PhraseTrie] = []
        self.size = 0

    def add(self, part: Counted) -> None:
        """Takes sequences in any order."""
        if self.children:
            digit = (part[0] >> np.uint64(64 - _FAN_BITS * (self.depth + 1))) & np.uint64((1 << _FAN_BITS) - 1)
            for i, child in enumerate(self.children):
                own = digit == i
                if own.any():
                    child.add(tuple(x[own] for x in part))
            self.size = sum(child.size for child in self.children)
            return
        self.parts.append(part)
        self.size += len(part[0])
        if self.size > CONTAINER_ROWS:
            self.parts = [add_up(self.parts)]
            self.size = len(self.parts[0][0])
            # One pair of words cannot be parted; its container grows until it leaves the trie.
            if self.size > CONTAINER_ROWS // 2 and _FAN_BITS * (self.depth + 2) <= 64:
                whole, self.parts = self.parts[0], []
                self.children = [PhraseTrie(self.depth + 1) for _ in range(1 << _FAN_BITS)]
                self.add(whole)

    def take(self) -> Iterator[Counted]:
        """Empties the subtree, its containers in order."""
        if self.parts:
            yield add_up(self.parts)
        for child in self.children:
            yield from child.take()
        self.parts, self.children, self.size = [], [], 0

    def spill(self, most: int) -> Iterator[Counted]:
        """Takes out the largest subtrees until at most ``most`` sequences are left."""
        if not self.children:
            yield from self.take()
        while self.size > most:
            yield from max(self.children, key=lambda child: child.size).take()
            self.size = sum(child.size for child in self.children)


def blocks(run: Counted, ranges: int) -> Iterator[tuple[int, int, bytes, bytes]]:
    """(range of first words, order, sequences, counts) of small pieces of a sorted run, none of which spans two ranges or cells."""
    key, rows, counts = run
    part = ((key >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    cell = key >> np.uint64(64 - CELL_BITS)
    edges = np.flatnonzero((part[1:] != part[:-1]) | (cell[1:] != cell[:-1])) + 1
    cuts = np.union1d(edges, np.arange(0, len(key) + BLOCK_ROWS, BLOCK_ROWS).clip(max=len(key)))
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        yield int(part[start]), int(key[start] >> np.uint64(1)), rows[start:end].tobytes("F"), counts[start:end].tobytes()


def read_block(sequences: bytes, counts: bytes) -> Counted:
    rows = np.frombuffer(sequences, np.uint64).reshape((-1, WORDS), order="F")
    return pair_key(rows), rows, np.frombuffer(counts, np.int64)


def frequent(counted: Counted, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequences of two to four words that occur at least ``least`` times, zeros after the last word, and their counts."""
    key, rows, counts = counted
    found = []
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    for words in (2, 3, 4):
        if words > 2:
            new[1:] |= rows[1:, words - 1] != rows[:-1, words - 1]
        first = np.flatnonzero(new)
        total = np.add.reduceat(counts, first) if len(first) else counts
        keep = (rows[first, words - 1] != 0) & (total >= least)
        sequences = rows[first[keep]].copy()
        sequences[:, words:] = 0
        found.append((sequences, total[keep]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def merge_runs(run_blocks: Iterator[tuple[int, bytes, bytes]], least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The frequent sequences of blocks that come in the order of their first keys.

    Sequences before the next block's first are complete. They are given out and forgotten. Those that are left
    are only sorted again once as many new ones have come, so the time stays in proportion to the sequences.
    """
    waiting: list[Counted] = []
    size, limit = 0, MERGE_ROWS
    for order, sequences, counts in run_blocks:
        if size > limit:
            key, rows, n = add_up(waiting)
            end = int(np.searchsorted(key >> np.uint64(1), np.uint64(order)))
            if end:
                yield frequent((key[:end], rows[:end], n[:end]), least)
            waiting = [(key[end:], rows[end:], n[end:])]
            size = len(key) - end
            limit = max(MERGE_ROWS, 2 * size)
        waiting.append(read_block(sequences, counts))
        size += len(waiting[-1][0])
    if waiting:
        yield frequent(add_up(waiting), least)
