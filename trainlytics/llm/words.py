"""Words and word hashes of whole batches of texts, computed on their UTF-8 bytes with numpy.

The text operators call these helpers inside ``mapInArrow`` tasks. A batch is cut
into slices of half a megabyte so that memory stays bounded however long the
texts are; a single longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
WHITE_SPACE = b" \t\n\v\f\r"


def byte_set(*members: bytes | range) -> np.ndarray:
    """A 256-entry lookup that is True for the given bytes."""
    out = np.zeros(256, bool)
    for part in members:
        out[list(part)] = True
    return out


_LOWER_ASCII = bytes(range(256)).lower()

NOT_SPACE = ~byte_set(WHITE_SPACE)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.frombuffer(data.tobytes().translate(_LOWER_ASCII), np.uint8)


def fold_latin(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z and the accented capitals of Latin-1 in lower case."""
    data = lower_ascii(data).copy()
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    data[capital] += 0x20
    return data


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(kind: str, n: int) -> np.ndarray:
    table = _powers[kind]
    if len(table) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), _BASE if kind == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        table = _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return table[:n]


@dataclass
class Words:
    """The words of a slice of texts.

    ``data`` holds the slice's bytes; word ``i`` is ``data[start[i]:end[i]]``.
    Text ``t`` of the slice owns words ``first[t]`` to ``first[t + 1]`` and the
    bytes ``offsets[t]`` to ``offsets[t + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word; equal words have equal hashes everywhere."""
        n = len(self.data)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[self.data] * _power_table("up", n), out=total[1:])
        return mix((total[self.end] - total[self.start]) * _power_table("down", n + 1)[self.start])

    def text_of_word(self) -> np.ndarray:
        """The text index of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets) of consecutive slices; NULL counts as empty."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    base = 0
    for chunk in chunks:
        if chunk.null_count:
            chunk = chunk.fill_null("")
        if not len(chunk):
            continue
        wide = pa.types.is_large_string(chunk.type)
        _, offsets_buffer, data_buffer = chunk.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64 if wide else np.int32)
        offsets = offsets[chunk.offset : chunk.offset + len(chunk) + 1].astype(np.int64)
        data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
        at = 0
        while at < len(chunk):
            end = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, side="right")) - 1
            end = min(max(end, at + 1), len(chunk))
            yield base + at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
            at = end
        base += len(chunk)


def split_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of bytes that ``letters`` marks; no word spans two texts."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    start = np.flatnonzero(starts)
    end = np.flatnonzero(ends) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct values, a position of each, the index of every value among them)."""
    return np.unique(hashes, return_index=True, return_inverse=True)


class WordCache:
    """Rows computed once per distinct word and reused over the slices of a task.

    ``compute(words, positions)`` returns a row per position. The cache starts
    afresh when it holds ``capacity`` words, so its memory is bounded.
    """

    def __init__(self, compute: Callable[[Words, np.ndarray], np.ndarray], capacity: int = 400_000):
        self.compute, self.capacity = compute, capacity
        self.index: dict[int, int] = {}
        self.rows: np.ndarray | None = None

    def lookup(self, words: Words, hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """The rows of distinct words, given their hashes and a position of each."""
        if len(self.index) > self.capacity:
            self.index, self.rows = {}, None
        get = self.index.get
        at = np.array([get(h, -1) for h in hashes.tolist()], np.int64)
        missing = np.flatnonzero(at < 0)
        if len(missing) or self.rows is None:
            new = self.compute(words, positions[missing])
            used = len(self.index)
            if self.rows is None:
                self.rows = np.zeros((0, *new.shape[1:]), new.dtype)
            if used + len(new) > len(self.rows):
                grown = np.zeros((2 * (used + len(new)), *new.shape[1:]), new.dtype)
                grown[:used] = self.rows[:used]
                self.rows = grown
            self.rows[used : used + len(new)] = new
            at[missing] = np.arange(used, used + len(new))
            self.index.update(zip(hashes[missing].tolist(), at[missing].tolist(), strict=True))
        return self.rows[at]


def with_text_columns(
    df: DataFrame, text: str, columns: StructType, start: Callable[[], Callable[[pa.Array], list[pa.Array]]]
) -> DataFrame:
    """``df`` with ``columns`` computed from its text column, a batch at a time.

    ``start()`` runs once in each task and returns the function that maps a
    batch of texts to the new columns. A column of ``df`` that has the name of
    a new one (in any case) is replaced.
    """
    new = {name.lower() for name in columns.names}
    kept = df.select([F.col(f"`{c}`") for c in df.columns if c.lower() not in new or c == text])
    names = [c for c in kept.columns if c.lower() not in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            if batch.num_rows:
                made = compute(batch.column(batch.schema.get_field_index(text)))
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in names] + made, names + columns.names)

    schema = StructType([f for f in kept.schema.fields if f.name in names] + columns.fields)
    return kept.mapInArrow(run, schema)
