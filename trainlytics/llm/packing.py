"""Packing documents into training sequences of a fixed number of tokens.

Documents are tokenised whole and closed by an end token; only those longer than
a sequence are cut. The histogram of piece lengths then decides the packing:

1. Patterns of two to four lengths that fill a sequence are enumerated on a grid.
2. Non-negative least squares fits how often each is repeated to the histogram.
3. The counts are rounded down, and the pieces left over are packed best-fit, the
   longest first, into the space still open and into new sequences.

Only the histogram, which has one number per length, reaches the driver. Each
piece finds its place by its rank among the pieces of equal length.

NULL and empty texts become one piece that holds only the end token. Repeated
rows are separate documents.
"""

from __future__ import annotations

import array
import functools
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trainlytics.llm.words import NOT_SPACE, Words, distinct, text_slices
from trainlytics.operators.materialize import materialize

SEQUENCE_TOKENS = 2048
END_TOKEN = 0
#: The vocabulary's rule for cutting a text before merging byte pairs.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Bytes that can begin a white-space character.
_MAYBE_SPACE = ~NOT_SPACE
_MAYBE_SPACE[[0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]] = True


class TextEncoder:
    """Token ids of many texts, with the ids of each distinct word computed once.

    A space before a visible character always begins a new token, so texts are
    cut there and the parts are encoded on their own. Texts that spell out a
    special token are left to the tokenizer itself.
    """

    def __init__(self, tokenizer_json: str, capacity: int = 500_000):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        # In a byte-level vocabulary, visible Latin-1 characters stand for their own byte, later ones for the rest.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in visible]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token.encode() not in self.special}
        self.encode = tiktoken.Encoding(
            "words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self.capacity = capacity
        self.known: dict[int, int] = {}
        self.pool = array.array("I")

    def _places(self, words: Words, hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each distinct word, where its ids begin in the pool (high half) and how many there are (low half)."""
        if len(self.known) > self.capacity:
            self.known, self.pool = {}, array.array("I")
        raw, start, end = words.data.tobytes(), words.start, words.end
        get = self.known.get
        out = [get(h, -1) for h in hashes.tolist()]
        for i in np.flatnonzero(np.array(out) < 0).tolist():
            at = positions[i]
            ids = self.encode(raw[start[at] : end[at]].decode("utf-8", "replace"))
            out[i] = self.known[int(hashes[i])] = len(self.pool) << 32 | len(ids)
            self.pool.extend(ids)
        return np.array(out, np.int64)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts of a slice, the offsets of each text's ids)."""
        begins = np.zeros(len(data) + 1, bool)
        begins[: max(0, len(data) - 1)] = (data[:-1] == 0x20) & ~_MAYBE_SPACE[data[1:]]
        last = offsets[1:] - 1
        begins[last[last >= 0]] = False
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(begins[: len(data)])
        words = Words(data, offsets, start, np.append(start[1:], len(data)), np.searchsorted(start, offsets))
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        hashes, position, code = distinct(words.hashes())
        place = self._places(words, hashes, position)[code]
        n = place & 0xFFFFFFFF
        total = np.append(0, np.cumsum(n))
        ids = np.array(self.pool, np.uint32)[np.repeat((place >> 32) - total[:-1], n) + np.arange(total[-1])]
        return self._with_special(data, offsets, ids, total[words.first])

    def _with_special(self, data, offsets, ids, first):
        raw = data.tobytes()
        if not any(s in raw for s in self.special):
            return ids, first
        parts = [ids[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            if any(s in raw[a:b] for s in self.special):
                parts[i] = np.array(self.tokenizer.encode(raw[a:b].decode("utf-8", "replace"), add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.append(0, np.cumsum([len(p) for p in parts]))


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> TextEncoder:
    return TextEncoder(tokenizer_json)


def token_pieces(
    docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", size: int = SEQUENCE_TOKENS,
    with_ids: bool = False,
) -> DataFrame:
    """The pieces of every document: ``doc_id, piece, start, length, ids_crc32`` and, if asked for, ``ids``.

    Of a document longer than ``size`` the first piece takes the remainder and
    the others are full.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def run(batches):
        encode = _encoder(tokenizer_json)
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                ids, at = encode(data, offsets)
                of, piece, start, length, crc, parts = [], [], [], [], [], []
                for i in range(len(offsets) - 1):
                    own = np.append(ids[at[i] : at[i + 1]], np.uint32(END_TOKEN))
                    edge = [0, *range(len(own) % size or size, len(own) + 1, size)]
                    for k in range(len(edge) - 1):
                        part = own[edge[k] : edge[k + 1]]
                        of.append(first + i)
                        piece.append(k)
                        start.append(edge[k])
                        length.append(len(part))
                        crc.append(zlib.crc32(part.astype("<u4")))
                        if with_ids:
                            parts.append(part)
                columns = [batch.column(0).take(pa.array(of, pa.int64())), pa.array(piece, pa.int32())]
                columns += [pa.array(x, pa.int64()) for x in (start, length, crc)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns, names = [*columns, pa.array(parts, pa.list_(pa.int32()))], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return rows.mapInArrow(run, schema)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, rounds: int = 2000) -> np.ndarray:
    """The x >= 0 that brings ``a @ x`` closest to ``b`` (active set method)."""
    gram, target = a.T @ a, a.T @ b
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(rounds):
        gain = np.where(active, -np.inf, target - gram @ x)
        best = int(np.argmax(gain))
        if gain[best] <= 1e-7 * max(1.0, np.abs(target).max()):
            break
        active[best] = True
        while True:
            on = np.flatnonzero(active)
            new = np.linalg.lstsq(gram[np.ix_(on, on)], target[on], rcond=1e-12)[0]
            if (new > 0).all():
                x[:] = 0
                x[on] = new
                break
            low = new <= 0
            step = np.min(x[on][low] / np.maximum(x[on][low] - new[low], 1e-300))
            x[on] += step * (new - x[on])
            x[on[low & (x[on] <= 1e-9)]] = 0
            active = active & (x > 1e-9)
            if not active.any():
                break
    return x


def fit_patterns(counts: np.ndarray, size: int, cells: int = 64) -> dict[tuple[int, ...], int]:
    """How often to repeat each pattern of lengths; ``counts[n]`` pieces have length n.

    Patterns are fitted on ``cells`` cells of the length range, each length
    standing in the cell that holds it whole, so every pattern fits.
    """
    step = -(-size // cells)
    cell = -(-np.arange(size + 1) // step)
    histogram = np.bincount(cell, counts, cells + 1)
    whole = size // step
    patterns = [(a, whole - a) for a in range(1, whole // 2 + 1)]
    patterns += [(a, b, whole - a - b) for a in range(1, whole // 3 + 1) for b in range(a, (whole - a) // 2 + 1)]
    patterns += [(a, b, c, whole - a - b - c) for a in range(1, whole // 4 + 1) for b in range(a, whole // 3 + 1)
                 for c in range(b, (whole - a - b) // 2 + 1)]
    patterns = [p for p in patterns if all(histogram[c] for c in p)]
    if not patterns:
        return {}
    a = np.zeros((cells + 1, len(patterns)))
    for k, p in enumerate(patterns):
        np.add.at(a[:, k], list(p), 1)
    repeats = np.floor(nonnegative_least_squares(a, histogram) + 1e-6).astype(int)
    left = counts.copy()
    out: dict[tuple[int, ...], int] = defaultdict(int)
    for k in np.argsort(-repeats, kind="stable"):
        need = repeats[k]
        while need > 0:
            # The longest piece left in each cell, but for the smallest cell the longest that still fits.
            lengths: list[int] = []
            for c in patterns[k][::-1]:
                last = len(lengths) == len(patterns[k]) - 1
                high = size - sum(lengths) if last else c * step
                open_ = [n for n in range(high, (c - 1) * step, -1) if left[n] > lengths.count(n)][:1]
                if not open_:
                    break
                lengths += open_
            if len(lengths) < len(patterns[k]):
                break
            times = int(min([need, *(left[n] // lengths.count(n) for n in lengths)]))
            for n in lengths:
                left[n] -= times
            out[tuple(lengths)] += times
            need -= times
    return out


def plan_sequences(counts: np.ndarray, size: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in one sequence, number of such sequences) that hold all pieces."""
    open_: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    left = counts.copy()
    for pattern, times in fit_patterns(counts, size).items():
        open_[size - sum(pattern)][pattern] = times
        for n in pattern:
            left[n] -= times
    for n in range(size, 0, -1):
        while left[n] > 0:
            space = next((s for s in range(n, size) if open_.get(s)), None)
            if space is None:
                fit = size // n
                whole, rest = divmod(int(left[n]), fit)
                for pattern, times in (((n,) * fit, whole), ((n,) * rest, min(rest, 1))):
                    if times:
                        into = open_[size - sum(pattern)]
                        into[pattern] = into.get(pattern, 0) + times
                break
            pattern, times = open_[space].popitem()
            used = int(min(times, left[n]))
            if used < times:
                open_[space][pattern] = times - used
            into = open_[space - n]
            into[pattern + (n,)] = into.get(pattern + (n,), 0) + used
            left[n] -= used
    return [(p, t) for group in open_.values() for p, t in group.items()]


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each in its sequence."""
    spark = pieces.sparkSession
    counts = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    slots = []
    sequence = 0
    taken = np.zeros(size + 1, np.int64)
    for pattern, times in plan_sequences(counts, size):
        offset = 0
        for n in pattern:
            slots.append((n, taken[n], sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    table = np.array(sorted(slots) or [(0, 0, 0, 0)], np.int64)
    key = table[:, 0] << 48 | table[:, 1]

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parted = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)).cast("int"))
    before = Window.partitionBy("length").orderBy("_part")
    starts = parted.groupBy("length", "_part").agg(F.count("*").alias("_n")).select(
        "length", "_part", (F.sum("_n").over(before) - F.col("_n")).alias("_before")
    )
    within = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    ranked = parted.join(starts, ["length", "_part"]).withColumn("_rank", F.col("_before") + F.row_number().over(within) - 1)
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]

    def place(batches):
        for batch in batches:
            own = batch.column("length").to_numpy() << 48 | batch.column("_rank").to_numpy()
            row = table[np.searchsorted(key, own, side="right") - 1]
            found = [pa.array(row[:, 2] + batch.column("_rank").to_numpy() - row[:, 1]), pa.array(row[:, 3])]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in names] + found, [*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name in names)
    return ranked.select(*names, "_rank").mapInArrow(place, f"{schema}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that carry ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document lies in the packed sequences.

    ``tokenizer_path`` is a byte-level tokenizer file, by default
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(materialize(token_pieces(docs, path, size=size)), size)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
