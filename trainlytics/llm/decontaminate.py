"""Finds benchmark items that leaked into documents, exactly or with edits.

A window of a text is embedded by a random walk: at each step the characters under a
pointer are written out, and a bit drawn from the step and the character decides
whether the pointer moves on. After an edit the walks of two texts soon meet again, so
few edits change few places of the embedding. Locality-sensitive hashing compares a few
sampled places at a time, and repeats this with several walks and samples.

Windows begin at every word of an item and at every second word of a document. They are
as long as the shortest items, at most 40 steps, because a walk is likelier to have been
thrown off the further it goes; a longer item has more windows instead. Where enough hashes
agree on an item and its place, the edit distance between the whole item and the
best-matching stretch of the document decides.

Upper and lower case, punctuation and white space are ignored. Items of fewer than
five words and NULL texts match nothing. Unedited items are always found. At least nine
of ten edited copies are found up to the most edits allowed, a quarter of the characters,
for items of 25 words or more; for items of 10 to 25 words up to a tenth of the characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainlytics.llm.words import byte_set, fold_latin, mix, text_slices

WORD_BYTES = byte_set(range(ord("a"), ord("z") + 1), range(ord("0"), ord("9") + 1), range(0x80, 0x100))
LEAST_WORDS = 5
#: Walks, samples of each and places in a sample.
WALKS = 3
SAMPLES_PER_WALK = 18
PLACES = 4
#: Hashes that must agree on an item and roughly on its place before the edit distance is computed: one, and one more for
#: each so many characters, since a longer item has more windows.
CHARACTERS_PER_AGREEMENT = 60
MOST_AGREEMENTS = 3
MOST_STEPS = 40
#: Share of an item's characters that may be edited.
MOST_EDITED = 0.25
#: Items handled in one pass over the documents, which bounds the memory of a task.
ITEMS_PER_PASS = 5_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def plain_letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text of a slice, in lower case with one space after each, and where each text begins."""
    data = fold_latin(data)
    word = WORD_BYTES[data]
    keep = word.copy()
    keep[1:] |= word[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    keep[begins] = word[begins]
    first = np.append(0, np.cumsum(keep))[offsets]
    return np.where(word, data, 0x20).astype(np.uint8)[keep], first


def word_starts(letters: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where the words begin."""
    inside = letters != 0x20
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    begins = first[:-1][first[:-1] < len(letters)]
    start[begins] = inside[begins]
    return np.flatnonzero(start)


def room_for_walks(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``letters`` with blanks after them, and a hash of the three characters from each place on."""
    letters = np.append(letters, np.full(MOST_STEPS + 2, 0x20, np.uint8))
    wide = letters.astype(np.uint64)
    return letters, mix(wide[:-2] | wide[1:-1] << np.uint64(8) | wide[2:] << np.uint64(16))


class ItemGroup:
    """The hash tables of items that are long enough for walks of ``steps`` steps."""

    def __init__(self, items: list[bytes], numbers: np.ndarray, steps: int):
        draw = np.random.default_rng(steps).random((WALKS, SAMPLES_PER_WALK, PLACES))
        # One place from each equal part of the walk.
        self.places = ((np.arange(PLACES) + draw) * steps / PLACES).astype(int)
        letters = np.frombuffer(b"".join(items[i] + b" " for i in numbers), np.uint8)
        first = np.append(0, np.cumsum([len(items[i]) + 1 for i in numbers]))
        start = word_starts(letters, first)
        own = np.searchsorted(first, start, side="right") - 1
        # A bitmap of 32 to 64 places a window rules out most keys and stays in the processor's cache.
        bits = len(start).bit_length() + 5
        self.tables, self.shift = [], np.uint64(64 - bits)
        for key in self.keys(*room_for_walks(letters), start):
            order = np.argsort(key)
            bitmap = np.zeros(1 << bits, bool)
            bitmap[(key >> self.shift).view(np.int64)] = True
            self.tables.append((bitmap, key[order], numbers[own][order], (start - first[own])[order]))

    def keys(self, letters: np.ndarray, written: np.ndarray, start: np.ndarray):
        """For each sample in turn, a key of every window; ``letters`` and ``written`` go on for a walk's length after the last word."""
        for walk in range(WALKS):
            moves = mix(np.arange(256, dtype=np.uint64) + np.uint64(256 * (walk + 1)))
            at = start.copy()
            keys = np.zeros((SAMPLES_PER_WALK, len(start)), np.uint64)
            for step in range(self.places[walk].max() + 1):
                samples = np.flatnonzero((self.places[walk] == step).any(axis=1))
                if len(samples):
                    here = written.take(at)
                    for sample in samples:
                        keys[sample] += here
                        keys[sample] *= _STEP
                at += (moves >> np.uint64(step) & np.uint64(1)).astype(np.int64).take(letters.take(at))
            yield from keys

    def candidates(self, letters: np.ndarray, written: np.ndarray, start: np.ndarray) -> list[np.ndarray]:
        """(item, place where it would begin, window) of each agreement."""
        found = []
        for (bitmap, table, item, place), key in zip(self.tables, self.keys(letters, written, start), strict=True):
            maybe = np.flatnonzero(bitmap.take((key >> self.shift).view(np.int64)))
            low = np.searchsorted(table, key[maybe], side="left")
            n = np.searchsorted(table, key[maybe], side="right") - low
            row = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
            window = start[np.repeat(maybe, n)]
            found.append(np.stack([item[row], window - place[row], window], axis=1))
        return found


def edit_distance_within(pattern: bytes, text: bytes) -> int:
    """The least edit distance between ``pattern`` and any stretch of ``text``."""
    if pattern in text:
        return 0
    size = len(pattern)
    every, top = (1 << size) - 1, 1 << (size - 1)
    where = [0] * 256
    for i, c in enumerate(pattern):
        where[c] |= 1 << i
    up, down, distance = every, 0, size
    best = size
    # Each column of the distance table is two bit vectors: where it grows and where it falls.
    for c in text:
        same = where[c]
        diagonal = ((((same & up) + up) ^ up) | same | down) & every
        grows, falls = down | (every & ~(diagonal | up)), up & diagonal
        if grows & top:
            distance += 1
        elif falls & top:
            distance -= 1
            if distance < best:
                best = distance
        grows, falls = grows << 1 & every, falls << 1 & every
        up, down = (falls | (every & ~(diagonal | grows))) & every, grows & diagonal
    return best


class LeakFinder:
    """Finds a set of items in slices of texts."""

    def __init__(self, items: list[str | None]):
        self.items: list[bytes] = []
        for _, data, offsets in text_slices(pa.array(items, pa.string())):
            letters, first = plain_letters(data, offsets)
            self.items += [letters[a:b].tobytes().strip() for a, b in zip(first[:-1], first[1:], strict=True)]
        self.size = np.array([len(i) for i in self.items], np.int64)
        self.agreements = np.minimum(MOST_AGREEMENTS, 1 + self.size // CHARACTERS_PER_AGREEMENT)
        # A walk from the first or the second word stays inside the item, so one of every two words is enough in documents.
        room = np.array([len(i) - i.find(b" ") - 3 for i in self.items], np.int64)
        left = np.array([n for n, i in enumerate(self.items) if i.count(b" ") >= LEAST_WORDS - 1], np.int64)
        self.groups = []
        while len(left):
            steps = min(MOST_STEPS, int(room[left].min()))
            own = (room[left] < 2 * steps) | (steps == MOST_STEPS)
            self.groups.append(ItemGroup(self.items, left[own], steps))
            left = left[~own]

    def _places(self, letters: np.ndarray, first: np.ndarray) -> np.ndarray:
        """(text, item, place where it would begin), in order, of the items on which enough hashes agree."""
        start = word_starts(letters, first)[::2]
        if not len(start) or not self.groups:
            return np.zeros((0, 3), np.int64)
        letters, written = room_for_walks(letters)
        item, begin, window = np.concatenate([c for g in self.groups for c in g.candidates(letters, written, start)]).T
        text = np.searchsorted(first, window, side="right") - 1
        order = np.lexsort((begin, item, text))
        found = np.stack([text, item, begin], axis=1)[order]
        kept = []
        for agree in range(1, MOST_AGREEMENTS + 1):
            last, before = found[agree - 1 :], found[: max(0, len(found) - agree + 1)]
            near = (last[:, :2] == before[:, :2]).all(axis=1) & (last[:, 2] - before[:, 2] <= self.size[last[:, 1]] // 4)
            kept.append(last[near & (self.agreements[last[:, 1]] == agree)])
        return np.unique(np.concatenate(kept), axis=0)

    def __call__(self, texts: pa.Array):
        """(text index, item index, edits) of each item found, once per text."""
        for base, data, offsets in text_slices(texts):
            letters, first = plain_letters(data, offsets)
            best: dict[tuple[int, int], int] = {}
            tried: dict[tuple[int, int], int] = {}
            for t, i, begin in self._places(letters, first).tolist():
                size = len(self.items[i])
                slack = 2 + size // 4
                # Nearby candidates look at the same stretch of the text.
                if best.get((t, i)) == 0 or begin - tried.get((t, i), -(1 << 60)) <= slack // 2:
                    continue
                tried[t, i] = begin
                low, high = max(int(first[t]), begin - slack), min(int(first[t + 1]), begin + size + slack)
                edits = edit_distance_within(self.items[i], letters[low:high].tobytes())
                if edits <= MOST_EDITED * size:
                    best[t, i] = min(edits, best.get((t, i), edits))
            for (t, i), edits in best.items():
                yield base + t, i, edits


def _in_passes(items: DataFrame, item_text: str):
    """The items as bounded pandas tables; nearly always a single one."""
    items = items.where(F.col(item_text).isNotNull())
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    for number in range(passes):
        yield items.where(F.pmod(F.xxhash64(item_text), F.lit(passes)) == number).toPandas()


def find_leaks(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """(``doc_id, item_id, edits, similarity``) of each benchmark item found in a document, once per document."""
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    types = [f"{name} {df.schema[column].dataType.simpleString()}" for name, df, column in
             (("doc_id", docs, key), ("item_id", items, item_key))]
    out = None
    for part in _in_passes(items.select(item_key, item_text), item_text):
        wanted, ids = part[item_text].tolist(), pa.array(part[item_key].tolist())

        def run(batches, wanted=wanted, ids=ids):
            finder = LeakFinder(wanted)
            for batch in batches:
                if found := list(finder(batch.column(1))):
                    of, item, edits = zip(*found, strict=True)
                    similarity = [1 - d / len(finder.items[i]) for d, i in zip(edits, item, strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(of)), ids.take(pa.array(item)), pa.array(edits, pa.int32()), pa.array(similarity)],
                        ["doc_id", "item_id", "edits", "similarity"])

        leaks = rows.mapInArrow(run, f"{', '.join(types)}, edits int, similarity double")
        out = leaks if out is None else out.unionByName(leaks)
    return out


def drop_leaking(docs: DataFrame, items: DataFrame, text: str = "text", item_text: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    for part in _in_passes(items.select(item_text), item_text):
        wanted = part[item_text].tolist()

        def run(batches, wanted=wanted):
            finder = LeakFinder(wanted)
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[t for t, _, _ in finder(batch.column(batch.schema.get_field_index(text)))]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
