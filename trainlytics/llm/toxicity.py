"""Toxicity scores from a subsequence string kernel, Nyström landmarks and a linear support vector machine.

Two words are similar when they share subsequences of three letters; letters
that lie apart count less (a factor ``DECAY`` for each letter skipped, up to two
between neighbours), so an insult with inserted or replaced characters stays
close to its plain form. Punctuation inside a word is skipped, common digit and
symbol stand-ins count as letters, and single letters parted by single spaces
are read as one word.

The landmarks are words that labelled toxic texts hold far more often than
others. A text's features are its greatest similarity to each landmark, mapped by
the inverse square root of the landmarks' own kernel matrix; a linear SVM
separates them and a logistic curve turns its margin into a score from 0 to 1.

NULL and empty texts get the score of a text without any landmark. Equal texts
get equal scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from trainlytics.llm.words import (
    NOT_SPACE,
    WordCache,
    Words,
    distinct,
    fold_latin,
    split_words,
    text_slices,
    with_text_columns,
)
from trainlytics.operators.materialize import materialize

DECAY = 0.6
GAPS = [(a, b) for a in (1, 2, 3) for b in (1, 2, 3)]
#: Similarities below this count as 0.
FLOOR = 0.5
SHARPNESS = 4
STRETCH = 48
LIKELY_TOXIC = 0.3

SCORE = StructType([StructField("score", DoubleType())])


def _letter_classes() -> np.ndarray:
    """A class from 1 to 63 for each byte that counts as a letter, else 0."""
    out = np.zeros(256, np.int32)
    out[ord("a") : ord("z") + 1] = np.arange(1, 27)
    out[0x80:0xC0] = 27 + np.arange(64) % 37
    for sign, letter in zip(b"0134578@$", b"oieastbas", strict=True):
        out[sign] = out[letter]
    return out


CLASSES = _letter_classes()


def split_spelled(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words parted by white space, with single letters that single spaces part (``a b c``) kept together."""
    words = split_words(data, offsets)
    single = words.end - words.start == 1
    joined = np.flatnonzero(single[:-1] & single[1:] & (np.diff(words.start) == 2))
    if len(joined):
        of = words.text_of_word()
        joined = joined[of[joined] == of[joined + 1]]
        words.end = np.delete(words.end, joined)
        words.start = np.delete(words.start, joined + 1)
        words.first = np.searchsorted(words.start, offsets)
    return words


def subsequences(words: Words, positions: np.ndarray):
    """(word indexes, codes, weights) of the three-letter subsequences of words, grouped by length.

    Words over 48 bytes come in several stretches. Code 0 marks a gap that hit no letter.
    """
    start, end, at = words.start[positions], words.end[positions], np.arange(len(positions))
    data = CLASSES[words.data]
    while len(at):
        length = np.minimum(end - start, STRETCH)
        for size in np.unique(length[length > 2]):
            pick = np.flatnonzero(length == size)
            letters = data[start[pick][:, None] + np.arange(size)]
            codes, weights = [], []
            for a, b in GAPS:
                n = size - a - b
                if n > 0:
                    x, y, z = letters[:, :n], letters[:, a : a + n], letters[:, a + b :]
                    codes.append(np.where((x > 0) & (y > 0) & (z > 0), x << 12 | y << 6 | z, 0))
                    weights.append(np.full(n, DECAY ** (a + b - 2), np.float32))
            yield at[pick], np.concatenate(codes, axis=1), np.concatenate(weights)
        more = end - start > STRETCH
        at, start, end = at[more], start[more] + STRETCH, end[more]


def unit_vectors(codes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, code, value) of words' kernel vectors, each scaled to length 1."""
    row = np.repeat(np.arange(len(codes)), codes.shape[1])
    key, inverse = np.unique(row << 18 | codes.ravel(), return_inverse=True)
    value = np.bincount(inverse, np.tile(weights, len(codes)))
    row, code = key >> 18, key & 0x3FFFF
    value[code == 0] = 0
    norm = np.sqrt(np.bincount(row, value**2, len(codes)))
    return row, code, value / np.maximum(norm[row], 1e-12)


@dataclass
class ToxicityModel:
    """``row[code]``: the row of a subsequence in ``landmarks`` (row 0: in none); the rest maps features to a score."""

    row: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def similarities(self, words: Words, positions: np.ndarray) -> np.ndarray:
        """The sharpened similarity of words to each landmark."""
        best = self.landmarks.max(axis=1)[self.row].astype(np.float32)
        out = np.zeros((len(positions), self.landmarks.shape[1]), np.float32)
        for at, codes, weights in subsequences(words, positions):
            # No similarity can exceed this bound, so most words end here.
            least_norm = np.sqrt((codes > 0) @ weights**2)
            near = np.flatnonzero(best[codes] @ weights >= FLOOR * np.maximum(least_norm, 1e-6))
            if len(near):
                row, code, value = unit_vectors(codes[near], weights)
                hit = np.flatnonzero(self.row[code])
                of, first = np.unique(row[hit], return_index=True)
                kernel = np.zeros((len(near), out.shape[1]), np.float32)
                kernel[of] = np.add.reduceat(self.landmarks[self.row[code[hit]]] * value[hit, None].astype(np.float32), first)
                kernel[kernel < FLOOR] = 0
                out[at[near]] = np.maximum(out[at[near]], kernel**SHARPNESS)
        return out

    def score(self, features: np.ndarray) -> np.ndarray:
        margin = features @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def landmark_model(landmarks: list[bytes]) -> ToxicityModel:
    """The kernel part of a model; its weights are not fitted yet."""
    data = np.frombuffer(b"".join(landmarks), np.uint8)
    end = np.cumsum([len(w) for w in landmarks])
    words = Words(data, np.array([0, len(data)]), end - [len(w) for w in landmarks], end, np.array([0, len(end)]))
    parts = [(at[row], code, value) for at, codes, w in subsequences(words, np.arange(len(end)))
             for row, code, value in [unit_vectors(codes, w)]]
    of, code, value = (np.concatenate(x) for x in zip(*parts, strict=True))
    known = np.unique(code[code > 0])
    row = np.zeros(1 << 18, np.int32)
    row[known] = np.arange(1, len(known) + 1)
    table = np.zeros((len(known) + 1, len(landmarks)), np.float32)
    table[row[code], of] = value
    table[0] = 0
    return ToxicityModel(row, table, np.zeros(len(landmarks)), 0.0)


def text_features(model: ToxicityModel):
    """A function from a batch of texts to (index of the first, features) of its slices."""
    cache = WordCache(model.similarities, capacity=60_000)

    def compute(texts: pa.Array):
        for first, data, offsets in text_slices(texts):
            words = split_spelled(fold_latin(data), offsets)
            out = np.zeros((len(offsets) - 1, model.landmarks.shape[1]), np.float32)
            hashes, position, code = distinct(words.hashes())
            for at in range(0, len(hashes), 20_000):
                rows = cache.lookup(words, hashes[at : at + 20_000], position[at : at + 20_000])
                hit = np.zeros(len(hashes), np.int32)
                found = np.flatnonzero(rows.any(axis=1))
                hit[at + found] = np.arange(1, len(found) + 1)
                where = np.flatnonzero(hit[code])
                np.maximum.at(out, words.text_of_word()[where], rows[found[hit[code[where]] - 1]])
            yield first, out

    return compute


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 60) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear SVM with squared hinge loss, by Newton steps; both classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1))])
    sign = np.where(y == 1, 1.0, -1.0)
    share = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y != 1).sum()))
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-9
    for _ in range(steps):
        active = sign * (x @ w) < 1
        a = x[active] * share[active, None]
        new = np.linalg.solve(a.T @ x[active] + np.diag(ridge), a.T @ sign[active])
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    return w[:-1], float(w[-1])


def fit_curve(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from margins to the share of toxic texts."""
    target = np.where(y == 1, 1 - 1 / ((y == 1).sum() + 2), 1 / ((y != 1).sum() + 2))
    x, w = np.stack([margin, np.ones(len(margin))], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (target - p) - 1e-6 * w)
    return float(w[0]), float(w[1])


def train(texts: DataFrame, landmarks: int = 96) -> ToxicityModel | None:
    """A model from labelled texts (columns ``text`` and ``toxic``), or None when either label is missing.

    The features of all given texts are collected, so their number must be bounded.
    """
    texts = texts.select("text", F.col("toxic").cast("int").alias("toxic"))

    def count(batches):
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for first, data, offsets in text_slices(batch.column(0)):
                words = split_spelled(fold_latin(data), offsets)
                hashes, position, code = distinct(words.hashes())
                pair = np.unique(words.text_of_word() * len(hashes) + code)
                with_label = toxic[first + pair // max(1, len(hashes))] == 1
                n = [np.bincount(pair[x] % max(1, len(hashes)), minlength=len(hashes)) for x in (with_label, ~with_label)]
                raw = words.data.tobytes()
                some = np.flatnonzero(n[0])
                rare = np.flatnonzero(n[0] == 0)
                for pick in (some, rare):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([raw[words.start[i] : words.end[i]] for i in position[pick]], pa.binary())]
                        + [pa.array(x[pick], pa.int64()) for x in n], ["word", "toxic", "other"])

    totals = texts.agg(F.count(F.when(F.col("toxic") == 1, 1)).alias("toxic"), F.count(F.when(F.col("toxic") == 0, 1)).alias("other")).first()
    if not totals["toxic"] or not totals["other"]:
        return None
    odds = (F.col("toxic") + 0.5) / totals["toxic"] / ((F.col("other") + 0.5) / totals["other"])
    words = (
        texts.mapInArrow(count, "word binary, toxic long, other long")
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where((odds > 5) & (F.length("word").between(4, 40)) & (F.col("toxic") >= 2))
        .orderBy(F.desc(F.col("toxic") * F.log(odds)), "word").limit(landmarks).toPandas()["word"]
    )
    if words.empty:
        return None
    model = landmark_model([bytes(w) for w in words])

    def featurise(batches):
        features = text_features(model)
        for batch in batches:
            for first, x in features(batch.column(0)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r.tobytes() for r in x], pa.binary()), batch.column(1).slice(first, len(x))], ["x", "toxic"])

    table = texts.mapInArrow(featurise, "x binary, toxic int").toPandas()
    x = np.frombuffer(b"".join(table["x"]), np.float32).reshape(len(table), -1).astype(float)
    y = table["toxic"].to_numpy()
    order = np.lexsort([*x.T[:8], y])
    x, y = x[order], y[order]
    value, vector = np.linalg.eigh((model.landmarks.T @ model.landmarks) ** SHARPNESS)
    nystroem = vector / np.sqrt(np.maximum(value, 1e-2)) @ vector.T
    weights, model.bias = fit_svm(x @ nystroem, y)
    model.weights = nystroem @ weights
    model.slope, model.shift = fit_curve(x @ model.weights + model.bias, y)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = 12_000) -> DataFrame:
    """``text`` and ``toxic`` of up to ``rows`` labelled documents, drawn by a hash of ``doc_id``."""
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``score``: how likely each text is toxic. Without a model every score is 0."""

    def start():
        features = text_features(model) if model else None

        def compute(texts: pa.Array) -> list[pa.Array]:
            out = np.zeros(len(texts))
            for first, x in features(texts) if features else ():
                out[first : first + len(x)] = model.score(x)
            return [pa.array(out)]

        return compute

    return with_text_columns(docs, text, SCORE, start)


def drop_toxic(docs: DataFrame, model: ToxicityModel | None, text: str = "text") -> DataFrame:
    """``docs`` without the texts that the model calls toxic."""
    if model is None:
        return docs

    def run(batches):
        features = text_features(model)
        for batch in batches:
            keep = np.ones(batch.num_rows, bool)
            for first, x in features(batch.column(batch.schema.get_field_index(text))):
                keep[first : first + len(x)] = model.score(x) < LIKELY_TOXIC
            yield batch.filter(pa.array(keep))

    return docs.mapInArrow(run, docs.schema)


def held_out(key: str = "doc_id"):
    """True for the quarter of documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def train_on_corpus(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """A model from a bounded sample of the labelled documents that are not held out."""
    return train(materialize(labelled_sample(docs, labels.where(~held_out()))))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, with a model fitted on labelled ones that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_on_corpus(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = score_toxicity(docs.select("doc_id", "text", held_out().alias("held_out")), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= LIKELY_TOXIC).cast("int").alias("predicted"))
