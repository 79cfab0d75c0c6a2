"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A
word's probability is the sum over all ways to cut it into pieces of the product
of their probabilities, found by the forward algorithm; a text's is the product
over its words. The likeliest language wins.

Pieces and words are compared as lower-case letters; digits and ASCII
punctuation part words. Words over 64 bytes are scored in stretches of 64 bytes.
Texts that are NULL or hold no letter are ``und`` with score 0. Equal texts get
equal results; a tie goes to the language first in alphabetical order.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from trainlytics.llm.words import (
    WordCache,
    Words,
    byte_set,
    distinct,
    fold_latin,
    mix,
    split_words,
    text_slices,
    with_text_columns,
)

UNDETERMINED = "und"
LETTERS = byte_set(range(ord("a"), ord("z") + 1), range(0x80, 0x100))
#: Holds the longest pieces that SentencePiece makes by default, 16 letters of up to 4 bytes.
STRETCH = 64
#: Probability of a byte that no known piece covers.
UNKNOWN = 1e-7
#: Each byte of a segmentation counts this factor more, taken off again in the end. It lies midway between certain
#: and unknown bytes, so that a whole stretch of either kind stays within a double's range.
LIFT = UNKNOWN**-0.5

OUTPUT = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])

_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_UP = np.array([pow(_BASE, i, 1 << 64) for i in range(STRETCH)], np.uint64)
_DOWN = np.array([pow(_BASE, -i, 1 << 64) for i in range(STRETCH + 1)], np.uint64)


def load_pieces(path: str) -> list[bytes]:
    """The letter-only pieces of a SentencePiece model file, lower-cased, without word marks."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {model.id_to_piece(i).replace("▁", "").lower() for i in range(model.get_piece_size())}
    return sorted(p.encode() for p in found if p.isalpha())


def _hash(piece: bytes) -> int:
    return sum(int(_CODES[b]) * int(_UP[i]) for i, b in enumerate(piece)) % (1 << 64)


@dataclass
class LanguageModel:
    """``keys``: sorted piece hashes; ``p[i + 1, l]``: probability of piece ``i`` in language ``l``; row 0: no piece.

    ``longest`` is the length of the longest piece in bytes.
    """

    languages: list[str]
    keys: np.ndarray
    p: np.ndarray
    longest: int

    def pieces(self, codes: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        """For words of one length, the row in ``p`` of each stretch from byte s to byte e."""
        length = codes.shape[1]
        total = np.zeros((length + 1, len(codes)), np.uint64)
        np.cumsum((codes * _UP[:length]).T, axis=0, out=total[1:])
        out = {}
        for e in range(1, length + 1):
            for s in range(max(0, e - self.longest), e):
                key = (total[e] - total[s]) * _DOWN[s]
                at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                row = np.where(self.keys[at] == key, at + 1, 0)
                if e - s == 1 or row.any():
                    out[s, e] = row
        return out

    def step(self, row: np.ndarray, size: int) -> np.ndarray:
        """Lifted probabilities of pieces; a single unknown byte has a small one."""
        p = self.p[row]
        return (np.maximum(p, UNKNOWN) if size == 1 else p) * LIFT**size

    def forward(self, pieces: dict[tuple[int, int], np.ndarray], length: int, n: int) -> np.ndarray:
        """Lifted sums over all segmentations of the first bytes of each word: [bytes, word, language]."""
        alpha = np.zeros((length + 1, n, len(self.languages)))
        alpha[0] = 1
        for (s, e), row in pieces.items():
            alpha[e] += alpha[s] * self.step(row, e - s)
        return alpha

    def log_likelihood(self, words: Words, positions: np.ndarray) -> np.ndarray:
        """log P(word | language), a row for each of the given words."""
        out = np.zeros((len(positions), len(self.languages)))
        for of, codes in stretches(words.data, words.start[positions], words.end[positions]):
            alpha = self.forward(self.pieces(codes), codes.shape[1], len(codes))
            np.add.at(out, of, np.log(alpha[-1]) - codes.shape[1] * np.log(LIFT))
        return out


def stretches(data: np.ndarray, start: np.ndarray, end: np.ndarray):
    """(word indexes, byte codes) of words grouped by length; long words come in several stretches."""
    at = np.arange(len(start))
    while len(at):
        length = np.minimum(end - start, STRETCH)
        for size in np.unique(length):
            pick = np.flatnonzero(length == size)
            yield at[pick], _CODES[data[start[pick][:, None] + np.arange(size)]]
        more = end - start > STRETCH
        at, start, end = at[more], start[more] + STRETCH, end[more]


def fit_pieces(
    pieces: list[bytes], words: list[bytes], counts: np.ndarray, languages: list[str], rounds: int = 2
) -> LanguageModel:
    """Piece probabilities by expectation maximisation over word counts (a row per word, a column per language)."""
    # A piece longer than a stretch stands in none.
    pieces = [p for p in pieces if len(p) <= STRETCH]
    keys = np.unique(np.array([_hash(p) for p in pieces], np.uint64))
    model = LanguageModel(languages, keys, np.full((len(keys) + 1, len(languages)), 1 / len(keys)), max(map(len, pieces)))
    data = np.frombuffer(b"".join(words), np.uint8)
    end = np.cumsum([len(w) for w in words])
    start = end - [len(w) for w in words]
    for _ in range(rounds):
        expected = np.full((len(keys) + 1, len(languages)), 0.01)
        for of, codes in stretches(data, start, end):
            length, n = codes.shape[1], len(codes)
            found = model.pieces(codes)
            alpha = model.forward(found, length, n)
            beta = np.zeros_like(alpha)
            beta[length] = 1
            for (s, e), row in sorted(found.items(), key=lambda x: -x[0][1]):
                beta[s] += beta[e] * model.step(row, e - s)
            for (s, e), row in found.items():
                share = counts[of] * alpha[s] * model.step(row, e - s) * beta[e] / alpha[length]
                for k in range(len(languages)):
                    expected[:, k] += np.bincount(row, share[:, k], len(expected))
        expected[0] = 0
        model.p = expected / expected.sum(axis=0)
    return model


def train(
    docs: DataFrame, pieces: list[bytes], text: str = "text", lang: str = "lang", key: str = "doc_id",
    docs_per_language: int = 400,
) -> LanguageModel | None:
    """A model fitted on about ``docs_per_language`` texts of each language.

    The sample is drawn by a hash of ``key``, and all its words are used. Rows
    without text or language are left out. None when no row is left.
    """
    labelled = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("text").isNotNull() & F.col("lang").isNotNull()
    )
    share = labelled.groupBy("lang").agg((F.lit(docs_per_language) / F.count("*")).alias("share"))
    languages = sorted(r["lang"] for r in share.select("lang").collect())
    if not languages:
        return None
    # One row a language, so the texts stay where they are.
    sample = labelled.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < F.col("share") * (1 << 20))

    def count(batches):
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for first, data, offsets in text_slices(batch.column(1)):
                words = split_words(fold_latin(data), offsets, LETTERS)
                lang_of, names = np.unique(langs[first : first + len(offsets) - 1], return_inverse=True)
                hashes = mix(words.hashes() + names[words.text_of_word()].astype(np.uint64))
                _, position, code = distinct(hashes)
                raw = words.data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(lang_of[names[words.text_of_word()[position]]], pa.string()),
                        pa.array([raw[words.start[i] : words.end[i]] for i in position], pa.binary()),
                        pa.array(np.bincount(code, minlength=len(position)), pa.int64()),
                    ],
                    ["lang", "word", "n"],
                )

    counted = sample.select("lang", "text").mapInArrow(count, "lang string, word binary, n long")
    rows = counted.groupBy("lang", "word").agg(F.sum("n").alias("n")).orderBy("lang", "word")
    table = rows.toPandas()
    if table.empty:
        return None
    # Languages do not depend on each other, so each is fitted on its own words.
    models = []
    for language in languages:
        own = table[table["lang"] == language]
        models.append(fit_pieces(pieces, [bytes(w) for w in own["word"]], own["n"].to_numpy(float)[:, None], [language]))
    return LanguageModel(languages, models[0].keys, np.hstack([m.p for m in models]), models[0].longest)


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the posterior probability of that language.

    Without a model every text is ``und``.
    """

    def start():
        cache = WordCache(model.log_likelihood) if model else None

        def compute(texts: pa.Array) -> list[pa.Array]:
            langs = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            for first, data, offsets in text_slices(texts):
                if cache is None:
                    break
                words = split_words(fold_latin(data), offsets, LETTERS)
                hashes, position, code = distinct(words.hashes())
                total = np.zeros((len(hashes), len(model.languages)))
                if len(hashes):
                    total = cache.lookup(words, hashes, position)
                of = words.text_of_word()
                n = len(offsets) - 1
                sums = np.stack([np.bincount(of, total[code, k], n) for k in range(len(model.languages))], axis=1)
                likely = np.exp(sums - sums.max(axis=1, keepdims=True))
                best = likely.argmax(axis=1)
                has_letter = np.diff(words.first) > 0
                for i in np.flatnonzero(has_letter & (np.bincount(of, words.data[words.start] < 0x80, n) == 0)):
                    has_letter[i] = any(c.isalpha() for c in texts[int(first + i)].as_py())
                at = np.flatnonzero(has_letter)
                langs[first + at] = np.array(model.languages, object)[best[at]]
                scores[first + at] = (likely.max(axis=1) / likely.sum(axis=1))[at]
            return [pa.array(langs, pa.string()), pa.array(scores)]

        return compute

    return with_text_columns(docs, text, OUTPUT, start)


def predict_languages(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the documents whose labels were not used. ``vocabulary``
    is a SentencePiece model file, by default ``piece_bpe_32k.model`` in the
    folder that ``TOKENIZER_DIR`` names.
    """
    pieces = load_pieces(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text", "lang", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)).alias("held_out")
    )
    model = train(docs.where(~F.col("held_out")), pieces)
    return identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")
