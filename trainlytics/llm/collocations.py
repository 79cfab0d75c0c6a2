"""Phrases whose words belong together, for each language of a corpus.

Punctuation and line breaks cut a text into pieces, and pieces into words; A-Z count as a-z. A phrase is two to four words in a row
within a piece. Cut in two, it scores its own count over those of its two parts, ``floor(2000000 * a / (l + r))``; the cut with the lowest
score counts. A phrase that mostly occurs inside a longer one is left out.

Counting covers every word of every text. Each task counts its sequences of words in a trie (see :mod:`~trainlytics.llm.phrase_trie`)
that hands over sorted runs when it is full; each range of first words is then merged by itself. Everything after that is joins
over the frequent phrases. Words are known by 64-bit hashes of their language and text there.

NULL texts count as empty, a NULL language as ``und``. Repeated rows count again. An empty table gives no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trainlytics.llm.phrase_trie import TRIE_ROWS, PhraseTrie, blocks, merge_runs, pair_key
from trainlytics.llm.words import Words, byte_set, distinct, lower_ascii, mix, split_words, text_slices
from trainlytics.operators.materialize import materialize

CUTS = byte_set(b".,;:!?\n\v\f\r")
LETTERS = ~(CUTS | byte_set(b" \t"))
#: Scores are parts of this whole.
SCALE = 2_000_000
#: The first choice of each language's best phrases is made in so many groups.
GROUPS = 64


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Words, np.ndarray]]:
    """(text index in the batch's slice, words, word ids) of slices of (language hash, text) batches."""
    for batch in batches:
        languages = np.array(batch.column(0)).view(np.uint64)
        for first, data, offsets in text_slices(batch.column(1)):
            words = split_words(lower_ascii(data), offsets, LETTERS)
            of = words.text_of_word()
            yield first + of, words, mix(words.hashes() + languages[first + of])


def count_words(texts: DataFrame, least: int) -> DataFrame:
    """``id, lang, word, n`` of words that occur at least ``least`` times; a NULL word holds the count of all words.

    ``texts`` has the columns ``code`` (a hash of the language), ``text`` and ``lang``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column(2)
            for of, words, ids in _words(iter([batch])):
                found, position, index = distinct(ids)
                raw = words.data.tobytes()
                texts_of = [raw[words.start[i] : words.end[i]] for i in position]
                totals = np.bincount(of)
                some = np.flatnonzero(totals)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([found, np.zeros(len(some), np.uint64)]).view(np.int64)),
                        languages.take(pa.array(np.concatenate([of[position], some]))),
                        pa.array(texts_of + [None] * len(some), pa.binary()).cast(pa.string()),
                        pa.array(np.concatenate([np.bincount(index, minlength=len(found)), totals[some]]).astype(np.int64)),
                    ],
                    ["id", "lang", "word", "n"],
                )

    counted = texts.mapInArrow(count, "id long, lang string, word string, n long")
    return counted.groupBy("id", "lang", "word").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("word").isNull())


def sequences(words: Words, ids: np.ndarray) -> np.ndarray:
    """For each word but a piece's last, the ids of it and up to three words after it in its piece."""
    cuts = np.cumsum(CUTS[words.data])
    piece = cuts[words.start] + words.text_of_word() if len(ids) else ids
    rows = np.zeros((len(ids), 4), np.uint64)
    rows[:, 0] = ids
    for i in (1, 2, 3):
        rows[:-i, i] = np.where(piece[i:] == piece[:-i], ids[i:], 0)
    return rows[rows[:, 1] != 0]


def count_phrases(texts: DataFrame, least: int) -> DataFrame:
    """``ids, a``: the word ids of each phrase of two to four words that occurs at least ``least`` times, and its count."""
    ranges = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()

        def sent(runs) -> Iterator[pa.RecordBatch]:
            for run in runs:
                columns = zip(*blocks(run, ranges), strict=True)
                types = (pa.int32(), pa.int64(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["part", "first", "rows", "counts"])

        for _, words, ids in _words(batches):
            rows = sequences(words, ids)
            if len(rows):
                trie.add((pair_key(rows), rows, np.ones(len(rows), np.int64)))
            if trie.size > TRIE_ROWS:
                yield from sent(trie.spill(TRIE_ROWS // 2))
        yield from sent(trie.take())

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for rows, counts in merge_runs(stored, least):
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(rows[:, i].copy().view(np.int64)) for i in range(4)), pa.array(counts)], ["w1", "w2", "w3", "w4", "a"]
            )

    runs = texts.mapInArrow(count, "part int, first long, rows binary, counts binary")
    placed = runs.repartitionById(ranges, F.col("part")).sortWithinPartitions("first").select("first", "rows", "counts")
    merged = placed.mapInArrow(merge, "w1 long, w2 long, w3 long, w4 long, a long")
    return merged.select(F.filter(F.array("w1", "w2", "w3", "w4"), lambda w: w != 0).alias("ids"), "a")


def score_phrases(phrases: DataFrame, words: DataFrame, inside_percent: int) -> DataFrame:
    """``ids, a, l, r, score`` of the phrases that do not mostly occur inside a longer one."""
    size = F.size("ids")
    inner = F.filter(
        F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.slice("ids", i, n)))),
        lambda part: F.size(part) > 1,
    )
    around = phrases.where(size > 2).select(F.explode(inner).alias("ids"), "a").groupBy("ids").agg(F.max("a").alias("longer"))
    held = F.col("longer").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * inside_percent
    free = phrases.join(around, "ids", "left").where(~F.coalesce(held, F.lit(False))).select("ids", "a")

    counts = phrases.where(size < 4).unionByName(words.select(F.array("id").alias("ids"), F.col("n").alias("a")))
    cuts = free.select("ids", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("ids", F.lit(1), F.col("k")).alias("head"), F.slice("ids", F.col("k") + 1, size - F.col("k")).alias("tail"))
    both = cuts.join(counts.select(F.col("ids").alias("head"), F.col("a").alias("l")), "head")
    both = both.join(counts.select(F.col("ids").alias("tail"), F.col("a").alias("r")), "tail")
    score = F.expr(f"cast({SCALE} as decimal(10,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    lowest = both.groupBy("ids", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return lowest.select("ids", "a", "cut.l", "cut.r", "cut.score")


def mine_collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, top: int = 2000, inside_percent: int = 80
) -> DataFrame:
    """Each language's ``top`` phrases, best first: ``lang, rank, phrase, a, l, r, n, score``.

    ``a``, ``l`` and ``r`` count the phrase and its two parts, ``n`` all words of the language. Phrases occur at least ``least`` times. Left
    out are those inside a longer phrase that has at least ``inside_percent`` of their count. Ties go to the more frequent, then to the
    first in byte order.
    """
    language = F.coalesce(F.col(f"`{lang}`"), F.lit("und"))
    texts = docs.select(F.xxhash64(language).alias("code"), F.col(f"`{text}`").alias("text"), language.alias("lang"))
    counted = materialize(count_words(texts, least))
    words, totals = counted.where("word is not null"), counted.where("word is null").select("lang", F.col("n").alias("total"))
    scored = score_phrases(materialize(count_phrases(texts.select("code", "text"), least)), words, inside_percent)

    # One language may hold most phrases, so each of its groups first gives its own best ones, ties included.
    of_language = words.select(F.col("id").alias("w1"), "lang")
    known = scored.withColumn("w1", F.col("ids")[0]).join(of_language, "w1").drop("w1")
    group = Window.partitionBy("lang", F.pmod(F.xxhash64("ids"), F.lit(GROUPS))).orderBy(F.desc("score"), F.desc("a"))
    best = known.withColumn("place", F.rank().over(group)).where(F.col("place") <= top).drop("place")
    best = best.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))).where(F.col("place") <= top)
    spelled = best.select("*", F.posexplode("ids").alias("at", "id")).join(words.select("id", "word"), "id")
    named = spelled.groupBy("ids", "lang", "a", "l", "r", "score").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    named = named.withColumn("phrase", F.array_join("spelled.word", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        named.withColumn("rank", F.row_number().over(order).cast("long"))
        .where(F.col("rank") <= top)
        .join(F.broadcast(totals), "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
    )


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of each language of the corpus."""
    return mine_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
