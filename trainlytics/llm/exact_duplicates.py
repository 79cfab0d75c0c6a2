"""Exact duplicates: two Bloom filters find texts that may repeat, and only those are shuffled.

Texts are equal when nothing but white space (space, tab, line feed, vertical tab, form feed, carriage return)
differs. A first pass marks two positions of a fixed range for each text. Positions marked more than once form the
second filter. A text that repeats has both of its positions there, so every other row is unique and passes straight
through; the rest are grouped by their SHA-256, which is exact. The filter has a fixed size, whatever the corpus:
with more texts it lets more unique rows through to the exact step, and the result stays the same.

NULL texts count as empty, and empty texts are equal. Of equal texts the longest original stays (in code points),
then the one with the least key (NULL first). Rows repeated with one key are copies as well: one of them stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trainlytics.operators.materialize import materialize

WHITE_SPACE = " \t\n\x0b\f\r"
#: Positions of the filters. The second one is sent to all tasks as 64-bit words, at most 2 million of them.
POSITIONS = 1 << 27
#: So many of the largest groups are sent to all tasks instead of being joined by a shuffle.
LARGEST_GROUPS = 1000


def text_digest(text: str) -> Column:
    """SHA-256 of a text without white space, in lower-case hexadecimal."""
    return F.sha2(F.translate(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, "").cast("binary"), 256)


def with_possible_repeats(rows: DataFrame, digest: str, positions: int = POSITIONS) -> DataFrame:
    """``rows`` with ``may_repeat``, false only where no other row has the same digest."""
    first = F.pmod(F.xxhash64(digest), F.lit(positions))
    second = F.pmod(F.xxhash64(digest, F.lit(1)), F.lit(positions))
    marked_again = rows.select(F.explode(F.array(first, second)).alias("at")).groupBy("at").count().where("count > 1")
    words = marked_again.groupBy(F.shiftright("at", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(at & 63)))").alias("bits"))
    for name, at in (("first", first), ("second", second)):
        side = F.broadcast(words.select(F.col("word").alias(f"{name}_word"), F.col("bits").alias(f"{name}_bits")))
        rows = rows.withColumn(f"{name}_at", at).join(side, F.shiftright(f"{name}_at", 6) == F.col(f"{name}_word"), "left")
    marked = [F.coalesce(F.getbit(f"{n}_bits", (F.col(f"{n}_at") % 64).cast("int")) == 1, F.lit(False)) for n in ("first", "second")]
    added = [f"{n}_{part}" for n in ("first", "second") for part in ("at", "word", "bits")]
    return rows.withColumn("may_repeat", marked[0] & marked[1]).drop(*added)


def mark_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", positions: int = POSITIONS) -> DataFrame:
    """One row per document: its key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the key of the row that stays. Only keys, digests and lengths are stored or shuffled, never texts.
    """
    rows = materialize(
        docs.select(
            F.col(f"`{key}`").alias("key"),
            text_digest(f"`{text}`").alias("sha"),
            (-F.length(F.coalesce(F.col(f"`{text}`"), F.lit("")))).alias("shorter"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    tested = with_possible_repeats(rows, "sha", positions)
    unique = tested.where(~F.col("may_repeat")).select(
        "key", F.col("key").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "sha"
    )
    again = tested.where("may_repeat")
    groups = materialize(
        again.groupBy("sha").agg(F.count("*").alias("group_size"), F.min(F.struct("shorter", "key", "row")).alias("best"))
    )
    # A group may hold a third of all rows. The largest ones go to the rows; each other one is at most a thousandth.
    largest = groups.orderBy(F.desc("group_size"), "sha").limit(LARGEST_GROUPS)
    near = again.join(F.broadcast(largest), "sha", "left")
    far = near.where(F.col("best").isNull()).drop("group_size", "best").join(groups, "sha")
    found = near.where(F.col("best").isNotNull()).unionByName(far).select(
        "key", F.col("best.key").alias("keep_id"), "group_size", (F.col("row") == F.col("best.row")).alias("kept"), "sha"
    )
    return unique.unionByName(found).select(F.col("key").alias(key), "keep_id", "group_size", "kept", F.col("sha").alias("text_sha256"))


def drop_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", positions: int = POSITIONS) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept.

    Rows that cannot repeat stay where they are. Copies are reduced to one in each task before they are shuffled.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        text_digest(f"`{text}`").alias("sha"),
        F.struct(
            (-F.length(F.coalesce(F.col(f"`{text}`"), F.lit("")))).alias("shorter"), F.col(f"`{key}`").alias("key"), F.xxhash64(f"`{text}`").alias("tie")
        ).alias("rank"),
    )
    tested = with_possible_repeats(rows, "sha", positions)
    kept = tested.where("may_repeat").groupBy("sha").agg(F.min_by("doc", "rank").alias("doc"))
    return tested.where(~F.col("may_repeat")).select("doc.*").unionByName(kept.select("doc.*"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays and how many there are."""
    return mark_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


#: What :func:`document_copies` returns, as DuckDB SQL over ``documents``.
DOCUMENT_COPIES_SQL = r"""
WITH t AS (
  SELECT doc_id, length(coalesce(text, '')) AS chars, sha256(regexp_replace(coalesce(text, ''), '[ \x09-\x0D]', '', 'g')) AS sha
  FROM documents
), g AS (
  SELECT *, first_value(doc_id) OVER (PARTITION BY sha ORDER BY chars DESC, doc_id) AS keep_id, count(*) OVER (PARTITION BY sha) AS group_size
  FROM t
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha AS text_sha256 FROM g
"""
