"""Removes personal data from texts, and the words that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by form.
Other words can reveal them too: a name that stands in the same texts as a phone
number identifies its owner. So the corpus is asked how much each word of a text
says about each protected value in it. The information a word gives (pointwise
mutual information of value and word over all texts of the corpus) is compared with
the information the value itself carries; words that give away most of it are
generalised, and those that give away nearly all are removed. A word must share
several different texts with a value to count.

Everything runs as built-in Spark functions. NULL texts count as empty; equal texts
count once in the statistics and get equal results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trainlytics.llm.spans import bind, digest_text, find_spans, keep_spans, labelled, replace_matches
from trainlytics.operators.materialize import materialize

# Possessive groups keep long runs of digits or letters in linear time.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_ADDRESS = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_IN_RANGE = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?:\.|$)){4}"

WORD = r"[\p{L}][\p{L}\p{N}'-]{2,}"
REVEALING = "array<struct<start:int,order:int,end:int,kind:string,value:string>>"
LEAST_TEXTS = 3
GENERALISE_FROM = 0.8
REMOVE_FROM = 0.95


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 1, digit).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _card_valid(value: Column) -> Column:
    return F.when(F.length(_digits(value)).between(13, 19), luhn_valid(_digits(value))).otherwise(False)


def _kinds(text: Column) -> list[tuple[str, str, Callable[[Column], Column], Column]]:
    """Each protected kind: its name, its pattern, whether a match is valid, and whether ``text`` can hold one."""
    has_digit = F.regexp_like(text, F.lit("[0-9]"))
    return [
        ("email", EMAIL, lambda v: F.lit(True), F.contains(text, F.lit("@"))),
        ("ip", IP_ADDRESS, lambda v: v.rlike(IP_IN_RANGE), has_digit),
        ("card", CARD, _card_valid, has_digit),
        ("phone", PHONE, lambda v: F.length(_digits(v)).between(9, 15), F.contains(text, F.lit("+"))),
    ]


def protected_spans(text: Column) -> Column:
    """Spans of the protected kinds, ordered by kind and start."""
    return F.concat(*[
        labelled(keep_spans(find_spans(text, pattern, possible), valid), order, kind)
        for order, (kind, pattern, valid, possible) in enumerate(_kinds(text))
    ])


def replace_protected(text: Column, mark: Callable[[str, Column], Column], first: int = 0) -> Column:
    """The text with each protected value replaced by ``mark`` of its kind and itself.

    One kind after the other, from the ``first``, is sought in the text that the one before it left.
    """
    def replace(t: Column) -> Column:
        kinds = _kinds(t)
        if first == len(kinds):
            return t
        kind, pattern, valid, possible = kinds[first]
        return replace_protected(replace_matches(t, pattern, lambda v: F.when(valid(v), mark(kind, v)).otherwise(v), possible), mark, first + 1)

    return bind(text, replace)


def without_protected(text: Column) -> Column:
    """The text with protected values blanked out, so that all other places stay."""
    return replace_protected(text, lambda _, value: F.repeat(F.lit(" "), F.length(value)))


def distinct_words(text: Column) -> Column:
    """The different words of a text, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))


def word_places(text: Column, kinds: Column) -> Column:
    """Spans of all words that the map ``kinds`` holds."""
    def label(s: Column) -> Column:
        word = F.lower(s["value"])
        return F.struct(s["start"].alias("start"), F.lit(4).alias("order"), s["end"].alias("end"),
                        F.try_element_at(kinds, word).alias("kind"), word.alias("value"))

    return F.filter(F.transform(find_spans(text, WORD), label), lambda s: s["kind"].isNotNull())


def count_words(docs: DataFrame) -> DataFrame:
    """(``word, with_word``): how many different texts hold each word outside protected values; the empty word counts all texts."""
    texts = docs.select("text").distinct()
    words = distinct_words(without_protected(F.col("text")))
    return texts.select(F.explode(F.concat(F.array(F.lit("")), words)).alias("word")).groupBy("word").agg(F.count("*").alias("with_word"))


def revealing_words(texts: DataFrame, counts: DataFrame) -> DataFrame:
    """(``text_key, kinds``): for each text, a map from its words that give away a protected value to ``generalise`` or ``remove``.

    ``texts`` has ``text_key, protected, rest`` of the texts with protected data, ``counts`` comes from ``count_words``.
    """
    total = counts.where("word = ''").agg(F.coalesce(F.max("with_word"), F.lit(0))).first()[0]
    held = texts.select("text_key", F.explode("protected").alias("s")).select("text_key", F.xxhash64("s.kind", "s.value").alias("value")).distinct()
    values = held.groupBy("value").agg(F.count("*").alias("with_value")).where(F.col("with_value") >= LEAST_TEXTS)
    held = materialize(held.join(values, "value"))
    # A word in more texts than this cannot give enough information, even if it stands in all texts of the value.
    most = F.pow(F.lit(float(total)), F.lit(1 - GENERALISE_FROM)) * F.pow(F.col("with_value"), F.lit(GENERALISE_FROM)) + 1
    widest = held.groupBy("text_key").agg(F.max(most).alias("most"))
    words = texts.join(widest, "text_key").groupBy("text_key").agg(F.first("rest").alias("rest"), F.first("most").alias("most"))
    words = words.select("text_key", "most", F.explode(distinct_words(F.col("rest"))).alias("word"))
    rare = words.join(counts.where(F.col("with_word") >= LEAST_TEXTS), "word").where("with_word <= most").drop("most")
    rare = materialize(rare)
    both = rare.join(held, "text_key").where(F.col("with_word") <= most)
    pairs = both.groupBy("value", "word").agg(
        F.count("*").alias("both"), F.first("with_value").alias("with_value"), F.first("with_word").alias("with_word")
    ).where(F.col("both") >= LEAST_TEXTS)
    given = F.log2(F.col("both") * F.lit(float(total)) / (F.col("with_value") * F.col("with_word")))
    share = given / F.greatest(F.log2(F.lit(float(total)) / F.col("with_value")), F.lit(1e-9))
    revealing = pairs.where((share >= GENERALISE_FROM) & (given > 1)).select(
        "value", "word", F.when(share >= REMOVE_FROM, "remove").otherwise("generalise").alias("kind")
    )
    # Of two kinds for one word, the stricter is also the later in the alphabet.
    found = rare.join(held, "text_key").join(revealing, ["value", "word"]).groupBy("text_key", "word").agg(F.max("kind").alias("kind"))
    return found.groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct("word", "kind"))).alias("kinds"))


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``protected`` (spans by kind, then start) and ``revealing`` (spans by start) of each text."""
    docs = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = docs.withColumn("protected", protected_spans(F.col("text")))
    some = F.size("protected") > 0
    found = materialize(found.select(
        "doc_id", "protected", F.when(some, F.md5("text")).alias("text_key"), F.when(some, without_protected(F.col("text"))).alias("rest"),
    ))
    # Texts without protected data have no key; joined, they would all meet in one task.
    with_data = found.where("text_key IS NOT NULL")
    kinds = revealing_words(with_data, materialize(count_words(docs)))
    none = F.array().cast(REVEALING)
    places = F.when(F.col("kinds").isNotNull(), word_places(F.col("rest"), F.col("kinds"))).otherwise(none)
    without = found.where("text_key IS NULL").select("doc_id", "protected", none.alias("revealing"))
    return with_data.join(kinds, "text_key", "left").select("doc_id", "protected", places.alias("revealing")).unionByName(without)


def sanitised(text: Column, kinds: Column) -> Column:
    """The text with protected values replaced by their kind in brackets.

    Of the words in the map ``kinds``, those to be generalised become ``[WORD]`` and those to be removed leave nothing.
    """
    marked = replace_protected(text, lambda kind, _: F.lit(f"[{kind.upper()}]"))

    def word(value: Column) -> Column:
        kind = F.try_element_at(kinds, F.lower(value))
        return F.when(kind == "remove", "").when(kind == "generalise", "[WORD]").otherwise(value)

    # Marks are matched whole, so that no word is sought in them.
    return F.when(kinds.isNull(), marked).otherwise(bind(marked, lambda t: replace_matches(t, rf"\[(?:EMAIL|IP|CARD|PHONE)\]|{WORD}", word)))


def sanitise(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with sanitised texts; all other columns, and texts without protected data, stay as they are."""
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), content.alias("text"))
    has_data = F.size(protected_spans(F.col("text"))) > 0
    found = materialize(rows.select("row", "text", F.when(has_data, F.md5("text")).alias("text_key")))
    with_data = found.where("text_key IS NOT NULL")
    held = with_data.select("text_key", protected_spans(F.col("text")).alias("protected"), without_protected(F.col("text")).alias("rest"))
    kinds = revealing_words(held, materialize(count_words(found.select("text"))))
    changed = with_data.join(kinds, "text_key", "left").select(F.col("row").withField(f"`{text}`", sanitised(F.col("text"), F.col("kinds"))).alias("row"))
    return changed.unionByName(found.where("text_key IS NULL").select("row")).select("row.*")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places of all spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("protected", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(k) for k in ("email", "ip", "card", "phone")],
        F.sha2(digest_text(F.col("protected")), 256).alias("base_sha256"),
        digest_text(F.concat("protected", "revealing")).alias("spans"),
    )
