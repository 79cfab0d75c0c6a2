"""Finds credentials in texts: by known forms, and by tests of randomness for all others.

Known forms are assignments to names such as ``password``, access keys that begin
with ``AKIA``, and long hexadecimal strings.

Any other token of 20 or more characters that mixes letters and digits is tested.
Its alphabet is inferred from its characters: hexadecimal, base32 or base36 in either
case, where hyphens and underscores only part groups, or else base64. Three tests must
not speak against random characters: a chi-squared test of equal frequencies, a
runs test and a test of serial correlation. Then the number of repeated characters
is compared with that of ordinary words, which repeat letters much more often. For
hexadecimal tokens, which repeat as much, it counts instead that ordinary words
seldom keep to the letters A to F. The resulting p-values are held to a false-discovery rate among tokens of similar
length, so short tokens, which can hardly prove anything, need stronger evidence
when many of them are tested.

Everything runs as built-in Spark functions. NULL texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trainlytics.llm.spans import digest_text, find_spans, keep_spans, labelled

ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEXADECIMAL = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"

BASE16 = "0123456789ABCDEF"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE36 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: Chance that two characters of an ordinary word are equal.
WORD_COINCIDENCE = 0.066
#: Share of the letters of ordinary words that are A to F.
WORD_A_TO_F = 0.32
#: Tests of randomness reject beyond this many standard deviations.
MOST_DEVIATION = 3.3
FALSE_DISCOVERIES = 0.01
#: Tokens are compared with others of the same length band, in doublings of 10 characters.
MOST_BANDS = 8
#: P-values are counted in steps of a tenth of a power of ten.
P_STEPS = 400
REDACTED = "[SECRET]"


def known_secrets(text: Column) -> Column:
    """Spans of the known forms."""
    assigned = find_spans(text, ASSIGNMENT, F.contains(text, F.lit("=")) | F.contains(text, F.lit(":")))
    return F.concat(
        labelled(keep_spans(assigned, lambda v: F.length(F.regexp_extract(v, ASSIGNMENT, 1)) >= 12), 0, "assign"),
        labelled(find_spans(text, ACCESS_KEY, F.contains(text, F.lit("AKIA"))), 1, "access"),
        labelled(find_spans(text, HEXADECIMAL), 2, "hex"),
    )


def candidates(text: Column) -> Column:
    """Spans of tokens worth testing."""
    tokens = find_spans(text, CANDIDATE)
    return keep_spans(tokens, lambda v: v.rlike("[0-9]") & v.rlike("[A-Za-z]") & ~v.rlike("^[0-9a-f]+$"))


def randomness(token: Column) -> Column:
    """The evidence for a token as a struct: ``band`` of its length and ``step`` of its p-value (-1: not random)."""
    joined = F.translate(token, "-_", "")
    base16 = joined.rlike("^[0-9A-Fa-f]+$")
    base32 = joined.rlike("^(?:[A-Z2-7]+|[a-z2-7]+)$")
    base36 = joined.rlike("^(?:[A-Z0-9]+|[a-z0-9]+)$")
    alphabet = F.when(base16, BASE16).when(base32, BASE32).when(base36, BASE36).otherwise(BASE64)
    symbols = F.when(base16 | base36, F.upper(joined)).otherwise(F.translate(token, "-_", "+/"))
    codes = F.transform(F.filter(F.split(symbols, ""), lambda c: c != ""), lambda c: F.instr(alphabet, c).cast("double"))
    zero = F.lit(0.0)
    known = F.struct(
        codes.alias("codes"), F.length(alphabet).cast("double").alias("letters"), F.length(symbols).cast("double").alias("n")
    )

    def judge(x: Column) -> Column:
        code, k, n = x["codes"], x["letters"], x["n"]
        squares = F.aggregate(
            F.array_distinct(code), zero, lambda s, c: s + F.pow(F.size(F.filter(code, lambda d: d == c)).cast("double"), F.lit(2.0))
        )
        uniform = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1))
        high = F.transform(code, lambda c: c > k / 2)
        ones = F.size(F.filter(high, lambda h: h)).cast("double")
        pairs = F.arrays_zip(F.slice(high, F.lit(1), F.size(high) - 1).alias("a"), F.slice(high, F.lit(2), F.size(high) - 1).alias("b"))
        runs = 1 + F.size(F.filter(pairs, lambda p: p["a"] != p["b"]))
        expected = 1 + 2 * ones * (n - ones) / n
        spread = F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.1))
        mean = F.aggregate(code, zero, lambda s, c: s + c) / n
        steps = F.arrays_zip(F.slice(code, F.lit(1), F.size(code) - 1).alias("a"), F.slice(code, F.lit(2), F.size(code) - 1).alias("b"))
        together = F.aggregate(steps, zero, lambda s, p: s + (p["a"] - mean) * (p["b"] - mean))
        alone = F.aggregate(code, zero, lambda s, c: s + F.pow(c - mean, F.lit(2.0)))
        serial = together / F.greatest(alone, F.lit(1e-9)) * F.sqrt(n - 1)
        passes = (
            (uniform < MOST_DEVIATION)
            & (F.abs((runs - expected) / F.sqrt(spread)) < MOST_DEVIATION)
            & (F.abs(serial) < MOST_DEVIATION)
        )
        # Chernoff's bound on the chance that an ordinary word repeats so few characters.
        equal = (squares - n) / 2
        usual = n * (n - 1) / 2 * WORD_COINCIDENCE
        a_to_f = F.size(F.filter(code, lambda c: c > 10)) * -F.log(F.lit(WORD_A_TO_F))
        evidence = F.when(k == 16, a_to_f).when(equal < usual, usual - equal + equal * F.log(F.greatest(equal, F.lit(1e-9)) / usual)).otherwise(0.0)
        step = F.least(F.floor(evidence / F.log(F.lit(10.0)) * 10), F.lit(P_STEPS)).cast("int")
        band = F.least(F.floor(F.log2(n / 10)), F.lit(MOST_BANDS)).cast("int")
        return F.struct(band.alias("band"), F.when(passes, step).otherwise(-1).alias("step"))

    return F.element_at(F.transform(F.array(known), judge), 1)


def discovery_limits(docs: DataFrame, text: str = "text") -> dict[int, int]:
    """For each length band, the least p-value step that keeps the false-discovery rate, from all tokens of all texts."""
    tokens = docs.select(F.explode(candidates(F.coalesce(F.col(text), F.lit("")))["value"]).alias("token"))
    # A token that many copies share is one test.
    tested = tokens.distinct().select(randomness(F.col("token")).alias("r")).groupBy("r.band", "r.step").count()
    steps: dict[int, dict[int, int]] = {}
    for row in tested.collect():
        steps.setdefault(row["band"], {})[row["step"]] = row["count"]
    limits = {}
    for band, counts in steps.items():
        total, found = sum(counts.values()), 0
        for step in sorted((s for s in counts if s >= 0), reverse=True):
            found += counts[step]
            if 10 ** (-step / 10) * total / found <= FALSE_DISCOVERIES:
                limits[band] = step
    return limits


def with_secrets(docs: DataFrame, limits: dict[int, int], text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: all spans by start, those of known forms first (kinds assign, access, hex, random)."""
    content = F.coalesce(F.col(text), F.lit(""))
    known = docs.drop("secrets").withColumn("secrets", known_secrets(content))
    if limits:
        limit = F.create_map(*[F.lit(x) for pair in sorted(limits.items()) for x in pair])

        def random(value: Column) -> Column:
            return F.element_at(F.transform(F.array(randomness(value)), lambda r: r["step"] >= F.try_element_at(limit, r["band"])), 1)

        found = keep_spans(candidates(content), lambda v: F.coalesce(random(v), F.lit(False)))
        known = known.withColumn("secrets", F.concat("secrets", labelled(found, 3, "random")))
    return known.withColumn("secrets", F.array_sort("secrets"))


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every found secret in the text replaced by a mark; of an assignment only the value goes."""
    # The row is packed, so that its columns can have any names.
    docs = docs.select(F.struct("*").alias("row"), F.col(f"`{text}`").alias("text"))
    marked = with_secrets(docs, discovery_limits(docs))
    values = F.transform(
        F.col("secrets"), lambda s: F.when(s["kind"] == "assign", F.regexp_extract(s["value"], ASSIGNMENT, 1)).otherwise(s["value"])
    )
    # Longer values first, since one can hold another.
    ordered = F.reverse(F.array_sort(F.transform(F.array_distinct(values), lambda v: F.struct(F.length(v).alias("n"), v.alias("v")))))
    clean = F.aggregate(ordered, F.col("text"), lambda t, s: F.replace(t, s["v"], F.lit(REDACTED)))
    changed = F.when(F.size("secrets") > 0, F.col("row").withField(f"`{text}`", clean)).otherwise(F.col("row"))
    return marked.select(changed.alias("row")).select("row.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms and the places of all."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = with_secrets(docs, discovery_limits(docs)).select("doc_id", "secrets")
    found = found.withColumn("known", F.filter("secrets", lambda s: s["order"] < 3))

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(digest_text(F.col("known")), 256).alias("base_sha256"), digest_text(F.col("secrets")).alias("spans"),
    )
