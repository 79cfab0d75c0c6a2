"""Where patterns match in a text, with Spark's built-in functions only.

A span is a struct of ``start`` and ``end`` (code points, end exclusive) and the
matched ``value``. Matches are leftmost and do not overlap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,value:string>>"
BLOCK = 256


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed only once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running_sum(numbers: Column) -> Column:
    """The sum up to each element of an array of integers.

    Arrays cannot grow in place, so sums are taken in blocks and then lifted by the
    blocks before; the time stays about in proportion to the length.
    """
    def add(out: Column, x: Column) -> Column:
        return F.concat(out, F.array(F.coalesce(F.try_element_at(out, F.lit(-1)), F.lit(0)) + F.coalesce(x, F.lit(0))))

    none = F.array().cast("array<int>")

    def cut(numbers: Column) -> Column:
        begins = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(BLOCK))
        return F.transform(begins, lambda i: F.aggregate(F.slice(numbers, i, BLOCK), none, add))

    def lift(blocks: Column) -> Column:
        before = F.aggregate(F.transform(blocks, lambda b: F.try_element_at(b, F.lit(-1))), F.array(F.lit(0)), add)
        return F.flatten(F.zip_with(blocks, F.slice(before, 1, F.size(blocks)), lambda b, up: F.transform(b, lambda x: x + up)))

    return bind(bind(numbers, cut), lift)


def find_spans(text: Column, pattern: str, possible: Column | None = None) -> Column:
    """All matches of ``pattern`` (never empty ones) in ``text``; none where ``possible`` is false.

    The text between matches gives their places: each begins where the matches
    and gaps before it end.
    """
    regex = F.lit(pattern)

    def place(found: Column) -> Column:
        # The last gap follows the last match.
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        ends = running_sum(F.zip_with(gaps, found, lambda gap, value: F.length(gap) + F.length(value)))
        return F.zip_with(ends, found, lambda end, value: F.struct((end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")))

    placed = bind(F.regexp_extract_all(text, regex, F.lit(0)), place)
    some = F.regexp_like(text, regex)
    return F.when(some if possible is None else possible & some, placed).otherwise(F.array().cast(SPANS))


def replace_matches(text: Column, pattern: str, new: Callable[[Column], Column], possible: Column | None = None) -> Column:
    """``text`` with each match of ``pattern`` replaced by ``new`` of it; unchanged where ``possible`` is false."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(F.split(text, pattern, -1), matches, lambda gap, value: F.concat(gap, F.when(value.isNull(), "").otherwise(new(value))))
    replaced = F.array_join(pieces, "")
    return replaced if possible is None else F.when(possible, replaced).otherwise(text)


def keep_spans(spans: Column, valid: Callable[[Column], Column]) -> Column:
    """The spans whose value passes ``valid``."""
    return F.filter(spans, lambda s: valid(s["value"]))


def labelled(spans: Column, order: int, kind: str) -> Column:
    """Spans with their kind and its place in the list of kinds."""
    return F.transform(
        spans,
        lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"),
                           F.lit(kind).alias("kind"), s["value"].alias("value")),
    )


def digest_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
