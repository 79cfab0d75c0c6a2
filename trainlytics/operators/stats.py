"""Exact order statistics over columns of any size.

Spark's exact ``median`` keeps one counter per distinct value of the whole
column in a single task. :func:`kth_smallest` instead narrows the search range
level by level: approximate quantiles cut the current range into buckets, an
exact grouped count per bucket locates the bucket holding the wanted rank, and
only that bucket is searched next. Once the range holds few distinct values,
they are counted exactly and read on the driver. Every pass is a distributed
aggregate; the driver only ever sees bucket summaries and at most
``final_limit`` (value, count) pairs. Heavily tied values cost nothing extra:
a tie is one group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 64
FINAL_LIMIT = 50_000
QUANTILE_ACCURACY = 10_000
MAX_LEVELS = 16


@dataclass(frozen=True)
class RankedValue:
    """The value at a rank, with how many values are below it and equal to it."""

    value: object
    less: int
    equal: int


def _in_range(v: Column, lo, hi) -> Column:
    return (v >= F.lit(lo)) & (v <= F.lit(hi))


def _bucket_of(v: Column, bounds: list) -> Column:
    """Bucket 2i holds values between bound i-1 and bound i; 2i+1 holds values
    equal to bound i, so ties at a bound always form their own bucket."""
    expr = F.lit(2 * len(bounds))
    for i in reversed(range(len(bounds))):
        b = F.lit(bounds[i])
        expr = F.when(v < b, F.lit(2 * i)).when(v == b, F.lit(2 * i + 1)).otherwise(expr)
    return expr


def kth_smallest(df: DataFrame, column: str, k: int, final_limit: int = FINAL_LIMIT) -> RankedValue:
    """The value of 0-based rank ``k`` among the non-NULL values of ``column``.

    Exact and deterministic. Raises ``IndexError`` when ``k`` is out of range.
    """
    v = F.col("_v")
    values = df.select(F.col(column).alias("_v")).where(v.isNotNull())
    offset = 0
    lo = hi = None
    for _ in range(MAX_LEVELS):
        current = values if lo is None else values.where(_in_range(v, lo, hi))
        summary = current.agg(
            F.count(F.lit(1)).alias("n"),
            F.min(v).alias("lo"),
            F.max(v).alias("hi"),
            F.percentile_approx(v, [i / BUCKETS for i in range(1, BUCKETS)], QUANTILE_ACCURACY).alias("q"),
        ).first()
        n = summary["n"]
        if lo is None and not 0 <= k < n:
            raise IndexError(f"rank {k} outside 0..{n - 1}")
        if summary["lo"] == summary["hi"]:
            return RankedValue(summary["lo"], offset, n)
        if n <= final_limit:
            break
        bounds = sorted(set(summary["q"]))
        buckets = (
            current.groupBy(_bucket_of(v, bounds).alias("b"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi"))
            .orderBy("b")
            .collect()
        )
        for b in buckets:
            if k < offset + b["n"]:
                lo, hi = b["lo"], b["hi"]
                break
            offset += b["n"]
        if lo == hi:
            count = next(b["n"] for b in buckets if b["lo"] == lo)
            return RankedValue(lo, offset, count)
    current = values if lo is None else values.where(_in_range(v, lo, hi))
    counted = current.groupBy(v).agg(F.count(F.lit(1)).alias("n")).orderBy(v).collect()
    for row in counted:
        if k < offset + row["n"]:
            return RankedValue(row["_v"], offset, row["n"])
        offset += row["n"]
    raise IndexError(f"rank {k} not found")


def exact_median(df: DataFrame, column: str) -> float | None:
    """The exact median of the non-NULL values: the middle value, or the mean of
    the two middle values for an even count. None when there is no value."""
    n = df.where(F.col(column).isNotNull()).count()
    if n == 0:
        return None
    lower = kth_smallest(df, column, (n - 1) // 2)
    upper_rank = n // 2
    if upper_rank < lower.less + lower.equal:
        upper = lower.value
    else:
        upper = df.where(F.col(column) > F.lit(lower.value)).agg(F.min(column)).first()[0]
    return (float(lower.value) + float(upper)) / 2.0


def exact_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact median of each column."""
    return {c: exact_median(df, c) for c in columns}


def approx_medians(df: DataFrame, columns: list[str], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median of each column in one pass, with its exact value count.

    The returned value has a rank within ``n / accuracy`` of the middle rank.
    """
    aggs = []
    for c in columns:
        aggs += [F.percentile_approx(c, 0.5, accuracy).cast("double").alias(f"m_{c}"), F.count(c).alias(f"n_{c}")]
    one = df.agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("median"), F.col(f"n_{c}").alias("n")) for c in columns]
    )
    return one.select(F.inline(rows))
