"""Deduplication operators.

``keep_first`` keeps one row per key with a deterministic survivor. It is a
grouped ``min`` over a struct whose leading fields are the ordering keys, so
Spark aggregates partially on the map side before the shuffle: a key that holds
a large share of all rows (a NULL id, a hot redelivery) collapses to one row per
input partition instead of landing whole in one task, as a window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trainlytics.functions.columns import nulls_last


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], extra: Sequence[Column] = ()
) -> DataFrame:
    """One row per ``keys`` (NULLs group together): the row smallest in ``order``.

    ``order`` holds sort-key expressions evaluated per row; build them with
    :func:`trainlytics.functions.nulls_last`. Remaining columns break any tie, so
    the survivor never depends on partitioning or arrival order. ``extra``
    aggregates (aliased) are computed in the same grouped pass and appended.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordering = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    payload = [F.col(c) for c in rest]
    best = F.min(F.struct(*ordering, *payload)).alias("_best")
    grouped = df.groupBy(*keys).agg(best, *extra)
    extra_names = [c for c in grouped.columns if c not in keys and c != "_best"]
    return grouped.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest], *extra_names)


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Ordering for dimension survivors: each column ascending, NULLs last."""
    out: list[Column] = []
    for c in columns:
        out.extend(nulls_last(c))
    return out


def dedup_exact(df: DataFrame) -> DataFrame:
    """Drops rows equal in every column (NULL equal to NULL)."""
    return df.distinct()
