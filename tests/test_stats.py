"""The distributed rank search and the split, against brute force."""

from __future__ import annotations

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from trainlytics.operators.features import split_quotas, stratified_split
from trainlytics.operators.stats import exact_median, kth_smallest


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    # A third of the values share one number, the rest are spread, some NULL.
    values = [1.0] * 700 + [rng.uniform(-5, 5) for _ in range(1400)] + [None] * 50 + [2.5] * 3
    return spark.createDataFrame([(v,) for v in values], "x double").repartition(5), values


@pytest.mark.parametrize("final_limit", [10, 50_000])
def test_kth_smallest_matches_sorting(skewed, final_limit):
    df, values = skewed
    ordered = sorted(v for v in values if v is not None)
    for k in [0, 1, 350, 699, 700, 1049, 1400, len(ordered) - 1]:
        got = kth_smallest(df, "x", k, final_limit=final_limit)
        assert got.value == ordered[k]
        assert got.less == sum(1 for v in ordered if v < got.value)
        assert got.equal == sum(1 for v in ordered if v == got.value)


def test_kth_smallest_rejects_out_of_range(skewed):
    df, values = skewed
    with pytest.raises(IndexError):
        kth_smallest(df, "x", len([v for v in values if v is not None]))


def test_exact_median_even_odd_and_empty(spark, skewed):
    df, values = skewed
    assert exact_median(df, "x") == pytest.approx(statistics.median(v for v in values if v is not None))
    small = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    assert exact_median(small, "x") == 2.5
    assert exact_median(small.where(F.col("x") > 2), "x") == 6.5
    assert exact_median(small.where(F.col("x") > 100), "x") is None


def test_split_quotas_exact_sizes():
    q = split_quotas({0: 801, 1: 700}, 0.2)
    assert sum(q.values()) == math.ceil(0.2 * 1501)
    assert q == {0: 161, 1: 140}
    # Equal remainders: the smaller label takes the leftover row.
    assert split_quotas({0: 5, 1: 5}, 0.1) == {0: 1, 1: 0}


def test_stratified_split_sizes_and_repeatability(spark):
    rows = [(f"E{i:05d}", int(i % 3 == 0)) for i in range(1001)]
    df = spark.createDataFrame(rows, "employee_id string, label int")
    first = stratified_split(df.repartition(7), "label", "employee_id", 0.2, 42)
    second = stratified_split(df.repartition(2), "label", "employee_id", 0.2, 42)
    a = {r[0]: r[1] for r in first.select("employee_id", "split").collect()}
    b = {r[0]: r[1] for r in second.select("employee_id", "split").collect()}
    assert a == b
    counts = {0: sum(1 for _, lab in rows if lab == 0), 1: sum(1 for _, lab in rows if lab == 1)}
    want = split_quotas(counts, 0.2)
    for lab in (0, 1):
        got = sum(1 for (e, l) in rows if l == lab and a[e] == "test")
        assert got == want[lab]


def test_approx_medians_rank_within_one_percent(skewed):
    from trainlytics.operators.stats import approx_medians

    df, values = skewed
    ordered = sorted(v for v in values if v is not None)
    n = len(ordered)
    row = approx_medians(df, ["x"]).collect()[0]
    assert row["column_name"] == "x" and row["n"] == n
    below = sum(1 for v in ordered if v < row["median"])
    at_or_below = sum(1 for v in ordered if v <= row["median"])
    assert below - 0.01 * n <= n / 2 <= at_or_below + 0.01 * n
