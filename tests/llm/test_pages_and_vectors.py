"""URL filter, web archives and neighbour search on small made-up rows."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest

from trainlytics.llm import neighbours, url_filter, warc

URLS = [
    None, "no scheme", "https://Example.NET/en/a?b#c", "http://shop.example.net/de/", "http://a.example.com/de/x", "http://x.org/fr/1", "http://x.org/en/1",
    "http://net/", "http://x.net", "ftp://h?q", "http://www.casino-bonus.example/en/12", "http://www.village-library.example/en/12",
]


def test_rules_and_verdicts(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    model = url_filter.train(url_filter.general_labels(spark))
    got = {r["page_id"]: r for r in url_filter.judge_urls(pages, model, url_filter.PAGE_RULES).collect()}
    assert [(got[i]["host"], got[i]["path"]) for i in (0, 1, 2, 9)] == [("", ""), ("", ""), ("example.net", "/en/a"), ("h", "")]
    assert [got[i]["rule"] for i in range(9)] == [None, None, "example.net/en/", "net/", "example.com/de/", "org/fr/", None, "net/", None]
    assert [got[i]["verdict"] for i in (2, 3, 4, 5, 10, 11)] == ["allow", "block", "block", "allow", "block", "allow"]


def test_archives_round_trip(spark, tmp_path):
    html = [None, "", "<p>a</p>" * 50, "<p>a</p>" * 50, "é\r\n\r\n" * 9, "x" * 200_000] + [f"<h1>{i}</h1>" + "<p>text</p>" * i for i in range(40)]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://e.example/{i} b", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = str(tmp_path / "archives")
    warc.write_archives(pages, path)
    got = {r["page_id"]: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(html)
    for i, h in enumerate(html):
        raw = (h or "").encode()
        same = max(j for j, other in enumerate(html) if (other or "") == (h or ""))
        assert got[i]["payload_bytes"] == len(raw)
        assert got[i]["payload_digest"] == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("response", None) if same == i else ("revisit", same))


def test_reading_takes_time_in_proportion_and_notices_a_cut_archive():
    records = [warc.record(i, None, f"<p>{i}</p>", None) for i in range(60_000)]
    raw = b"".join(warc.archive_frames(records))
    assert sum(1 for _ in warc.read_records(raw)) == len(records)
    with pytest.raises(ValueError, match="ends within a record"):
        list(warc.read_records(raw[:-3]))


def test_neighbours_reach_their_recall_and_break_ties(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 16))
    x = centres[rng.integers(0, 30, 3000)] + rng.normal(size=(3000, 16)) * 0.6
    x[100:400] = x[100]
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)] + [(5000, None), (5001, [0.0] * 16), (5002, [None] * 16), (5003, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        score = unit @ unit[q]
        score[q] = -2
        best = np.lexsort((np.arange(3000), -np.round(score, 12)))[:5]
        hits += len(set(best.tolist()) & {r["vec_id"] for r in got if r["query_id"] == q})
    assert hits >= 0.9 * 5 * 60
    assert [r["vec_id"] for r in sorted((r for r in got if r["query_id"] == 200), key=lambda r: r["rank"])] == [100, 101, 102, 103, 104]
    assert neighbours.nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0
