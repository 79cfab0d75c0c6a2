"""Collocations against counting every phrase in Python."""

from __future__ import annotations

import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from tests.conftest import data_dir
from trainlytics.llm import collocations, phrase_trie


def plain(rows, least, top, percent=80):
    """(lang, rank, phrase, a, l, r, n, score) of each language's best phrases."""
    pieces = {}
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        pieces.setdefault(lang or "und", []).extend(re.findall(r"[^ \t]+", p) for p in re.split(r"[.,;:!?\n-\r]", lowered))
    out = []
    for lang, found in pieces.items():
        f = Counter(tuple(w[i : i + n]) for w in found for n in (1, 2, 3, 4) for i in range(len(w) - n + 1))
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= least]
        held = Counter()
        for p in candidates:
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    held[p[i : i + n]] = max(held[p[i : i + n]], f[p])
        scored = []
        for p in candidates:
            if 100 * held[p] < percent * f[p]:
                s, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-s, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        total = sum(map(len, found))
        out += [(lang, i + 1, p.decode(), -a, left, right, total, -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.fixture
def small_limits(monkeypatch):
    """Containers burst, subtrees leave and merges give out all the time."""
    for name, value in {"CONTAINER_ROWS": 20, "BLOCK_ROWS": 16, "MERGE_ROWS": 40}.items():
        monkeypatch.setattr(phrase_trie, name, value)


def test_tries_count_like_a_table(small_limits):
    rng = np.random.default_rng(4)
    rows = rng.integers(1, 5, (6000, 4)).astype(np.uint64)
    rows[rng.random(6000) < 0.2, 3] = 0
    rows[rng.random(6000) < 0.1, 2:] = 0
    want = Counter()
    for row in rows.tolist():
        for n in range(2, 5):
            if row[n - 1]:
                want[tuple(row[:n] + [0] * (4 - n))] += 1
    stored = []
    for half in (rows[:3500], rows[3500:]):
        trie = phrase_trie.PhraseTrie()
        for at in range(0, len(half), 100):
            part = half[at : at + 100]
            trie.add((phrase_trie.pair_key(part), part, np.ones(len(part), np.int64)))
            if trie.size > 150:
                stored += [b for run in trie.spill(75) for b in phrase_trie.blocks(run, 3)]
        stored += [b for run in trie.take() for b in phrase_trie.blocks(run, 3)]
    got = {}
    for part in range(3):
        own = sorted((b[1:] for b in stored if b[0] == part), key=lambda b: b[0])
        for found, counts in phrase_trie.merge_runs(iter(own), 30):
            for row, n in zip(found.tolist(), counts.tolist(), strict=True):
                assert tuple(row) not in got
                got[tuple(row)] = n
    assert got == {k: n for k, n in want.items() if n >= 30}


def test_merging_takes_time_in_proportion(small_limits, monkeypatch):
    rng = np.random.default_rng(6)
    stored = []
    for _ in range(200):
        # Every run has sequences all over the range.
        rows = rng.integers(1, 1 << 60, (16, 4)).astype(np.uint64)
        stored += phrase_trie.blocks(phrase_trie.add_up([(phrase_trie.pair_key(rows), rows, np.ones(16, np.int64))]), 1)
    stored = sorted((b[1:] for b in stored), key=lambda b: b[0])
    handled, add_up = [], phrase_trie.add_up
    monkeypatch.setattr(phrase_trie, "add_up", lambda parts: handled.append(sum(len(p[0]) for p in parts)) or add_up(parts))
    assert sum(len(rows) for rows, _ in phrase_trie.merge_runs(iter(stored), 1)) == 3 * 200 * 16
    assert sum(handled) < 4 * 200 * 16
    # Sequences that begin alike cannot be given out early.
    one = np.ones((16, 4), np.uint64)
    alike = []
    for i in range(200):
        rows = one.copy()
        rows[:, 2] = np.arange(16) + 16 * i
        alike += [b[1:] for b in phrase_trie.blocks(add_up([(phrase_trie.pair_key(rows), rows, np.ones(16, np.int64))]), 1)]
    handled.clear()
    list(phrase_trie.merge_runs(iter(alike), 1))
    assert sum(handled) < 4 * 200 * 16


def test_odd_texts(spark):
    # Made-up texts: NULLs, bare punctuation, tabs, accents, one very long text, and a language with a column of its own name.
    rng = np.random.default_rng(5)
    rows = [("en", None), ("en", ""), (None, "a b, a b"), ("und", "A B! a b\ta"), ("en", "..,, ;"), ("é", "é è É é è"), ("en", "one\vtwo one two")]
    rows += [("en", " ".join(rng.choice(list("abcdef"), 20000))), ("de", "a a a a a a")]
    rows += [(None, "Same text again. Same text again")] * 3
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, word int")
    for least, top in ((2, 2000), (3, 5)):
        got = collocations.mine_collocations(docs, least=least, top=top)
        assert sorted(map(tuple, got.collect())) == plain(rows, least, top)
    assert collocations.mine_collocations(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_documents(spark, folder):
    rows = duckdb.sql(f"SELECT lang, text FROM read_parquet('{data_dir(folder)}/documents.parquet')").fetchall()
    assert sorted(map(tuple, collocations.corpus_collocations(spark, data_dir(folder)).collect())) == plain(rows, 30, 2000)
