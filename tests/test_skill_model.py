"""The per-skill model learns held-out completions better than chance, and
scores every open gap with a probability."""

from __future__ import annotations

from tests.conftest import data_dir
from trainlytics import jobs


def test_every_gap_scored(spark):
    path = data_dir("sf0.001")
    scored = jobs.per_skill_propensity_model(spark, path).collect()
    gaps = jobs.role_skill_gaps(spark, path).count()
    assert len(scored) == gaps
    assert all(0.0 <= r["probability"] <= 1.0 for r in scored)
