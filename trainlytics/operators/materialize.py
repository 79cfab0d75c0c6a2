"""Reliable materialisation of intermediate results.

A result read by several later steps is written once to the shared checkpoint
folder (``spark.checkpoint.dir``) instead of being recomputed per step; the
checkpoint also cuts the lineage, so a lost executor re-reads the files rather
than replaying the whole plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from trainlytics.session import ensure_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Computes ``df`` once into the shared checkpoint folder and returns a
    DataFrame reading it back."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
