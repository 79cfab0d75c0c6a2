"""Tables published together as complete versions that readers can choose from.

Each version is written into folders of its own. Only when all its tables are complete does a small file in ``published`` announce
it, so a run that fails harms nothing that readers see. Nothing is ever replaced or deleted: publishing a
version again adds new folders and a later announcement, which then counts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainlytics.sources.layers import _fs_and_path


class NoVersionError(LookupError):
    """The wanted version was never completed."""


def _announcements(spark: SparkSession, root: str) -> list[tuple[int, int, str]]:
    """(place in time, version, folder) of everything published under ``root``, oldest first."""
    fs, path = _fs_and_path(spark, os.path.join(root, "published"))
    names = [entry.getPath().getName() for entry in fs.listStatus(path)] if fs.exists(path) else []
    parts = [name.split(".") for name in names if not name.startswith((".", "_"))]
    return sorted((int(place), int(version), folder) for place, version, folder in parts)


def published_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of each complete version, by ascending version."""
    return dict(sorted({version: os.path.join(root, "versions", folder) for _, version, folder in _announcements(spark, root)}.items()))


def publish_version(spark: SparkSession, root: str, version: int, tables: dict[str, DataFrame]) -> None:
    """Stores ``tables`` as ``version`` and shows it to readers once all are complete."""
    folder = f"{version}-{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.parquet(os.path.join(root, "versions", folder, name))
    while True:
        known = _announcements(spark, root)
        place = known[-1][0] + 1 if known else 1
        fs, path = _fs_and_path(spark, os.path.join(root, "published", f"{place:09d}.{version}.{folder}"))
        if fs.createNewFile(path):
            return


def read_version(spark: SparkSession, root: str, table: str, version: int | None = None) -> DataFrame:
    """One table of ``version``, by default of the greatest complete one."""
    found = published_versions(spark, root)
    if not found or (version is not None and version not in found):
        raise NoVersionError(f"no complete version {'' if version is None else version} under {root}")
    return spark.read.parquet(os.path.join(found[max(found) if version is None else version], table))


def read_all_versions(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One table of all complete versions, with its ``version`` in front."""
    out = None
    for version, folder in published_versions(spark, root).items():
        rows = spark.read.parquet(os.path.join(folder, table)).select(F.lit(version).alias("version"), "*")
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        raise NoVersionError(f"no complete version under {root}")
    return out
