"""Tables that grow by appended batches, merged on reading and compacted as they grow.

Each batch is written into a folder of its own and then announced by a small file in
``log``. Only announced batches exist for readers, so a run that stops half-way leaves
nothing behind that counts, and running it again is safe. No stored row is rewritten
when a batch arrives.

Rows that belong together may lie in several batches; ``combine`` makes the table's
content of them whenever it is read. It must give the same result if a batch is there
twice, since a batch that was announced just before a stop comes again.

Whenever ``FAN_OUT`` batches of like size have gathered, they are combined into one of
the next size, so a row is rewritten once per size and a read opens few folders. The
folders it replaces stay for readers that have them open; ``replaced_folders`` lists
them for whoever cleans up the store.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trainlytics.sources.layers import _fs_and_path

#: Batches of one size that are combined into one of the next.
FAN_OUT = 8


@dataclass(frozen=True)
class Batch:
    """An announced batch: its place in time, its size level, its folder, and the folders it replaces."""

    place: int
    level: int
    folder: str
    replaces: tuple[str, ...] = ()

    @classmethod
    def from_name(cls, name: str) -> Batch:
        place, level, folder, *replaces = name.split("_")
        return cls(int(place), int(level), folder, tuple(replaces))

    def name(self) -> str:
        return "_".join([f"{self.place:09d}", str(self.level), self.folder, *self.replaces])


def latest(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Combines rows by keeping the one with the greatest ``as_of`` for each key."""

    def combine(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in keys]
        newest = F.max_by(F.struct(*others), "as_of").alias("newest")
        return rows.groupBy(*keys).agg(newest).select(*[F.col(c) if c in keys else F.col(f"newest.{c}") for c in rows.columns])

    return combine


class DeltaTable:
    """The table stored under ``root``, written by one job at a time and read by any number.

    Batches are sorted by ``sort_column``, so that reading a range of it skips most of the files' content.
    """

    def __init__(self, spark: SparkSession, root: str, sort_column: str, combine: Callable[[DataFrame], DataFrame]):
        self.spark, self.root, self.sort_column, self.combine = spark, root, sort_column, combine

    def _announced(self) -> list[Batch]:
        fs, path = _fs_and_path(self.spark, os.path.join(self.root, "log"))
        names = [entry.getPath().getName() for entry in fs.listStatus(path)] if fs.exists(path) else []
        return [Batch.from_name(name) for name in sorted(names) if name[0].isdigit()]

    def batches(self) -> list[Batch]:
        """The batches that make up the table now, oldest first."""
        known = self._announced()
        replaced = {folder for b in known for folder in b.replaces}
        return [b for b in known if b.folder not in replaced]

    def replaced_folders(self) -> list[str]:
        """Folders that no new reader opens any more."""
        return [self._path(folder) for b in self._announced() for folder in b.replaces]

    def _path(self, folder: str) -> str:
        return os.path.join(self.root, "batches", folder)

    def _store(self, rows: DataFrame, level: int = 0, replaces: tuple[str, ...] = ()) -> Batch:
        folder = uuid.uuid4().hex[:20]
        rows.sortWithinPartitions(self.sort_column).write.parquet(self._path(folder))
        known = self._announced()
        batch = Batch(known[-1].place + 1 if known else 1, level, folder, replaces)
        fs, path = _fs_and_path(self.spark, os.path.join(self.root, "log", batch.name()))
        fs.createNewFile(path)
        return batch

    def append(self, rows: DataFrame) -> tuple[int, DataFrame]:
        """Adds a batch; returns its place in time and its rows as stored."""
        batch = self._store(rows)
        self.compact()
        return batch.place, self._read([batch])

    def compact(self) -> None:
        """Combines batches of like size while there are enough of them."""
        level = 0
        while level <= max((b.level for b in self.batches()), default=-1):
            same = [b for b in self.batches() if b.level == level][:FAN_OUT]
            if len(same) == FAN_OUT:
                rows = self.combine(self._read(same)).repartitionByRange(self.sort_column)
                self._store(rows, level + 1, tuple(b.folder for b in same))
            else:
                level += 1

    def _read(self, batches: list[Batch]) -> DataFrame:
        return self.spark.read.parquet(*[self._path(b.folder) for b in batches])

    def read(self) -> DataFrame | None:
        """The table's content, or None before the first batch."""
        live = self.batches()
        return self.combine(self._read(live)) if live else None

    def related(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        """The table's content for the values of ``keys`` (NULLs equal) that occur in ``rows``; ``keys`` holds the sort column."""
        low, high, nulls = rows.agg(F.min(self.sort_column), F.max(self.sort_column), F.count_if(F.col(self.sort_column).isNull())).first()
        near = F.col(self.sort_column).between(low, high) if low is not None else F.lit(False)
        if nulls:
            near = near | F.col(self.sort_column).isNull()
        stored, wanted = self._read(self.batches()).where(near).alias("s"), rows.select(*keys).distinct().alias("w")
        same = [F.col(f"s.{k}").eqNullSafe(F.col(f"w.{k}")) for k in keys]
        return self.combine(stored.join(wanted, same, "left_semi"))
