"""Saved cross counts that grow by additions, without rewriting the whole table for each.

The state is a short list of count tables, the largest first, and its value is their sum.  An addition is written as a
new table, and merged with the tables before it as long as they aren't more than twice as large.  So each table is over twice as
large as the next, there are never more than a few dozen, and a count is rewritten only when its table has grown by half.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adweave.operators.crosses import merge_counts
from adweave.sinks.tables import TableSet, new_version


class CountState:
    """Cross counts under ``root``; an addition is in force once it is committed."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableSet(spark, root)

    def tables(self) -> list[tuple[str, int]]:
        """Version and number of rows of the tables in force, the largest first."""
        latest = self.store.latest()
        return [(v, int(n)) for v, n in (entry.split(":") for entry in latest[1].split())] if latest else []

    def read(self, tables: list[tuple[str, int]] | None = None) -> DataFrame | None:
        """The summed counts, or None where nothing was saved yet."""
        parts = [self.store.read("counts", version) for version, _ in (self.tables() if tables is None else tables)]
        return (parts[0] if len(parts) == 1 else merge_counts(*parts)) if parts else None

    def write(self, counts: DataFrame) -> tuple[str, list[tuple[str, int]]]:
        """Write an addition (one row per cross), merged with what it has outgrown; returns its version and the new list.

        The list takes force with ``commit``; until then readers see the state as it was.
        """
        version, kept = new_version(), self.tables()
        self.store.write(version, "counts", counts)
        size, outgrown = self.store.read("counts", version).count(), [(version, 0)]
        while kept and kept[-1][1] <= 2 * size:
            outgrown.append(kept.pop())
            size += outgrown[-1][1]
        if len(outgrown) > 1:
            version = new_version()
            self.store.write(version, "counts", self.read(outgrown))
            size = self.store.read("counts", version).count()
        return version, [*kept, (version, size)]

    def commit(self, version: str, tables: list[tuple[str, int]], names=("counts",)) -> None:
        self.store.commit(version, names, " ".join(f"{v}:{n}" for v, n in tables))

    def add(self, counts: DataFrame) -> None:
        """Write and commit an addition."""
        self.commit(*self.write(counts))
