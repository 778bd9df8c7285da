"""Partition pruning for key lookups, so that a batch avoids a full table scan.

The index is a small regular table stored alongside a partitioned one. For each bucket of adjacent
keys (the ``run`` column), it lists the partitions containing them, with their min and max key.
Deletes aren't tracked, so false positives are possible. False negatives are not, because unindexed
data is always scanned.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillstar.sources.warehouse import Draft, Table, partition_of

_NUMBERS_PER_RUN = 1024
# String keys share a bucket if they match after dropping this many trailing characters.
_CODE_SUFFIX_LENGTH = 3
_MAX_WRITES = 16
_MAX_KEY_RANGES = 32


@dataclass(frozen=True)
class PartitionIndex:
    """A min/max index mapping an integer or string column's values to partitions of ``table``."""

    table: Table
    column: str

    @property
    def index(self) -> Table:
        """The definition of the index table."""
        key_columns = dict.fromkeys(
            ("run", "least_key", "greatest_key"), self.table.columns[self.column]
        )
        name = f"{self.table.name}_by_{self.column}"
        return Table("index", name, key_columns | {self.table.partition: "int"})

    def read(self, draft: Draft, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows matching the keys in the single-column ``keys_df``.

        Only candidate partitions are listed, and the key ranges are pushed down to the file scan.
        If the index covers only this draft's writes, there is no history to prune, so the whole
        table is read.
        """
        indexed, unindexed = self._folders(draft)
        if draft.written_folders(self.table) >= set(indexed):
            return draft.read(self.table)
        candidates = self._find(draft, keys_df)
        unindexed_df = draft.warehouse.scan(self.table, unindexed)
        partitions = {row[self.table.partition] for row in candidates}
        folders = tuple(
            folder for folder in indexed if partition_of(folder) in partitions
        )
        return (
            draft.warehouse.scan(self.table, folders)
            .where(self._within(candidates))
            .union(unindexed_df)
        )

    def update(self, draft: Draft) -> None:
        """Index the writes since the last update. A single-partition table needs no index."""
        _, unindexed = self._folders(draft)
        if not unindexed or len(draft.partitions(self.table)) < 2:
            return
        draft.create_if_absent(self.index)
        key = F.col(self.column)
        partition = self.table.partition
        new_entries_df = draft.warehouse.scan(self.table, unindexed).select(
            self._run().alias("run"),
            key.alias("least_key"),
            key.alias("greatest_key"),
            partition,
        )
        should_compact = len(draft.folders(self.index)) >= _MAX_WRITES
        entries_df = (
            new_entries_df.unionByName(draft.read(self.index))
            if should_compact
            else new_entries_df
        )
        index_df = entries_df.groupBy("run", partition).agg(
            F.min("least_key").alias("least_key"),
            F.max("greatest_key").alias("greatest_key"),
        )
        (draft.replace if should_compact else draft.append)(self.index, index_df)
        draft.set_mark(
            self.index,
            "writes",
            sorted(set(map(_get_write_folder, draft.folders(self.table)))),
        )

    def _folders(self, draft: Draft) -> tuple[tuple[str, ...], tuple[str, ...]]:
        """Split the table's folders into ``(indexed, unindexed)``."""
        recorded_writes = (
            draft.mark(self.index, "writes") if self.index in draft.tables() else None
        )
        indexed_writes = set(recorded_writes or ())
        folders = draft.folders(self.table)
        return (
            tuple(
                folder
                for folder in folders
                if _get_write_folder(folder) in indexed_writes
            ),
            tuple(
                folder
                for folder in folders
                if _get_write_folder(folder) not in indexed_writes
            ),
        )

    def _run(self) -> Column:
        if self.table.columns[self.column] == "string":
            return F.expr(
                f"left({self.column}, length({self.column}) - {_CODE_SUFFIX_LENGTH})"
            )
        return F.expr(f"{self.column} div {_NUMBERS_PER_RUN}")

    def _find(self, draft: Draft, keys_df: DataFrame) -> list[Row]:
        """Return one row per candidate partition, with the ``low`` to ``high`` range to scan."""
        keys_by_bucket = keys_df.toDF(self.column).groupBy(self._run().alias("run"))
        key_ranges_df = keys_by_bucket.agg(
            F.min(self.column).alias("low"), F.max(self.column).alias("high")
        )
        return (
            key_ranges_df.join(draft.read(self.index), "run")
            .where("low <= greatest_key AND high >= least_key")
            .groupBy(self.table.partition)
            .agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .collect()
        )

    def _within(self, candidates: list[Row]) -> Column:
        """Build a predicate covering all key ranges, merging the lowest ones to cap its size."""
        ranges: list[list] = []
        for low, high in sorted((row.low, row.high) for row in candidates):
            if ranges and low <= ranges[-1][1]:
                ranges[-1][1] = max(ranges[-1][1], high)
            else:
                ranges.append([low, high])
        if len(ranges) > _MAX_KEY_RANGES:
            ranges[: 1 - _MAX_KEY_RANGES] = [
                [ranges[0][0], ranges[-_MAX_KEY_RANGES][1]]
            ]
        return reduce(
            or_,
            (F.col(self.column).between(*bounds) for bounds in ranges),
            F.lit(False),
        )


def _get_write_folder(folder: str) -> str:
    return folder.partition("/")[0]
