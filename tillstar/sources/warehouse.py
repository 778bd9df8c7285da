"""A directory of Parquet tables with atomic multi-table commits.

Parquet has no transactions, and a load changes many tables. Every write therefore goes to a new
folder, and a versioned JSON manifest lists the folders that make up each table. A job writes to a
``Draft``, validates it, and publishes it by creating the next manifest, so readers see all of its
changes or none. Published folders are never modified or deleted. Only one writer is supported at
a time.
"""

import dataclasses
import io
import json
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.session import observe_metrics
from tillstar.sources import files
from tillstar.sources.scratch import compact_parquet_options


class MissingTable(LookupError):
    """Raised when a requested table doesn't exist in the warehouse."""


class ConcurrentChange(RuntimeError):
    """Raised when a job conflicts with another writer to the same warehouse."""


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema, and optional integer ``key`` and ``partition`` columns.

    Rows within each file of a partition are sorted by ``order``, which enables data skipping for
    range scans on that column.
    """

    layer: str
    name: str
    columns: Mapping[str, str] = dataclasses.field(hash=False)
    key: str | None = None
    partition: str | None = None
    order: str | None = None

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def schema(self) -> str:
        """The columns as a DDL string."""
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.columns.items()
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select, order and cast the columns of ``rows`` to match the table schema."""
        return rows.selectExpr(
            *(f"CAST({c} AS {t}) AS {c}" for c, t in self.columns.items())
        )

    def null_row(self, spark: SparkSession) -> DataFrame:
        """Return a single-row DataFrame in which every column is null."""
        null_exprs = ", ".join(
            f"CAST(NULL AS {t}) AS {c}" for c, t in self.columns.items()
        )
        return spark.sql(f"SELECT {null_exprs}")


@dataclass(frozen=True)
class _ManifestEntry:
    """The metadata for one table in a manifest."""

    table: Table
    folders: tuple[str, ...] = ()
    last_key: int | None = None
    marks: Mapping[str, Any] = dataclasses.field(default_factory=dict)


class Warehouse:
    """The tables stored under ``root``, which may be any location that all executors share."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        # Folders are immutable, so their file listings can be cached.
        self.scan = lru_cache(maxsize=64)(self._scan)
        file_names = files.list_names(spark, f"{self.root}/_versions")
        versions = (
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        )
        self._version = max(versions, default=0)

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of the latest published version, isolated from later commits."""
        return Snapshot(self, *self._latest())

    def read(self, table: Table | str) -> DataFrame:
        """Read a published table by definition or by qualified name, such as ``star.dim_date``."""
        return self.snapshot().read(table)

    def draft(self) -> "Draft":
        """Open a writable draft based on the latest published version."""
        return Draft(self, *self._latest())

    @contextmanager
    def change(self) -> Iterator["Draft"]:
        """Yield a draft and publish it if the block exits without an exception."""
        draft = self.draft()
        yield draft
        draft.publish()

    def register_views(self) -> None:
        """Register each table as a temporary view, such as ``star_fact_sales``."""
        snapshot = self.snapshot()
        for table in snapshot.tables():
            snapshot.read(table).createOrReplaceTempView(f"{table.layer}_{table.name}")

    def folder_of(self, table: Table) -> str:
        """Return the base path for all writes to a table."""
        return f"{self.root}/{table.layer}/{table.name}"

    def version_file(self, version: int) -> str:
        """Return a version's manifest path. Creating this file publishes the version."""
        return f"{self.root}/_versions/{version:010d}.json"

    def _latest(self) -> tuple[int, list[_ManifestEntry]]:
        version = self._version
        while files.exists(self.spark, self.version_file(version + 1)):
            version += 1
        self._version = version
        if not version:
            return 0, []
        manifest = json.loads(
            files.read_small_file(self.spark, self.version_file(version))
        )
        return version, [
            _ManifestEntry(
                Table(**item["table"]),
                tuple(item["folders"]),
                item["last_key"],
                item["marks"],
            )
            for item in manifest
        ]

    def _scan(self, table: Table, folders: tuple[str, ...]) -> DataFrame:
        if not folders:
            return table.null_row(self.spark).limit(0)
        base_path = self.folder_of(table)
        reader = self.spark.read.schema(f"{table.schema}, write string").option(
            "basePath", base_path
        )
        return reader.parquet(*(f"{base_path}/{name}" for name in folders)).selectExpr(
            *table.columns
        )


class Snapshot:
    """A consistent view of all tables at one version."""

    def __init__(
        self, warehouse: Warehouse, version: int, entries: list[_ManifestEntry]
    ) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.version = version
        self._entries = {str(entry.table): entry for entry in entries}

    def tables(self) -> list[Table]:
        """Return all table definitions."""
        return [entry.table for entry in list(self._entries.values())]

    def read(
        self, table: Table | str, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table. If ``partitions`` is given, all others are pruned before file listing."""
        return self.warehouse.scan(
            self._entry(table).table, self.folders(table, partitions)
        )

    def folders(
        self, table: Table | str, partitions: Collection[int] | None = None
    ) -> tuple[str, ...]:
        """Return the folders of a table or of the given partitions, relative to ``folder_of``."""
        folders = self._entry(table).folders
        if partitions is None:
            return folders
        selected_partitions = set(partitions)
        return tuple(
            folder for folder in folders if partition_of(folder) in selected_partitions
        )

    def partitions(self, table: Table | str) -> set[int]:
        """Return the non-empty partitions, or an empty set if the table is unpartitioned."""
        entry = self._entry(table)
        return set(map(partition_of, entry.folders)) if entry.table.partition else set()

    def is_empty(self, table: Table | str) -> bool:
        """Return True if the table has no rows, without triggering a Spark job."""
        return not self.folders(table)

    def last_key(self, table: Table | str) -> int:
        """Return the key's high-water mark since table creation, including deleted rows, or 0."""
        return self._entry(table).last_key or 0

    def mark(self, table: Table, name: str) -> Any:
        """Return the table's named progress marker, or None if it isn't set."""
        return self._entry(table).marks.get(name)

    def _entry(self, table: Table | str) -> _ManifestEntry:
        if str(table) not in self._entries:
            raise MissingTable(f"Table {table} does not exist in {self.warehouse.root}")
        return self._entries[str(table)]


class Draft(Snapshot):
    """An open transaction that reads its own writes. Different tables may be written concurrently.

    Every write returns its row count as ``rows``, along with the aggregates given as ``metrics``.
    """

    def __init__(
        self, warehouse: Warehouse, version: int, entries: list[_ManifestEntry]
    ) -> None:
        super().__init__(warehouse, version, entries)
        self._written: set[str] = set()

    def create(self, *tables: Table) -> None:
        """Create or replace the tables as empty, resetting their keys and progress markers."""
        self._entries.update({str(table): _ManifestEntry(table) for table in tables})

    def create_if_absent(self, *tables: Table) -> None:
        """Create missing tables and add any new columns to the schemas of existing ones."""
        for table in tables:
            entry = self._entries.get(str(table), _ManifestEntry(table))
            evolved_table = dataclasses.replace(
                entry.table, columns=entry.table.columns | table.columns
            )
            self._entries[str(table)] = dataclasses.replace(entry, table=evolved_table)

    def append(
        self, table: Table, rows: DataFrame, **metrics: Column
    ) -> dict[str, Any]:
        """Append ``rows`` without rewriting existing data."""
        return self._write(table, rows, (), metrics)

    def append_in_place(
        self, table: Table, rows: DataFrame, **metrics: Column
    ) -> dict[str, Any]:
        """Like ``append``, but without a shuffle. Use when each task writes to few partitions."""
        return self._write(table, rows, (), metrics, gather=False)

    def replace(
        self, table: Table, rows: DataFrame, **metrics: Column
    ) -> dict[str, Any]:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        return self._write(table, rows, self.folders(table), metrics)

    def replace_partitions(
        self,
        table: Table,
        partitions: Collection[int],
        rows: DataFrame,
        **metrics: Column,
    ) -> dict[str, Any]:
        """Overwrite the given partitions with ``rows``, dropping any that receive no rows."""
        return self._write(table, rows, self.folders(table, partitions), metrics)

    def rewrite_partitions(
        self,
        table: Table,
        partitions: Collection[int],
        rows: DataFrame,
        **metrics: Column,
    ) -> dict[str, Any]:
        """Like ``replace_partitions``, without a shuffle, for rows still partitioned as read."""
        return self._write(
            table, rows, self.folders(table, partitions), metrics, gather=False
        )

    def put_record(
        self, table: Table, record: dict[str, Any], replacing: str | None = None
    ) -> str:
        """Write one log record without a Spark job, so logging still works if the cluster fails.

        Return the record's folder, which a later call can pass as ``replacing`` to supersede it.
        """
        schema = to_arrow_schema(self.warehouse.scan(table, ()).schema)
        buffer = io.BytesIO()
        pq.write_table(pa.Table.from_pylist([record], schema), buffer)
        folder = _new_write_folder()
        path = f"{self.warehouse.folder_of(table)}/{folder}/record.parquet"
        files.write_small_file(self.spark, path, buffer.getvalue())
        self._swap_folders(
            table, [replacing] if replacing else [], [folder], record[table.key]
        )
        return folder

    def written_folders(self, table: Table) -> set[str]:
        """Return the table's current folders that were written by this draft."""
        return {folder for folder in self.folders(table) if folder in self._written}

    def read_written(self, table: Table) -> DataFrame:
        """Read only the rows that this draft wrote to the table."""
        return self.warehouse.scan(table, tuple(sorted(self.written_folders(table))))

    def set_mark(self, table: Table, name: str, value: Any) -> None:
        """Set a progress marker: a small JSON value published atomically with the table's data."""
        entry = self._entry(table)
        self._entries[str(table)] = dataclasses.replace(
            entry, marks={**entry.marks, name: value}
        )

    def publish(self) -> None:
        """Atomically commit all pending changes, making them visible to readers."""
        manifest_json = json.dumps(
            [dataclasses.asdict(entry) for entry in self._entries.values()]
        )
        path = self.warehouse.version_file(self.version + 1)
        try:
            files.write_small_file(self.spark, path, manifest_json.encode())
        except FileExistsError as error:
            raise ConcurrentChange(
                f"{self.warehouse.root} changed during the job"
            ) from error
        self.version += 1

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        superseded: Collection[str],
        metrics: dict[str, Column],
        gather: bool = True,
    ) -> dict[str, Any]:
        table, write_folder = self._entry(table).table, _new_write_folder()
        if table.key:
            metrics = metrics | {"_last_key": F.max(table.key)}
        if table.partition:
            # Rebalancing writes each small partition as one file and splits large ones across tasks.
            rows = rows.hint("rebalance", table.partition) if gather else rows
            metrics = metrics | {"_partitions": F.collect_set(table.partition)}
        path = f"{self.warehouse.folder_of(table)}/{write_folder}"
        observed_df, observation = observe_metrics(rows, metrics)
        conformed_df = table.conform(observed_df)
        if table.partition and table.order:
            conformed_df = conformed_df.sortWithinPartitions(
                table.partition, table.order
            )
        writer = conformed_df.write.options(
            **compact_parquet_options(conformed_df, table.order)
        )
        writer.parquet(path, partitionBy=table.partition)
        metric_values = observation.get
        if table.partition:
            added = [
                f"{write_folder}/{table.partition}={p}"
                for p in sorted(metric_values.pop("_partitions"))
            ]
        else:
            added = [write_folder] if metric_values["rows"] else []
        self._swap_folders(
            table, superseded, added, metric_values.pop("_last_key", None)
        )
        return metric_values

    def _swap_folders(
        self,
        table: Table,
        superseded: Collection[str],
        added: Sequence[str],
        last_key: int | None,
    ) -> None:
        entry = self._entry(table)
        retained_folders = sorted(set(entry.folders).difference(superseded))
        keys = [key for key in (entry.last_key, last_key) if key is not None]
        self._entries[str(table)] = dataclasses.replace(
            entry, folders=(*retained_folders, *added), last_key=max(keys, default=None)
        )
        self._written.update(added)


def partition_of(folder: str) -> int:
    """Parse the partition value from one of a partitioned table's ``folders``."""
    return int(folder.rpartition("=")[2])


def _new_write_folder() -> str:
    return f"write={uuid.uuid4().hex}"
