"""Warehouse maintenance: constraint validation, file compaction and unused folder detection."""

from collections import Counter

from tillstar.operators.checks import raise_on_violations
from tillstar.plans.constraints import star_violations
from tillstar.sources import files
from tillstar.sources.tables import FACT_DELIVERIES, FACT_SALES
from tillstar.sources.warehouse import Table, Warehouse, partition_of


def verify_star(warehouse: Warehouse) -> None:
    """Raise ``ConstraintViolation`` if any row in the published star schema fails a constraint."""
    snapshot = warehouse.snapshot()
    sales_df = snapshot.read(FACT_SALES)
    raise_on_violations(
        star_violations(snapshot, sales_df, snapshot.read(FACT_DELIVERIES), sales_df)
    )


def compact(warehouse: Warehouse, table: Table, min_writes: int = 2) -> int:
    """Compact the small files created by appends and return the number of rows rewritten.

    Only partitions with at least ``min_writes`` writes are rewritten. Rows and keys are unchanged.
    """
    draft = warehouse.draft()
    write_counts = Counter(
        partition_of(name) if table.partition else 0 for name in draft.folders(table)
    )
    fragmented_partitions = [
        partition for partition, count in write_counts.items() if count >= min_writes
    ]
    if not fragmented_partitions:
        return 0
    if table.partition:
        metrics = draft.replace_partitions(
            table, fragmented_partitions, draft.read(table, fragmented_partitions)
        )
    else:
        metrics = draft.replace(table, draft.read(table).hint("rebalance"))
    draft.publish()
    return metrics["rows"]


def find_unused_folders(warehouse: Warehouse) -> list[str]:
    """List folders left by superseded or aborted writes.

    They are safe to delete only while no job or reader is active.
    """
    snapshot, unused_paths = warehouse.snapshot(), []
    for table in snapshot.tables():
        table_path, used_folders = warehouse.folder_of(table), set(
            snapshot.folders(table)
        )
        partly_used_folders = {
            folder.partition("/")[0] for folder in used_folders
        } - used_folders
        for write_folder in files.list_names(warehouse.spark, table_path):
            candidates = [write_folder]
            if write_folder in partly_used_folders:
                names = files.list_names(
                    warehouse.spark, f"{table_path}/{write_folder}"
                )
                candidates = [f"{write_folder}/{name}" for name in names if "=" in name]
            unused_paths += [
                f"{table_path}/{folder}"
                for folder in candidates
                if folder not in used_folders
            ]
    return unused_paths
