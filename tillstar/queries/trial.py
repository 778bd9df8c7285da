"""Temporary warehouse for running a query's jobs."""

from pyspark.sql import SparkSession

from tillstar.sources import tables
from tillstar.sources.scratch import new_temp_path
from tillstar.sources.warehouse import Table, Warehouse


def create_temp_warehouse(spark: SparkSession, *extra_tables: Table) -> Warehouse:
    """Create a warehouse under the shared checkpoint directory.

    It contains the standard tables plus ``extra_tables``.
    """
    warehouse = Warehouse(spark, new_temp_path(spark, "warehouse"))
    with warehouse.change() as transaction:
        transaction.create(*tables.ALL_TABLES, *extra_tables)
    return warehouse
