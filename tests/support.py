"""Helpers for building test feeds and inspecting results. All names and contacts are fictional."""

import io
from collections import Counter, defaultdict
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.queries import with_ctes
from tillstar.sources.feeds import FEEDS, Feeds
from tillstar.sources.warehouse import partition_of


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def collect_sorted_rows(result, *columns):
    """Collect a DataFrame as sorted tuples, with nulls first."""
    rows = map(tuple, (result.selectExpr(*columns) if columns else result).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted_values(result, column):
    return [value for (value,) in collect_sorted_rows(result, column)]


def plan_of(result):
    with redirect_stdout(io.StringIO()) as stdout:
        result.explain("formatted")
    return stdout.getvalue()


def make_feeds(spark, **rows_by_feed):
    """Build feeds from lists of dicts. By default, rows are in batch 1 and numbered from 1."""
    dfs_by_feed = {}
    for feed in FEEDS:
        numbered_rows = enumerate(rows_by_feed.pop(feed.name, []), start=1)
        records = [
            {feed.position: position, "batch_no": 1} | row
            for position, row in numbered_rows
        ]
        dfs_by_feed[feed] = make_df(spark, feed.extract_schema, records)
    assert not rows_by_feed
    return Feeds(dfs_by_feed.get)


def customer(code, **fields):
    defaults = {
        "customer_name": "Ana Paz",
        "locality": "Villa Sol",
        "province": "Norte",
    }
    return {"customer_code": code} | defaults | fields


def product(code, **fields):
    defaults = {
        "description": "Lamp",
        "category": "Home",
        "brand": "Lux",
        "cost_price": "4",
    }
    return {"product_code": code} | defaults | fields


def store(code, **fields):
    defaults = {"description": "Centro", "locality": "Villa Sol", "province": "Sur"}
    return {"store_code": code, "store_type": "Mall"} | defaults | fields


def sale(sale_date="2020-01-01", product_code="1", quantity="1", price="10", **fields):
    measures = {"quantity": quantity, "unit_price": price}
    foreign_keys = {
        "product_code": product_code,
        "customer_code": "1",
        "store_code": "1",
    }
    return {"sale_date": sale_date} | foreign_keys | measures | fields


def delivery(code, sale_ref=1, shipped="2020-01-02", delivered="2020-01-04", **fields):
    dates = {"ship_date": shipped, "delivery_date": delivered}
    foreign_keys = {
        "sale_ref": sale_ref,
        "carrier_code": "1",
        "warehouse_code": "1",
        "status_code": "3",
    }
    return (
        {"delivery_code": code, "carrier_name": "Rapid"} | foreign_keys | dates | fields
    )


def members():
    """Return the dimension rows ``sale`` and ``delivery`` reference by default, plus product 2."""
    return {
        "products": [product("1"), product("2")],
        "customers": [customer("1")],
        "stores": [store("1")],
        "warehouses": [
            {"warehouse_code": "1", "warehouse_name": "Main", "location_text": "A, B"}
        ],
        "statuses": [{"status_code": "3", "description": "Entregado"}],
    }


@contextmanager
def settings(spark, overrides):
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def scans_of(warehouse):
    """Record the warehouse partitions selected for scanning in the block, keyed by table name."""
    partitions_by_table = defaultdict(set)
    original_scan = warehouse.scan

    def record_scan(table, folders):
        partitions_by_table[table.name].update(
            partition_of(name) for name in folders if table.partition
        )
        return original_scan(table, folders)

    warehouse.scan = record_scan
    try:
        yield partitions_by_table
    finally:
        warehouse.scan = original_scan


class Extracts:
    """A directory of Parquet extracts exposed as DuckDB views."""

    def __init__(self, folder):
        self.folder = str(folder)
        self.database = duckdb.connect()
        for path in Path(folder).glob("*.parquet"):
            self.database.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )

    def table(self, sql):
        return self.database.sql(sql).to_arrow_table()

    def ask(self, sql, result):
        """Return the rows of a query that can reference the shared CTEs and table ``result``."""
        self.database.register("result", result)
        return self.database.execute(with_ctes(sql)).fetchall()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables match on the expected columns, ignoring row order."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{round(value, 10):.7g}")
        return tuple(value) if isinstance(value, list) else value

    def to_multiset(table):
        columns = (table[name].to_pylist() for name in expected.column_names)
        return Counter(tuple(map(normalize, row)) for row in zip(*columns))

    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], [])
