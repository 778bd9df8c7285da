"""Shared fixtures: the Spark session and the input extracts for the built-in queries."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.odd_extracts import write_empty_extracts, write_dirty_extracts
from tests.support import Extracts
from tillstar.jobs.setup import open_warehouse
from tillstar.queries.index import all_queries
from tillstar.session import build_session
from tillstar.sources.scratch import scratch_scope


def pytest_collection_modifyitems(items):
    """Run the slow query tests last, once most of their background queries have finished."""
    items.sort(key=lambda item: item.get_closest_marker("slow") is not None)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
        # Results must not depend on the session time zone, so test in one with DST transitions.
        "spark.sql.session.timeZone": "America/Santiago",
        # Small jobs don't benefit from the optimizing JIT, high parallelism or checksum files.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return open_warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def all_extracts(spark, data_dir, tmp_path_factory):
    dirty_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_dirty_extracts(dirty_dir)
    write_empty_extracts(empty_dir)
    extract_dirs = {
        "supplied": data_dir / "sf0.001",
        "odd": dirty_dir,
        "empty": empty_dir,
    }
    return {kind: Extracts(path) for kind, path in extract_dirs.items()}


@pytest.fixture(scope="session", autouse=True)
def query_results(request, spark, all_extracts):
    """Map (extract kind, query name) to a future of (result, scratch tables it doesn't reference).

    Tests on small tables leave most cores idle, so the queries run concurrently with the other
    tests, in a separate session isolated from their config changes.
    """
    session = spark.newSession()

    def run_query(kind, name):
        with scratch_scope() as scratch_tables:
            result = all_queries()[name](session, all_extracts[kind].folder)
            input_files = " ".join(result.inputFiles())
            unused_tables = [
                table
                for table in scratch_tables
                if table not in input_files and kind != "empty"
            ]
            return result.toArrow(), unused_tables

    query_tests = (
        item for item in request.session.items if item.originalname == "test_query"
    )
    selected_queries = [
        (test.callspec.params["kind"], test.callspec.params["name"])
        for test in query_tests
    ]
    pool = ThreadPoolExecutor(5)
    yield {query: pool.submit(run_query, *query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)
