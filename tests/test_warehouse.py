"""Tests for atomic table publishing, the run log, table maintenance and scratch tables."""

from pathlib import Path

import pytest

from tests.support import make_df, collect_sorted_rows, collect_sorted_values
from tillstar.jobs import maintenance
from tillstar.jobs.runs import MAX_RUN_FILES, record_run
from tillstar.jobs.setup import check_readiness, open_warehouse
from tillstar.sources import tables
from tillstar.sources.scratch import materialize, scratch_scope, stored_result
from tillstar.sources.warehouse import ConcurrentChange, MissingTable, Table, Warehouse

NUMBERS_TABLE = Table(
    "test", "numbers", {"id": "bigint", "part": "int"}, key="id", partition="part"
)


def numbers(spark, *rows):
    return make_df(spark, NUMBERS_TABLE.schema, rows)


@pytest.fixture
def filled(spark, warehouse):
    with warehouse.change() as draft:
        draft.create(NUMBERS_TABLE)
        draft.append(NUMBERS_TABLE, numbers(spark, (1, 1), (2, 2), (3, 3)))
    return warehouse


def test_all_tables_are_readable_by_name_when_empty(spark, warehouse):
    assert len(tables.ALL_TABLES) == 27
    warehouse.register_views()
    for table in tables.ALL_TABLES:
        view = spark.table(f"{table.layer}_{table.name}")
        assert (
            view.dtypes
            == warehouse.read(str(table)).dtypes
            == list(table.columns.items())
        )
        assert view.isEmpty()
    with pytest.raises(MissingTable):
        warehouse.read("star.nothing")


def test_changes_are_visible_to_readers_only_after_publish(spark, filled):
    old_snapshot = filled.snapshot()
    draft = filled.draft()
    draft.replace(NUMBERS_TABLE, draft.read(NUMBERS_TABLE).where("id = 1"))
    assert (draft.read(NUMBERS_TABLE).count(), filled.read(NUMBERS_TABLE).count()) == (
        1,
        3,
    )
    draft.publish()
    reopened = open_warehouse(spark, filled.root)
    assert (
        reopened.read(NUMBERS_TABLE).count(),
        old_snapshot.read(NUMBERS_TABLE).count(),
    ) == (1, 3)
    assert reopened.snapshot().last_key(NUMBERS_TABLE) == 3


def test_second_concurrent_writer_is_rejected(spark, filled):
    first_draft = filled.draft()
    second_draft = Warehouse(spark, filled.root).draft()
    first_draft.publish()
    with pytest.raises(ConcurrentChange):
        second_draft.publish()


def test_replace_partitions_preserves_others_and_allows_empty_replacement(
    spark, filled
):
    untouched_folders = filled.snapshot().folders(NUMBERS_TABLE, [3])
    with filled.change() as draft:
        draft.replace_partitions(NUMBERS_TABLE, [1, 2], numbers(spark, (4, 2)))
    assert collect_sorted_rows(filled.read(NUMBERS_TABLE)) == [(3, 3), (4, 2)]
    assert filled.snapshot().folders(NUMBERS_TABLE, [3]) == untouched_folders
    assert [Path(path).name for path in maintenance.find_unused_folders(filled)] == [
        "part=1",
        "part=2",
    ]


def test_compaction_rewrites_only_fragmented_partitions(spark, filled):
    with filled.change() as draft:
        draft.append(NUMBERS_TABLE, numbers(spark, (4, 2)))
    before = collect_sorted_rows(filled.read(NUMBERS_TABLE))
    assert [maintenance.compact(filled, NUMBERS_TABLE) for _ in range(2)] == [2, 0]
    assert collect_sorted_rows(filled.read(NUMBERS_TABLE)) == before
    assert len(filled.snapshot().folders(NUMBERS_TABLE)) == 3


def test_failed_run_is_logged_and_publishes_nothing(spark, filled):
    def read_run_log(*columns):
        return collect_sorted_rows(
            filled.read(tables.RUN_LOG), "run_state", "ended_at IS NULL", *columns
        )

    with pytest.raises(ZeroDivisionError), record_run(filled, "test") as run:
        assert read_run_log("started_at", "run_user != ''") == [
            (tables.RUNNING, True, run.started_at, True)
        ]
        run.draft.append(NUMBERS_TABLE, numbers(spark, (4, 1)))
        raise ZeroDivisionError("oops")
    assert read_run_log("error_message") == [
        (tables.FAILED, False, "ZeroDivisionError: oops")
    ]
    assert filled.read(NUMBERS_TABLE).count() == 3


def test_run_log_is_compacted_at_file_limit(warehouse):
    for _ in range(MAX_RUN_FILES + 2):
        with record_run(warehouse, "test"):
            pass
    assert collect_sorted_values(warehouse.read(tables.RUN_LOG), "run_id") == list(
        range(1, MAX_RUN_FILES + 3)
    )
    assert len(warehouse.snapshot().folders(tables.RUN_LOG)) == 3


def test_readiness_check_warns_about_empty_tables(warehouse, caplog):
    assert collect_sorted_values(check_readiness(warehouse), "is_empty") == [True] * 9
    assert "Table dim_date is empty" in caplog.text


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_location(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    outer_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_path = get_location(materialize(outer_df))
        assert scoped_path.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert get_location(outer_df).exists() and not scoped_path.exists()


def test_stored_result_cleans_up_intermediate_tables(spark):
    @stored_result
    def double_ids(df):
        return materialize(materialize(df).selectExpr("2 * id AS id"))

    with scratch_scope() as scratch_tables:
        assert double_ids(spark.range(3)).agg({"id": "sum"}).first()[0] == 6
        assert len(scratch_tables) == 1
