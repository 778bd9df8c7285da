"""Tests for reading and staging CSV files. All malformed files are synthetic."""

import csv
import gzip
import random

import pytest
from py4j.protocol import Py4JJavaError

from tests.odd_extracts import write_dirty_extracts
from tests.support import (
    make_df,
    plan_of,
    collect_sorted_rows,
    settings,
    collect_sorted_values,
)
from tillstar.functions.csv_text import split_fields
from tillstar.jobs.staging import export_feeds, stage_feeds, staged_feeds
from tillstar.sources.archive import RECORD_SCHEMA, restore_files
from tillstar.sources.csv_feeds import read_feed
from tillstar.sources.csv_records import BrokenFile, read_records
from tillstar.sources.feeds import FEEDS, SALES, SALES_ADD, STATUSES, Feeds
from tillstar.sources.scratch import scratch_scope
from tillstar.sources.tables import STAGING_TABLES

STATUS_HEADER = "CodEstado,Descripcion_Estado\n"
SALES_HEADER = ",".join(SALES.headers.values()) + "\n"
SINGLE_LINE_TOKENS = ["a", "ñ", ",", '"']
MULTILINE_TOKENS = ["a", ",", '"', "\n", "\r\n", "x\n" * 90]


def make_drop(drop_dir, **contents):
    drop_dir.mkdir()
    for name, content in contents.items():
        (drop_dir / f"{name}.csv").write_bytes(content.encode())
    return str(drop_dir)


@pytest.mark.parametrize("pieces", [SINGLE_LINE_TOKENS, MULTILINE_TOKENS])
def test_record_numbers_are_independent_of_file_splits(spark, tmp_path, pieces):
    rng = random.Random(4)
    rows = [["".join(rng.choices(pieces, k=3)) for _ in range(3)] for _ in range(60)]
    path = tmp_path / "file.csv"
    with path.open("w", newline="", encoding="utf-8") as file:
        for row in rows:
            csv.writer(file).writerow(row)
            file.write(rng.choice(["", "", "\n", "\r\n"]))

    split_bytes = path.stat().st_size // (len(pieces) ** 3 // 2)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        records_df = read_records(spark, {"test": [str(path)]})
    actual_df = records_df.select("record_no", "file_records", split_fields("text"))
    assert collect_sorted_rows(actual_df) == [
        (record_no, len(rows), row) for record_no, row in enumerate(rows)
    ]


def test_unclosed_quote_raises_error(spark, tmp_path):
    drop_dir = make_drop(
        tmp_path / "drop", EstadoDelPedido=STATUS_HEADER + '1,"open\n2,lost\n'
    )
    with pytest.raises(BrokenFile, match="not closed"):
        read_feed(spark, [drop_dir], STATUSES)


def test_fields_are_mapped_by_header_and_staged_verbatim(warehouse, tmp_path, caplog):
    content = '\ufeffDescripcion_Estado,Extra,CodEstado\r\n NA ,x,007\r\n24" box\r\n"a,b",x,1,more'
    drop_dir = make_drop(tmp_path / "a drop", EstadoDelPedido=content, Unrelated="x")
    assert stage_feeds(warehouse, drop_dir) == {"statuses": 3}
    staged_df = warehouse.read(STAGING_TABLES[STATUSES])
    actual = collect_sorted_rows(staged_df, "row_no", *STATUSES.fields)
    assert actual == [(1, "007", " NA "), (2, "", '24" box'), (3, "1", "a,b")]
    assert len(set(collect_sorted_values(staged_df, "loaded_at"))) == 1
    assert "has no Clientes" in caplog.text


def test_malformed_drop_leaves_warehouse_unchanged(warehouse, tmp_path):
    files = {
        "EstadoDelPedido": STATUS_HEADER + "1,a",
        "Ventas": SALES_HEADER.replace("Cant", "c"),
    }
    version = warehouse.snapshot().version
    with pytest.raises(BrokenFile, match="Ventas.csv lacks Cantidad"):
        stage_feeds(warehouse, make_drop(tmp_path / "drop", **files))
    with pytest.raises(BrokenFile, match="has no header"):
        stage_feeds(warehouse, make_drop(tmp_path / "blank", Ventas=""))
    assert warehouse.snapshot().version == version


def test_additional_sales_are_numbered_after_the_base_sales(warehouse, tmp_path):
    def collect_staged_rows(feed):
        return collect_sorted_rows(
            warehouse.read(STAGING_TABLES[feed]), "source_seq", "batch_no", "sale_date"
        )

    base_csv = SALES_HEADER + "2024-01-01 10:00:00\nbad\n"
    additional_csv = SALES_HEADER + ","
    stage_feeds(
        warehouse,
        make_drop(tmp_path / "first", Ventas=base_csv, Ventas_add=additional_csv),
    )
    assert collect_staged_rows(SALES_ADD) == [(3, 1, "")]

    second_drop_dir = make_drop(tmp_path / "second")
    compressed = gzip.compress(f"{SALES_HEADER}05/03/2024\n".encode())
    (tmp_path / "second" / "Ventas_add.csv.gz").write_bytes(compressed)
    stage_feeds(warehouse, second_drop_dir, date_formats=["dd/MM/yyyy"])
    assert collect_staged_rows(SALES_ADD) == [(4, 2, "2024-03-05")]
    stage_feeds(warehouse, second_drop_dir)
    assert collect_staged_rows(SALES_ADD) == [(4, 3, "")]
    stage_feeds(warehouse, second_drop_dir, sales_offset=10)
    assert collect_staged_rows(SALES_ADD) == [(11, 4, "")]
    assert collect_staged_rows(SALES) == [(1, 1, "2024-01-01"), (2, 1, "")]


@pytest.mark.parametrize("exported", [False, True])
def test_text_round_trips_through_export_and_staging(
    spark, warehouse, tmp_path, exported
):
    write_dirty_extracts(tmp_path)
    feeds = Feeds.from_extracts(spark, str(tmp_path))
    drop_dir = str(tmp_path / "drop")
    export_feeds(feeds, drop_dir)
    stage_feeds(warehouse, drop_dir, exported=exported)
    for feed in FEEDS:
        text_exprs = [
            f"nvl(string({field}), '')"
            for field in feed.fields
            if field not in feed.dates
        ]
        columns = [feed.position, "batch_no", *text_exprs]
        assert collect_sorted_rows(
            staged_feeds(warehouse)[feed], *columns
        ) == collect_sorted_rows(feeds[feed], *columns)


def test_exported_files_require_position_columns_and_consistent_headers(
    warehouse, tmp_path
):
    version = warehouse.snapshot().version
    plain_csv = STATUS_HEADER + "1,a"
    with pytest.raises(BrokenFile, match="lacks row_no, batch_no"):
        stage_feeds(
            warehouse,
            make_drop(tmp_path / "plain", EstadoDelPedido=plain_csv),
            exported=True,
        )
    files = {
        "a": f"row_no,batch_no,{plain_csv},3,x",
        "b": f"batch_no,row_no,{plain_csv},3,x",
    }
    make_drop(tmp_path / STATUSES.file_name, **files)
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        stage_feeds(warehouse, str(tmp_path), exported=True)
    assert warehouse.snapshot().version == version


def test_archived_file_restored_in_parts_reads_as_single_file(spark, tmp_path):
    texts = [
        STATUS_HEADER.strip(),
        *(f'{n},"bad' if n == 7 else f"{n},a" for n in range(1, 30)),
    ]
    records = [
        (n, 1, STATUSES.file_name, 1, n - 3, text) for n, text in enumerate(texts)
    ]
    drop_dirs = restore_files(
        make_df(spark, RECORD_SCHEMA, records), str(tmp_path / "out"), 2
    )
    actual = collect_sorted_rows(
        read_feed(spark, [drop_dirs[1]], STATUSES),
        "position",
        "record_no",
        "status_code",
    )
    assert actual == [(n, n, str(n)) for n in range(1, 30)]


def test_only_multiline_records_are_shuffled_and_text_is_materialized_once(
    spark, tmp_path
):
    drop_dir = make_drop(tmp_path / "drop", file='a\n"b\n\nc"\n' + "d\n" * 3000)
    with scratch_scope() as scratch_paths:
        records_df = read_records(spark, {"test": [drop_dir]})
        actual = collect_sorted_rows(records_df, "record_no", "text")
        assert (
            sum("text" in spark.read.parquet(path).columns for path in scratch_paths)
            == 1
        )
    assert actual == list(enumerate(["a", '"b\n\nc"', *["d"] * 3000]))
    assert plan_of(records_df).count("Arguments: hashpartitioning(") == 1
