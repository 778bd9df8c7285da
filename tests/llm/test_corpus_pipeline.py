"""End-to-end pipeline tests on a synthetic corpus of clean and low-quality documents."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import generate_text
from tests.support import collect_sorted_rows, collect_sorted_values
from tillstar.sources.scratch import materialize

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "source": "string",
        "size": "string",
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def write_tables(output_dir, **rows_by_table):
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in rows_by_table.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    question = generate_text(777, 20)
    texts = {n: generate_text(n, 60 + n) for n in range(60)} | {
        60: None,
        61: "",
        62: generate_text(62, 20_000),
    }
    clean_ids = set(texts)
    texts |= {n: generate_text(n, 60).replace(" ", "$$ ") for n in range(100, 120)}
    texts |= {
        200: texts[5],
        201: texts[6] + " More.",
        300: f"{generate_text(300, 70)} {question}",
    }
    documents = [
        (n, text, ["a", "b", None][n % 3], "extra") for n, text in texts.items()
    ]
    labels = [(n, int(n in clean_ids)) for n in range(120)]
    sf_dir = write_tables(
        tmp_path,
        documents=documents + documents[:1],
        labels=labels,
        benchmark=[(1, question)],
    )

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == list(SCHEMAS["documents"])
        docs = materialize(stage(spark, docs, sf_dir))
        ids_by_stage[name] = collect_sorted_values(docs, "doc_id")

    assert ids_by_stage["quality"] == [0, *sorted(clean_ids), 200, 201, 300]
    assert ids_by_stage["near_duplicates"] == [*sorted(clean_ids), 300]
    assert ids_by_stage["decontamination"] == sorted(clean_ids)
    assert set(ids_by_stage["mixing"]) < clean_ids and len(
        set(ids_by_stage["mixing"])
    ) < len(ids_by_stage["mixing"])
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert len(set(collect_sorted_rows(docs, "shard", "slot"))) == len(
        ids_by_stage["mixing"]
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(tmp_path))
    assert (
        result.columns == [*SCHEMAS["documents"], "shard", "slot"] and result.isEmpty()
    )
