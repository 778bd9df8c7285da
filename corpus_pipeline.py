"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the Parquet
tables ``documents``, ``labels`` and ``benchmark``. Every stage preserves the ``documents`` columns,
and the last adds ``shard`` and ``slot``. See each stage's operator for how it handles null and
empty texts, duplicate rows, extra columns and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm.decontamination import drop_contaminated
from tillstar.llm.mixing import cyclic_weights, mix_sources
from tillstar.llm.near_duplicates import drop_near_duplicates
from tillstar.llm.quality import drop_low_quality, fit_quality_model
from tillstar.llm.queries import (
    MIN_QUALITY,
    SHARDS,
    SOURCE_WEIGHTS,
    read_table,
    read_training_labels,
)
from tillstar.llm.sharding import shard_rows
from tillstar.sources.scratch import stored_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier and drop low-scoring documents. Keep all if there are no labels."""
    model = fit_quality_model(docs, read_training_labels(spark, sf_dir, "quality"))
    return drop_low_quality(docs, model, min_score=MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark").select("item_id", "text")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total input word count."""
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows, including duplicates, into shards with balanced row counts."""
    return shard_rows(docs, SHARDS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


@stored_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the ``documents`` table.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back by
    the next stage. Only the final output is retained.
    """
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in upstream_stages:
        docs = stored_result(stage)(spark, docs, sf_dir)
    return final_stage(spark, docs, sf_dir)
