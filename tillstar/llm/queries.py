"""Predefined corpus queries, each with the signature ``(spark, data_dir)``.

The data directory contains these Parquet tables: ``documents`` (doc_id, text, source), ``labels``
(doc_id, quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding). The ``sql`` directory contains DuckDB reference queries for
verifying the exact results independently.
"""

from fractions import Fraction
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.decontamination import find_benchmark_overlap
from tillstar.llm.html_text import extract_main_text
from tillstar.llm.language_model import (
    partial_model_scores,
    finalize_model_scores,
    fit_context_model,
    unigram_scores,
)
from tillstar.llm.minhash import MinHash
from tillstar.llm.mixing import cyclic_weights, plan_copies
from tillstar.llm.near_duplicates import near_duplicate_classes
from tillstar.llm.quality import fit_quality_model, quality_score
from tillstar.llm.sharding import shard_rows
from tillstar.llm.top_k import quantize, top_inner_products
from tillstar.llm.toxicity import fit_toxicity_model, toxicity_score
from tillstar.llm.url_filter import classify_urls
from tillstar.sources.scratch import stored_result

SHARDS = 16
MIN_QUALITY = 0.3
SOURCE_WEIGHTS = [1, 2, 3]
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by row count, and add a checksum of each text.

    Null text is treated as empty, so its size is 1 and its checksum is 0.
    """
    sharded = shard_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    )
    return sharded.selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the training split and score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_training_labels(spark, data_dir, "quality"))
    return _build_predictions(docs, quality_score(model), MIN_QUALITY)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    benchmark = read_table(spark, data_dir, "benchmark").select("item_id", "text")
    return find_benchmark_overlap(
        read_table(spark, data_dir, "documents"), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(cast(items AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 85% shingle similarity and flag the one to keep in each cluster."""
    minhash = MinHash(threshold=Fraction(85, 100))
    clusters = near_duplicate_classes(read_table(spark, data_dir, "documents"), minhash)
    return clusters.selectExpr("*", "doc_id = component_id AS kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    mix_plan = plan_copies(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).select(
        "doc_id", "mix.*"
    )
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using ``URL_RULES``. URLs that match no rule are allowed."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.range(1, numPartitions=1).select(F.inline(rule_array))
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split and score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, read_training_labels(spark, data_dir, "toxic"))
    return _build_predictions(docs, toxicity_score(model), 0.5)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


@stored_result
def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a unigram model and a context model.

    Both models are fitted on the training split.
    """
    held_out = (_fold_id(7) == 2).alias("held_out")
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out, "text")
    train_docs = docs.where("held_out IS NOT TRUE")
    model = fit_context_model(train_docs)
    partial = unigram_scores(
        docs.withColumn("begun", partial_model_scores(model)), train_docs
    )
    scored = finalize_model_scores(partial, model, "begun")
    unigram_columns = ["n_tokens", "n_known", "train_tokens", "base_score"]
    return scored.select(
        "doc_id", "held_out", *unigram_columns, "score", "bits_per_byte"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 other vectors by quantized inner product for every 50th embedding id."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding"))
    )
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, 5)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Read ``doc_id`` and one label column from ``labels``, excluding the 20% holdout split."""
    return (
        read_table(spark, data_dir, "labels")
        .where(_fold_id(5) != 0)
        .select("doc_id", label)
    )


def read_expected_sql(name: str) -> str:
    """Read a DuckDB reference query from ``sql``. It expects views named after the tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _build_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", (_fold_id(5) == 0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
