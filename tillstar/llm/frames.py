"""Helpers for caller-supplied DataFrames with arbitrary column names."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.sources.scratch import materialize_for_join, materialize_with_metrics


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(quoted_col(name).cast("string"), F.lit(""))


def estimate_key_bytes(name: str) -> Column:
    """Estimate the in-memory size, in bytes, of a join key of any type."""
    return F.octet_length(text_or_empty(name)) + 16


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}{suffix}") not in existing_names
    )


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with temporary columns."""
    return docs.select(
        quoted_col(id_column).alias("doc_id"), text_or_empty(text_column).alias("text")
    )


def filter_by_ids(
    df: DataFrame, id_column: str, ids: DataFrame, *, listed: bool
) -> DataFrame:
    """Semi-join ``df`` to the single-column DataFrame ``ids`` if ``listed``, otherwise anti-join.

    The join is null-safe. ``df`` is shuffled only if ``ids`` is too large to broadcast.
    """
    join_key = unique_column_name(df, "id")
    distinct_ids = materialize_for_join(
        ids.toDF(join_key).distinct(), estimate_key_bytes(join_key)
    )
    join_type = "left_semi" if listed else "left_anti"
    return df.join(
        distinct_ids, quoted_col(id_column).eqNullSafe(F.col(join_key)), join_type
    )


def sample_labelled_docs(
    texts: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for up to ``max_rows`` documents, sampled by hash.

    ``labels`` has two columns: an id and a 0/1 label. Null labels and labels without a matching
    document are ignored. Duplicate ids are collapsed to one row with the maximum label and text.
    """
    labels_by_doc = labels.toDF("doc_id", "label").dropna().groupBy("doc_id")
    deduped_labels = labels_by_doc.agg(F.max(F.col("label").cast("int")).alias("label"))
    matched, metrics = materialize_with_metrics(
        deduped_labels.join(texts, "doc_id", "left_semi")
    )
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**52)) / 2**52
    # Pre-filter so that the total input to the final sort stays on the order of max_rows.
    candidates = matched.where(sample_key * metrics["rows"] < 2 * max_rows + 100)
    sampled_labels = candidates.orderBy(sample_key, "doc_id").limit(max_rows)
    sampled_docs = texts.join(F.broadcast(sampled_labels), "doc_id")
    return sampled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
