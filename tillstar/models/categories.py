"""Naive Bayes prediction of a product's category from its description and brand.

The model is a table of word-category weights applied with a join, so neither the vocabulary nor
the set of categories has to fit in memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import optional, upper_trimmed
from tillstar.operators.cleansing import add_defaults, require_fields
from tillstar.operators.grouping import first_per_key, union_all
from tillstar.operators.joins import lookup, new_rows
from tillstar.plans.dimensions import current_members
from tillstar.sources.scratch import materialize, materialize_with_metrics

# Smoothing pseudo-count per word, split by category size, so that rare words carry little weight.
_WORD_PRIOR = 12


def find_uncategorized(raw_products: DataFrame, labeled: DataFrame) -> DataFrame:
    """Return the latest row with a description per product code not in the cleaned ``labeled``."""
    valid_products = (
        require_fields(raw_products, ["product_code", "description"])
        .withColumn("product_code", upper_trimmed("product_code"))
        .withColumn("given_category", F.upper(optional("category")))
    )
    uncategorized = new_rows(valid_products, labeled, ["product_code"])
    return current_members(
        uncategorized, "product_code", "given_category", "description", "brand"
    )


def suggest_categories(labeled: DataFrame, products: DataFrame) -> DataFrame:
    """Train on the cleaned ``labeled`` rows and add ``predicted_category`` to ``products``."""
    category_sizes, metrics = materialize_with_metrics(
        labeled.groupBy("category").agg(F.count("*").alias("size")),
        products=F.sum("size"),
        largest=F.expr("min_by(category, (-size, category))"),
        largest_size=F.max("size"),
    )
    word_counts = (
        labeled.select("category", _explode_words()).groupBy("category", "word").count()
    )
    pseudo_count = _WORD_PRIOR * F.col("size") / metrics["products"]
    word_weights = lookup(word_counts, category_sizes, "category", "inner").select(
        "word",
        "category",
        "size",
        F.log1p(F.col("count") / pseudo_count).alias("weight"),
    )

    products = materialize(products)
    candidates = lookup(
        products.select("product_code", _explode_words()), word_weights, "word", "inner"
    )
    # Always include the majority class: no other category can score best without a matching word.
    majority_class = {
        "category": metrics["largest"],
        "size": metrics["largest_size"],
        "weight": 0.0,
    }
    candidates = union_all(
        [candidates, add_defaults(products.select("product_code"), majority_class)]
    )
    # Round so that floating-point summation order does not decide ties.
    scores = candidates.groupBy(
        "product_code", F.col("category").alias("predicted_category")
    ).agg(F.expr("round(-ln(max(size)) - sum(weight), 9) AS doubt"))
    predictions = first_per_key(scores, ["product_code"], ["doubt"]).drop("doubt")
    return products.join(predictions, "product_code")


def _explode_words() -> Column:
    """Explode the description into one row per distinct ``word``, plus a token for the brand."""
    words = F.regexp_extract_all(
        F.lower("description"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    brand = F.concat(F.lit("brand "), F.upper(optional("brand")))
    return F.explode(F.array_compact(F.array_union(words, F.array(brand)))).alias(
        "word"
    )
