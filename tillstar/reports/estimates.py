"""Fast statistics on cleaned sales, using sketches and counts with map-side partial aggregation."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import month_key, month_label, month_key_to_year
from tillstar.functions.money import MONEY
from tillstar.operators.series import explode_levels

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
KEY_KINDS = ("product", "customer", "store")
# 2**14 registers give a standard error of 0.8% in at most 16 KiB.
_HLL_LG_CONFIG_K = 14
# KLL parameter k: the sketch retains about 3k values and is exact for up to k inputs.
_QUANTILE_SKETCH_SIZE = 2048


def build_buyer_sketches(sales: DataFrame, *keys: str) -> DataFrame:
    """Count ``lines`` and build a mergeable HLL sketch of ``buyers`` per month and ``keys``."""
    return sales.groupBy(month_key("sale_date").alias("month_key"), *keys).agg(
        F.count("*").alias("lines"),
        F.hll_sketch_agg("customer_code", _HLL_LG_CONFIG_K).alias("buyers"),
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per month, per year and overall.

    Only the output of ``build_buyer_sketches`` is needed.
    """
    periods = {
        "month": month_label("month_key"),
        "year": F.lpad(month_key_to_year("month_key"), 4, "0"),
        "total": F.lit("all"),
    }
    return (
        sketches.select(
            "lines", "buyers", explode_levels(periods, "period_level", "period_label")
        )
        .groupBy("period_level", "period_label")
        .agg(
            F.sum("lines").alias("lines"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers"),
        )
    )


def estimate_sale_value_quantiles(
    sales: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate quantiles of net sale amount per store, with a rank error of about 0.1%.

    The sketch stores integer cents, so each quantile is the exact net amount of an actual sale,
    with no precision loss for large values.
    """
    store_sketches = sales.groupBy("store_code").agg(
        F.count("*").alias("lines"),
        F.kll_sketch_agg_bigint(
            F.expr("bigint(net * 100)"), _QUANTILE_SKETCH_SIZE
        ).alias("cents"),
    )
    quantile_exprs = (
        f"cast(kll_sketch_get_quantile_bigint(cents, {probability}D) * 0.01 AS {MONEY}) AS {name}"
        for name, probability in quantiles.items()
    )
    return store_sketches.selectExpr("store_code", "lines", *quantile_exprs)


def find_heavy_hitters(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return line counts for products, customers and stores on at least ``min_share`` of lines.

    Partial counts are computed per task and shuffled by code, so no single task merges them all.
    """
    codes = explode_levels(
        {kind: f"{kind}_code" for kind in KEY_KINDS}, "key_kind", "code"
    )
    counts = (
        sales.select(codes).groupBy("key_kind", "code").agg(F.count("*").alias("lines"))
    )
    with_total = counts.withColumn("total_lines", sales.agg(F.count("*")).scalar())
    return with_total.where(
        F.col("lines") >= F.col("total_lines") * Decimal(str(min_share))
    )
