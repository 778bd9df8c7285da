"""Customer reports: rankings, cohort retention, RFM scoring and entity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import month_label, months_between_keys
from tillstar.functions.money import MONEY_TOTAL, lines_and_net_aggs, total
from tillstar.operators.components import connected_components
from tillstar.operators.joins import changed_rows, lookup
from tillstar.operators.ordering import running_totals, top_rows
from tillstar.operators.series import explode_levels
from tillstar.operators.similarity import similar_pairs
from tillstar.plans.dimensions import CUSTOMER, current_members
from tillstar.plans.star import Star
from tillstar.sources.scratch import (
    materialize,
    materialize_with_metrics,
    stored_result,
)


def top_customers(star: Star, k: int = 100) -> DataFrame:
    """Return the top ``k`` customers by net sales, breaking ties by ascending customer code."""
    customer_totals = star.sales_per(
        ["customer_code", "customer_name", "customer_province"],
        *lines_and_net_aggs(),
        F.max("sale_date").alias("last_sale_date"),
    )
    return top_rows(customer_totals, [F.desc("net"), "customer_code"], k).selectExpr(
        "rank_no",
        "customer_code",
        "customer_name",
        "customer_province AS province",
        "lines",
        "net",
        "last_sale_date",
    )


def cohort_retention(star: Star) -> DataFrame:
    """Compute retention and net sales by first-purchase month and months since first purchase."""
    monthly_sales = star.sales_per(
        ["customer_code", "month_key"], total("net").alias("net")
    )
    # Partitions of both windows have one row per month, regardless of sales volume.
    cohort = F.min("month_key").over(Window.partitionBy("customer_code"))
    cohort_size = F.max("customers").over(Window.partitionBy("cohort"))
    return (
        monthly_sales.withColumn("cohort", cohort)
        .groupBy(
            "cohort", months_between_keys("cohort", "month_key").alias("months_since")
        )
        .agg(F.count("*").alias("customers"), total("net").alias("net"))
        .withColumn("cohort_size", cohort_size)
        .select(
            month_label("cohort").alias("cohort_month"),
            "months_since",
            "customers",
            "cohort_size",
            (F.col("customers") / F.col("cohort_size")).alias("retention"),
            "net",
        )
    )


def compute_rfm_metrics(star: Star) -> tuple[DataFrame, int]:
    """Return ``recency_days``, ``purchase_days`` and ``net`` per buyer, and the buyer count.

    Recency is relative to the latest sale date across all buyers.
    """
    buyers = star.sales_per(
        ["customer_code"],
        F.max("sale_date").alias("last_sale_date"),
        F.count_distinct("sale_date").alias("purchase_days"),
        total("net").alias("net"),
    )
    buyers, metrics = materialize_with_metrics(buyers, latest=F.max("last_sale_date"))
    recency = F.datediff(F.lit(metrics["latest"]), "last_sale_date").alias(
        "recency_days"
    )
    return (
        buyers.select("customer_code", recency, "purchase_days", "net"),
        metrics["rows"],
    )


@stored_result
def rfm_scores(star: Star, num_buckets: int = 5) -> DataFrame:
    """Score buyers on recency, frequency and monetary value by the share of buyers ranked lower."""
    rfm_metrics, buyer_count = compute_rfm_metrics(star)
    rank_exprs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("purchase_days"),
        "m_score": F.col("net"),
    }
    scored = rfm_metrics.withColumns(
        {name: expr.cast(MONEY_TOTAL) for name, expr in rank_exprs.items()}
    )
    # Rank distinct values so that ties get the same score and add no ranking work.
    value_counts = (
        scored.unpivot([], list(rank_exprs), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    ranked = running_totals(
        value_counts, ["merit"], {"up_to": F.col("count")}, ["score"]
    )
    bucket = F.expr(
        f"int(1 + {num_buckets} * (up_to - count) div {buyer_count})"
    ).alias("grade")
    score_lookup = materialize(ranked.select("score", "merit", bucket))
    for name in rank_exprs:
        metric_scores = score_lookup.where(F.col("score") == name).selectExpr(
            f"merit AS {name}", "grade"
        )
        joined = lookup(scored, metric_scores, name, "inner")
        scored = joined.drop(name).withColumnRenamed("grade", name)
    return scored.select(*rfm_metrics.columns, *rank_exprs)


def find_attribute_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """List the attribute values in ``old`` that loading cleaned customers ``new`` would change."""
    business_key = CUSTOMER.code
    attributes = CUSTOMER.attributes
    before, after = (
        current_members(df, business_key, *attributes) for df in (old, new)
    )
    comparisons = (
        F.expr(
            f"struct('{a}' AS attribute_name, old.{a} AS old_value, new.{a} AS new_value)"
        )
        for a in attributes
    )
    return (
        changed_rows(before, after, business_key, attributes)
        .select(business_key, F.inline(F.array(*comparisons)))
        .where(~F.equal_null("old_value", "new_value"))
    )


def similar_names(star: Star, max_edits: int = 2) -> DataFrame:
    """Find same-province customer pairs with names within ``max_edits`` edits, ignoring case."""
    customers = star.members(CUSTOMER, "customer_name", "customer_province").selectExpr(
        "customer_code", "customer_province AS province", "upper(customer_name) AS name"
    )
    pairs = similar_pairs(customers, "customer_code", "province", "name", max_edits)
    return pairs.withColumnsRenamed({"key_a": "code_a", "key_b": "code_b"})


@stored_result
def identity_clusters(star: Star, max_customers_per_contact: int = 20) -> DataFrame:
    """Cluster customers that are transitively connected by shared phone numbers or emails.

    Contacts shared by more than ``max_customers_per_contact`` customers are treated as
    placeholders and ignored.
    """
    customers = materialize(star.members(CUSTOMER, "phone", "email"))
    contact_keys = ["kind", "contact"]
    contact_expr = explode_levels({"phone": "phone", "email": "email"}, *contact_keys)
    contacts = customers.select("customer_code", contact_expr).where(
        "contact IS NOT NULL"
    )
    shared_contacts = (
        contacts.groupBy(*contact_keys)
        .agg(
            F.count("*").alias("holders"), F.min("customer_code").alias("first_holder")
        )
        .where(F.col("holders").between(2, max_customers_per_contact))
    )
    # Edges to each contact's lowest customer code give the same components as all-pairs edges.
    edges = lookup(contacts, shared_contacts, contact_keys, "inner").select(
        "customer_code", "first_holder"
    )
    components = connected_components(edges).toDF("customer_code", "cluster_code")
    sizes = components.groupBy("cluster_code").agg(F.count("*").alias("others"))
    assignments = customers.join(components, "customer_code", "left").select(
        "customer_code",
        F.coalesce("cluster_code", "customer_code").alias("cluster_code"),
    )
    return lookup(assignments, sizes, "cluster_code").select(
        "customer_code",
        "cluster_code",
        (F.zeroifnull("others") + 1).alias("cluster_size"),
    )
