"""Churn prediction: which existing customers will make no purchase in the coming year.

Training uses features as of one year before the cutoff and labels from the year that followed, so
no sales from the prediction period leak into the model.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.models import logistic
from tillstar.plans.star import Star

FEATURES = {
    "absence": "ln(1 + days_absent)",
    "years_absent": "days_absent / 365",
    "tenure": "ln(1 + days_known)",
    "frequency": "ln(visits)",
    "recent_frequency": "ln(1 + recent_visits)",
    # Expected number of visits since the last purchase, at the customer's historical rate.
    "missed_visits": "ln(1 + days_absent * visits / (days_known - days_absent + 180))",
}


def get_purchase_dates(star: Star) -> DataFrame:
    """Return the distinct ``customer_code`` and ``sale_date`` pairs of all sales."""
    return star.sales("customer_code", "sale_date").distinct()


def train(purchases: DataFrame, cutoff: date, path: str) -> None:
    """Train on the ``get_purchase_dates`` rows before ``cutoff`` and save the model."""
    past_purchases = purchases.where(F.col("sale_date") < cutoff)
    examples = _customer_stats_as_of(past_purchases, F.add_months(F.lit(cutoff), -12))
    logistic.train(examples, list(FEATURES), "churned", path)


def score(purchases: DataFrame, cutoff: date, path: str) -> DataFrame:
    """Predict ``churn_probability`` as of ``cutoff`` for each customer with an earlier purchase.

    ``churned`` is true if the customer has no row in ``purchases`` for the following year.
    """
    customers = _customer_stats_as_of(purchases, F.lit(cutoff))
    scored = logistic.score(customers, list(FEATURES), path, "churn_probability")
    return scored.select(
        "customer_code", "last_sale_date", "churned", "churn_probability"
    )


def _customer_stats_as_of(purchases: DataFrame, as_of: Column) -> DataFrame:
    sale_date = F.col("sale_date")
    past_sale_date = F.when(sale_date < as_of, sale_date)
    return (
        purchases.groupBy("customer_code")
        .agg(
            F.max(past_sale_date).alias("last_sale_date"),
            F.datediff(as_of, F.max(past_sale_date)).alias("days_absent"),
            F.datediff(as_of, F.min(past_sale_date)).alias("days_known"),
            F.count(past_sale_date).alias("visits"),
            F.count_if(past_sale_date >= F.add_months(as_of, -12)).alias(
                "recent_visits"
            ),
            (
                F.count_if((sale_date >= as_of) & (sale_date < F.add_months(as_of, 12)))
                == 0
            ).alias("churned"),
        )
        .where("visits > 0")
        .withColumns({name: F.expr(expr) for name, expr in FEATURES.items()})
    )
