"""Prediction of shipments that will miss their estimated date, from features known at ship time."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.models import logistic
from tillstar.plans.star import Star

FEATURES = {
    "days_left": "string(greatest(-1, least(datediff(estimated_date, ship_date), 6)))",
    "carrier": "string(carrier_no)",
    "warehouse": "string(warehouse_no)",
    "lane": "concat(warehouse_no, '>', customer_province)",
    "ship_month": "string(month(ship_date))",
    "ship_weekday": "string(weekday(ship_date))",
}


def build_shipment_features(star: Star) -> DataFrame:
    """Return each delivery with its ``FEATURES`` and ``is_late`` label (null until delivered)."""
    date_columns = ["ship_date", "delivery_date"]
    route_columns = ["carrier_no", "warehouse_no", "customer_province"]
    return star.deliveries(
        "delivery_code", *date_columns, "estimated_date", *route_columns
    ).selectExpr(
        "delivery_code",
        *date_columns,
        "delivery_date > estimated_date AS is_late",
        *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
    )


def train(shipments: DataFrame, cutoff: date, path: str) -> None:
    """Train on ``build_shipment_features`` rows delivered before ``cutoff`` and save the model."""
    logistic.train(
        shipments.where(F.col("delivery_date") < cutoff),
        list(FEATURES),
        "is_late",
        path,
    )


def score(shipments: DataFrame, path: str) -> DataFrame:
    """Predict ``late_probability`` for ``build_shipment_features`` rows using the saved model."""
    scored = logistic.score(shipments, list(FEATURES), path, "late_probability")
    return scored.select("delivery_code", "is_late", "late_probability")
