"""Model tests on a holdout year."""

import random
from datetime import date

import numpy as np
import pytest

from tests.support import (
    customer,
    delivery,
    make_df,
    make_feeds,
    members,
    product,
    collect_sorted_rows,
    sale,
    collect_sorted_values,
)
from tillstar.models import churn, demand, late_delivery, segments
from tillstar.plans.star import FeedStar

HITS_SQL = """
WITH past AS (
    SELECT DISTINCT customer_code, product_code FROM star_sales WHERE year(sale_date) < 2025
),
tried AS (
    SELECT customer_code, product_code FROM star_sales SEMI JOIN past USING (customer_code)
    WHERE year(sale_date) = 2025 EXCEPT FROM past
),
popular AS (
    FROM (SELECT DISTINCT customer_code FROM tried)
    CROSS JOIN (SELECT product_code, count(*) AS buyers FROM past GROUP BY ALL)
    ANTI JOIN past USING (customer_code, product_code)
    QUALIFY row_number() OVER (PARTITION BY customer_code ORDER BY buyers DESC, product_code) <= 10
)
SELECT (SELECT count(DISTINCT customer_code) FROM tried NATURAL JOIN result),
    (SELECT count(DISTINCT customer_code) FROM tried NATURAL JOIN popular)
"""


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_churn_scores_ignore_holdout_year(spark, tmp_path):
    def train_and_score(model_name, purchases):
        history_df = make_df(spark, "customer_code int, sale_date date", purchases)
        cutoff = date(2025, 1, 1)
        churn.train(history_df, cutoff, str(tmp_path / model_name))
        scored_df = churn.score(history_df, cutoff, str(tmp_path / model_name))
        return dict(
            collect_sorted_rows(scored_df, "customer_code", "churn_probability")
        )

    train_rows = [
        (code, date(2021 + code % 3 + n, 1 + code, 1))
        for code in range(9)
        for n in range(2)
    ]
    holdout_rows = [(code, date(2025, 1, 1)) for code in range(0, 12, 2)]
    assert train_and_score("with", train_rows + holdout_rows) == pytest.approx(
        train_and_score("without", train_rows)
    )


def test_forecast_captures_trend_and_seasonality_and_ignores_holdout_year(spark):
    units = {"2023-01-05": 100_000, "2024-01-05": 200_000, "2025-01-05": 7}
    sales = [sale(day, quantity=str(quantity)) for day, quantity in units.items()]
    forecast_df = demand.forecast_demand(
        FeedStar(make_feeds(spark, **members(), sales=sales)), 2025
    )
    january, *other_months = collect_sorted_rows(
        forecast_df, "sale_month", "actual_units", "forecast_units"
    )
    assert january == ("2025-01", 7, pytest.approx(300_000, rel=1e-3))
    assert all(forecast_units < 1 for *_, forecast_units in other_months)


@pytest.mark.parametrize(("oldest", "expected"), [(100, 1200), (166, 1128)])
def test_forecast_uses_oldest_month_of_23_month_history(spark, oldest, expected):
    """With oldest=166, February's level is 133, the slope is -6, and the mean ages sum to 17.5."""
    days = [f"{2023 + month // 12}-{month % 12 + 1:02}-01" for month in range(1, 24)]
    sales = [sale(day, quantity=str(oldest if day == days[0] else 100)) for day in days]
    forecast_df = demand.forecast_demand(
        FeedStar(make_feeds(spark, **members(), sales=sales)), 2025
    )
    assert sum(collect_sorted_values(forecast_df, "forecast_units")) == pytest.approx(
        expected
    )


def test_forecast_falls_back_to_mean_for_months_without_history(spark):
    sales = [sale("2024-11-01", quantity="10"), sale("2024-12-01", quantity="30")]
    forecast_df = demand.forecast_demand(
        FeedStar(make_feeds(spark, **members(), sales=sales)), 2025
    )
    units = [
        row[1]
        for row in collect_sorted_rows(forecast_df, "sale_month", "forecast_units")
    ]
    assert units == pytest.approx([20] * 10 + [10, 30])


def test_late_delivery_scores_ignore_outcomes_after_cutoff(spark, tmp_path):
    def train_and_score(delivery_date):
        days = [f"2024-12-{day}" for day in range(21, 31)] + [delivery_date] * 2
        deliveries = [
            delivery(f"E{n}", 1, "2024-12-21", day) for n, day in enumerate(days)
        ]
        feeds = make_feeds(
            spark, **members(), sales=[sale("2024-12-20")], deliveries=deliveries
        )
        features_df = late_delivery.build_shipment_features(FeedStar(feeds))
        model_path = str(tmp_path / str(delivery_date))
        late_delivery.train(features_df, date(2025, 1, 1), model_path)
        return collect_sorted_values(
            late_delivery.score(features_df, model_path), "late_probability"
        )

    assert train_and_score("2025-01-09") == pytest.approx(train_and_score(None))


def test_saved_model_assigns_segments_to_new_customers(spark, tmp_path):
    schema = "recency_days int, purchase_days int, net int"
    model_path = str(tmp_path / "segments.json")
    segments.train(
        make_df(spark, schema, [(0, 1, 900), (0, 1, 900), (700, 1, 5)]), model_path
    )
    assert collect_sorted_values(
        segments.assign(make_df(spark, schema, [(2, 9, 800)]), model_path), "segment"
    ) == [0]
