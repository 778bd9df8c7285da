"""One-year monthly demand forecasts per category, using a linear trend and seasonal shares."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import month_label, month_key_to_year
from tillstar.plans.star import Star
from tillstar.sources.scratch import materialize_with_metrics

MONTHS = range(1, 13)
# A category's own seasonality outweighs the global seasonality once it has sold this many units.
_SEASON_PRIOR = 1000


def forecast_demand(star: Star, year: int) -> DataFrame:
    """Forecast each month of ``year`` from earlier sales, alongside actuals and a baseline.

    The baseline is the previous year's monthly average. The model is a least-squares fit over all
    months since the first sale, with one level per calendar month and a shared slope. A calendar
    month missing from the history gets the mean level, and the slope is zero until some calendar
    month has been observed twice.
    """
    sales = star.sales_per(["category", "month_key"], F.sum("quantity").alias("units"))
    # Age is the number of years before the forecast year.
    sales_with_age = sales.withColumns(
        {
            "age": year - month_key_to_year("month_key"),
            "month": F.col("month_key") % 100,
        }
    )
    monthly_sales, metrics = materialize_with_metrics(
        sales_with_age, months=F.expr("max(age * 12 - month + 1)")
    )
    num_months = max(metrics["months"] or 0, 1)
    # Observations per calendar month. A month observed n times covers ages 1 to n.
    month_counts = [(num_months + month - 1) // 12 for month in MONTHS]
    mean_ages = [(max(count, 1) + 1) / 2 for count in month_counts]

    centered_age = F.col("age") - F.get(F.lit(mean_ages), F.col("month") - 1)
    category_stats = monthly_sales.groupBy("category").agg(
        F.max("age").alias("oldest"),
        _sum_units_if("age > 0").alias("units"),
        F.sum(F.when(F.col("age") > 0, centered_age * F.col("units"))).alias(
            "aged_units"
        ),
        (_sum_units_if("age = 1") / 12).alias("baseline_units"),
        _monthly_means(month_counts).alias("own_levels"),
        F.array(
            *(_sum_units_if(f"age = 0 AND month = {month}") for month in MONTHS)
        ).alias("actual"),
    )
    category_months = category_stats.where("oldest > 0").select(
        "*", F.posexplode("actual").alias("index", "actual_units")
    )
    slope = F.col("aged_units") / (
        sum(count**3 - count for count in month_counts) / 12 or 1
    )
    annual_forecast = F.greatest(
        F.expr(_array_sum_sql("own_levels")) - slope * sum(mean_ages), F.lit(0.0)
    )
    return category_months.withColumn(
        "all_levels", monthly_sales.agg(_monthly_means(month_counts)).scalar()
    ).select(
        "category",
        month_label(F.col("index") + year * 100 + 1).alias("sale_month"),
        "actual_units",
        "baseline_units",
        (annual_forecast * _seasonal_share()).alias("forecast_units"),
    )


def _sum_units_if(condition: str) -> Column:
    return F.expr(f"sum(if({condition}, units, 0))")


def _monthly_means(month_counts: list[int]) -> Column:
    """Return the mean units per calendar month, given each month's number of observations."""
    overall_mean = _sum_units_if("age > 0") / sum(month_counts)
    means = (
        F.try_divide(_sum_units_if(f"age > 0 AND month = {month}"), F.lit(count))
        for month, count in zip(MONTHS, month_counts, strict=True)
    )
    return F.array(*(F.coalesce(mean, overall_mean) for mean in means))


def _array_sum_sql(array_column: str) -> str:
    return f"aggregate({array_column}, 0D, (total, level) -> total + level)"


def _seasonal_share() -> Column:
    """Return the month's share of a category's annual demand, shrunk towards the global share."""
    category_share, global_share = (
        f"{name}[index] / {_array_sum_sql(name)}"
        for name in ("own_levels", "all_levels")
    )
    return F.expr(
        f"(units * {category_share} + {_SEASON_PRIOR} * {global_share}) / (units + {_SEASON_PRIOR})"
    )
