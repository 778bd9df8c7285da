"""Dashboard sales and delivery measures for every slicer, in a single DataFrame."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import month_label, month_key_to_year
from tillstar.functions.money import sales_total_aggs, total
from tillstar.operators.series import explode_levels
from tillstar.plans.star import Star
from tillstar.reports.deliveries import flag_returned_deliveries

SLICERS = ("category", "brand", "store_type", "store_province")

_SLICE_COLUMNS = ["slicer", "slice"]
_SALE_MEASURES = {"customer_code", "quantity", "net", "vat_amount", "cost_price"}
_DELIVERY_DATES = {"ship_date", "delivery_date", "estimated_date"}


@dataclass(frozen=True)
class Filters:
    """Dashboard filters: an inclusive sale date range and allowed values for sales columns."""

    first_day: date | None = None
    last_day: date | None = None
    values: Mapping[str, Collection[str]] = field(default_factory=dict)

    def apply(self, df: DataFrame) -> DataFrame:
        """Return the rows that match all filters."""
        # The month_key predicates enable partition pruning on a stored star schema.
        if start_date := self.first_day:
            df = df.where(
                f"sale_date >= DATE '{start_date}' AND month_key >= {start_date:%Y%m}"
            )
        if end_date := self.last_day:
            df = df.where(
                f"sale_date <= DATE '{end_date}' AND month_key <= {end_date:%Y%m}"
            )
        for column, allowed_values in self.values.items():
            df = df.where(F.col(column).isin(list(allowed_values)))
        return df


def dashboard_measures(
    star: Star, filters: Filters | None = None, slicers: Sequence[str] = SLICERS
) -> DataFrame:
    """Return one row of measures for the grand total and each year, month and slicer value.

    Slicers and filters refer to string columns of ``star.sales``. Deliveries are filtered and
    grouped by the attributes of their sale.
    """
    filters = filters or Filters()
    shared_columns = {"sale_date", "month_key", *slicers, *filters.values}
    sales = filters.apply(star.sales(*sorted(shared_columns | _SALE_MEASURES)))
    deliveries = filters.apply(
        flag_returned_deliveries(star, *sorted(shared_columns | _DELIVERY_DATES))
    )
    labels = {
        "total": F.lit("all"),
        "year": month_key_to_year("month_key").cast("string"),
        "month": month_label("month_key"),
        **{slicer: F.col(slicer) for slicer in slicers},
    }

    def aggregate_by_slice(df: DataFrame, *aggs: Column) -> DataFrame:
        """Aggregate by month and by each slicer separately to keep the shuffle small."""
        values = F.array(F.col("month_key").cast("string"), *slicers)
        grain = ["place", "value"]
        totals = (
            df.select("*", F.posexplode(values).alias(*grain))
            .groupBy(*grain)
            .agg(*aggs)
        )
        month_column = {"month_key": F.expr("if(place = 0, int(value), NULL)")}
        keyed_totals = totals.withColumns(
            month_column | dict.fromkeys(slicers, F.col("value"))
        )
        # Year and grand total aren't slicers, so they get position 0 and roll up the monthly rows.
        position = F.array_position(
            F.lit(list(slicers)).cast("array<string>"), F.col("slicer")
        )
        sliced = keyed_totals.select(
            "*", explode_levels(labels, *_SLICE_COLUMNS)
        ).where(F.col("place") == position)
        measures = totals.columns[len(grain) :]
        return sliced.groupBy(*_SLICE_COLUMNS).agg(
            *(F.sum(name).alias(name) for name in measures)
        )

    sales_totals = aggregate_by_slice(
        sales, *sales_total_aggs(), total("quantity * cost_price").alias("cost")
    )
    delivery_totals = aggregate_by_slice(
        deliveries,
        F.expr("count(*) AS deliveries"),
        F.expr("count(delivery_date) AS dated"),
        F.expr("sum(datediff(delivery_date, ship_date)) AS transit_days"),
        F.expr("count_if(delivery_date <= estimated_date) AS on_time"),
        F.expr("count_if(returned) AS returned"),
    )
    joined = sales_totals.join(
        _count_distinct_customers(sales, labels), _SLICE_COLUMNS
    ).join(delivery_totals, _SLICE_COLUMNS, "left")
    return joined.selectExpr(
        *sales_totals.columns,
        "customers",
        "net + vat AS gross",
        "net - cost AS margin",
        "try_divide(double(net - cost), double(net)) AS margin_share",
        "double(net) / lines AS net_per_line",
        "coalesce(deliveries, 0) AS deliveries",
        "coalesce(dated, 0) AS dated",
        "try_divide(transit_days, dated) AS mean_transit_days",
        "try_divide(on_time, dated) AS on_time_share",
        "returned / deliveries AS returned_share",
    )


def _count_distinct_customers(
    sales: DataFrame, labels: Mapping[str, Column]
) -> DataFrame:
    """Count distinct customers per slice by first deduplicating each customer's slices."""
    slice_sets = {slicer: F.collect_set(label) for slicer, label in labels.items()}
    per_customer = sales.groupBy("customer_code").agg(
        F.array(*slice_sets.values()).alias("hit")
    )
    per_slicer = per_customer.select(F.posexplode("hit").alias("place", "slices"))
    slices = per_slicer.select(
        F.get(F.lit(list(slice_sets)), "place"), F.explode("slices")
    ).toDF(*_SLICE_COLUMNS)
    return slices.groupBy(*_SLICE_COLUMNS).agg(F.count("*").alias("customers"))
