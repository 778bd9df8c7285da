"""Star schema access for reports and models: sales and deliveries with the requested attributes.

``StoredStar`` reads a loaded warehouse. ``FeedStar`` derives the rows that one load would store
directly from raw feeds, without loading them. Both limit joins and columns to what is needed::

    star.sales("sale_date", "category", "net")
    star.deliveries("carrier_no", "ship_date", "customer_province")
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import date_key_to_date, month_key, date_key_to_month_key
from tillstar.functions.money import net_amount
from tillstar.functions.parsing import parse_int
from tillstar.operators.calendar import in_calendar
from tillstar.operators.cleansing import add_estimated_date
from tillstar.operators.grouping import first_per_key
from tillstar.operators.joins import UNKNOWN_MEMBER, lookup, lookup_or_unknown
from tillstar.plans.cleansers import clean_deliveries, clean_sales
from tillstar.plans.dimensions import (
    CARRIER,
    CUSTOMER,
    DELIVERY_DIMENSIONS,
    PRODUCT,
    SALE_DIMENSIONS,
    STATUS,
    STORE,
    WAREHOUSE,
    Dimension,
    code_number,
    current_members,
    members_by_number,
)
from tillstar.sources.feeds import DELIVERIES, FEED_ORDER, SALES, Feeds
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import FACT_DELIVERIES, FACT_SALES
from tillstar.sources.warehouse import Warehouse

SALE_COLUMNS = (
    "source_seq",
    "batch_no",
    "sale_date",
    "month_key",
    "product_code",
    "customer_code",
    "store_code",
    "quantity",
    "unit_price",
    "net",
    "vat_amount",
)
DELIVERY_COLUMNS = (
    "delivery_code",
    "ship_date",
    "delivery_date",
    "estimated_date",
    "carrier_no",
    "warehouse_no",
    "status_no",
)
# Available attributes, keyed by aliases that are unique across dimensions.
DIMENSION_ATTRIBUTES = {
    PRODUCT: {
        "product_description": "description",
        "category": "category",
        "brand": "brand",
        "cost_price": "cost_price",
        "list_price": "list_price",
    },
    CUSTOMER: {
        "customer_name": "customer_name",
        "phone": "phone",
        "email": "email",
        "customer_locality": "locality",
        "customer_province": "province",
    },
    STORE: {
        "store_description": "description",
        "store_type": "store_type",
        "store_locality": "locality",
        "store_province": "province",
    },
    CARRIER: {"carrier_name": "carrier_name"},
    WAREHOUSE: {"warehouse_name": "warehouse_name", "warehouse_province": "province"},
    STATUS: {
        "status_description": "description",
        "status_type": "status_type",
        "sequence_no": "sequence_no",
    },
}

_DELIVERY_DATES = ("sale_date", "ship_date", "delivery_date")


class Star(ABC):
    """Read interface for sales, deliveries and dimension members, using natural keys and dates."""

    def sales(self, *columns: str) -> DataFrame:
        """Return one row per sale, with the requested ``SALE_COLUMNS`` and dimension attributes."""
        return self._joined(self._sale_rows(), SALE_DIMENSIONS, columns).selectExpr(
            *columns
        )

    def sales_per(self, keys: Sequence[str], *measures: Column) -> DataFrame:
        """Group sales by ``keys`` and aggregate ``measures`` over the sale dates and amounts.

        A dimension whose code is among the keys is joined after the aggregation, so skewed keys
        are pre-aggregated before any shuffle.
        """
        post_agg_dims = [
            dimension for dimension in SALE_DIMENSIONS if dimension.code in keys
        ]
        pre_agg_dims = [
            dimension for dimension in SALE_DIMENSIONS if dimension not in post_agg_dims
        ]
        deferred = {
            name
            for dimension in post_agg_dims
            for name in (dimension.code, *DIMENSION_ATTRIBUTES[dimension])
        }
        group_keys = [
            *map(self._link, post_agg_dims),
            *(key for key in keys if key not in deferred),
        ]
        aggregated = (
            self._joined(self._sale_rows(), pre_agg_dims, keys)
            .groupBy(*group_keys)
            .agg(*measures)
        )
        # After aggregation, a join key can only be skewed if grouped with another dimension's key.
        enriched = self._joined(
            aggregated,
            post_agg_dims,
            keys,
            lookup if len(post_agg_dims) > 1 else DataFrame.join,
        )
        return enriched.selectExpr(*keys, *aggregated.columns[len(group_keys) :])

    def keep_sales(self, *columns: str) -> "Star":
        """Return an equivalent star optimized for repeated reads of the given sale columns."""
        return self

    @abstractmethod
    def deliveries(self, *columns: str) -> DataFrame:
        """Return one row per delivery, with the requested ``DELIVERY_COLUMNS`` and sale columns."""

    @abstractmethod
    def members(self, dimension: Dimension, *attributes: str) -> DataFrame:
        """Return one row per member, with its natural key and the requested ``attributes``.

        The key column is ``dimension.number`` if set, otherwise ``dimension.code``.
        """

    @abstractmethod
    def _sale_rows(self) -> DataFrame:
        """Return the sales before any dimension is joined."""

    @abstractmethod
    def _link(self, dimension: Dimension) -> str:
        """Return the join key between ``_sale_rows`` and the dimension."""

    @abstractmethod
    def _parents(
        self, dimension: Dimension, columns: Sequence[str]
    ) -> DataFrame | None:
        """Return the dimension's join key and requested columns, or None if no join is needed."""

    def _joined(
        self,
        rows: DataFrame,
        dimensions: Sequence[Dimension],
        columns: Sequence[str],
        join: Callable[[DataFrame, DataFrame, str, str], DataFrame] = lookup,
    ) -> DataFrame:
        for dimension in sorted(
            dimensions, key=lambda dimension: _join_priority(dimension, columns)
        ):
            if (members := self._parents(dimension, columns)) is not None:
                rows = join(rows, members, self._link(dimension), "inner")
        return rows


class FeedStar(Star):
    """The star schema that one load of ``feeds`` into an empty warehouse would produce."""

    def __init__(self, feeds: Feeds) -> None:
        self.feeds = feeds
        self._kept_sales: DataFrame | None = None

    @classmethod
    def from_extracts(cls, spark: SparkSession, folder: str) -> "FeedStar":
        """Build a star from all rows in a folder of Parquet extracts."""
        return cls(Feeds.from_extracts(spark, folder))

    def keep_sales(self, *columns: str) -> Star:
        materialized_star = FeedStar(self.feeds)
        materialized_star._kept_sales = materialize(
            self.sales(*_deduplicate_columns("source_seq", "sale_date", *columns))
        )
        return materialized_star

    def sales(self, *columns: str) -> DataFrame:
        if self._kept_sales is not None and set(columns) <= set(
            self._kept_sales.columns
        ):
            return self._kept_sales.selectExpr(*columns)
        return super().sales(*columns)

    def valid_sales(self) -> DataFrame:
        """Return all valid sales, including orphans, with a match flag per dimension.

        The flags are ``has_date``, ``has_product`` and so on. ``in_star`` is true if all four are.
        """
        rows = clean_sales(self.feeds[SALES]).withColumn(
            "has_date", in_calendar("sale_date")
        )
        for dimension in SALE_DIMENSIONS:
            members = self.members(dimension).selectExpr(
                "*", f"true AS has_{dimension.name}"
            )
            rows = lookup(rows, members, dimension.code)
        flags = [
            "has_date",
            *(f"has_{dimension.name}" for dimension in SALE_DIMENSIONS),
        ]
        return rows.fillna(False, flags).withColumn(
            "in_star", F.expr(" AND ".join(flags))
        )

    def deliveries(self, *columns: str) -> DataFrame:
        sale_columns = [column for column in columns if column not in DELIVERY_COLUMNS]
        sales = self.sales(
            *_deduplicate_columns("source_seq", "sale_date", *sale_columns)
        )
        linked = lookup(self._reports(), sales, "source_seq", "inner")
        order_columns = ["report_batch", "row_no"]
        required_columns = _deduplicate_columns(
            "delivery_code", *order_columns, *columns
        )
        reports = add_estimated_date(linked, "sale_date").selectExpr(*required_columns)
        rows = first_per_key(reports, ["delivery_code"], order_columns)
        for dimension in DELIVERY_DIMENSIONS:
            if (number_column := dimension.number) in columns:
                number_lookup = self.members(dimension).selectExpr(
                    f"{number_column} AS cited", number_column
                )
                rows = rows.withColumnRenamed(number_column, "cited")
                rows = lookup_or_unknown(
                    rows, number_lookup, "cited", number_column
                ).drop("cited")
        return rows.selectExpr(*columns)

    def members(self, dimension: Dimension, *attributes: str) -> DataFrame:
        cleaned = dimension.cleanser.clean(self.feeds[dimension.cleanser.feed])
        rows = _select_attributes(dimension, cleaned, attributes, *FEED_ORDER)
        if dimension.number:
            return members_by_number(dimension, rows, *attributes)
        if not attributes:
            return rows.select(dimension.code).distinct()
        return current_members(rows, dimension.code, *attributes).drop(*FEED_ORDER)

    def _sale_rows(self) -> DataFrame:
        rows = clean_sales(self.feeds[SALES]).where(in_calendar("sale_date"))
        return rows.withColumn("month_key", month_key("sale_date"))

    def _link(self, dimension: Dimension) -> str:
        return dimension.code

    def _parents(
        self, dimension: Dimension, columns: Sequence[str]
    ) -> DataFrame | None:
        return self.members(dimension, *_requested_attributes(dimension, columns))

    def _reports(self) -> DataFrame:
        """Return valid delivery reports shipped within the calendar range, with integer codes."""
        shipped = clean_deliveries(self.feeds[DELIVERIES]).where(
            in_calendar("ship_date")
        )
        return shipped.select(
            "delivery_code",
            "row_no",
            F.expr("batch_no AS report_batch"),
            F.expr("sale_ref AS source_seq"),
            "ship_date",
            F.when(in_calendar("delivery_date"), F.col("delivery_date")).alias(
                "delivery_date"
            ),
            *(
                parse_int(code).alias(d.number)
                for d, code in DELIVERY_DIMENSIONS.items()
            ),
        )


class StoredStar(Star):
    """A snapshot of a warehouse's published star schema, taken when this object is created.

    Any other fact table column, such as ``sale_id`` or ``run_id``, can also be requested.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.tables = warehouse.snapshot()

    def deliveries(self, *columns: str) -> DataFrame:
        dates = {
            column: date_key_to_date(f"{column}_key") for column in _DELIVERY_DATES
        }
        sale_month = {"month_key": date_key_to_month_key("sale_date_key")}
        rows = self.tables.read(FACT_DELIVERIES).withColumns(dates | sale_month)
        for dimension in DELIVERY_DIMENSIONS:
            if dimension.number in columns:
                number_expr = F.coalesce(code_number(dimension), F.lit(UNKNOWN_MEMBER))
                members = self.tables.read(dimension.table)
                number_lookup = members.select(
                    dimension.key, number_expr.alias(dimension.number)
                )
                rows = lookup(rows, number_lookup, dimension.key, "inner")
        rows = self._joined(rows, [STORE, CUSTOMER], columns)
        if sale_columns := [column for column in columns if column not in rows.columns]:
            rows = lookup(
                rows, self.sales("sale_id", *sale_columns), "sale_id", "inner"
            )
        return rows.selectExpr(*columns)

    def members(self, dimension: Dimension, *attributes: str) -> DataFrame:
        rows = _select_attributes(
            dimension, self.tables.read(dimension.table), attributes, *FEED_ORDER
        )
        if dimension.number:
            return members_by_number(dimension, rows, *attributes)
        return rows.drop(*FEED_ORDER)

    def _sale_rows(self) -> DataFrame:
        derived_columns = {
            "sale_date": date_key_to_date("date_key"),
            "net": net_amount(),
        }
        return self.tables.read(FACT_SALES).withColumns(derived_columns)

    def _link(self, dimension: Dimension) -> str:
        return dimension.key

    def _parents(
        self, dimension: Dimension, columns: Sequence[str]
    ) -> DataFrame | None:
        attributes = _requested_attributes(dimension, columns)
        # Foreign keys were validated at load time, so skip dimensions with no requested columns.
        if not attributes and dimension.code not in columns:
            return None
        return _select_attributes(
            dimension, self.tables.read(dimension.table), attributes, dimension.key
        )


def _deduplicate_columns(*columns: str) -> list[str]:
    return list(dict.fromkeys(columns))


def _requested_attributes(dimension: Dimension, columns: Sequence[str]) -> list[str]:
    return [column for column in columns if column in DIMENSION_ATTRIBUTES[dimension]]


def _join_priority(dimension: Dimension, columns: Sequence[str]) -> int:
    """Return the sort key that determines join order.

    Filter-only joins run first. The small store dimension's attributes are added after all shuffles.
    """
    attributes = _requested_attributes(dimension, columns)
    if attributes and dimension is STORE:
        return 2
    return 1 if attributes or dimension.code in columns else 0


def _select_attributes(
    dimension: Dimension,
    members: DataFrame,
    attributes: Sequence[str],
    *extra_columns: str,
) -> DataFrame:
    aliased_columns = (
        f"{DIMENSION_ATTRIBUTES[dimension][alias]} AS {alias}" for alias in attributes
    )
    return members.selectExpr(dimension.code, *aliased_columns, *extra_columns)
