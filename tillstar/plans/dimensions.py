"""Definitions of the six dimensions and their shared SCD Type 1 upsert."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.parsing import parse_int
from tillstar.operators.cleansing import add_defaults
from tillstar.operators.grouping import last_per_key
from tillstar.operators.joins import UNKNOWN_MEMBER, any_differs
from tillstar.operators.ordering import assign_keys
from tillstar.plans import cleansers
from tillstar.plans.cleansers import Cleanser
from tillstar.sources import tables
from tillstar.sources.feeds import FEED_ORDER
from tillstar.sources.warehouse import Table

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
UNTOUCHED = "untouched"
MEMBERS_PER_PARTITION = 2**20


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension table and the cleanser that supplies its members.

    Deliveries join to three dimensions on an integer key, named by ``number``, so that ``01``
    matches ``1``. These dimensions also contain the unknown member, used for unmatched deliveries.
    """

    table: Table
    cleanser: Cleanser
    number: str | None = None
    skips_unchanged: bool = False

    @property
    def name(self) -> str:
        """The entity name, such as ``customer``."""
        return self.table.name.removeprefix("dim_")

    @property
    def key(self) -> str:
        """The surrogate key column."""
        return self.table.key

    @property
    def code(self) -> str:
        """The natural key column."""
        return self.cleanser.code

    @property
    def attributes(self) -> list[str]:
        """The columns that a load overwrites."""
        shared_columns = (
            column
            for column in self.cleanser.table.columns
            if column in self.table.columns
        )
        return [
            column
            for column in shared_columns
            if column not in (self.code, *FEED_ORDER, "run_id")
        ]


STATUS = Dimension(
    tables.DIM_STATUS, cleansers.STATUS, "status_no", skips_unchanged=True
)
WAREHOUSE = Dimension(tables.DIM_WAREHOUSE, cleansers.WAREHOUSE, "warehouse_no")
CUSTOMER = Dimension(tables.DIM_CUSTOMER, cleansers.CUSTOMER)
PRODUCT = Dimension(tables.DIM_PRODUCT, cleansers.PRODUCT)
STORE = Dimension(tables.DIM_STORE, cleansers.STORE)
CARRIER = Dimension(tables.DIM_CARRIER, cleansers.CARRIER, "carrier_no")

DIMENSIONS = (STATUS, WAREHOUSE, CUSTOMER, PRODUCT, STORE, CARRIER)
# Smallest first, so that likely broadcast joins run before shuffle joins.
SALE_DIMENSIONS = (STORE, PRODUCT, CUSTOMER)
# Maps each dimension to the clean delivery column that references it.
DELIVERY_DIMENSIONS = {
    CARRIER: "carrier_code",
    WAREHOUSE: "warehouse_code",
    STATUS: "status_code",
}


def current_members(cleaned: DataFrame, code: str, *attributes: str) -> DataFrame:
    """Return the latest cleaned row per code, with its feed order columns and ``attributes``."""
    return last_per_key(
        cleaned.selectExpr(code, *FEED_ORDER, *attributes), [code], FEED_ORDER
    )


def code_number(dimension: Dimension) -> Column:
    """Parse the natural key as an integer, returning null if parsing fails."""
    return parse_int(F.expr(f"string({dimension.code})"))


def members_by_number(
    dimension: Dimension, members: DataFrame, *columns: str
) -> DataFrame:
    """Return one member per non-negative integer code, keeping the latest in feed order."""
    number_column = dimension.number
    numeric_members = members.withColumn(number_column, code_number(dimension)).where(
        f"{number_column} >= 0"
    )
    if not columns:
        return numeric_members.select(number_column).distinct()
    return current_members(numeric_members, number_column, *columns).drop(*FEED_ORDER)


def unknown_member(spark: SparkSession, dimension: Dimension, now: Column) -> DataFrame:
    """Build the unknown member row for failed lookups, with a null code and null attributes."""
    values = {dimension.key: UNKNOWN_MEMBER, "created_at": now, "updated_at": now}
    return add_defaults(dimension.table.null_row(spark), values)


def upsert(
    dimension: Dimension,
    stored: DataFrame,
    cleaned: DataFrame,
    *,
    run_id: int,
    now: Column,
    last_key: int,
    newer_only: bool = False,
) -> DataFrame:
    """Return the post-upsert dimension rows for the members in ``cleaned``.

    A code already in ``stored`` takes all attributes from its latest row, including nulls, and
    keeps its surrogate key and creation time. New codes get surrogate keys after ``last_key``.
    With ``newer_only``, a row that isn't later in feed order than the stored one is ignored.
    """
    code, key = dimension.code, dimension.key
    incoming = current_members(cleaned, code, *dimension.attributes)
    joined = incoming.join(stored.selectExpr(code, "struct(*) AS old"), code, "left")
    if newer_only:
        joined = joined.where(
            "old IS NULL OR (batch_no, row_no) > (old.batch_no, old.row_no)"
        )

    action = F.when(F.isnull(f"old.{key}"), INSERTED)
    if dimension.skips_unchanged:
        action = action.when(~any_differs(dimension.attributes, "old."), UNCHANGED)
    overwritten_columns = [*incoming.columns, "run_id", "last_action"]
    preserved_columns = [
        f"old.{column}"
        for column in dimension.table.columns
        if column not in overwritten_columns
    ]
    merged = add_defaults(
        joined, {"run_id": run_id, "last_action": action.otherwise(UPDATED)}
    )
    merged = merged.selectExpr(*overwritten_columns, *preserved_columns)

    with_keys = assign_keys(merged, "new_key", last_key, where=F.isnull(key))
    preserved_updated_at = F.expr(f"if(last_action = '{UNCHANGED}', updated_at, NULL)")
    upserted = with_keys.withColumns(
        {
            key: F.coalesce(key, "new_key"),
            "created_at": F.coalesce("created_at", now),
            "updated_at": F.coalesce(preserved_updated_at, now),
        }
    )
    if dimension.table.partition:
        partition_value = F.expr(f"int({key} div {MEMBERS_PER_PARTITION})")
        upserted = upserted.withColumn(dimension.table.partition, partition_value)
    return upserted.drop("new_key")


def upsert_action(run_id: int) -> Column:
    """Return the upsert action that the latest run, ``run_id``, applied to a stored member."""
    return F.expr(f"if(run_id = {run_id}, last_action, '{UNTOUCHED}')")
