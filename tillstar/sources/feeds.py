"""Definitions of the retailer's raw feeds: fields, CSV headers and Parquet extracts.

Every row carries a ``batch_no`` and its position in the source. Together they define the *feed
order*, which is used to deduplicate rows with the same natural key. Batches up to 1 form the
*base* extract, and higher batch numbers are *later*, incremental batches.
"""

import dataclasses
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE_BATCH = 1


@dataclass(frozen=True, eq=False)
class Feed:
    """A source feed definition. ``headers`` maps each field to its CSV header, in file order."""

    name: str
    extract: str
    file_name: str
    source_table: str
    headers: Mapping[str, str]
    required: tuple[str, ...]
    dates: tuple[str, ...] = ()
    position: str = "row_no"

    @property
    def fields(self) -> list[str]:
        """The field names, in file order."""
        return list(self.headers)

    @property
    def extract_schema(self) -> str:
        """The DDL schema of the feed's Parquet extract."""
        fields = (
            f"{c} {'bigint' if c == 'sale_ref' else 'string'}" for c in self.headers
        )
        return ", ".join([f"{self.position} bigint", "batch_no int", *fields])


# File names, CSV headers and reject-log labels match those used by the source systems.
STATUSES = Feed(
    name="statuses",
    extract="status_feed",
    file_name="EstadoDelPedido",
    source_table="STG_EstadoDelPedido",
    headers={"status_code": "CodEstado", "description": "Descripcion_Estado"},
    required=("status_code", "description"),
)
WAREHOUSES = Feed(
    name="warehouses",
    extract="warehouse_feed",
    file_name="Almacenes",
    source_table="STG_Almacenes",
    headers={
        "warehouse_code": "CodAlmacen",
        "warehouse_name": "Nombre_Almacen",
        "location_text": "Ubicacion",
    },
    required=("warehouse_code", "warehouse_name"),
)
CUSTOMERS = Feed(
    name="customers",
    extract="customer_feed",
    file_name="Clientes",
    source_table="STG_Clientes",
    headers={
        "customer_code": "CodCliente",
        "customer_name": "RazonSocial",
        "phone": "Telefono",
        "email": "Mail",
        "address": "Direccion",
        "locality": "Localidad",
        "province": "Provincia",
        "postal_code": "CP",
    },
    required=("customer_code", "customer_name", "locality", "province"),
)
PRODUCTS = Feed(
    name="products",
    extract="product_feed",
    file_name="Productos",
    source_table="STG_Productos",
    headers={
        "product_code": "CodigoProducto",
        "description": "Descripcion",
        "category": "Categoria",
        "brand": "Marca",
        "cost_price": "PrecioCosto",
        "list_price": "PrecioVentaSugerido",
    },
    required=("product_code", "description", "category", "brand"),
)
STORES = Feed(
    name="stores",
    extract="store_feed",
    file_name="Tiendas",
    source_table="STG_Tiendas",
    headers={
        "store_code": "CodigoTienda",
        "description": "Descripcion",
        "address": "Direccion",
        "locality": "Localidad",
        "province": "Provincia",
        "postal_code": "CP",
        "store_type": "TipoTienda",
    },
    required=("store_code", "description", "locality", "province", "store_type"),
)
SALES = Feed(
    name="sales",
    extract="sales_feed",
    file_name="Ventas",
    source_table="STG_Ventas",
    headers={
        "sale_date": "FechaVenta",
        "product_code": "CodigoProducto",
        "product_name": "Producto",
        "quantity": "Cantidad",
        "unit_price": "PrecioVenta",
        "customer_code": "CodigoCliente",
        "customer_name": "Cliente",
        "store_code": "CodigoTienda",
        "store_name": "Tienda",
    },
    required=("product_code", "customer_code", "store_code"),
    dates=("sale_date",),
    position="source_seq",
)
SALES_ADD = dataclasses.replace(
    SALES, name="sales_add", file_name="Ventas_add", source_table="STG_Ventas_Add"
)
DELIVERIES = Feed(
    name="deliveries",
    extract="delivery_feed",
    file_name="Entregas",
    source_table="STG_Entregas",
    headers={
        "delivery_code": "CodEntrega",
        "sale_ref": "CodVenta",
        "carrier_code": "CodProveedor",
        "carrier_name": "Proveedor",
        "warehouse_code": "CodAlmacen",
        "warehouse_name": "Almacen",
        "status_code": "CodEstado",
        "status_name": "Estado",
        "ship_date": "Fecha_Envio",
        "delivery_date": "Fecha_Entrega",
    },
    required=("delivery_code", "carrier_code", "status_code"),
    dates=("ship_date", "delivery_date"),
)

FEEDS = (STATUSES, WAREHOUSES, CUSTOMERS, PRODUCTS, STORES, SALES, DELIVERIES)
# Additional sales are a separate feed in the CSV files and in staging.
CSV_FEEDS = (*FEEDS, SALES_ADD)
FEED_ORDER = ("batch_no", "row_no")


def is_base_batch() -> Column:
    """Return a predicate matching rows of the base extract."""
    return F.col("batch_no") <= BASE_BATCH


def read_extract(spark: SparkSession, extract_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's Parquet extract, such as ``<extract_dir>/sales_feed.parquet``."""
    return spark.read.schema(feed.extract_schema).parquet(
        f"{extract_dir}/{feed.extract}.parquet"
    )


class Feeds:
    """The raw DataFrames for one load, accessed as ``feeds[SALES]`` and loaded lazily."""

    def __init__(self, load_feed: Callable[[Feed], DataFrame]) -> None:
        self._open = cache(load_feed)

    @classmethod
    def from_extracts(cls, spark: SparkSession, extract_dir: str) -> "Feeds":
        """Create feeds backed by a directory of Parquet extracts."""
        return cls(lambda feed: read_extract(spark, extract_dir, feed))

    def __getitem__(self, feed: Feed) -> DataFrame:
        return self._open(feed)

    def where(self, condition: Column) -> "Feeds":
        """Filter every feed by ``condition``."""
        return Feeds(lambda feed: self[feed].where(condition))

    def base(self) -> "Feeds":
        """Filter every feed to the base extract."""
        return self.where(is_base_batch())

    def later(self) -> "Feeds":
        """Filter every feed to the incremental batches after the base extract."""
        return self.where(~is_base_batch())

    def batch(self, batch_no: int | None) -> "Feeds":
        """Filter every feed to a single batch."""
        return self.where(F.col("batch_no") == batch_no)

    def with_rows(self, target_feed: Feed, df: DataFrame) -> "Feeds":
        """Return a copy in which ``df`` replaces the rows of ``target_feed``."""
        return Feeds(lambda feed: df if feed is target_feed else self[feed])
