"""Schemas of the eight source tables and the bundle the analyses take."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORDERS = _schema(
    ("order_id", S), ("customer_id", S), ("order_status", S),
    ("order_purchase_timestamp", TS), ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)
CUSTOMERS = _schema(
    ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", L),
    ("customer_city", S), ("customer_state", S),
)
ORDER_ITEMS = _schema(
    ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
    ("shipping_limit_date", TS), ("price", D), ("freight_value", D),
)
PAYMENTS = _schema(
    ("order_id", S), ("payment_sequential", L), ("payment_type", S),
    ("payment_installments", L), ("payment_value", D),
)
REVIEWS = _schema(
    ("review_id", S), ("order_id", S), ("review_score", L), ("review_comment_title", S),
    ("review_comment_message", S), ("review_creation_date", TS), ("review_answer_timestamp", TS),
)
PRODUCTS = _schema(
    ("product_id", S), ("product_category_name", S), ("product_name_length", L),
    ("product_description_length", L), ("product_photos_qty", L), ("product_weight_g", L),
    ("product_length_cm", L), ("product_height_cm", L), ("product_width_cm", L),
)
SELLERS = _schema(
    ("seller_id", S), ("seller_zip_code_prefix", L), ("seller_city", S), ("seller_state", S),
)
CATEGORY_TRANSLATION = _schema(
    ("product_category_name", S), ("product_category_name_english", S),
)
LANDING_LINES = _schema(("file_name", S), ("line_number", L), ("line", S))

# Stored table name -> declared schema, in load order.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": ORDERS,
    "customers": CUSTOMERS,
    "order_items": ORDER_ITEMS,
    "payments": PAYMENTS,
    "reviews": REVIEWS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "category_translation": CATEGORY_TRANSLATION,
}

# Columns that identify a row of each table (used by audits).
KEY_COLUMNS: dict[str, list[str]] = {
    "shop_orders": ["order_id"],
    "customers": ["customer_id"],
    "order_items": ["order_id", "order_item_id"],
    "payments": ["order_id", "payment_sequential"],
    "reviews": ["review_id", "order_id"],
    "products": ["product_id"],
    "sellers": ["seller_id"],
    "category_translation": ["product_category_name"],
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    cols: list[Column] = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one stored Parquet table ``{path}/{name}.parquet`` with its declared schema.

    Giving the reader the schema spares it from opening file footers to infer one,
    which on a table of many thousand files is a job of its own.
    """
    schema = TABLE_SCHEMAS.get(name, LANDING_LINES if name == "landing_lines" else None)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{path.rstrip('/')}/{name}.parquet")


class _Table:
    """Attribute that resolves a table the first time it is read."""

    def __set_name__(self, owner, name: str) -> None:
        self.name = name

    def __get__(self, obj, owner=None):
        if obj is None:
            return self
        return obj._resolve(self.name)


class Tables:
    """The eight source tables as lazy DataFrames.

    Each table is given as a DataFrame or as a function returning one. A function
    runs the first time its table is used, so an analysis lists files and reads
    Parquet footers only for the tables it touches.
    """

    FIELDS = ("orders", "customers", "order_items", "payments", "reviews", "products", "sellers",
              "category_translation")
    STORED_NAMES = ("shop_orders", "customers", "order_items", "payments", "reviews", "products",
                    "sellers", "category_translation")

    orders = _Table()
    customers = _Table()
    order_items = _Table()
    payments = _Table()
    reviews = _Table()
    products = _Table()
    sellers = _Table()
    category_translation = _Table()

    def __init__(self, orders, customers, order_items, payments, reviews, products, sellers,
                 category_translation) -> None:
        self._sources = dict(zip(self.FIELDS, (orders, customers, order_items, payments, reviews,
                                               products, sellers, category_translation)))
        self._frames: dict[str, DataFrame] = {}

    def _resolve(self, field: str) -> DataFrame:
        if field not in self._frames:
            source = self._sources[field]
            self._frames[field] = source if isinstance(source, DataFrame) else source()
        return self._frames[field]

    def by_name(self) -> dict[str, DataFrame]:
        """Tables keyed by their stored names."""
        return {stored: self._resolve(field) for stored, field in zip(self.STORED_NAMES, self.FIELDS)}


def tables_from(frames: dict[str, DataFrame]) -> Tables:
    """Bundle DataFrames keyed by stored table name, conforming each to its schema."""
    c = {name: conform(frames[name], schema) for name, schema in TABLE_SCHEMAS.items()}
    return Tables(c["shop_orders"], c["customers"], c["order_items"], c["payments"],
                  c["reviews"], c["products"], c["sellers"], c["category_translation"])


def load_tables(spark: SparkSession, path: str) -> Tables:
    """The eight tables stored as Parquet under ``path``, each read on first use."""
    def reader(name: str):
        return lambda: read_table(spark, path, name)

    return Tables(*[reader(name) for name in TABLE_SCHEMAS])
