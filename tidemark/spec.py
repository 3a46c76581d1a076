"""Entity specs and fixed schemas.

One :class:`EntitySpec` per captured source table drives every layer: the topic it
arrives on, the record-key field that names the row, the typed row image, and
which attributes open a new dimension version when they change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)


@dataclass(frozen=True)
class Field:
    name: str
    dtype: T.DataType


@dataclass(frozen=True)
class EntitySpec:
    """How one source table appears in the change stream and the warehouse."""

    name: str                       # entity name, also the source table name
    key: str                        # warehouse id column, e.g. ``customer_id``
    fields: tuple[Field, ...]       # row-image attributes (without the id)
    tracked: tuple[str, ...] = ()   # attributes whose change opens a dimension version
    prefix: str = "shopdb"          # connector topic prefix
    schema: str = "public"          # source schema

    @property
    def topic(self) -> str:
        return f"{self.prefix}.{self.schema}.{self.name}"

    @property
    def attribute_names(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)


_TS = T.TimestampType()
_LONG = T.LongType()
_STR = T.StringType()

CUSTOMERS = EntitySpec(
    name="customers",
    key="customer_id",
    fields=(Field("email", _STR), Field("first_name", _STR), Field("last_name", _STR),
            Field("created_at", _TS), Field("updated_at", _TS)),
    tracked=("email", "first_name", "last_name"),
)

PRODUCTS = EntitySpec(
    name="products",
    key="product_id",
    fields=(Field("name", _STR), Field("category", _STR), Field("price", MONEY),
            Field("created_at", _TS), Field("updated_at", _TS)),
    tracked=("name", "category", "price"),
)

ORDERS = EntitySpec(
    name="orders",
    key="order_id",
    fields=(Field("customer_id", _LONG), Field("status", _STR), Field("total_amount", MONEY),
            Field("created_at", _TS), Field("updated_at", _TS)),
)

ORDER_ITEMS = EntitySpec(
    name="order_items",
    key="order_item_id",
    fields=(Field("order_id", _LONG), Field("product_id", _LONG),
            Field("quantity", T.IntegerType()), Field("unit_price", MONEY)),
)

PAYMENTS = EntitySpec(
    name="payments",
    key="payment_id",
    fields=(Field("order_id", _LONG), Field("payment_method", _STR), Field("status", _STR),
            Field("amount", MONEY), Field("created_at", _TS), Field("updated_at", _TS)),
)

SHOP_ENTITIES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS)
BY_NAME = {e.name: e for e in SHOP_ENTITIES}

# Allowed values of the source schema's check constraints.
ORDER_STATUSES = ("new", "paid", "processing", "shipped", "delivered", "cancelled")
PAYMENT_STATUSES = ("failed", "successful", "pending")
PAYMENT_METHODS = ("card", "cash", "bank_transfer")
OPS = ("r", "c", "u", "d")

# Wire record as read from the broker (Kafka source column names).
RECORD_SCHEMA = T.StructType([
    T.StructField("topic", _STR),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", _LONG),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", _TS),
])

# The raw change log: one row per record coordinate, first write wins.
RAW_FIELDS = [
    T.StructField("kafka_topic", _STR),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", _LONG),
    T.StructField("event_key", _STR),
    T.StructField("event_payload", _STR),
    T.StructField("op", _STR),
    T.StructField("is_tombstone", T.BooleanType()),
    T.StructField("source_db", _STR),
    T.StructField("source_schema", _STR),
    T.StructField("source_table", _STR),
    T.StructField("source_lsn", _LONG),
    T.StructField("source_tx_id", _LONG),
    T.StructField("source_ts", _TS),
    T.StructField("processed_ts", _TS),
]
DECODED_SCHEMA = T.StructType(RAW_FIELDS)
RAW_SCHEMA = T.StructType(RAW_FIELDS + [T.StructField("ingested_at", _TS)])
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]
COORDINATES = ["kafka_topic", "kafka_partition", "kafka_offset"]

# Saved consumer positions: next offset not yet confirmed, per group and partition.
POSITIONS_SCHEMA = T.StructType([
    T.StructField("group_id", _STR),
    T.StructField("topic", _STR),
    T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", _LONG),
    T.StructField("committed_at", _TS),
])
INGEST_GROUP = "shop-warehouse-ingest"

# Lineage columns carried from the raw log into staging and events.
LINEAGE = ["source_lsn", "source_tx_id", "source_ts", "kafka_topic", "kafka_partition", "kafka_offset"]
