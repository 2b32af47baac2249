"""Declared schemas and readers for the input tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a root folder.
``read_table`` compares the stored columns with the declared ones first: Parquet reads a
column that the files lack as nulls, so a changed export would give wrong results without
an error.  Reading stays lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()

# The shipping extract: 53 columns in the export's order, snake-cased headers.
SHIPMENT_LINES = _schema(
    ("type", S),
    ("days_for_shipping_real", I),
    ("days_for_shipment_scheduled", I),
    ("benefit_per_order", D),
    ("sales_per_customer", D),
    ("delivery_status", S),
    ("late_delivery_risk", I),
    ("category_id", L),
    ("category_name", S),
    ("customer_city", S),
    ("customer_country", S),
    ("customer_email", S),
    ("customer_fname", S),
    ("customer_id", L),
    ("customer_lname", S),
    ("customer_password", S),
    ("customer_segment", S),
    ("customer_state", S),
    ("customer_street", S),
    ("customer_zipcode", L),
    ("department_id", L),
    ("department_name", S),
    ("latitude", D),
    ("longitude", D),
    ("market", S),
    ("order_city", S),
    ("order_country", S),
    ("order_customer_id", L),
    ("order_date", S),
    ("order_id", L),
    ("order_item_cardprod_id", L),
    ("order_item_discount", D),
    ("order_item_discount_rate", D),
    ("order_item_id", L),
    ("order_item_product_price", D),
    ("order_item_profit_ratio", D),
    ("order_item_quantity", I),
    ("sales", D),
    ("order_item_total", D),
    ("order_profit_per_order", D),
    ("order_region", S),
    ("order_state", S),
    ("order_status", S),
    ("order_zipcode", L),
    ("product_card_id", L),
    ("product_category_id", L),
    ("product_description", S),
    ("product_image", S),
    ("product_name", S),
    ("product_price", D),
    ("product_status", I),
    ("shipping_date", S),
    ("shipping_mode", S),
)

WEB_ORDERS = _schema(
    ("order_id", L), ("customer_id", L), ("order_date", TimestampNTZType()), ("status", S)
)
WEB_ORDER_LINES = _schema(
    ("order_id", L),
    ("product_id", L),
    ("quantity", I),
    ("unit_price", DecimalType(12, 2)),
    ("discount_amount", DecimalType(12, 2)),
)
WEB_PRODUCTS = _schema(("product_id", L), ("category", S))
WEB_ACCOUNTS = _schema(
    ("customer_id", L), ("signup_date", TimestampNTZType()), ("acquisition_channel", S)
)
STORE_TRANSACTIONS = _schema(
    ("transaction_id", S),
    ("order_date", DateType()),
    ("region", S),
    ("salesperson", S),
    ("customer_type", S),
    ("category", S),
    ("product", S),
    ("quantity", I),
    ("unit_price", S),
    ("discount_rate", D),
    ("unit_cost", D),
)

SCHEMAS: dict[str, StructType] = {
    "shipment_lines": SHIPMENT_LINES,
    "web_orders": WEB_ORDERS,
    "web_order_lines": WEB_ORDER_LINES,
    "web_products": WEB_PRODUCTS,
    "web_accounts": WEB_ACCOUNTS,
    "store_transactions": STORE_TRANSACTIONS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


class SchemaChangedError(ValueError):
    """A stored table no longer has the columns it is declared with."""


def stored_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with the columns and types its files hold."""
    return spark.read.parquet(table_path(root, name))


def schema_changes(stored: StructType, name: str) -> list[str]:
    """What differs between the stored columns and the declared ones, regardless of order."""
    declared = {f.name: f.dataType.simpleString() for f in SCHEMAS[name]}
    found = {f.name: f.dataType.simpleString() for f in stored}
    changes = [f"missing {c}" for c in declared if c not in found]
    changes += [f"{c} is {found[c]}, not {t}" for c, t in declared.items() if c in found and found[c] != t]
    return changes + [f"added {c}" for c in found if c not in declared]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the declared columns of one input table.

    Raises ``SchemaChangedError`` when a declared column is missing or has another type;
    added columns are not read.
    """
    stored = stored_table(spark, root, name)
    changes = [c for c in schema_changes(stored.schema, name) if not c.startswith("added ")]
    if changes:
        raise SchemaChangedError(f"{table_path(root, name)}: {'; '.join(changes)}")
    return stored.select(*SCHEMAS[name].fieldNames())
