"""Intake of the published CSV files into typed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.text import title_label
from quayside.operators.joins import join_to_unique
from quayside.operators.rfm import deduplicate
from quayside.plans.outputs import write_tables
from quayside.sources.csv import read_csv_tables, read_records
from quayside.sources.tables import SCHEMAS

KEPT, ASIDE = "kept", "aside"


def shipping_extract_ingest(spark: SparkSession, source: str, output: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Read the shipping extract from CSV, keep every complete record, typed, and set broken ones aside.

    One pass over the files writes both, as the partitions ``kept`` and ``aside`` of the
    table ``records``, and counts them.  ``quarantine`` and ``intake_report`` hold the
    text of the broken records and the numbers of records read, kept and set aside.
    Returns the kept rows with the extract's columns.
    """
    schema = SCHEMAS["shipment_lines"]
    rows = read_records(spark, source, schema, encoding, broken="record")
    complete = F.col("record").isNull()
    figures = write_tables(
        {"records": rows.withColumn("set", F.when(complete, KEPT).otherwise(ASIDE))},
        output,
        partition_by={"records": ["set"]},
        measure={"records": {"records_read": F.count(F.lit(1)), "records_kept": F.count_if(F.col("set") == KEPT), "records_aside": F.count_if(F.col("set") == ASIDE)}},
    )["records"]
    written = spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schema)}, record string, set string").parquet(f"{output}/records")
    report = spark.createDataFrame([tuple(figures.values())], ", ".join(f"{name} long" for name in figures))
    write_tables({"quarantine": written.filter(F.col("set") == ASIDE).select("record"), "intake_report": report}, output)
    return written.filter(F.col("set") == KEPT).select(*schema.fieldNames())


def shop_files_ingest(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Find and type the shop's CSV tables and write them as one wide table of order lines.

    Every line keeps its row and gets its order, the order's account and its product's
    category, null where there is none.  Exact repeated orders become one.  After that a
    repeated order, account or product id stops the job before it commits any row.
    """
    names = ("web_orders", "web_order_lines", "web_products", "web_accounts")
    tables = read_csv_tables(spark, source, {name: SCHEMAS[name] for name in names})
    products = tables["web_products"].select("product_id", title_label("category").alias("category_normalized"))
    wide = join_to_unique(tables["web_order_lines"], deduplicate(tables["web_orders"]), "order_id", "web_orders")
    wide = join_to_unique(wide, products, "product_id", "web_products")
    wide = join_to_unique(wide, tables["web_accounts"], "customer_id", "web_accounts")
    write_tables({"wide_order_lines": wide}, output)
    return spark.read.parquet(f"{output}/wide_order_lines")
