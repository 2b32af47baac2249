"""Builders for small hand-made order tables used by the tests."""

import datetime as dt

from pyspark.sql import functions as F

from quayside.operators.shipping import derive_order_fields

ORDER_GRAIN_SCHEMA = (
    "order_id long, market string, order_region string, delivery_status string, order_status string, "
    "shipping_mode string, days_for_shipping_real int, days_for_shipment_scheduled int, late_delivery_risk int, "
    "order_date timestamp_ntz, shipping_date timestamp_ntz"
)


def orders_from_cells(spark, cells):
    """Orders from (market, mode, month, eligible, late, extra) cells.

    Each cell expands to ``eligible`` orders of which ``late`` are late; ``extra``
    holds optional overrides (region, order_status, gap).
    """
    frames = []
    next_id = 0
    for cell in cells:
        market, mode, month, eligible, late = cell[:5]
        extra = cell[5] if len(cell) > 5 else {}
        region = extra.get("region", "R1")
        status = extra.get("order_status", "COMPLETE")
        gap = extra.get("gap", None)
        base = spark.range(next_id, next_id + eligible)
        is_late = F.col("id") < next_id + late
        actual = F.lit(gap + 2) if gap is not None else F.when(is_late, F.lit(4)).otherwise(F.lit(2))
        frames.append(
            base.select(
                F.col("id").alias("order_id"),
                F.lit(market).alias("market"),
                F.lit(region).alias("order_region"),
                F.when(is_late, F.lit("Late delivery")).otherwise(F.lit("Shipping on time")).alias("delivery_status"),
                F.lit(status).alias("order_status"),
                F.lit(mode).alias("shipping_mode"),
                actual.cast("int").alias("days_for_shipping_real"),
                F.lit(2).cast("int").alias("days_for_shipment_scheduled"),
                is_late.cast("int").alias("late_delivery_risk"),
                F.lit(dt.datetime(month.year, month.month, 3, 10, 0)).cast("timestamp_ntz").alias("order_date"),
                F.lit(dt.datetime(month.year, month.month, 5, 10, 0)).cast("timestamp_ntz").alias("shipping_date"),
            )
        )
        next_id += eligible
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return derive_order_fields(out)
