"""Shipping extract: cleaning, order-grain collapse and delivery flags.

The extract has one row per order item with the order's fields repeated on every
item.  ``order_grain`` collapses it with a single shuffle on ``order_id`` that also
measures whether each order-level field really is constant per order; the same
aggregate feeds the order table, the grain audit and the late-flag gate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quayside.functions.dates import elapsed_hours, month_start, parse_export_timestamp
from quayside.functions.text import strip

TIMESTAMP_FIELDS = ("order_date", "shipping_date")

# Order-level fields of the extract and their names in the order table.
ORDER_FIELDS: tuple[tuple[str, str], ...] = (
    ("market", "market"),
    ("order_region", "region"),
    ("delivery_status", "delivery_status"),
    ("order_status", "order_status"),
    ("shipping_mode", "shipping_mode"),
    ("days_for_shipping_real", "actual_days"),
    ("days_for_shipment_scheduled", "scheduled_days"),
    ("late_delivery_risk", "late_delivery_risk"),
    ("order_date", "order_date"),
    ("shipping_date", "shipping_date"),
)

# Delivery labels.
ELIGIBLE_STATUSES = ("Advance shipping", "Shipping on time", "Late delivery")
LATE_STATUS = "Late delivery"
CANCELED_STATUS = "Shipping canceled"
COMPLETE_CLOSED = ("COMPLETE", "CLOSED")

# Item fields kept in the clean item table, in output order, with their new names.
CLEAN_ITEM_FIELDS: tuple[tuple[str, str], ...] = (
    ("order_item_id", "order_item_id"),
    ("order_id", "order_id"),
    ("order_date", "order_date"),
    ("market", "market"),
    ("order_region", "region"),
    ("delivery_status", "delivery_status"),
    ("shipping_mode", "shipping_mode"),
    ("order_item_cardprod_id", "product_id"),
    ("product_category_id", "product_category_id"),
    ("category_name", "product_category"),
    ("order_item_quantity", "quantity"),
    ("order_item_product_price", "unit_price"),
    ("order_item_discount", "discount_amount"),
    ("order_item_discount_rate", "discount_rate"),
    ("sales", "sales"),
    ("order_item_total", "item_total"),
    ("order_profit_per_order", "recorded_order_profit"),
)

ORDER_COLUMNS = (
    "order_id",
    "market",
    "region",
    "delivery_status",
    "order_status",
    "shipping_mode",
    "late_delivery_risk",
    "actual_days",
    "scheduled_days",
    "order_date",
    "shipping_date",
    "order_month",
    "order_year",
    "duration_gap_days",
    "shipment_elapsed_hours",
    "eligible",
    "is_late",
    "is_canceled",
    "complete_closed",
    "sensitivity_eligible",
    "sensitivity_late",
)


def trim_text(df: DataFrame) -> DataFrame:
    """Strip surrounding Unicode whitespace from every string column."""
    return df.select(
        *[
            strip(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def coerce_types(
    df: DataFrame,
    timestamps: dict[str, str] | None = None,
    numerics: dict[str, str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse text columns: ``timestamps`` maps a column to a datetime pattern,
    ``numerics`` to a Spark type name.

    Unparseable values become null, or, with ``strict``, fail the query (ANSI casts
    and ``to_timestamp_ntz`` raise on bad input).  The lenient timestamp path parses
    in the session time zone, so run it in UTC; ``parse_export_timestamp`` builds
    the value from its parts and never depends on the zone.
    """
    timestamps = timestamps or {}
    numerics = numerics or {}
    cols = []
    for name in df.columns:
        c = F.col(name)
        if name in timestamps:
            fmt = timestamps[name]
            if strict:
                c = F.to_timestamp_ntz(c, F.lit(fmt))
            else:
                c = F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz")
        elif name in numerics:
            c = c.cast(numerics[name]) if strict else c.try_cast(numerics[name])
        cols.append(c.alias(name))
    return df.select(*cols)


def clean_expressions(raw: DataFrame) -> dict[str, Column]:
    """Per column: trimmed text, parsed export timestamps, other values unchanged."""
    exprs = {}
    for f in raw.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            c = strip(c)
        if f.name in TIMESTAMP_FIELDS:
            c = parse_export_timestamp(c)
        exprs[f.name] = c
    return exprs


def clean_items(raw: DataFrame) -> DataFrame:
    """Trim every text value and parse the two export timestamps (bad text gives null)."""
    return raw.select(*[c.alias(name) for name, c in clean_expressions(raw).items()])


def _varies(c: Column) -> Column:
    """True when a group holds more than one value of ``c``, null counting as a value."""
    differs = F.coalesce(F.min(c) != F.max(c), F.lit(False))
    partly_null = (F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))
    return differs | partly_null


def order_grain(items: DataFrame) -> DataFrame:
    """One row per order_id: each order field's value plus a ``<field>__varies`` flag.

    When a field is constant per order, ``min`` is that value.  The flags are the
    grain audit; they cost nothing extra because they share the same aggregate.
    """
    aggs = [F.count(F.lit(1)).alias("item_rows")]
    for source, _ in ORDER_FIELDS:
        aggs.append(F.min(source).alias(source))
        aggs.append(_varies(F.col(source)).alias(f"{source}__varies"))
    return items.groupBy("order_id").agg(*aggs)


def derive_order_fields(grain: DataFrame) -> DataFrame:
    """Rename order fields and add period, gap, elapsed time and the delivery flags."""
    status = F.col("delivery_status")
    eligible = F.coalesce(status.isin(*ELIGIBLE_STATUSES), F.lit(False))
    is_late = F.coalesce(status == LATE_STATUS, F.lit(False))
    is_canceled = F.coalesce(status == CANCELED_STATUS, F.lit(False))
    complete_closed = F.coalesce(F.col("order_status").isin(*COMPLETE_CLOSED), F.lit(False))
    renamed = grain.select("order_id", *[F.col(s).alias(t) for s, t in ORDER_FIELDS])
    return renamed.select(
        "order_id",
        "market",
        "region",
        "delivery_status",
        "order_status",
        "shipping_mode",
        "late_delivery_risk",
        "actual_days",
        "scheduled_days",
        "order_date",
        "shipping_date",
        month_start("order_date").alias("order_month"),
        F.year("order_date").alias("order_year"),
        (F.col("actual_days") - F.col("scheduled_days")).alias("duration_gap_days"),
        elapsed_hours("order_date", "shipping_date").alias("shipment_elapsed_hours"),
        eligible.alias("eligible"),
        is_late.alias("is_late"),
        is_canceled.alias("is_canceled"),
        complete_closed.alias("complete_closed"),
        (eligible & complete_closed).alias("sensitivity_eligible"),
        (eligible & complete_closed & is_late).alias("sensitivity_late"),
    )


def shipment_orders(raw: DataFrame) -> DataFrame:
    """Raw extract to the clean order table (no gates; see ``validate_extract``)."""
    return derive_order_fields(order_grain(clean_items(raw)))


def clean_item_table(raw: DataFrame) -> DataFrame:
    """Seventeen retained item fields, renamed; personal fields never leave the scan."""
    trimmed = clean_items(raw.select(*[s for s, _ in CLEAN_ITEM_FIELDS]))
    return trimmed.select(*[F.col(s).alias(t) for s, t in CLEAN_ITEM_FIELDS])


def filter_orders(
    orders: DataFrame,
    markets: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
    modes: Sequence[str] | None = None,
    statuses: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    month_range: tuple[object, object] | None = None,
) -> DataFrame:
    """Interactive selection: membership tests ANDed with an inclusive month range.

    ``None`` means no filter on that field; an empty list selects nothing.
    """
    cond = F.lit(True)
    for column, values in (
        ("market", markets),
        ("region", regions),
        ("shipping_mode", modes),
        ("order_status", statuses),
        ("order_year", years),
    ):
        if values is not None:
            cond = cond & (F.col(column).isin(*values) if len(values) else F.lit(False))
    if month_range is not None:
        start, end = month_range
        if start is not None:
            cond = cond & (F.col("order_month") >= F.lit(start).cast("date"))
        if end is not None:
            cond = cond & (F.col("order_month") <= F.lit(end).cast("date"))
    return orders.filter(F.coalesce(cond, F.lit(False)))
