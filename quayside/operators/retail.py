"""Retail profitability: cleaning a store's transaction sheet and profit measures.

Definitions: gross = quantity * unit price; discount = gross * rate; net = gross -
discount; cost = quantity * unit cost; profit = net - cost; margin = profit / net.
Margins of groups are ratios of sums, never means of row margins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import month_start
from quayside.functions.stats import ratio
from quayside.functions.text import collapse_spaces, title_label
from quayside.operators.quantiles import exact_percentiles

TEXT_FIELDS = ("region", "customer_type", "category", "product", "salesperson")
TITLE_FIELDS = ("region", "customer_type", "category")
UNKNOWN_SALESPERSON = "Unknown"
# A price written as a plain decimal number, such as 129.99.
PLAIN_NUMBER = r"^[0-9]+(\.[0-9]+)?$"
#: Any decimal number: signed, with a bare decimal point or an exponent.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,3})?$"

CLEAN_COLUMNS = (
    "transaction_id",
    "order_date",
    "order_month",
    "region",
    "salesperson",
    "salesperson_filled",
    "customer_type",
    "category",
    "product",
    "quantity",
    "unit_price",
    "discount_rate",
    "discount_filled",
    "unit_cost",
    "gross_sales",
    "discount_amount",
    "net_sales",
    "total_cost",
    "profit",
    "profit_margin",
)


def parse_price(text: Column) -> Column:
    """Price text to a number: spaces, a leading '$' and thousands commas removed."""
    compact = F.regexp_replace(text, r"(?U)\s+", "")
    bare = F.regexp_replace(F.regexp_replace(compact, r"^([+-]?)\$", "$1"), ",", "")
    return F.when(bare.rlike(NUMBER), bare.try_cast("double"))


def normalise(field: str) -> Column:
    c = F.col(field)
    return title_label(c) if field in TITLE_FIELDS else collapse_spaces(c)


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Remove exact repeats, normalise labels, parse prices, fill gaps, add measures.

    Audit columns (``_price_from_text``, ``_labels_changed``) travel along for the
    data-quality summary and are dropped by ``profit_table``.
    """
    unique = raw.distinct()
    filled_sp = F.col("salesperson").isNull()
    filled_dr = F.col("discount_rate").isNull()
    changed = F.lit(False)
    for f in TEXT_FIELDS:
        changed = changed | F.coalesce(F.col(f) != normalise(f), F.lit(False))
    stage = unique.select(
        "transaction_id",
        "order_date",
        month_start("order_date").alias("order_month"),
        *[normalise(f).alias(f) for f in TEXT_FIELDS if f != "salesperson"],
        F.coalesce(normalise("salesperson"), F.lit(UNKNOWN_SALESPERSON)).alias("salesperson"),
        filled_sp.alias("salesperson_filled"),
        "quantity",
        parse_price(F.col("unit_price")).alias("unit_price"),
        F.coalesce(F.col("discount_rate"), F.lit(0.0)).alias("discount_rate"),
        filled_dr.alias("discount_filled"),
        "unit_cost",
        (F.col("unit_price").isNotNull() & ~F.col("unit_price").rlike(PLAIN_NUMBER)).alias("_price_from_text"),
        changed.alias("_labels_changed"),
    )
    gross = F.col("quantity") * F.col("unit_price")
    discount = gross * F.col("discount_rate")
    net = gross - discount
    cost = F.col("quantity") * F.col("unit_cost")
    profit = net - cost
    return stage.select(
        *[c for c in stage.columns if not c.startswith("_")],
        gross.alias("gross_sales"),
        discount.alias("discount_amount"),
        net.alias("net_sales"),
        cost.alias("total_cost"),
        profit.alias("profit"),
        ratio(profit, net).alias("profit_margin"),
        "_price_from_text",
        "_labels_changed",
    )


def profit_table(clean: DataFrame) -> DataFrame:
    """The clean transaction table in its published column order."""
    return clean.select(*CLEAN_COLUMNS)


def kpi_aggregates() -> list[Column]:
    net = F.sum("net_sales")
    profit = F.sum("profit")
    orders = F.count_distinct("transaction_id")
    return [
        net.alias("net_sales"),
        profit.alias("total_profit"),
        ratio(profit, net).alias("profit_margin"),
        orders.alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        ratio(net, orders).alias("aov"),
    ]


KPI_COLUMNS = ("net_sales", "total_profit", "profit_margin", "orders", "units", "aov")


def retail_kpis(clean: DataFrame) -> DataFrame:
    """Net sales, profit, margin, orders, units and average order value."""
    return clean.agg(*kpi_aggregates())


def monthly_profitability(clean: DataFrame) -> DataFrame:
    """KPIs per month with gross sales, discount and the effective discount rate."""
    gross = F.sum("gross_sales")
    discount = F.sum("discount_amount")
    return clean.groupBy("order_month").agg(
        *kpi_aggregates(),
        gross.alias("gross_sales"),
        discount.alias("discount_amount"),
        ratio(discount, gross).alias("effective_discount_rate"),
    )


def profitability_by(clean: DataFrame, dimensions: Sequence[str] = ("category", "region")) -> DataFrame:
    """KPIs per value of each dimension, ranked by net sales and by margin (ties share)."""
    frames = []
    for d in dimensions:
        frames.append(
            clean.groupBy(F.col(d).alias("dimension_value")).agg(*kpi_aggregates()).withColumn("dimension", F.lit(d))
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    by_dim = Window.partitionBy("dimension")
    return out.select(
        "dimension",
        "dimension_value",
        *KPI_COLUMNS,
        F.rank().over(by_dim.orderBy(F.col("net_sales").desc_nulls_last())).cast("int").alias("sales_rank"),
        F.rank().over(by_dim.orderBy(F.col("profit_margin").desc_nulls_last())).cast("int").alias("margin_rank"),
    )


def top_products(clean: DataFrame, n: int = 10) -> DataFrame:
    """Best-selling products by net sales (ties by name), with profit and margin."""
    agg = clean.groupBy("product").agg(
        F.sum("net_sales").alias("net_sales"),
        F.sum("profit").alias("total_profit"),
        F.sum("quantity").cast("bigint").alias("units"),
    )
    order = [F.col("net_sales").desc_nulls_last(), F.col("product").asc()]
    top = agg.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product",
        "net_sales",
        "total_profit",
        ratio("total_profit", "net_sales").alias("profit_margin"),
        "units",
    )


def suspicious_prices(clean: DataFrame, ratio_limit: float = 3.0) -> DataFrame:
    """Transactions whose price is more than ``ratio_limit`` times off the product median.

    Product medians come from the exact quantile helper (one pass for small inputs,
    distributed otherwise).
    """
    medians = exact_percentiles(clean, "unit_price", [0.5], ["product"]).select(
        "product", F.col("percentile").alias("product_median_price")
    )
    joined = clean.filter(F.col("unit_price").isNotNull()).join(medians, "product", "inner")
    p, m = F.col("unit_price"), F.col("product_median_price")
    flagged = joined.filter((p > F.lit(ratio_limit) * m) | (p < m / F.lit(ratio_limit)))
    return flagged.select(
        "transaction_id", "product", "unit_price", "product_median_price", ratio(p, m).alias("price_ratio")
    )


def filter_retail(
    clean: DataFrame,
    months: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    customer_types: Sequence[str] | None = None,
) -> DataFrame:
    """Selection by months (first days), regions, categories and customer types.

    ``None`` means all; an empty list selects nothing.
    """
    cond = F.lit(True)
    for column, values in (
        ("order_month", None if months is None else [F.lit(m).cast("date") for m in months]),
        ("region", regions),
        ("category", categories),
        ("customer_type", customer_types),
    ):
        if values is not None:
            cond = cond & (F.col(column).isin(*values) if len(values) else F.lit(False))
    return clean.filter(F.coalesce(cond, F.lit(False)))


def data_quality(raw: DataFrame, clean: DataFrame, flagged: DataFrame) -> DataFrame:
    """One row accounting for the cleaning; raw and flagged counts are scalar subqueries."""
    raw_rows = raw.agg(F.count(F.lit(1))).scalar()
    suspicious = flagged.agg(F.count(F.lit(1))).scalar()
    c = clean.agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_if("salesperson_filled").alias("salesperson_filled"),
        F.count_if("discount_filled").alias("discount_filled"),
        F.count_if("_price_from_text").alias("prices_from_text"),
        F.count_if(F.col("unit_price").isNull()).alias("prices_missing"),
        F.count_if("_labels_changed").alias("labels_normalized"),
    )
    return c.select(
        raw_rows.alias("raw_rows"),
        (raw_rows - F.col("clean_rows")).alias("duplicate_rows_removed"),
        "clean_rows",
        "salesperson_filled",
        "discount_filled",
        "prices_from_text",
        "prices_missing",
        "labels_normalized",
        suspicious.alias("suspicious_prices"),
    )


def salesperson_performance(clean: DataFrame) -> DataFrame:
    """KPIs per salesperson with gross sales and the effective discount rate.

    Transactions whose salesperson was missing are grouped under the filled label and
    flagged, so they are visible rather than spread over named people.
    """
    gross = F.sum("gross_sales")
    discount = F.sum("discount_amount")
    agg = clean.groupBy("salesperson").agg(
        *kpi_aggregates(),
        gross.alias("gross_sales"),
        ratio(discount, gross).alias("effective_discount_rate"),
        F.bool_and("salesperson_filled").alias("filled_label"),
    )
    return agg.withColumn(
        "sales_rank", F.rank().over(Window.orderBy(F.col("net_sales").desc_nulls_last())).cast("int")
    )


def profit_change_effects(clean: DataFrame) -> DataFrame:
    """Why profit changed from one month with transactions to the next, in five effects that add up.

    Products sold in both months, with units and sales above zero, have a volume, price, discount and
    cost effect; the profit of all others that appears or vanishes is the assortment effect.
    Transactions without a price are left out.  Sums per product and month are all that is
    compared, and the list of months is small.
    """
    sums = {"q": "quantity", "g": "gross_sales", "a": "discount_amount", "t": "total_cost", "y": "profit"}
    monthly = clean.filter(F.col("unit_price").isNotNull()).groupBy("product", "order_month").agg(*[F.sum(c).alias(n) for n, c in sums.items()])
    months = monthly.select("order_month").distinct()
    following = months.select("order_month", F.lead("order_month").over(Window.orderBy("order_month")).alias("_next")).filter("_next is not null")
    earlier = monthly.join(F.broadcast(following), "order_month").withColumn("order_month", F.col("_next")).drop("_next")
    stacked = monthly.withColumn("_side", F.lit(1)).unionByName(earlier.withColumn("_side", F.lit(0)))
    per_product = stacked.groupBy("product", "order_month").agg(
        *[F.coalesce(F.sum(F.when(F.col("_side") == side, F.col(n))), F.lit(0.0)).alias(f"{n}{side}") for side in (0, 1) for n in sums]
    )
    price = [ratio(f"g{i}", f"q{i}") for i in (0, 1)]
    rate = [ratio(f"a{i}", f"g{i}") for i in (0, 1)]
    cost = [ratio(f"t{i}", f"q{i}") for i in (0, 1)]
    both = (F.col("q0") > 0) & (F.col("q1") > 0) & (F.col("g0") > 0) & (F.col("g1") > 0)
    effects = {
        "volume_effect": (F.col("q1") - F.col("q0")) * (price[0] * (1 - rate[0]) - cost[0]),
        "price_effect": F.col("q1") * (price[1] - price[0]) * (1 - rate[0]),
        "discount_effect": F.col("q1") * price[1] * (rate[0] - rate[1]),
        "cost_effect": F.col("q1") * (cost[0] - cost[1]),
    }
    summed = per_product.groupBy("order_month").agg(
        F.sum("y0").alias("previous_profit"),
        F.sum("y1").alias("profit"),
        *[F.coalesce(F.sum(F.when(both, effect)), F.lit(0.0)).alias(name) for name, effect in effects.items()],
        F.coalesce(F.sum(F.when(~both, F.col("y1") - F.col("y0"))), F.lit(0.0)).alias("assortment_effect"),
    )
    compared = summed.join(F.broadcast(following.select(F.col("_next").alias("order_month"))), "order_month", "left_semi")
    return compared.select("order_month", *[F.round(c, 2).alias(c) for c in compared.columns[1:]])
