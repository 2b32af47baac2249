"""Shipping reliability jobs over the item-level shipping extract (``shipment_lines``).

The extract is collapsed to one row per order (see ``operators.shipping``); every
rate, trend and audit table is an aggregate of that order table.  The batch run
gates the extract, writes the order table once and computes everything else from
the written copy, so the raw extract is scanned only for the gates, the order
collapse and the item-level audits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quayside.operators import quality, rates, trends
from quayside.operators.shipping import (
    ELIGIBLE_STATUSES,
    LATE_STATUS,
    ORDER_COLUMNS,
    ORDER_FIELDS,
    clean_expressions,
    clean_item_table,
    clean_items,
    derive_order_fields,
    filter_orders,
    order_grain,
    shipment_orders,
)
from quayside.plans.outputs import (
    job_folder,
    read_back_counts,
    write_csv_tables,
    write_tables,
)
from quayside.sources.manifest import file_manifest
from quayside.sources.tables import SCHEMAS, read_table, schema_changes, stored_table, table_path

TABLE = "shipment_lines"
EXPECTED_COLUMNS = 53


class ExtractGateError(ValueError):
    """The shipping extract failed a gate; nothing was written."""


class TotalsError(ValueError):
    """A written table does not add up to the orders it comes from."""


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


def load_orders(spark: SparkSession, root: str) -> DataFrame:
    """The clean order table, computed lazily from the extract."""
    return shipment_orders(raw_lines(spark, root))


# --- order-grain tables -------------------------------------------------------


def late_rate_by_market(spark: SparkSession, root: str) -> DataFrame:
    """Late rate per market over eligible orders, with interval, share and volume flag."""
    return rates.late_rate_by(load_orders(spark, root), ["market"])


def late_rate_breakdowns(spark: SparkSession, root: str) -> DataFrame:
    """Rate summaries for seven groupings in one long table, from one grouping-sets scan."""
    return rates.rate_breakdowns(load_orders(spark, root))


def sensitivity_late_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rate summaries over COMPLETE/CLOSED eligible orders by market, mode and year."""
    return rates.sensitivity_rates(load_orders(spark, root))


def shipping_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One-row headline of the whole extract."""
    return rates.shipping_kpis(load_orders(spark, root))


def mode_gap_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per shipping mode: day-gap distribution beside the rate summary."""
    return rates.gap_statistics(load_orders(spark, root))


def gap_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Eligible and late orders per mode and day gap, with shares within the mode."""
    return rates.gap_distribution(load_orders(spark, root))


def monthly_late_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly late rate over observed months with row lags and a trailing roll."""
    return trends.observed_trend(load_orders(spark, root))


def calendar_late_trend(spark: SparkSession, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Monthly late rate on a complete calendar (default: first to last order month)."""
    return trends.calendar_trend(load_orders(spark, root), start, end)


def quarterly_late_rates(spark: SparkSession, root: str) -> DataFrame:
    """Late rate per calendar quarter."""
    return rates.quarterly_rates(load_orders(spark, root))


def market_monthly_late_rates(spark: SparkSession, root: str) -> DataFrame:
    """Late rate per observed market and month."""
    return rates.market_monthly_rates(load_orders(spark, root))


def comparable_market_runs(spark: SparkSession, root: str, floor: int = 100, min_months: int = 6) -> DataFrame:
    """Monthly rows of each maximal run of months with at least ``floor`` eligible orders."""
    return trends.comparable_runs(load_orders(spark, root), floor, min_months)


def comparable_run_changes(spark: SparkSession, root: str, floor: int = 100, min_months: int = 6) -> DataFrame:
    """Per comparable run: span, totals and the first-to-last three-month change."""
    return trends.run_changes(trends.comparable_runs(load_orders(spark, root), floor, min_months))


def comparable_region_runs(spark: SparkSession, root: str, floor: int = 100, min_months: int = 6) -> DataFrame:
    """Comparable-run summaries per order region instead of market.

    Regions are finer than markets, so their monthly volumes are smaller; the same
    floor and minimum length apply, and a thin month splits a run.
    """
    runs = trends.comparable_runs(load_orders(spark, root), floor, min_months, by="region")
    return trends.run_changes(runs, by="region")


def rate_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Highest and lowest late rate per market, region, mode and quarter."""
    return rates.rate_extremes(load_orders(spark, root))


def trend_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Endpoints of the default calendar trend for report headlines."""
    return trends.trend_endpoints(trends.calendar_trend(load_orders(spark, root)))


def mode_standardized_rates(spark: SparkSession, root: str) -> DataFrame:
    """Late rate per market, region and year reweighted to the overall mode mix."""
    return rates.standardized_rates(load_orders(spark, root))


def population_robustness(spark: SparkSession, root: str) -> DataFrame:
    """Overall late rate under three populations."""
    return rates.population_robustness(load_orders(spark, root))


def mode_by_year_rates(spark: SparkSession, root: str) -> DataFrame:
    """Plain late rate per order year and shipping mode."""
    return rates.cross_rates(load_orders(spark, root), "order_year", "shipping_mode")


def late_rate_change_effects(spark: SparkSession, root: str) -> DataFrame:
    """What moved each year's late rate: reliability, service mix, or markets that appear or vanish."""
    return rates.change_effects(load_orders(spark, root))


def late_rate_by_product_category(spark: SparkSession, root: str) -> DataFrame:
    """Late rate per product category, an order counting in every category it has items of."""
    return rates.category_rates(clean_item_table(raw_lines(spark, root)), ELIGIBLE_STATUSES, LATE_STATUS)


def status_mix(spark: SparkSession, root: str) -> DataFrame:
    """Orders per delivery status and order status."""
    return rates.status_mix(load_orders(spark, root))


def monthly_status_mix(spark: SparkSession, root: str) -> DataFrame:
    """Orders per month, delivery status and order status."""
    return rates.status_mix(load_orders(spark, root), ["order_month"])


def monthly_mode_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each shipping mode's share of a month's eligible orders."""
    return rates.mode_mix(load_orders(spark, root))


def monthly_mode_mix_wide(spark: SparkSession, root: str) -> DataFrame:
    """Month-by-mode matrix of eligible orders, zero-filled."""
    return rates.mode_mix_wide(load_orders(spark, root))


def monthly_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per month: order counts by population, other-status share and time span."""
    return rates.period_coverage(load_orders(spark, root))


def first_class_pattern(spark: SparkSession, root: str) -> DataFrame:
    """How eligible First Class orders record actual and scheduled days and status."""
    orders = load_orders(spark, root)
    where = F.col("eligible") & F.coalesce(F.col("shipping_mode") == "First Class", F.lit(False))
    return quality.recording_patterns(
        orders, where, ["actual_days", "scheduled_days", "delivery_status"], "eligible_orders"
    )


def same_day_conventions(spark: SparkSession, root: str) -> DataFrame:
    """How Same Day orders record days, elapsed hours and status (canceled included)."""
    orders = load_orders(spark, root)
    where = F.coalesce(F.col("shipping_mode") == "Same Day", F.lit(False))
    return quality.recording_patterns(
        orders, where, ["actual_days", "scheduled_days", "shipment_elapsed_hours", "delivery_status"], "orders"
    )


def shipping_dimension_values(spark: SparkSession, root: str) -> DataFrame:
    """Filter domains: distinct market, region, mode, order status and year values."""
    return quality.dimension_values(
        load_orders(spark, root), ["market", "region", "shipping_mode", "order_status", "order_year"]
    )


# --- interactive selections ---------------------------------------------------


def _selection(
    spark: SparkSession,
    root: str,
    markets: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
    modes: Sequence[str] | None = None,
    statuses: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    month_range: tuple[str | None, str | None] | None = None,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Selected orders; ``orders`` may be a reloaded, cached order table (see
    ``curated_orders_reload``), whose month partitions a month range prunes, or the much
    smaller ``order_cube`` that the batch run writes."""
    source = orders if orders is not None else load_orders(spark, root)
    return filter_orders(source, markets, regions, modes, statuses, years, month_range)


def filtered_late_rates(
    spark: SparkSession,
    root: str,
    dimension: str = "market",
    markets: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
    modes: Sequence[str] | None = None,
    statuses: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    month_range: tuple[str | None, str | None] | None = None,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Late rates per value of ``dimension`` for a selection of orders."""
    selected = _selection(spark, root, markets, regions, modes, statuses, years, month_range, orders)
    return rates.filtered_rates(selected, dimension)


def filtered_shipping_kpis(
    spark: SparkSession,
    root: str,
    markets: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
    modes: Sequence[str] | None = None,
    statuses: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    month_range: tuple[str | None, str | None] | None = None,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Headline figures for a selection of orders."""
    selected = _selection(spark, root, markets, regions, modes, statuses, years, month_range, orders)
    return rates.selection_kpis(selected)


def filtered_calendar_trend(
    spark: SparkSession,
    root: str,
    markets: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
    modes: Sequence[str] | None = None,
    statuses: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    month_range: tuple[str | None, str | None] | None = None,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Calendar trend of a selection over its month range; missing bounds come from all orders."""
    selected = _selection(spark, root, markets, regions, modes, statuses, years, month_range, orders)
    start, end = month_range if month_range is not None else (None, None)
    everything = _selection(spark, root, None, None, None, None, None, None, orders)
    return trends.calendar_trend(selected, start, end, bounds_from=everything)


def filtered_comparable_runs(
    spark: SparkSession,
    root: str,
    markets: Sequence[str] | None = None,
    regions: Sequence[str] | None = None,
    modes: Sequence[str] | None = None,
    statuses: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    month_range: tuple[str | None, str | None] | None = None,
    floor: int = 100,
    min_months: int = 6,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Comparable-run summaries recomputed on a selection."""
    selected = _selection(spark, root, markets, regions, modes, statuses, years, month_range, orders)
    return trends.run_changes(trends.comparable_runs(selected, floor, min_months))


def filtered_gap_statistics(spark: SparkSession, root: str, **selection) -> DataFrame:
    """Per shipping mode of a selection: day-gap distribution beside the rate summary.

    This and the following queries take the filters of ``filtered_late_rates`` by name.
    """
    return rates.gap_statistics(_selection(spark, root, **selection))


def filtered_market_modes(spark: SparkSession, root: str, **selection) -> DataFrame:
    """Late rate per market and shipping mode of a selection."""
    return rates.cross_rates(_selection(spark, root, **selection), "market", "shipping_mode")


def filtered_mode_mix(spark: SparkSession, root: str, **selection) -> DataFrame:
    """Each shipping mode's share of a month's eligible orders in a selection."""
    return rates.mode_mix(_selection(spark, root, **selection))


def filtered_monthly_coverage(spark: SparkSession, root: str, **selection) -> DataFrame:
    """Per month of a selection: order counts by population, other-status share and time span."""
    return rates.period_coverage(_selection(spark, root, **selection))


def filtered_market_calendar(spark: SparkSession, root: str, **selection) -> DataFrame:
    """Calendar trend per market of a selection, months without orders included."""
    start, end = selection.get("month_range") or (None, None)
    everything = _selection(spark, root, orders=selection.get("orders"))
    return trends.calendar_trend(_selection(spark, root, **selection), start, end, bounds_from=everything, by=("market",))


# --- item-grain audits ----------------------------------------------------------


def shipment_items_clean(spark: SparkSession, root: str) -> DataFrame:
    """Seventeen retained item fields, renamed; personal fields are never read."""
    return clean_item_table(raw_lines(spark, root))


def negative_profit_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Item rows and negative-profit items per delivery status."""
    items = clean_items(raw_lines(spark, root).select("delivery_status", "order_profit_per_order"))
    return quality.negative_profit(items)


def financial_identity_checks(spark: SparkSession, root: str, tolerance: float = 0.01) -> DataFrame:
    """How well four money identities hold on item rows."""
    return quality.identity_residuals(raw_lines(spark, root), quality.shipping_identities(), tolerance)


def duplicate_source_columns(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of same-typed extract columns equal on every row."""
    pairs = quality.equal_column_pairs(clean_items(raw_lines(spark, root)))
    schema = StructType([StructField("field_a", StringType(), False), StructField("field_b", StringType(), False)])
    return spark.createDataFrame(pairs, schema)


def category_label_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Category names that carry more than one category id."""
    items = clean_items(raw_lines(spark, root).select("category_name", "category_id"))
    return quality.label_collisions(items, "category_name", "category_id")


# Extract columns used by the clean order and item tables, in extract order.
RETAINED_FIELDS = (
    "order_item_id",
    "order_id",
    "order_date",
    "market",
    "order_region",
    "delivery_status",
    "order_status",
    "shipping_mode",
    "late_delivery_risk",
    "days_for_shipping_real",
    "days_for_shipment_scheduled",
    "shipping_date",
    "order_item_cardprod_id",
    "product_category_id",
    "category_name",
    "order_item_quantity",
    "order_item_product_price",
    "order_item_discount",
    "order_item_discount_rate",
    "sales",
    "order_item_total",
    "order_profit_per_order",
)
RETAINED_REASON = "Relevant analysis field"
OMITTED_REASON = "Unnecessary for shipping analysis; personal fields excluded"


def field_disposition(spark: SparkSession, root: str) -> DataFrame:
    """Each extract column marked retained or omitted, with the reason.

    Built from the columns that the files hold (no data is scanned).
    """
    rows = [
        (f, "retained", RETAINED_REASON) if f in RETAINED_FIELDS else (f, "omitted", OMITTED_REASON)
        for f in stored_table(spark, root, TABLE).columns
    ]
    schema = StructType([StructField(c, StringType(), False) for c in ("source_field", "disposition", "reason")])
    return spark.createDataFrame(rows, schema)


def order_grain_consistency(spark: SparkSession, root: str) -> DataFrame:
    """For each order-level field, the orders whose items disagree on it."""
    grain = order_grain(clean_items(raw_lines(spark, root)))
    return quality.grain_consistency(grain, [s for s, _ in ORDER_FIELDS])


def shipping_entity_counts(spark: SparkSession, root: str) -> DataFrame:
    """One-row size summary: rows, columns, repeated rows, distinct entities.

    The full-row de-duplication (a shuffle of every column) only runs when the item
    id is not already a proven unique key, since unique ids rule out repeated rows.
    """
    raw = raw_lines(spark, root)
    clean = clean_items(raw)
    row = clean.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count("order_item_id").alias("_nonnull_items"),
        F.count_distinct("order_item_id").alias("unique_items"),
        F.count_distinct("order_id").alias("unique_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_card_id").alias("unique_products"),
    ).first()
    if row["raw_rows"] == row["unique_items"] == row["_nonnull_items"]:
        duplicates = 0
    else:
        duplicates = quality.surplus_copies(clean).first()["surplus"]
    counts = {
        "raw_rows": row["raw_rows"],
        "columns": len(stored_table(spark, root, TABLE).columns),
        "exact_duplicates": duplicates,
        **{name: row[name] for name in ("unique_items", "unique_orders", "unique_customers", "unique_products")},
    }
    return spark.createDataFrame([tuple(counts.values())], StructType([StructField(name, LongType(), False) for name in counts]))


def shipping_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every extract column plus two order-grain rows."""
    raw = raw_lines(spark, root)
    return quality.column_profile(raw, clean_expressions(raw), "order_id")


def shipping_source_contract(spark: SparkSession, root: str, expected_columns: int = EXPECTED_COLUMNS) -> DataFrame:
    """Shape and presence of order id, both dates and delivery status.

    Judges the table as stored: a column that the files lack counts as missing in every row.
    """
    raw = stored_table(spark, root, TABLE)
    required = [SCHEMAS[TABLE][c] for c in ("order_id", "order_date", "shipping_date", "delivery_status")]
    present = [(F.col(f.name) if f.name in raw.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in required]
    return quality.source_contract(raw, clean_items(raw.select(*present)), expected_columns)


def shipping_validation_checks(spark: SparkSession, root: str, grain: DataFrame | None = None) -> DataFrame:
    """The eight recorded shipping checks, results as text.

    ``grain`` is an order grain already computed (and checkpointed) by the caller;
    without it the extract is collapsed here.
    """
    raw = raw_lines(spark, root)
    items = clean_items(raw)
    grain = grain if grain is not None else order_grain(items)
    orders = derive_order_fields(grain)
    varying = [F.col(f"{s}__varies") for s, _ in ORDER_FIELDS]
    any_varying = varying[0]
    for v in varying[1:]:
        any_varying = any_varying | v
    risk_one = F.coalesce(F.col("late_delivery_risk") == 1, F.lit(False))
    late = F.coalesce(F.col("delivery_status") == LATE_STATUS, F.lit(False))
    order_checks = grain.select(
        any_varying.alias("_varies"),
        (risk_one != late).alias("_mismatch"),
    ).agg(F.count_if("_varies").alias("varying_orders"), F.count_if("_mismatch").alias("risk_mismatches"))
    same_day = orders.filter(F.coalesce(F.col("shipping_mode") == "Same Day", F.lit(False))).agg(
        F.count(F.lit(1)).alias("same_day_orders"),
        F.count_if(F.coalesce(quality.same_day_twelve_hours(F.col("shipment_elapsed_hours")), F.lit(False))).alias(
            "same_day_12h"
        ),
    )
    ident = quality.shipping_identities()
    item_checks = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_item_id").alias("distinct_ids"),
        F.count("order_item_id").alias("nonnull_ids"),
        F.count_if(F.coalesce(F.abs(ident["sales_minus_quantity_times_price"]) <= 0.01, F.lit(False))).alias("sales_ok"),
        F.count_if(F.coalesce(F.abs(ident["total_minus_sales_minus_discount"]) <= 0.01, F.lit(False))).alias("total_ok"),
    )
    o, s, i = order_checks.first(), same_day.first(), item_checks.first()
    ids_unique = i["rows"] == i["distinct_ids"] == i["nonnull_ids"]
    duplicates = 0 if ids_unique else quality.surplus_copies(items).first()["surplus"]
    results = [
        ("exact_duplicate_rows", str(duplicates)),
        ("order_item_id_unique", str(bool(ids_unique))),
        ("order_level_key_fields_consistent", str(o["varying_orders"] == 0)),
        ("late_flag_matches_delivery_status", str(o["risk_mismatches"] == 0)),
        ("same_day_orders", str(s["same_day_orders"])),
        ("same_day_exactly_12_hours", str(s["same_day_12h"])),
        ("sales_equals_quantity_times_price_within_0_01", str(i["sales_ok"])),
        ("item_total_equals_sales_minus_discount_within_0_01", str(i["total_ok"])),
    ]
    schema = StructType([StructField("check", StringType(), False), StructField("result", StringType(), False)])
    return spark.createDataFrame(results, schema)


def source_manifest(
    spark: SparkSession,
    root: str,
    source: str | None = None,
    license: str | None = None,
    version: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """SHA-256 of every file of the extract with the caller's attribution; written as JSON."""
    manifest = file_manifest(spark, table_path(root, TABLE), source, license, version)
    folder = output or job_folder(spark, "shipping", root)
    manifest.write.mode("overwrite").option("ignoreNullFields", "false").json(f"{folder}/source_manifest")
    return spark.read.schema(manifest.schema).json(f"{folder}/source_manifest")


# --- the batch run ------------------------------------------------------------------


def validate_extract(spark: SparkSession, root: str) -> DataFrame:
    """Gate the extract and return the checkpointed order grain.

    The order grain is computed once and checkpointed (lineage cut into the shared
    checkpoint folder), then every order-level gate reads the compact grain.  Any
    failure raises ``ExtractGateError`` before an output is written.
    """
    changes = schema_changes(stored_table(spark, root, TABLE).schema, TABLE)
    if changes:
        raise ExtractGateError(f"the extract's columns changed: {'; '.join(changes)}")
    raw = raw_lines(spark, root)
    # Source contract and item-key uniqueness in one aggregate over the extract.
    parsed = clean_items(raw.select("order_id", "order_date", "shipping_date", "delivery_status", "order_item_id"))
    required = ("order_id", "order_date", "shipping_date", "delivery_status")
    row = parsed.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"missing_{c}") for c in required],
        F.count("order_item_id").alias("nonnull_ids"),
        F.count_distinct("order_item_id").alias("distinct_ids"),
    ).first()
    if any(row[f"missing_{c}"] for c in required):
        raise ExtractGateError(f"shipping source contract failed: {row.asDict()}")
    if not row["rows"] == row["nonnull_ids"] == row["distinct_ids"]:
        raise ExtractGateError(f"order_item_id is not a unique key: {row.asDict()}")
    grain = order_grain(clean_items(raw)).checkpoint(eager=True)
    varying = [F.count_if(F.col(f"{s}__varies")).alias(s) for s, _ in ORDER_FIELDS]
    risk_one = F.coalesce(F.col("late_delivery_risk") == 1, F.lit(False))
    late = F.coalesce(F.col("delivery_status") == LATE_STATUS, F.lit(False))
    gates = grain.agg(*varying, F.count_if(risk_one != late).alias("_risk_mismatch")).first().asDict()
    bad = {k: v for k, v in gates.items() if v}
    if bad:
        raise ExtractGateError(f"order-level gates failed: {bad}")
    return grain


#: The written tables whose totals must equal those of the orders, by what they are split by.
RATE_TABLES = {
    "market": "late_rate_by_market",
    "region": "late_rate_by_region",
    "shipping_mode": "late_rate_by_shipping_mode",
    "month": "monthly_late_trend",
    "quarter": "quarterly_late_rates",
}


def rate_tables(cube: DataFrame) -> dict[str, DataFrame]:
    """The tables of ``RATE_TABLES``."""
    return {
        **{RATE_TABLES[d]: rates.late_rate_by(cube, [d]) for d in ("market", "region", "shipping_mode")},
        "monthly_late_trend": trends.observed_trend(cube),
        "quarterly_late_rates": rates.quarterly_rates(cube),
    }


def reconcile_rate_tables(spark: SparkSession, folder: str, orders: DataFrame) -> DataFrame:
    """Each written rate table's totals beside those counted from the orders themselves."""
    expected = orders.agg(*[c.alias(f"expected_{n}") for n, c in zip(("eligible_orders", "late_orders"), rates.count_rates(orders), strict=True)])
    both = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("eligible_orders", "late_orders")]
    rows = [spark.read.parquet(f"{folder}/{table}").agg(*both).select(F.lit(name).alias("table_name"), "*") for name, table in RATE_TABLES.items()]
    written = rows[0]
    for row in rows[1:]:
        written = written.unionByName(row)
    counted = expected.first()
    compared = written.select("*", *[F.lit(value).cast("bigint").alias(name) for name, value in counted.asDict().items()])
    return compared.withColumn(
        "passed", (F.col("eligible_orders") == F.col("expected_eligible_orders")) & (F.col("late_orders") == F.col("expected_late_orders"))
    )


def shipping_totals_reconciliation(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Whether the written late-rate tables add up to the orders they come from: one row per table."""
    folder = output or job_folder(spark, "shipping", root)
    orders = load_orders(spark, root).checkpoint(eager=True)
    write_tables(rate_tables(rates.order_cube(orders)), folder)
    return reconcile_rate_tables(spark, folder, orders)


def shipping_tables(
    spark: SparkSession, root: str, orders: DataFrame, grain: DataFrame | None = None, cube: DataFrame | None = None
) -> dict[str, DataFrame | Callable[[], DataFrame]]:
    """Every rate, trend and audit table, computed from the given order table.

    ``grain`` is the (checkpointed) order grain when the caller has one; otherwise it
    is recomputed from the extract for the grain audit.  Tables that count orders come from
    the ``cube`` of the orders, so adding one costs no scan of them.  Most tables are given
    as callables, so that they are planned side by side when they are written.
    """
    cube = cube if cube is not None else rates.order_cube(orders).checkpoint(eager=True)
    raw = raw_lines(spark, root)
    grain = grain if grain is not None else order_grain(clean_items(raw))
    return {
        # The audits of all item columns take longest, so they start first.
        "shipping_quality_profile": lambda: quality.column_profile(raw, clean_expressions(raw), "order_id"),
        "duplicate_source_columns": lambda: duplicate_source_columns(spark, root),
        "financial_identity_checks": lambda: quality.identity_residuals(raw, quality.shipping_identities()),
        "orders_clean": orders,
        "items_clean": lambda: clean_item_table(raw),
        **rate_tables(cube),
        "late_rate_change_effects": lambda: rates.change_effects(cube),
        "late_rate_by_product_category": lambda: rates.category_rates(clean_item_table(raw), ELIGIBLE_STATUSES, LATE_STATUS),
        "late_rate_breakdowns": lambda: rates.rate_breakdowns(cube),
        "sensitivity_late_rates": lambda: rates.sensitivity_rates(cube),
        "mode_gap_statistics": lambda: rates.gap_statistics(cube),
        "gap_distribution": lambda: rates.gap_distribution(cube),
        "calendar_late_trend": lambda: trends.calendar_trend(cube),
        "market_monthly_late_rates": lambda: rates.market_monthly_rates(cube),
        "mode_by_year_rates": lambda: rates.cross_rates(cube, "order_year", "shipping_mode"),
        "status_mix": lambda: rates.status_mix(cube),
        "monthly_status_mix": lambda: rates.status_mix(cube, ["order_month"]),
        "monthly_mode_mix": lambda: rates.mode_mix(cube),
        "monthly_coverage": lambda: rates.period_coverage(cube),
        "mode_standardized_rates": lambda: rates.standardized_rates(cube),
        "population_robustness": lambda: rates.population_robustness(cube),
        "comparable_market_runs": lambda: trends.comparable_runs(cube),
        "comparable_run_changes": lambda: trends.run_changes(trends.comparable_runs(cube)),
        "shipping_kpis": lambda: rates.shipping_kpis(cube),
        "rate_extremes": lambda: rates.rate_extremes(cube),
        "negative_profit_by_status": lambda: quality.negative_profit(
            clean_items(raw.select("delivery_status", "order_profit_per_order"))
        ),
        "category_label_collisions": lambda: quality.label_collisions(
            clean_items(raw.select("category_name", "category_id")), "category_name", "category_id"
        ),
        "order_grain_consistency": lambda: quality.grain_consistency(grain, [s for s, _ in ORDER_FIELDS]),
        "field_disposition": lambda: field_disposition(spark, root),
        "shipping_validation_checks": lambda: shipping_validation_checks(spark, root, grain),
        "convention_checks": lambda: quality.convention_checks(orders),
        "first_class_pattern": lambda: quality.recording_patterns(
            orders,
            F.col("eligible") & F.coalesce(F.col("shipping_mode") == "First Class", F.lit(False)),
            ["actual_days", "scheduled_days", "delivery_status"],
            "eligible_orders",
        ),
        "same_day_conventions": lambda: quality.recording_patterns(
            orders,
            F.coalesce(F.col("shipping_mode") == "Same Day", F.lit(False)),
            ["actual_days", "scheduled_days", "shipment_elapsed_hours", "delivery_status"],
            "orders",
        ),
        "monthly_mode_mix_wide": lambda: rates.mode_mix_wide(cube),
        "trend_endpoints": lambda: trends.trend_endpoints(trends.calendar_trend(cube)),
        "shipping_dimension_values": lambda: quality.dimension_values(
            cube, ["market", "region", "shipping_mode", "order_status", "order_year"]
        ),
        "shipping_entity_counts": lambda: shipping_entity_counts(spark, root),
        "source_manifest": lambda: file_manifest(spark, table_path(root, TABLE)),
    }


def shipping_reliability_run(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Whole shipping batch: gate, collapse, write every table; return the order table.

    Any failed gate raises before anything is written.  Outputs replace earlier ones
    under ``output`` (default: a folder for this input under the shared checkpoint
    folder).  The written orders are counted into a cube once, and the rate tables read
    only that.  At the end the rate tables are read back; ``TotalsError`` is raised, with the
    check ledger written, if one does not add up to the orders.
    """
    folder = output or job_folder(spark, "shipping", root)
    grain = validate_extract(spark, root)
    orders = derive_order_fields(grain)
    write_tables({"orders_clean": orders}, folder, partition_by={"orders_clean": ["order_month"]})
    written = read_curated_orders(spark, f"{folder}/orders_clean", cache=False)
    write_tables({"order_cube": rates.order_cube(written)}, folder)
    tables = shipping_tables(spark, root, written, grain, spark.read.parquet(f"{folder}/order_cube"))
    for name in ("orders_clean", "shipping_validation_checks"):
        tables.pop(name)
    write_tables(tables, folder)
    totals = reconcile_rate_tables(spark, folder, written).checkpoint(eager=True)
    passed = totals.select(F.concat("table_name", F.lit("_totals_match_orders")).alias("check"), F.initcap(F.col("passed").cast("string")).alias("result"))
    write_tables({"shipping_validation_checks": shipping_validation_checks(spark, root, grain).unionByName(passed)}, folder)
    wrong = [r.table_name for r in totals.filter("not passed").collect()]
    if wrong:
        raise TotalsError(f"late-rate tables that do not add up to the orders: {', '.join(wrong)}")
    return read_curated_orders(spark, f"{folder}/orders_clean", cache=False)


def read_curated_orders(spark: SparkSession, location: str, cache: bool = True) -> DataFrame:
    """Reload a written clean order table with its declared types; fail when absent."""
    from quayside.sources.curated import ORDER_TABLE_SCHEMA, require_exists

    require_exists(spark, location)
    df = spark.read.schema(ORDER_TABLE_SCHEMA).parquet(location).select(*ORDER_COLUMNS)
    return df.persist() if cache else df


def curated_orders_reload(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """The clean order table written by the batch run, reloaded and cached."""
    folder = job_folder(spark, "shipping", root)
    return read_curated_orders(spark, location or f"{folder}/orders_clean")


def shipping_tables_export(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write every shipping table as a headed CSV folder; return rows read back per table."""
    folder = output or f"{job_folder(spark, 'shipping', root)}/csv"
    grain = validate_extract(spark, root)
    orders = derive_order_fields(grain)
    tables = shipping_tables(spark, root, orders, grain)
    write_csv_tables(tables, folder)
    return read_back_counts(spark, folder, list(tables), fmt="csv")

