"""Customer RFM jobs over the web shop tables.

Inputs: ``web_orders`` (exact repeated rows are dropped), ``web_order_lines`` (never
de-duplicated), ``web_products`` and ``web_accounts``.  The chain is

    lines -> priced lines -> order totals -> audited orders -> customer features
          -> primary scores and segments -> summaries, cohorts, dashboard queries.

Every public function takes ``(spark, root)`` plus keyword parameters and returns
a DataFrame.  ``rfm_segmentation_run`` gates the inputs, writes the customer table
once and computes every summary from the written copy.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from quayside.functions.stats import ratio, within
from quayside.operators import cohorts, quality, rfm
from quayside.operators.joins import repeated_keys
from quayside.operators.quantiles import exact_percentiles
from quayside.operators.reshape import line_numbers, pivot_counts, share_within
from quayside.operators.rfm import DEFAULT_SETTINGS, SEGMENTS, RfmSettings
from quayside.plans.outputs import job_folder, read_back_counts, write_tables
from quayside.sources.manifest import file_manifest
from quayside.sources.tables import read_table, stored_table, table_path

SHOP_TABLES = ("web_orders", "web_order_lines", "web_products", "web_accounts")
JOB = "customers"


class ShopGateError(ValueError):
    """A shop table failed a key gate; nothing was written."""


# --- shared building blocks ---------------------------------------------------------


def orders_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    return rfm.deduplicate(read_table(spark, root, "web_orders"))


def priced_lines(spark: SparkSession, root: str) -> DataFrame:
    return rfm.price_lines(read_table(spark, root, "web_order_lines"))


def audited_orders(spark: SparkSession, root: str, settings: RfmSettings = DEFAULT_SETTINGS) -> DataFrame:
    totals = rfm.order_totals(priced_lines(spark, root))
    return rfm.audit_orders(orders_deduplicated(spark, root), totals, settings)


class Shop(NamedTuple):
    """What most tables of a study are made of, each computed once: priced lines and audited orders."""

    lines: DataFrame
    orders: DataFrame


def price_shop(spark: SparkSession, root: str, settings: RfmSettings = DEFAULT_SETTINGS) -> Shop:
    """The shop's priced lines and audited orders, kept in the shared checkpoint folder."""
    lines = priced_lines(spark, root).checkpoint(eager=True)
    orders = rfm.audit_orders(orders_deduplicated(spark, root), rfm.order_totals(lines), settings)
    return Shop(lines, orders.checkpoint(eager=True))


def features(
    spark: SparkSession, root: str, settings: RfmSettings = DEFAULT_SETTINGS, materialize: bool = True, shop: Shop | None = None
) -> DataFrame:
    """The customer feature table (one row per account), from ``shop`` if its orders are at hand.

    Most customer queries read this table several times (populations, quantiles,
    joins), so it is materialised once with a reliable checkpoint in the shared
    checkpoint folder instead of re-running the order and line roll-ups each time.
    """
    accounts = read_table(spark, root, "web_accounts")
    orders = shop.orders if shop else audited_orders(spark, root, settings)
    table = rfm.customer_features(accounts, rfm.purchase_features(orders, settings))
    return table.checkpoint(eager=True) if materialize else table


def scored_customers(
    spark: SparkSession, root: str, settings: RfmSettings = DEFAULT_SETTINGS, shop: Shop | None = None
) -> DataFrame:
    """The scored customer table (one row per account), materialised like ``features``."""
    return rfm.score_customers(features(spark, root, settings, shop=shop))[0].checkpoint(eager=True)


def _money(df: DataFrame) -> DataFrame:
    """Decimal money columns as double at the output."""
    return df.select(
        *[
            F.col(f.name).cast("double").alias(f.name) if f.dataType.typeName() == "decimal" else F.col(f.name)
            for f in df.schema.fields
        ]
    )


# --- audits of the inputs -------------------------------------------------------------


def exact_duplicate_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every copy of order rows that occur more than once."""
    return quality.exact_duplicates(read_table(spark, root, "web_orders"))


def conflicting_orders(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated order rows that share an order id."""
    return quality.key_conflicts(orders_deduplicated(spark, root), "order_id")


def foreign_key_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Orders without an account, lines without an order, lines without a product."""
    orders = orders_deduplicated(spark, root)
    lines = read_table(spark, root, "web_order_lines")
    counts = {
        "order_customer": quality.orphans(orders, read_table(spark, root, "web_accounts"), "customer_id"),
        "line_order": quality.orphans(lines, orders, "order_id"),
        "line_product": quality.orphans(lines, read_table(spark, root, "web_products"), "product_id"),
    }
    frames = [
        df.agg(F.count(F.lit(1)).alias("orphan_rows")).select(F.lit(rel).alias("relation"), "orphan_rows")
        for rel, df in counts.items()
    ]
    out = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return out.withColumn("passed", F.col("orphan_rows") == 0)


def source_inventory(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Per shop table and column: nulls, with the table's rows, columns and null cells.

    The SHA-256 of each table's files is recorded beside the inventory as JSON.
    """
    frames = []
    hashes = []
    for name in SHOP_TABLES:
        df = stored_table(spark, root, name)
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        nulls = sum((F.col(c) for c in cols[1:]), F.col(cols[0]))
        long = agg.select(
            F.lit(name).alias("table_name"),
            F.col("_rows").alias("table_rows"),
            F.lit(len(cols)).cast("bigint").alias("table_columns"),
            nulls.cast("bigint").alias("table_null_cells"),
            F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in cols])),
        )
        frames.append(long)
        hashes.append(file_manifest(spark, table_path(root, name)).withColumn("table_name", F.lit(name)))
    folder = output or job_folder(spark, JOB, root)
    manifest = hashes[0]
    for h in hashes[1:]:
        manifest = manifest.unionByName(h)
    manifest.write.mode("overwrite").json(f"{folder}/source_hashes")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("table_name", "column_name", "missing", "table_rows", "table_columns", "table_null_cells")


def category_mapping(spark: SparkSession, root: str, output: str | None = None, settings: RfmSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Normalised category label for every product.

    The stored labels and the check of the number of categories are written beside it.
    """
    labels = category_original_labels(spark, root)
    found = labels.agg(F.count_distinct("category_normalized").alias("categories"))
    check = found.select("categories", F.lit(settings.categories).alias("expected"), (F.col("categories") == settings.categories).alias("passed"))
    write_tables({"category_original_labels": labels, "category_count_check": check}, output or job_folder(spark, JOB, root))
    return rfm.category_mapping(read_table(spark, root, "web_products"))


def category_original_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every stored category label with its normalised form and product count.

    Shows which spelling variants collapse onto each normalised category.
    """
    mapping = rfm.category_mapping(read_table(spark, root, "web_products"))
    return mapping.groupBy("category", "category_normalized").agg(F.count(F.lit(1)).alias("products"))


def estimated_price_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines without a unit price, with the product-median stand-in and estimated net."""
    return _money(priced_lines(spark, root).filter(F.col("price_estimated")))


def order_level_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per de-duplicated order: totals, missing prices, line count and flags."""
    return _money(audited_orders(spark, root))


def order_status_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per status and window flag: orders, buyers, observed value, incompletely priced."""
    return rfm.status_coverage(audited_orders(spark, root))


# --- customer table and scores ------------------------------------------------------------


def customer_features(spark: SparkSession, root: str) -> DataFrame:
    """Per account: purchase features, eligibility class and signup cohorts."""
    return features(spark, root, materialize=False)


def purchase_before_signup(spark: SparkSession, root: str) -> DataFrame:
    """Buyers whose latest qualifying purchase precedes their signup (reported only)."""
    f = features(spark, root)
    return f.filter(F.col("has_qualifying_purchase") & (F.col("latest_purchase") < F.col("signup_date"))).select(
        "customer_id", "signup_date", "acquisition_channel", "latest_purchase", "frequency", "eligibility"
    )


def scoring_boundaries(spark: SparkSession, root: str) -> DataFrame:
    """Exact 20/40/60/80th percentile boundaries of R, F and M over primary buyers."""
    bounds = rfm.score_boundaries(rfm.primary_population(features(spark, root)))
    return rfm.boundaries_table(bounds)


def approx_scoring_boundaries(spark: SparkSession, root: str, rank_error: float = 0.001) -> DataFrame:
    """Opt-in approximate boundaries; each value's rank lies within ``rank_error * n``.

    Results scored with these must be labelled approximate.
    """
    pop = rfm.primary_population(features(spark, root))
    accuracy = int(2.0 / rank_error)
    probs = list(rfm.SCORE_PROBS)
    agg = pop.agg(
        *[
            F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(f"{label}_b")
            for label, c in rfm.METRICS
        ]
    )
    return rfm.boundaries_table(agg)


def rfm_segmentation_run(
    spark: SparkSession,
    root: str,
    output: str | None = None,
    settings: RfmSettings = DEFAULT_SETTINGS,
    playbook: DataFrame | None = None,
) -> DataFrame:
    """Whole customer RFM job; returns the customer table read back from storage.

    Gates (conflicting order ids, repeated account or product ids) stop the run
    before anything is written.  Lines are priced and orders audited once, and every
    summary reads the written customer table.  The figures of the check ledger are taken
    while the tables are written.
    """
    folder = output or job_folder(spark, JOB, root)
    check_keys(spark, root)
    shop = price_shop(spark, root, settings)
    customers, figures = write_checked_tables(spark, root, folder, shop, settings)
    write_tables(customer_tables(spark, root, customers, shop, settings, folder, playbook), folder)
    write_tables({"validation_checks": validation_ledger(spark, root, customers, shop, figures, settings)}, folder)
    written = {n: spark.read.parquet(f"{folder}/{n}") for n in ("scoring_boundaries", "cohort_support", "validation_checks")}
    metadata_record(customers, *written.values()).write.mode("overwrite").json(f"{folder}/analysis_metadata")
    write_audit_tables(spark, folder, f"{folder}/audit")
    write_dashboard(spark, customers, folder)
    return customers


def check_keys(spark: SparkSession, root: str) -> None:
    """Raise ``ShopGateError`` on conflicting order ids or repeated account/product ids."""
    conflicts = conflicting_orders(spark, root).limit(1).count()
    accounts = read_table(spark, root, "web_accounts").groupBy("customer_id").count().filter("count > 1").limit(1).count()
    products = read_table(spark, root, "web_products").groupBy("product_id").count().filter("count > 1").limit(1).count()
    if conflicts or accounts or products:
        raise ShopGateError(
            f"key gates failed: conflicting orders={bool(conflicts)}, repeated accounts={bool(accounts)}, "
            f"repeated products={bool(products)}"
        )


def customer_tables(
    spark: SparkSession,
    root: str,
    customers: DataFrame,
    shop: Shop,
    settings: RfmSettings = DEFAULT_SETTINGS,
    folder: str | None = None,
    playbook: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Every customer summary but those of ``write_checked_tables``, computed from a (written) customer table.

    With a ``playbook`` (segment, proposed_action, future_success_metric), the
    segment actions of every primary buyer are included.
    """
    folder = folder or job_folder(spark, JOB, root)
    primary = customers.filter("primary_eligible")
    scenarios = rfm.score_scenarios(customers).checkpoint(eager=True)
    high = spark.read.parquet(f"{folder}/scoring_boundaries").filter("percentile = '80%'").select("M").scalar()
    tables = {
        "high_value_inactivity": inactivity_from(primary, settings, high),
        "high_value_inactive_audience": audience_from(primary, settings, high),
        "recent_value_inactivity": recent_inactivity_from(primary, settings),
        "scoring_scenarios": scenarios,
        "scenario_segment_summary": scenario_summary_from(scenarios),
        "segment_transitions": transitions_from(scenarios),
        "top_spenders": top_spenders_from(primary, settings.top_n),
        "spend_concentration": concentration_from(primary, settings.concentration_ns),
        "channel_activation": cohorts.channel_activation(customers, settings.channel_minimum),
        "channel_cohort_price_coverage": cohorts.channel_cohort_coverage(customers),
        "cohort_metrics": cohorts.cohort_metrics(customers, PERIODS),
        "cohort_adjusted_metrics": adjusted_from(customers, settings),
        "order_status_coverage": rfm.status_coverage(shop.orders),
        "estimated_price_lines": _money(shop.lines.filter("price_estimated")),
        "purchase_before_signup_review": customers.filter(
            F.col("has_qualifying_purchase") & (F.col("latest_purchase") < F.col("signup_date"))
        ),
        "segment_transition_matrix": pivot_counts(
            transitions_from(scenarios).filter(F.col("comparison") == "fixed_frequency"),
            "from_segment",
            "to_segment",
            "customers",
            SEGMENT_COLUMNS,
        ),
        "category_original_labels": category_original_labels(spark, root),
        "exact_duplicate_order_rows": exact_duplicate_orders(spark, root),
        "conflicting_orders": conflicting_orders(spark, root),
        "foreign_key_orphans": foreign_key_orphans(spark, root),
        "source_inventory": lambda: source_inventory(spark, root, output=folder),
    }
    if playbook is not None:
        tables["segment_actions"] = rfm.attach_actions(customers, playbook)
    return tables


# --- summaries of primary buyers ---------------------------------------------------------------


def segment_summary_from(primary: DataFrame) -> DataFrame:
    agg = primary.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("frequency").cast("bigint").alias("orders"),
        F.sum("monetary").alias("merchandise"),
        F.median("recency").cast("double").alias("median_recency"),
        F.count_if(F.col("frequency") >= 2).alias("repeat_buyers"),
    )
    gaps = exact_percentiles(primary, "median_purchase_gap_days", [0.5], ["segment"]).select(
        "segment", F.col("percentile").alias("median_customer_gap_days")
    )
    out = share_within(agg, [], "customers", "customer_share")
    out = share_within(out, [], "merchandise", "merchandise_share")
    return out.join(gaps, "segment", "left").select(
        "segment",
        "customers",
        "orders",
        "merchandise",
        "median_recency",
        "median_customer_gap_days",
        "repeat_buyers",
        "customer_share",
        "merchandise_share",
        ratio("merchandise", "orders").alias("aov"),
    )


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per segment of primary buyers: size, orders, value, medians, shares and AOV."""
    return segment_summary_from(scored_customers(spark, root).filter("primary_eligible"))


def population_coverage_from(customers: DataFrame) -> DataFrame:
    return customers.groupBy("eligibility").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("frequency"), F.lit(0)).cast("bigint").alias("completed_orders"),
        F.coalesce(F.sum("observed_partial_spend"), F.lit(0.0)).alias("observed_partial_spend"),
    )


def population_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Accounts, qualifying orders and observed spend per eligibility class."""
    return population_coverage_from(features(spark, root))


def _m80(primary: DataFrame, value: str = "monetary") -> F.Column:
    """The exact 80th percentile of ``value`` as a scalar subquery (null without buyers)."""
    return exact_percentiles(primary, value, [0.8]).select("percentile").scalar()


def inactivity_from(
    primary: DataFrame, settings: RfmSettings = DEFAULT_SETTINGS, high_value: F.Column | None = None
) -> DataFrame:
    """High-value buyers (value >= 80th percentile) inactive for at least each threshold.

    ``high_value`` is that percentile where it is known.  It is a scalar subquery; a missing threshold (no buyers) leaves every
    count at zero.
    """
    marked = primary.withColumn("_m80", _m80(primary) if high_value is None else high_value)
    high = F.coalesce(F.col("monetary") >= F.col("_m80"), F.lit(False))
    agg = marked.agg(
        *[F.count_if(high & (F.col("recency") >= d)).alias(f"c{d}") for d in settings.inactivity_days],
        *[F.sum(F.when(high & (F.col("recency") >= d), F.col("monetary"))).alias(f"v{d}") for d in settings.inactivity_days],
    )
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(d).alias("days"),
                        F.col(f"c{d}").alias("customers"),
                        F.coalesce(F.col(f"v{d}"), F.lit(0.0)).alias("historical_value"),
                    )
                    for d in settings.inactivity_days
                ]
            )
        )
    )


def high_value_inactivity(spark: SparkSession, root: str) -> DataFrame:
    """High-value primary buyers inactive for at least 90, 180 and 270 days."""
    return inactivity_from(features(spark, root).filter("primary_eligible"))


def audience_from(
    primary: DataFrame, settings: RfmSettings = DEFAULT_SETTINGS, high_value: F.Column | None = None
) -> DataFrame:
    marked = primary.withColumn("_m80", _m80(primary) if high_value is None else high_value)
    return marked.filter((F.col("monetary") >= F.col("_m80")) & (F.col("recency") >= settings.audience_days)).select(
        "customer_id", "acquisition_channel", "recency", "frequency", "monetary", "R", "F", "M", "segment"
    )


def high_value_inactive_audience(spark: SparkSession, root: str) -> DataFrame:
    """The customer rows behind the 180-day high-value inactivity count."""
    return audience_from(scored_customers(spark, root).filter("primary_eligible"))


def recent_inactivity_from(primary: DataFrame, settings: RfmSettings = DEFAULT_SETTINGS) -> DataFrame:
    marked = primary.withColumn("_m80", _m80(primary, "value_2025"))
    hit = F.coalesce((F.col("value_2025") >= F.col("_m80")) & (F.col("recency") >= settings.audience_days), F.lit(False))
    return marked.agg(
        F.lit("2025 only value").alias("definition"),
        F.count_if(hit).alias("customers"),
        F.coalesce(F.sum(F.when(hit, F.col("value_2025"))), F.lit(0.0)).alias("historical_value"),
        F.max("_m80").alias("monetary_80th"),
    )


def recent_value_inactivity(spark: SparkSession, root: str) -> DataFrame:
    """180-day high-value inactivity with value = spend since the recent-value date."""
    return recent_inactivity_from(features(spark, root).filter("primary_eligible"))


def scoring_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Scores and segments under four definitions, each with its own boundaries."""
    return rfm.score_scenarios(features(spark, root))


def scenario_summary_from(scenarios: DataFrame) -> DataFrame:
    return scenarios.groupBy("definition", "segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("value").alias("value")
    )


def scenario_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customers and value per segment under each definition."""
    return scenario_summary_from(scoring_scenarios(spark, root))


COMPARISONS = (("fixed_frequency", "Fixed frequency"), ("estimated_price", "Estimated historical prices"))


def transitions_from(scenarios: DataFrame) -> DataFrame:
    """Primary segment to fixed-frequency or estimated-price segment, per customer.

    One pass: the scenario rows are grouped by customer with conditional maxima.
    """
    defs = ["Primary"] + [d for _, d in COMPARISONS]
    per_customer = (
        scenarios.filter(F.col("definition").isin(*defs))
        .groupBy("customer_id")
        .agg(*[F.max(F.when(F.col("definition") == d, F.col("segment"))).alias(f"s{i}") for i, d in enumerate(defs)])
        .filter(F.col("s0").isNotNull())
    )
    pairs = per_customer.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("comparison"), F.col("s0").alias("from_segment"), F.col(f"s{i}").alias("to_segment"))
                    for i, (name, _) in enumerate(COMPARISONS, start=1)
                ]
            )
        )
    )
    return pairs.groupBy("comparison", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))


def segment_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How primary buyers move to their fixed-frequency or estimated-price segment."""
    return transitions_from(scoring_scenarios(spark, root))


SEGMENT_COLUMNS = tuple((s, s.lower().replace(" ", "_").replace("-", "_")) for s in SEGMENTS)


def segment_transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Wide zero-filled matrix from primary to fixed-frequency segment."""
    t = segment_transitions(spark, root).filter(F.col("comparison") == "fixed_frequency")
    return pivot_counts(t, "from_segment", "to_segment", "customers", SEGMENT_COLUMNS)


def top_spenders_from(primary: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` largest primary buyers by monetary value (ties by customer id).

    ``orderBy(...).limit(n)`` is planned as a per-partition top-n and a merge, so
    only n rows per partition move; the rank window then sees at most n rows.
    """
    order = [F.col("monetary").desc(), F.col("customer_id").asc()]
    top = primary.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "customer_id",
        "acquisition_channel",
        "recency",
        "frequency",
        "monetary",
        "segment",
    )


def top_spenders(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The twenty primary buyers with the largest monetary value."""
    return top_spenders_from(scored_customers(spark, root).filter("primary_eligible"), n)


def concentration_from(primary: DataFrame, ns: Sequence[int] = (1, 10, 19, 95)) -> DataFrame:
    """Value of the top n spenders, its share, and the mean of everyone else.

    The top max(n) rows (a bounded top-k) are stacked with one all-buyers total row
    and reduced in a single aggregate; no join is needed.
    """
    k = max(ns)
    top = primary.select("monetary", "customer_id").orderBy(F.col("monetary").desc(), "customer_id").limit(k)
    ranked = top.select(F.row_number().over(Window.orderBy(F.col("monetary").desc(), "customer_id")).alias("_r"), "monetary")
    totals = primary.agg(F.sum("monetary").alias("monetary"), F.count(F.lit(1)).alias("_n")).select(
        F.lit(0).alias("_r"), "monetary", "_n"
    )
    stacked = ranked.withColumn("_n", F.lit(None).cast("bigint")).unionByName(totals)
    agg = stacked.agg(
        F.max(F.when(F.col("_r") == 0, F.col("monetary"))).alias("_total"),
        F.max(F.when(F.col("_r") == 0, F.col("_n"))).alias("_count"),
        *[F.sum(F.when((F.col("_r") >= 1) & (F.col("_r") <= n), F.col("monetary"))).alias(f"t{n}") for n in ns],
    )
    rows = agg.select(
        "_total",
        "_count",
        F.inline(F.array(*[F.struct(F.lit(n).alias("top_customers"), F.col(f"t{n}").alias("value")) for n in ns])),
    )
    rest = F.col("_count") - F.least(F.col("top_customers").cast("bigint"), F.col("_count"))
    value = F.coalesce(F.col("value"), F.lit(0.0))
    return rows.select(
        "top_customers",
        value.alias("value"),
        ratio(value, F.col("_total")).alias("share"),
        F.when(rest > 0, (F.col("_total") - value) / rest).alias("remaining_mean"),
    )


def spend_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Share of primary value held by the top 1, 10, 19 and 95 spenders."""
    return concentration_from(features(spark, root).filter("primary_eligible"))


# --- channels and cohorts -------------------------------------------------------------------------

PERIODS = {"annual": "signup_cohort", "half_year": "signup_half"}


def _listed(settings: RfmSettings) -> dict[str, tuple[str, ...]]:
    return {"annual": settings.annual_cohorts, "half_year": settings.half_year_cohorts}


def channel_activation(spark: SparkSession, root: str) -> DataFrame:
    """Per channel over all accounts: activation and price coverage."""
    return cohorts.channel_activation(features(spark, root))


def channel_monthly_activation(spark: SparkSession, root: str) -> DataFrame:
    """Per channel and month: accounts making their first qualifying purchase, and the
    running share of the channel's accounts activated so far."""
    return cohorts.monthly_activation(read_table(spark, root, "web_accounts"), audited_orders(spark, root))


def channel_segment_shares(spark: SparkSession, root: str) -> DataFrame:
    """Buyers, orders and value per channel and segment."""
    return cohorts.channel_segment_shares(scored_customers(spark, root))


def channel_cohort_price_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Accounts per channel, signup year and eligibility class."""
    return cohorts.channel_cohort_coverage(features(spark, root))


def cohort_support_from(customers: DataFrame, settings: RfmSettings = DEFAULT_SETTINGS) -> DataFrame:
    return cohorts.cohort_support(customers, PERIODS, _listed(settings), settings.cohort_minimum)


def cohort_support(spark: SparkSession, root: str) -> DataFrame:
    """Primary buyers per channel and listed cohort, and whether the channel is supported."""
    return cohort_support_from(features(spark, root))


def cohort_weights(spark: SparkSession, root: str) -> DataFrame:
    """Common cohort weights pooled over supported channels."""
    return cohorts.cohort_weights(cohort_support(spark, root), _listed(DEFAULT_SETTINGS))


def cohort_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Raw metric means per channel and cohort."""
    return cohorts.cohort_metrics(scored_customers(spark, root), PERIODS)


def adjusted_from(customers: DataFrame, settings: RfmSettings = DEFAULT_SETTINGS) -> DataFrame:
    support = cohort_support_from(customers, settings)
    weights = cohorts.cohort_weights(support, _listed(settings))
    return cohorts.cohort_adjusted(cohorts.cohort_metrics(customers, PERIODS), support, weights)


def cohort_adjusted_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per supported channel, metrics reweighted to the common cohort mix."""
    return adjusted_from(scored_customers(spark, root))


# --- categories ---------------------------------------------------------------------------------------


def category_summary_from(customers: DataFrame, shop: Shop, products: DataFrame) -> DataFrame:
    """Value, units and orders per segment and category over primary buyers' qualifying orders.

    Lines meet the qualifying orders of primary buyers (semi-joined through their
    customer ids) and the product categories; the category table is small and
    fixed, the order side is one row per order.
    """
    primary = customers.filter("primary_eligible").select("customer_id", "segment")
    orders = shop.orders.filter("qualifying").select("order_id", "customer_id")
    buyer_orders = orders.join(primary, "customer_id", "inner").select("order_id", "segment")
    lines = shop.lines.select("order_id", "product_id", "quantity", "net_line")
    cats = rfm.category_mapping(products).select("product_id", "category_normalized")
    joined = lines.join(buyer_orders, "order_id", "inner").join(cats, "product_id", "inner")
    return joined.groupBy("segment", "category_normalized").agg(
        F.sum("net_line").cast("double").alias("merchandise"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.count_distinct("order_id").alias("orders"),
    )


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Value, units and orders per segment and normalised category."""
    shop = price_shop(spark, root)
    return category_summary_from(scored_customers(spark, root, shop=shop), shop, read_table(spark, root, "web_products"))


def category_totals(spark: SparkSession, root: str, segment: str | None = None) -> DataFrame:
    """Merchandise per category for one segment, or for all primary segments."""
    s = category_summary(spark, root)
    if segment is not None:
        s = s.filter(F.col("segment") == segment)
    return s.groupBy("category_normalized").agg(F.sum("merchandise").alias("merchandise"))


# --- dashboard selections -------------------------------------------------------------------------------

RECORD_COLUMNS = (
    "customer_id",
    "acquisition_channel",
    "signup_cohort",
    "segment",
    "primary_eligible",
    "recency",
    "frequency",
    "monetary",
    "observed_partial_spend",
)


def dashboard_records(customers: DataFrame) -> DataFrame:
    """The nine fields of one customer record for the dashboard."""
    return customers.select(*RECORD_COLUMNS)


def select_records(
    records: DataFrame,
    population: str = "primary",
    channel: str | None = None,
    signup_year: str | None = None,
    segment: str | None = None,
    min_recency: int = 0,
    max_recency: int = 731,
    include_unknown: bool = True,
) -> DataFrame:
    """Dashboard selection; blank selectors mean all, recency bounds are inclusive."""
    if population == "primary":
        cond = F.col("primary_eligible")
    elif population == "incomplete":
        cond = F.col("segment") == rfm.INCOMPLETE
    elif population == "all":
        cond = F.lit(True)
    else:
        raise ValueError(f"unknown population {population!r}")
    for column, value in (("acquisition_channel", channel), ("signup_cohort", signup_year), ("segment", segment)):
        if value:
            cond = cond & (F.col(column) == value)
    r = F.col("recency")
    in_range = F.when(r.isNull(), F.lit(include_unknown)).otherwise(r.between(min_recency, max_recency))
    return records.filter(F.coalesce(cond & in_range, F.lit(False)))


def filtered_customers(spark: SparkSession, root: str, **selection) -> DataFrame:
    """Customer records selected by population, channel, year, segment and recency."""
    return select_records(dashboard_records(scored_customers(spark, root)), **selection)


def _value() -> F.Column:
    return F.coalesce(F.col("monetary"), F.col("observed_partial_spend"), F.lit(0.0))


def selection_kpis(spark: SparkSession, root: str, **selection) -> DataFrame:
    """Cards for a selection: accounts, buyers, orders, value and whether it is partial."""
    sel = filtered_customers(spark, root, **selection)
    buyer = F.col("frequency").isNotNull()
    return sel.agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(buyer).alias("buyers"),
        F.coalesce(F.sum(F.when(buyer, F.col("frequency"))), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum(F.when(buyer, _value())), F.lit(0.0)).alias("value"),
        F.coalesce(F.bool_or(buyer & ~F.col("primary_eligible")), F.lit(False)).alias("any_partial"),
    )


def selection_segments(spark: SparkSession, root: str, **selection) -> DataFrame:
    """Per segment of a selection: accounts, account share, value, orders and AOV."""
    sel = filtered_customers(spark, root, **selection)
    agg = sel.groupBy("segment").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum(_value()).alias("value"),
        F.coalesce(F.sum("frequency"), F.lit(0)).cast("bigint").alias("orders"),
    )
    out = share_within(agg, [], "accounts", "account_share")
    return out.select("segment", "accounts", "account_share", "value", "orders", ratio("value", "orders").alias("aov"))


def customer_preview(spark: SparkSession, root: str, n: int = 100, **selection) -> DataFrame:
    """The first ``n`` selected records by customer id, with their position."""
    top = filtered_customers(spark, root, **selection).orderBy("customer_id").limit(n)
    return top.select(F.row_number().over(Window.orderBy("customer_id")).alias("position"), *RECORD_COLUMNS)


#: The parts of the dashboard's summary and the tables of a run that hold them.
DASHBOARD_TABLES = {
    "inactivity": "high_value_inactivity",
    "adjusted_cohorts": "cohort_adjusted_metrics",
    "categories": "category_summary",
    "scenarios": "scenario_segment_summary",
}


def dashboard_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's summary as one row, each part a sorted array of the records of a written table.

    All of them summarise a fixed number of groups, so the row stays small however many
    customers there are.
    """

    def records(table: str) -> F.Column:
        part = spark.read.parquet(f"{folder}/{table}")
        return part.agg(F.array_sort(F.collect_list(F.struct(*part.columns)))).scalar()

    return spark.range(1).select(*[records(table).alias(name) for name, table in DASHBOARD_TABLES.items()])


def write_dashboard(spark: SparkSession, customers: DataFrame, folder: str) -> None:
    """Write the dashboard's records, one per account, and its summary, nulls kept in both."""
    for name, table in (("records", dashboard_records(customers)), ("summary", dashboard_summary(spark, folder))):
        table.write.mode("overwrite").option("ignoreNullFields", "false").json(f"{folder}/dashboard_{name}")


def customer_records_export(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the dashboard's records as JSON Lines with its summary; read the records back."""
    folder = output or job_folder(spark, JOB, root)
    shop = price_shop(spark, root)
    customers = scored_customers(spark, root, shop=shop)
    summaries = {
        "high_value_inactivity": inactivity_from(customers.filter("primary_eligible")),
        "cohort_adjusted_metrics": adjusted_from(customers),
        "category_summary": category_summary_from(customers, shop, read_table(spark, root, "web_products")),
        "scenario_segment_summary": scenario_summary_from(rfm.score_scenarios(customers)),
    }
    write_tables(summaries, folder)
    write_dashboard(spark, customers, folder)
    records = dashboard_records(customers)
    return spark.read.schema(records.schema).json(f"{folder}/dashboard_records").select(*RECORD_COLUMNS)


def _quoted(c: F.Column) -> F.Column:
    """A CSV field: the value as text in double quotes, inner quotes doubled, null empty."""
    text = F.coalesce(c.cast("string"), F.lit(""))
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def audience_export(spark: SparkSession, root: str, output: str | None = None, **selection) -> DataFrame:
    """Write a selection as CSV lines (header, then every value quoted); return the lines.

    Lines are formatted, numbered and sorted on the executors; one last task writes
    them in order to a single file.
    """
    folder = output or job_folder(spark, JOB, root)
    sel = filtered_customers(spark, root, **selection)
    body = sel.select("customer_id", F.concat_ws(",", *[_quoted(F.col(c)) for c in RECORD_COLUMNS]).alias("line"))
    numbered = line_numbers(body, ["customer_id"], start=2).select("line_no", "line")
    header = spark.createDataFrame([(1, ",".join(RECORD_COLUMNS))], "line_no int, line string")
    lines = header.unionByName(numbered)
    lines.orderBy("line_no").select("line").coalesce(1).write.mode("overwrite").text(f"{folder}/audience_export")
    return lines


def segment_actions(spark: SparkSession, root: str, playbook: DataFrame) -> DataFrame:
    """Attach the playbook's action and success metric to every primary buyer."""
    return rfm.attach_actions(scored_customers(spark, root), playbook)


# --- ledger, metadata and audit tables -----------------------------------------------------------------

LEDGER_SCHEMA = StructType(
    [StructField("check", StringType(), False), StructField("passed", BooleanType(), False), StructField("detail", StringType(), True)]
)


def _total(value: str) -> F.Column:
    return F.coalesce(F.sum(value).cast("double"), F.lit(0.0))


def _measured() -> dict[str, dict[str, F.Column]]:
    """Figures taken of the tables while they are written, for the check ledger."""
    primary = F.col("primary_eligible")
    return {
        "customer_rfm": {
            "accounts": F.count(F.lit(1)),
            "buyers": F.count_if("has_qualifying_purchase"),
            "scored": F.count_if("primary_eligible"),
            "orders": F.coalesce(F.sum(F.when(primary, F.col("frequency"))), F.lit(0)),
            "value": F.coalesce(F.sum(F.when(primary, F.col("monetary"))), F.lit(0.0)),
            "incomplete_valued": F.count_if((F.col("eligibility") == rfm.INCOMPLETE) & F.col("monetary").isNotNull()),
        },
        "order_lines": {
            "lines": F.count(F.lit(1)),
            "value": _total("net_line"),
            "invalid": F.count_if(~F.coalesce((F.col("quantity") > 0) & (F.col("discount_amount") >= 0), F.lit(False))),
            "negative": F.count_if(F.col("net_line") < 0),
            "estimated": F.count_if("price_estimated"),
            "inestimable": F.count_if(F.col("estimated_unit_price").isNull()),
        },
        "order_level_audit": {"orders": F.count(F.lit(1)), "value": _total("observed_merchandise")},
        "population_coverage": {"customers": F.coalesce(F.sum("customers"), F.lit(0))},
        "segment_summary": {"orders": F.coalesce(F.sum("orders"), F.lit(0)), "value": _total("merchandise")},
        "channel_segment_shares": {"buyers": F.coalesce(F.sum("buyers"), F.lit(0)), "value": _total("value")},
        "category_summary": {"value": _total("merchandise")},
        "cohort_weights": {"annual": F.coalesce(F.sum(F.when(F.col("period_type") == "annual", F.col("common_weight"))), F.lit(0.0))},
    }


def write_checked_tables(
    spark: SparkSession, root: str, folder: str, shop: Shop, settings: RfmSettings = DEFAULT_SETTINGS
) -> tuple[DataFrame, dict[str, dict[str, object]]]:
    """Write the customer table and the tables whose totals must agree; return the first with all figures."""
    table, bounds = rfm.score_customers(features(spark, root, settings, shop=shop))
    first = {"customer_rfm": table, "scoring_boundaries": rfm.boundaries_table(bounds)}
    figures = write_tables(first, folder, measure=_measured())
    customers = spark.read.parquet(f"{folder}/customer_rfm")
    support = cohort_support_from(customers, settings)
    tables = {
        "order_lines": _money(shop.lines),
        "order_level_audit": _money(shop.orders),
        "category_mapping": rfm.category_mapping(read_table(spark, root, "web_products")),
        "population_coverage": population_coverage_from(customers),
        "segment_summary": segment_summary_from(customers.filter("primary_eligible")),
        "channel_segment_shares": cohorts.channel_segment_shares(customers),
        "category_summary": category_summary_from(customers, shop, read_table(spark, root, "web_products")),
        "cohort_support": support,
        "cohort_weights": cohorts.cohort_weights(support, _listed(settings)),
    }
    figures |= write_tables(tables, folder, measure=_measured())
    labels = spark.read.parquet(f"{folder}/category_mapping").agg(F.count_distinct("category_normalized")).first()[0]
    return customers, figures | {"category_mapping": {"labels": labels}}


def compare_totals(figures: dict[str, dict[str, object]], settings: RfmSettings = DEFAULT_SETTINGS) -> list[tuple[str, float, float, bool]]:
    """Each summary's total beside that of the rows it summarises: (check, actual, expected, passed).

    Counts must be equal; money and weights may differ by rounding.
    """
    buyers = figures["customer_rfm"]
    counts = {
        "population": (figures["population_coverage"]["customers"], buyers["accounts"]),
        "segment_orders": (figures["segment_summary"]["orders"], buyers["orders"]),
        "channel_buyers": (figures["channel_segment_shares"]["buyers"], buyers["scored"]),
        "categories": (figures["category_mapping"]["labels"], settings.categories),
    }
    amounts = {
        "segment_value": (figures["segment_summary"]["value"], buyers["value"]),
        "channel_value": (figures["channel_segment_shares"]["value"], buyers["value"]),
        "category_value": (figures["category_summary"]["value"], buyers["value"]),
        "line_value": (figures["order_lines"]["value"], figures["order_level_audit"]["value"]),
        "annual_weights": (figures["cohort_weights"]["annual"], 1.0),
    }
    rows = [(name, float(a), float(b), a == b) for name, (a, b) in counts.items()]
    return rows + [(name, float(a), float(b), within(a, b)) for name, (a, b) in amounts.items()]


def rfm_totals_reconciliation(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Whether the study's summaries add up to its buyers, orders and lines: one row per pair of totals.

    A difference is reported and stops nothing.
    """
    folder = output or job_folder(spark, JOB, root)
    _, figures = write_checked_tables(spark, root, folder, price_shop(spark, root))
    return spark.createDataFrame(compare_totals(figures), "check string, actual double, expected double, passed boolean")


def validation_ledger(
    spark: SparkSession,
    root: str,
    customers: DataFrame,
    shop: Shop,
    figures: dict[str, dict[str, object]],
    settings: RfmSettings = DEFAULT_SETTINGS,
    expected: dict[str, int] | None = None,
) -> DataFrame:
    """Named checks of one run: keys, foreign keys, line rules, reconciliations, scores.

    Most figures were taken while the tables were written; only scalars reach the driver.
    ``expected`` maps count names (accounts, buyers, scored, orders) to expected values.
    """
    orders, lines, buyers = figures["order_level_audit"]["orders"], figures["order_lines"], figures["customer_rfm"]
    copies = quality.surplus_copies(read_table(spark, root, "web_orders")).first()
    left = copies["rows"] - copies["surplus"]
    checks = [("Exact duplicate orders removed", orders == left, f"{copies['surplus']} surplus copies, {orders} of {left} orders kept")]
    for name, table, key in (
        ("Order ids unique after de-duplication", shop.orders, "order_id"),
        ("web_accounts customer_id unique", read_table(spark, root, "web_accounts"), "customer_id"),
        ("web_products product_id unique", read_table(spark, root, "web_products"), "product_id"),
    ):
        repeated = repeated_keys(table, [key]).count()
        checks.append((name, repeated == 0, f"{repeated} repeated ids"))
    for r in foreign_key_orphans(spark, root).collect():
        checks.append((f"Foreign key {r['relation']}", bool(r["passed"]), f"{r['orphan_rows']} orphan rows"))
    checks.append(("Valid line quantities and discounts", lines["invalid"] == 0, f"{lines['invalid']} invalid lines"))
    checks.append(("No negative priced net lines", lines["negative"] == 0, f"{lines['negative']} negative lines"))
    checks.append(("Every missing price estimable", lines["inestimable"] == 0, f"{lines['inestimable']} of {lines['estimated']} lines"))
    primary = customers.filter("primary_eligible")
    unpriced = shop.orders.filter("qualifying and not complete_price").join(primary.select("customer_id"), "customer_id", "left_semi").count()
    checks.append(("Scored buyers fully priced", unpriced == 0, f"{unpriced} qualifying orders without a full price"))
    checks.append(("Incomplete buyers have no monetary", buyers["incomplete_valued"] == 0, f"{buyers['incomplete_valued']} buyers"))
    checks += [(f"Totals agree: {name}", passed, f"{a} vs {b}") for name, a, b, passed in compare_totals(figures, settings)]
    scores = primary.select(
        F.inline(F.array(*[
            F.struct(F.lit(label).alias("metric"), F.col(c).cast("double").alias("value"), F.col(label).alias("score"))
            for label, c in (("R", "recency"), ("F", "frequency"), ("M", "monetary"))
        ]))
    )
    split = scores.groupBy("metric", "value").agg((F.min("score") != F.max("score")).alias("split")).filter("split")
    uneven = {r["metric"]: r["count"] for r in split.groupBy("metric").count().collect()}
    checks += [(f"Equal {m} values get equal scores", m not in uneven, f"{uneven.get(m, 0)} values with several scores") for m in "RFM"]
    checks += [(f"Expected {name}", buyers[name] == value, f"{buyers[name]} vs {value}") for name, value in (expected or {}).items()]
    return spark.createDataFrame(checks, LEDGER_SCHEMA)


def rfm_validation_checks(spark: SparkSession, root: str, output: str | None = None, expected: dict[str, int] | None = None) -> DataFrame:
    """The RFM run's ledger of named checks."""
    shop = price_shop(spark, root)
    customers, figures = write_checked_tables(spark, root, output or job_folder(spark, JOB, root), shop)
    return validation_ledger(spark, root, customers, shop, figures, expected=expected)


def metadata_record(customers: DataFrame, bounds_table: DataFrame, support: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row describing a run: boundaries, buyers, value, supported channels, checks.

    The boundary arrays form the row; every other figure is a scalar subquery.
    """
    order = F.array_sort(F.collect_list(F.struct(F.col("percentile"), F.col("R"), F.col("F"), F.col("M"))))
    primary = customers.filter("primary_eligible")
    buyers = primary.agg(F.count(F.lit(1))).scalar()
    value = primary.agg(F.coalesce(F.sum("monetary"), F.lit(0.0))).scalar()
    channels = support.filter((F.col("period_type") == "annual") & F.col("supported")).agg(
        F.array_sort(F.collect_set("acquisition_channel"))
    ).scalar()
    passed = ledger.agg(F.count_if("passed")).scalar()
    total = ledger.agg(F.count(F.lit(1))).scalar()
    return bounds_table.agg(order.alias("_b")).select(
        F.transform("_b", lambda s: s["R"]).alias("r_boundaries"),
        F.transform("_b", lambda s: s["F"]).alias("f_boundaries"),
        F.transform("_b", lambda s: s["M"]).alias("m_boundaries"),
        buyers.alias("primary_buyers"),
        value.alias("primary_value"),
        channels.alias("supported_annual_channels"),
        passed.alias("checks_passed"),
        total.alias("checks_total"),
    )


def run_metadata(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The run's metadata record, written as JSON and read back."""
    folder = output or job_folder(spark, JOB, root)
    shop = price_shop(spark, root)
    customers, figures = write_checked_tables(spark, root, folder, shop)
    bounds, support = (spark.read.parquet(f"{folder}/{n}") for n in ("scoring_boundaries", "cohort_support"))
    meta = metadata_record(customers, bounds, support, validation_ledger(spark, root, customers, shop, figures))
    meta.write.mode("overwrite").option("ignoreNullFields", "false").json(f"{folder}/analysis_metadata")
    return spark.read.schema(meta.schema).json(f"{folder}/analysis_metadata")


#: The queryable audit tables and the tables of a run that they are copies of.
AUDIT_TABLES = {
    "customers_rfm": "customer_rfm",
    "orders_audit": "order_level_audit",
    "lines_audit": "order_lines",
    "products": "category_mapping",
    "segment_summary": "segment_summary",
    "channel_comparison": "channel_segment_shares",
}


def write_audit_tables(spark: SparkSession, written: str, folder: str) -> DataFrame:
    """Replace the six queryable audit tables by a run's tables and register them as temporary views."""
    write_tables({name: spark.read.parquet(f"{written}/{source}") for name, source in AUDIT_TABLES.items()}, folder)
    for name in AUDIT_TABLES:
        spark.read.parquet(f"{folder}/{name}").createOrReplaceTempView(name)
    return read_back_counts(spark, folder, list(AUDIT_TABLES))


def audit_tables_write(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the six audit tables (replacing earlier ones); rows read back per table."""
    folder = job_folder(spark, JOB, root)
    write_checked_tables(spark, root, folder, price_shop(spark, root))
    return write_audit_tables(spark, folder, output or f"{folder}/audit")
