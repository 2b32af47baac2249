"""Customer value: order pricing, customer features, RFM scores and segments.

Lines are reduced to one row per order before they meet the orders, orders to one
row per customer before they meet the accounts, so every join is between tables of
at most one row per key on one side.  Money is summed in ``decimal`` so that the
partition order cannot move a customer across a score boundary; it is turned into
``double`` only at the output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import elapsed_days, half_year_label
from quayside.functions.text import title_label
from quayside.operators.quantiles import exact_percentiles, in_ranges

# Eligibility classes, in the order they are tested.
PRIMARY = "Primary fully priced"
INCOMPLETE = "Incomplete historical prices"
NO_ORDER = "No observed order"
NON_QUALIFYING = "Only non-completed / outside window"

# Segments, in the order their rules are tested ("Developing" is the fallback).
SEGMENTS = (
    "Champions",
    "Loyal",
    "At risk",
    "Lapsed low-frequency",
    "Recent low-frequency",
    "Developing",
)

SCORE_PROBS = (0.2, 0.4, 0.6, 0.8)
PERCENTILE_LABELS = ("20%", "40%", "60%", "80%")

# Fixed frequency bands: 1, 2, 3-4, 5-7 and 8+ orders score 1 to 5.
FIXED_FREQUENCY_UPPER = (1, 2, 4, 7)


@dataclass(frozen=True)
class RfmSettings:
    """Dates and thresholds of one RFM study (all belong to the dataset, not the method)."""

    window_start: dt.date = dt.date(2024, 1, 1)
    window_end: dt.date = dt.date(2026, 1, 1)
    as_of: dt.date = dt.date(2026, 1, 1)
    recent_since: dt.date = dt.date(2025, 1, 1)
    qualifying_status: str = "completed"
    annual_cohorts: tuple[str, ...] = ("2024", "2025")
    half_year_cohorts: tuple[str, ...] = ("2024 H1", "2024 H2", "2025 H1", "2025 H2")
    cohort_minimum: int = 50
    inactivity_days: tuple[int, ...] = (90, 180, 270)
    audience_days: int = 180
    top_n: int = 20
    concentration_ns: tuple[int, ...] = (1, 10, 19, 95)
    channel_minimum: int = 50
    categories: int = 8


DEFAULT_SETTINGS = RfmSettings()


# --- orders and lines ---------------------------------------------------------------


def deduplicate(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows (map-side de-duplication before the shuffle)."""
    return df.distinct()


def product_median_prices(lines: DataFrame) -> DataFrame:
    """Median non-null unit price per product over all its lines.

    Uses the exact quantile helper, so a product on a large share of all lines
    never has all its distinct prices merged in one task.
    """
    medians = exact_percentiles(lines, "unit_price", [0.5], ["product_id"])
    return medians.select("product_id", F.col("percentile").alias("_median_price"))


def price_lines(lines: DataFrame) -> DataFrame:
    """Net line value and its product-median estimate.

    ``net_line`` = quantity * unit_price - discount_amount (a whole-line discount),
    null without a price.  The estimate replaces a missing price with the product's
    median price (kept to three decimals, the precision of a mean of two cents).
    """
    medians = product_median_prices(lines)
    priced = lines.join(medians, "product_id", "left")
    estimate = F.coalesce(
        F.col("unit_price").cast("decimal(15,3)"), F.round(F.col("_median_price"), 3).cast("decimal(15,3)")
    )
    return priced.select(
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount_amount",
        (F.col("quantity") * F.col("unit_price") - F.col("discount_amount")).alias("net_line"),
        estimate.alias("estimated_unit_price"),
        F.col("unit_price").isNull().alias("price_estimated"),
        (F.col("quantity") * estimate - F.col("discount_amount")).alias("estimated_net"),
    )


def order_totals(priced_lines: DataFrame) -> DataFrame:
    """Per order: observed and estimated merchandise (null when every term is null),
    lines without a price and line count."""
    return priced_lines.groupBy("order_id").agg(
        F.sum("net_line").alias("observed_merchandise"),
        F.sum("estimated_net").alias("estimated_merchandise"),
        F.count_if(F.col("unit_price").isNull()).alias("missing_prices"),
        F.count(F.lit(1)).alias("line_count"),
    )


def audit_orders(orders: DataFrame, totals: DataFrame, settings: RfmSettings = DEFAULT_SETTINGS) -> DataFrame:
    """De-duplicated orders with their totals and the completeness, window and
    qualifying flags.  Lineless orders are kept and are never fully priced."""
    joined = orders.join(totals, "order_id", "left")
    complete = F.coalesce((F.col("missing_prices") == 0) & F.col("line_count").isNotNull(), F.lit(False))
    in_window = F.coalesce(
        (F.col("order_date") >= F.lit(settings.window_start).cast("timestamp_ntz"))
        & (F.col("order_date") < F.lit(settings.window_end).cast("timestamp_ntz")),
        F.lit(False),
    )
    qualifying = in_window & F.coalesce(F.col("status") == settings.qualifying_status, F.lit(False))
    return joined.select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        "observed_merchandise",
        "estimated_merchandise",
        "missing_prices",
        "line_count",
        complete.alias("complete_price"),
        in_window.alias("in_window"),
        qualifying.alias("qualifying"),
    )


def status_coverage(audited: DataFrame) -> DataFrame:
    """Per status and window flag: orders, buyers, observed value, incompletely priced."""
    return audited.groupBy("status", "in_window").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("buyers"),
        F.coalesce(F.sum("observed_merchandise"), F.lit(0)).cast("double").alias("observed_partial_merchandise"),
        F.count_if(~F.col("complete_price")).alias("missing_price_orders"),
    )


# --- customers -------------------------------------------------------------------------


def spacing_medians(qualifying: DataFrame) -> DataFrame:
    """Median fractional days between consecutive orders, per customer with a repeat order.

    The orders are dealt into ranges of customer and time, so one customer's orders may
    spread over many tasks.  Gaps inside a range come from neighbouring orders, those
    between two ranges from the last order of one and the first of the next.
    """
    orders = in_ranges(qualifying.select("customer_id", "order_date", "order_id"), ["customer_id", "order_date", "order_id"])
    inside = Window.partitionBy("customer_id", "_range").orderBy("order_date", "order_id")
    gaps = orders.select("customer_id", elapsed_days(F.lag("order_date").over(inside), F.col("order_date")).alias("_gap"))
    edges = orders.groupBy("customer_id", "_range").agg(F.min("order_date").alias("_first"), F.max("order_date").alias("_last"))
    across = Window.partitionBy("customer_id").orderBy("_range")
    between = edges.select("customer_id", elapsed_days(F.lag("_last").over(across), F.col("_first")).alias("_gap"))
    medians = exact_percentiles(gaps.unionByName(between), "_gap", [0.5], ["customer_id"])
    return medians.select("customer_id", F.col("percentile").alias("median_purchase_gap_days"))


def purchase_features(audited: DataFrame, settings: RfmSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One row per customer with any order: features over their qualifying orders.

    Counts, sums and dates are plain grouped aggregates (partially aggregated before
    the shuffle, so a customer with very many orders costs one row per task).  Only
    the purchase spacing needs the orders in time order (``spacing_medians``); its
    result joins the other aggregates on the customer key they share.
    """
    q = F.col("qualifying")
    recent = q & (F.col("order_date") >= F.lit(settings.recent_since).cast("timestamp_ntz"))
    agg = audited.groupBy("customer_id").agg(
        F.max(F.when(q, F.col("order_date"))).alias("latest_purchase"),
        F.count_distinct(F.when(q, F.col("order_id"))).alias("_freq"),
        F.sum(F.when(q, F.col("observed_merchandise"))).alias("_observed"),
        F.sum(F.when(q, F.col("estimated_merchandise"))).alias("_estimated"),
        F.bool_and(F.when(q, F.col("complete_price"))).alias("_complete"),
        F.sum(F.when(recent, F.col("observed_merchandise"))).alias("_recent"),
    )
    gaps = spacing_medians(audited.filter(q))
    has_q = F.col("_freq") > 0
    # A one-digit zero: coalescing with it keeps each sum's own precision and scale
    # (a wide zero would push the result past 38 digits and cost a decimal place).
    zero = F.lit(0).cast("decimal(1,0)")
    as_of = F.lit(settings.as_of)
    return agg.join(gaps, "customer_id", "left").select(
        "customer_id",
        "latest_purchase",
        F.when(has_q, F.col("_freq")).alias("frequency"),
        F.when(has_q, F.coalesce("_observed", zero)).alias("observed_partial_spend"),
        F.when(has_q, F.coalesce("_estimated", zero)).alias("estimated_spend"),
        F.when(has_q, F.col("_complete")).alias("complete_price"),
        F.datediff(as_of, F.to_date("latest_purchase")).alias("recency"),
        F.col("median_purchase_gap_days").cast("double").alias("median_purchase_gap_days"),
        F.when(has_q, F.coalesce("_recent", zero)).alias("value_2025"),
        F.lit(True).alias("has_any_order"),
        has_q.alias("has_qualifying_purchase"),
    )


FEATURE_COLUMNS = (
    "customer_id",
    "signup_date",
    "acquisition_channel",
    "latest_purchase",
    "frequency",
    "observed_partial_spend",
    "estimated_spend",
    "complete_price",
    "recency",
    "median_purchase_gap_days",
    "value_2025",
    "has_any_order",
    "has_qualifying_purchase",
    "primary_eligible",
    "eligibility",
    "monetary",
    "signup_cohort",
    "signup_half",
)


def customer_features(accounts: DataFrame, features: DataFrame) -> DataFrame:
    """Every account with its purchase features, eligibility class and signup cohorts.

    Orders of unknown customers fall away in the left join from the accounts.
    """
    joined = accounts.join(features, "customer_id", "left")
    has_any = F.coalesce(F.col("has_any_order"), F.lit(False))
    has_q = F.coalesce(F.col("has_qualifying_purchase"), F.lit(False))
    primary = has_q & F.coalesce(F.col("complete_price"), F.lit(False))
    eligibility = (
        F.when(primary, F.lit(PRIMARY))
        .when(has_q, F.lit(INCOMPLETE))
        .when(~has_any, F.lit(NO_ORDER))
        .otherwise(F.lit(NON_QUALIFYING))
    )
    money = ("observed_partial_spend", "estimated_spend", "value_2025")
    out = joined.select(
        "customer_id",
        "signup_date",
        "acquisition_channel",
        "latest_purchase",
        "frequency",
        *[F.col(m).cast("double").alias(m) for m in money[:2]],
        "complete_price",
        "recency",
        "median_purchase_gap_days",
        F.col("value_2025").cast("double").alias("value_2025"),
        has_any.alias("has_any_order"),
        has_q.alias("has_qualifying_purchase"),
        primary.alias("primary_eligible"),
        eligibility.alias("eligibility"),
        F.when(primary, F.col("observed_partial_spend").cast("double")).alias("monetary"),
        F.year("signup_date").cast("string").alias("signup_cohort"),
        half_year_label("signup_date").alias("signup_half"),
    )
    return out.select(*FEATURE_COLUMNS)


# --- scoring ----------------------------------------------------------------------------

METRICS = (("R", "recency"), ("F", "frequency"), ("M", "value"))


def score_boundaries(population: DataFrame, by: Sequence[str] = ("definition",)) -> DataFrame:
    """Exact 20/40/60/80th percentiles of recency, frequency and value per definition.

    ``population`` holds ``(*by, recency, frequency, value)``.  The three metrics are
    unpivoted so that one distributed quantile computation serves all of them.
    Result: one row per definition with arrays ``R_b``, ``F_b``, ``M_b``.
    """
    long = population.select(
        *by,
        F.inline(
            F.array(
                *[F.struct(F.lit(label).alias("metric"), F.col(c).cast("double").alias("v")) for label, c in METRICS]
            )
        ),
    )
    pct = exact_percentiles(long, "v", SCORE_PROBS, [*by, "metric"])
    arrays = pct.groupBy(*by, "metric").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("prob_index", "percentile"))), lambda s: s["percentile"]).alias(
            "b"
        )
    )
    return arrays.groupBy(*by).agg(
        *[F.max(F.when(F.col("metric") == label, F.col("b"))).alias(f"{label}_b") for label, _ in METRICS]
    )


def bin_score(value: Column, bounds: Column) -> Column:
    """1 + the number of boundaries strictly below ``value`` (null stays null).

    A value equal to a boundary takes the lower bin, and tied boundaries skip scores.
    """
    below = F.size(F.filter(bounds, lambda b: b < value))
    return F.when(value.isNotNull(), (below + 1).cast("int"))


def fixed_frequency_score(frequency: Column) -> Column:
    """Frequency score from the fixed bands 1, 2, 3-4, 5-7, 8+."""
    s = F.lit(5)
    for score, upper in reversed(list(enumerate(FIXED_FREQUENCY_UPPER, start=1))):
        s = F.when(frequency <= upper, F.lit(score)).otherwise(s)
    return F.when(frequency.isNotNull(), s.cast("int"))


def segment_of(r: Column, f: Column, m: Column) -> Column:
    """First matching segment rule."""
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), F.lit(SEGMENTS[0]))
        .when((r >= 3) & (f >= 4), F.lit(SEGMENTS[1]))
        .when((r <= 2) & (f >= 3), F.lit(SEGMENTS[2]))
        .when((r <= 2) & (f <= 2), F.lit(SEGMENTS[3]))
        .when((r >= 4) & (f <= 2), F.lit(SEGMENTS[4]))
        .otherwise(F.lit(SEGMENTS[5]))
    )


def apply_scores(population: DataFrame, bounds: DataFrame, fixed_frequency: Column | None = None) -> DataFrame:
    """Score a population against its definition's boundaries and assign segments.

    ``bounds`` has one row per definition (a handful), so it is broadcast.
    """
    joined = population.join(F.broadcast(bounds), "definition", "inner")
    r = (F.lit(6) - bin_score(F.col("recency").cast("double"), F.col("R_b"))).cast("int")
    f_quant = bin_score(F.col("frequency").cast("double"), F.col("F_b"))
    f = f_quant if fixed_frequency is None else F.when(fixed_frequency, fixed_frequency_score(F.col("frequency"))).otherwise(f_quant)
    m = bin_score(F.col("value").cast("double"), F.col("M_b"))
    scored = joined.withColumn("R", r).withColumn("F", f).withColumn("M", m)
    return scored.withColumn("segment", segment_of(F.col("R"), F.col("F"), F.col("M"))).drop("R_b", "F_b", "M_b")


def primary_population(customers: DataFrame, definition: str = "Primary", value: str = "monetary") -> DataFrame:
    """Primary buyers as a scoring population ``(definition, ..., value)``."""
    return customers.filter("primary_eligible").select(
        F.lit(definition).alias("definition"), "customer_id", "recency", "frequency", F.col(value).alias("value")
    )


def scenario_populations(customers: DataFrame) -> DataFrame:
    """The four scoring definitions stacked into one population."""
    primary = customers.filter("primary_eligible")
    buyers = customers.filter("has_qualifying_purchase")
    cols = ["customer_id", "recency", "frequency"]
    return (
        primary.select(F.lit("Primary").alias("definition"), *cols, F.col("monetary").alias("value"))
        .unionByName(primary.select(F.lit("Fixed frequency").alias("definition"), *cols, F.col("monetary").alias("value")))
        .unionByName(
            buyers.select(F.lit("Estimated historical prices").alias("definition"), *cols, F.col("estimated_spend").alias("value"))
        )
        .unionByName(primary.select(F.lit("2025 only value").alias("definition"), *cols, F.col("value_2025").alias("value")))
    )


def score_scenarios(customers: DataFrame) -> DataFrame:
    """Scores and segments under the four definitions, boundaries recomputed for each.

    The fixed-frequency definition shares the primary population, so its R, M and
    quantile F boundaries equal the primary ones; only F uses the fixed bands.
    """
    pops = scenario_populations(customers)
    bounds = score_boundaries(pops)
    scored = apply_scores(pops, bounds, fixed_frequency=F.col("definition") == "Fixed frequency")
    return scored.select("definition", "customer_id", "recency", "frequency", "value", "R", "F", "M", "segment")


def score_customers(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Primary RFM scores for every account; returns (customer table, boundaries)."""
    pop = primary_population(customers)
    bounds = score_boundaries(pop)
    scored = apply_scores(pop, bounds).select("customer_id", "R", "F", "M", "segment")
    table = customers.join(scored, "customer_id", "left").withColumn(
        "segment", F.coalesce(F.col("segment"), F.col("eligibility"))
    )
    return table, bounds


def boundaries_table(bounds: DataFrame) -> DataFrame:
    """Boundary arrays as four rows, percentile '20%' to '80%', columns R, F, M.

    The four labels are a fixed frame; without primary buyers the values are null.
    """
    labels = bounds.sparkSession.createDataFrame(list(enumerate(PERCENTILE_LABELS)), "i int, percentile string")
    exploded = bounds.select(F.posexplode(F.arrays_zip("R_b", "F_b", "M_b")).alias("i", "z")).select(
        "i", F.col("z.R_b").alias("R"), F.col("z.F_b").alias("F"), F.col("z.M_b").alias("M")
    )
    return labels.join(exploded, "i", "left").select("percentile", "R", "F", "M")


def category_mapping(products: DataFrame) -> DataFrame:
    """Normalised category label for every product."""
    return products.select("product_id", "category", title_label("category").alias("category_normalized"))


def attach_actions(scored: DataFrame, playbook: DataFrame) -> DataFrame:
    """Each primary buyer with its segment's proposed action and success metric.

    Only playbook rows naming one of the six segments can match, so the side that
    is broadcast holds at most six rows once each segment is checked to be unique.
    """
    from quayside.operators.joins import CardinalityError, repeated_keys

    plays = playbook.select("segment", "proposed_action", "future_success_metric").filter(
        F.col("segment").isin(*SEGMENTS)
    )
    if repeated_keys(plays, ["segment"]).limit(1).count():
        raise CardinalityError("the playbook lists a segment more than once")
    primary = scored.filter("primary_eligible").select("customer_id", "segment")
    return primary.join(F.broadcast(plays), "segment", "left").select(
        "customer_id", "segment", "proposed_action", "future_success_metric"
    )
