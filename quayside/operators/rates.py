"""Late-rate tables over the order table.

Every summary is an exact aggregate: Spark plans a partial aggregate on each input
partition and a final one after the shuffle, so only one row per group and task
crosses the network.  Totals that a row is compared with (overall rate, share of all
late orders) come from a window over the *aggregated* rows, which are bounded by the
number of groups, never from a second scan of the orders.

All functions but ``order_cube`` take either orders or the cells of the cube, which stand
for many equal orders each and give the same results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.dates import quarter_label
from quayside.functions.stats import rate_interval, ratio

MIN_VOLUME = 100

RATE_COLUMNS = (
    "eligible_orders",
    "late_orders",
    "late_rate",
    "late_rate_ci_low",
    "late_rate_ci_high",
    "late_order_share",
    "pp_vs_filtered_overall",
    "low_volume",
)


#: What the orders of one cell of the cube have in common.
CUBE_COLUMNS = (
    "order_month",
    "order_year",
    "market",
    "region",
    "shipping_mode",
    "delivery_status",
    "order_status",
    "actual_days",
    "scheduled_days",
    "duration_gap_days",
    "eligible",
    "is_late",
    "is_canceled",
    "complete_closed",
    "sensitivity_eligible",
    "sensitivity_late",
)


def order_cube(orders: DataFrame) -> DataFrame:
    """Orders counted by month, place, mode, statuses and days, with the first and last dates of each cell.

    The number of cells is bounded by these dimensions, not by the orders.
    """
    return orders.groupBy(*CUBE_COLUMNS).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.min("order_date").alias("order_date"),
        F.max("order_date").alias("last_order_date"),
        F.max("shipping_date").alias("shipping_date"),
    )


def count_orders(orders: DataFrame, condition: Column | str | None = None) -> Column:
    """Aggregate: the number of orders that meet ``condition``."""
    condition = F.col(condition) if isinstance(condition, str) else condition
    if "order_count" in orders.columns:
        n = F.col("order_count") if condition is None else F.when(condition, F.col("order_count"))
        return F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
    return F.count(F.lit(1)) if condition is None else F.count_if(condition)


def _last_order(orders: DataFrame) -> Column:
    return F.max("last_order_date" if "last_order_date" in orders.columns else "order_date")


def count_rates(orders: DataFrame, population: str = "eligible", outcome: str = "is_late") -> list[Column]:
    """Aggregates of eligible and late orders."""
    return [
        count_orders(orders, population).alias("eligible_orders"),
        count_orders(orders, F.col(population) & F.col(outcome)).alias("late_orders"),
    ]


def with_rate(df: DataFrame, interval: bool = True, method: str = "wide") -> DataFrame:
    """Add ``late_rate`` and, optionally, its interval from the two count columns."""
    out = df.withColumn("late_rate", ratio("late_orders", "eligible_orders"))
    if interval:
        low, high = rate_interval(F.col("late_orders"), F.col("eligible_orders"), method)
        out = out.withColumn("late_rate_ci_low", low).withColumn("late_rate_ci_high", high)
    return out


def summarize_rates(
    agg: DataFrame,
    totals_by: Sequence[str] = (),
    min_volume: int = MIN_VOLUME,
    method: str = "wide",
) -> DataFrame:
    """Rate summary of aggregated groups.

    ``agg`` holds ``eligible_orders`` and ``late_orders`` per group.  Within each
    partition of ``totals_by`` (the whole frame when empty) the groups split one
    population, so its totals are the sums over those rows.
    """
    w = Window.partitionBy(*[F.col(c) for c in totals_by]) if totals_by else Window.partitionBy()
    total_eligible = F.sum("eligible_orders").over(w)
    total_late = F.sum("late_orders").over(w)
    out = with_rate(agg, True, method)
    return (
        out.withColumn("late_order_share", ratio("late_orders", total_late))
        .withColumn(
            "pp_vs_filtered_overall",
            (F.col("late_rate") - ratio(total_late, total_eligible)) * F.lit(100.0),
        )
        .withColumn("low_volume", F.col("eligible_orders") < F.lit(min_volume))
    )


def late_rate_by(
    orders: DataFrame,
    by: Sequence[str],
    population: str = "eligible",
    outcome: str = "is_late",
    min_volume: int = MIN_VOLUME,
) -> DataFrame:
    """Rate summary of one grouping; null group values are kept as groups."""
    agg = orders.filter(F.col(population)).groupBy(*by).agg(*count_rates(orders, population, outcome))
    return summarize_rates(agg, (), min_volume).select(*by, *RATE_COLUMNS)


def grouped_rate_summaries(
    orders: DataFrame,
    groupings: dict[str, Sequence[str]],
    dimensions: Sequence[str],
    population: str = "eligible",
    outcome: str = "is_late",
    min_volume: int = MIN_VOLUME,
) -> DataFrame:
    """Several rate summaries from one scan, as a long table keyed by ``grouping``.

    Uses grouping sets: the orders are read and shuffled once for all groupings.
    ``grouping()`` tells a null group value apart from a column outside the grouping.
    """
    sets = [list(cols) for cols in groupings.values()]
    name = F.lit(None).cast("string")
    for label, cols in groupings.items():
        match = F.lit(True)
        for d in dimensions:
            present = F.grouping(d) == 0
            match = match & (present if d in cols else ~present)
        name = F.when(match, F.lit(label)).otherwise(name)
    agg = (
        orders.filter(F.col(population))
        .groupingSets(sets, *dimensions)
        .agg(*count_rates(orders, population, outcome), name.alias("grouping"))
    )
    return summarize_rates(agg, ["grouping"], min_volume).select("grouping", *dimensions, *RATE_COLUMNS)


BREAKDOWNS: dict[str, tuple[str, ...]] = {
    "market": ("market",),
    "region": ("region",),
    "shipping_mode": ("shipping_mode",),
    "market_mode": ("market", "shipping_mode"),
    "market_year": ("market", "order_year"),
    "region_mode": ("region", "shipping_mode"),
    "region_year": ("region", "order_year"),
}

SENSITIVITY_GROUPINGS: dict[str, tuple[str, ...]] = {
    "market": ("market",),
    "shipping_mode": ("shipping_mode",),
    "order_year": ("order_year",),
}


def rate_breakdowns(orders: DataFrame) -> DataFrame:
    """Rate summaries by market, region, mode, and market or region by mode and year."""
    return grouped_rate_summaries(
        orders, BREAKDOWNS, ("market", "region", "shipping_mode", "order_year")
    )


def sensitivity_rates(orders: DataFrame) -> DataFrame:
    """Rate summaries over COMPLETE/CLOSED eligible orders by market, mode and year."""
    return grouped_rate_summaries(
        orders,
        SENSITIVITY_GROUPINGS,
        ("market", "shipping_mode", "order_year"),
        population="sensitivity_eligible",
        outcome="sensitivity_late",
    )


def gap_statistics(orders: DataFrame, by: Sequence[str] = ("shipping_mode",)) -> DataFrame:
    """Day-gap distribution per group beside the rate summary.

    Day gaps take few distinct values, so the exact percentile buffers (one entry per
    distinct value and group) stay small however many orders there are.
    """
    gap = F.col("duration_gap_days")
    late = F.col("is_late")
    each = F.col("order_count") if "order_count" in orders.columns else F.lit(1)
    agg = (
        orders.filter("eligible")
        .groupBy(*by)
        .agg(
            *count_rates(orders),
            F.percentile(gap, [0.25, 0.5, 0.75], each).alias("_q"),
            ratio(F.sum(gap * each), F.sum(F.when(gap.isNotNull(), each))).alias("mean_gap_days"),
            F.percentile(F.when(late, gap), 0.5, each).alias("late_median_gap_days"),
            count_orders(orders, late & (gap > 0)).alias("late_orders_positive_gap"),
        )
    )
    out = summarize_rates(agg)
    return out.select(
        *by,
        *RATE_COLUMNS,
        F.col("_q")[1].cast("double").alias("median_gap_days"),
        F.col("_q")[0].cast("double").alias("gap_p25_days"),
        F.col("_q")[2].cast("double").alias("gap_p75_days"),
        F.col("mean_gap_days").cast("double"),
        F.col("late_median_gap_days").cast("double"),
        "late_orders_positive_gap",
        ratio("late_orders_positive_gap", "late_orders").alias("late_positive_gap_share"),
    )


def gap_distribution(orders: DataFrame) -> DataFrame:
    """Eligible and late orders per mode and day gap, with each gap's share of its mode."""
    agg = orders.filter("eligible").groupBy("shipping_mode", "duration_gap_days").agg(*count_rates(orders))
    mode_total = F.sum("eligible_orders").over(Window.partitionBy("shipping_mode"))
    return agg.select(
        "shipping_mode",
        "duration_gap_days",
        "eligible_orders",
        "late_orders",
        ratio(F.col("eligible_orders"), mode_total).alias("within_mode_share"),
    )


def period_rates(orders: DataFrame, by: Sequence[str], volume_flag: bool = True) -> DataFrame:
    """Counts, rate and interval per period (and optional group) of eligible orders."""
    agg = orders.filter("eligible").groupBy(*by).agg(*count_rates(orders))
    out = with_rate(agg)
    cols = [*by, "eligible_orders", "late_orders", "late_rate", "late_rate_ci_low", "late_rate_ci_high"]
    if volume_flag:
        out = out.withColumn("low_volume", F.col("eligible_orders") < F.lit(MIN_VOLUME))
        cols.append("low_volume")
    return out.select(*cols)


def quarterly_rates(orders: DataFrame) -> DataFrame:
    """Rate per calendar quarter label such as 2023Q4."""
    labelled = orders.withColumn("order_quarter", quarter_label("order_date"))
    return period_rates(labelled, ["order_quarter"])


def market_monthly_rates(orders: DataFrame) -> DataFrame:
    """Rate per observed market and month; absent market-months stay absent."""
    return period_rates(orders, ["market", "order_month"], volume_flag=False)


def cross_rates(orders: DataFrame, a: str, b: str) -> DataFrame:
    """Plain late rate per observed (a, b) pair of eligible orders."""
    agg = orders.filter("eligible").groupBy(a, b).agg(*count_rates(orders))
    return agg.select(a, b, "late_orders", "eligible_orders", ratio("late_orders", "eligible_orders").alias("late_rate"))


def status_mix(orders: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Orders per delivery status and order status, canceled included."""
    return orders.groupBy(*by, "delivery_status", "order_status").agg(count_orders(orders).alias("orders"))


def mode_mix(orders: DataFrame) -> DataFrame:
    """Each mode's share of a month's eligible orders."""
    agg = orders.filter("eligible").groupBy("order_month", "shipping_mode").agg(count_orders(orders).alias("eligible_orders"))
    month_total = F.sum("eligible_orders").over(Window.partitionBy("order_month"))
    return agg.select("order_month", "shipping_mode", "eligible_orders", ratio(F.col("eligible_orders"), month_total).alias("mode_share"))


# Shipping modes in the wide month-by-mode matrix, with their column names.
MODE_COLUMNS = (
    ("Standard Class", "standard_class"),
    ("Second Class", "second_class"),
    ("First Class", "first_class"),
    ("Same Day", "same_day"),
)


def mode_mix_wide(orders: DataFrame) -> DataFrame:
    """Month-by-mode matrix of eligible orders, zero-filled.

    The pivot values are listed, so Spark needs no extra job to discover them.
    """
    labels = [label for label, _ in MODE_COLUMNS]
    wide = orders.filter("eligible").groupBy("order_month").pivot("shipping_mode", labels).agg(count_orders(orders))
    return wide.select(
        "order_month",
        *[F.coalesce(F.col(f"`{label}`"), F.lit(0)).cast("bigint").alias(name) for label, name in MODE_COLUMNS],
    )


def period_coverage(orders: DataFrame) -> DataFrame:
    """Per month: order counts by population, other-status share and time span."""
    agg = orders.groupBy("order_month").agg(
        count_orders(orders).alias("total_orders"),
        count_orders(orders, "eligible").alias("eligible_orders"),
        count_orders(orders, F.col("eligible") & F.col("is_late")).alias("late_orders"),
        count_orders(orders, "is_canceled").alias("canceled_orders"),
        count_orders(orders, "complete_closed").alias("complete_closed_orders"),
        F.min("order_date").alias("first_order"),
        _last_order(orders).alias("last_order"),
        F.max("shipping_date").alias("last_shipment"),
    )
    other = F.col("total_orders") - F.col("complete_closed_orders")
    return agg.select(
        "order_month",
        "total_orders",
        "eligible_orders",
        "late_orders",
        "canceled_orders",
        "complete_closed_orders",
        "first_order",
        "last_order",
        "last_shipment",
        other.alias("other_order_status_orders"),
        ratio(other, F.col("total_orders")).alias("other_status_share"),
    )


def shipping_kpis(orders: DataFrame) -> DataFrame:
    """One-row headline: order counts by population, rates with interval, date span."""
    agg = orders.agg(
        count_orders(orders).alias("total_orders"),
        count_orders(orders, "eligible").alias("eligible_orders"),
        count_orders(orders, F.col("eligible") & F.col("is_late")).alias("late_orders"),
        count_orders(orders, "is_canceled").alias("canceled_orders"),
        count_orders(orders, "complete_closed").alias("complete_closed_orders"),
        count_orders(orders, "sensitivity_eligible").alias("sensitivity_eligible_orders"),
        count_orders(orders, "sensitivity_late").alias("sensitivity_late_orders"),
        F.min("order_date").alias("first_order_date"),
        _last_order(orders).alias("last_order_date"),
    )
    low, high = rate_interval(F.col("late_orders"), F.col("eligible_orders"))
    return agg.select(
        "total_orders",
        "eligible_orders",
        "late_orders",
        "canceled_orders",
        "complete_closed_orders",
        ratio("late_orders", "eligible_orders").alias("late_rate"),
        low.alias("late_rate_ci_low"),
        high.alias("late_rate_ci_high"),
        "sensitivity_eligible_orders",
        "sensitivity_late_orders",
        ratio("sensitivity_late_orders", "sensitivity_eligible_orders").alias("sensitivity_late_rate"),
        "first_order_date",
        "last_order_date",
    )


def selection_kpis(selected: DataFrame) -> DataFrame:
    """Headline figures of an interactive selection; an empty one gives zero counts."""
    return selected.agg(
        count_orders(selected).alias("total_orders"),
        count_orders(selected, "eligible").alias("eligible_orders"),
        count_orders(selected, F.col("eligible") & F.col("is_late")).alias("late_orders"),
        count_orders(selected, "is_canceled").alias("canceled_orders"),
        ratio(count_orders(selected, F.col("eligible") & F.col("is_late")), count_orders(selected, "eligible")).alias("late_rate"),
        F.min("order_date").alias("first_order_date"),
        _last_order(selected).alias("last_order_date"),
    )


def filtered_rates(selected: DataFrame, dimension: str) -> DataFrame:
    """Late rates per value of one dimension over a selection.

    The share of late orders divides by at least one, so a selection without late
    orders shows 0 rather than null.
    """
    if dimension not in ("market", "region", "shipping_mode", "order_year"):
        raise ValueError(f"unsupported dimension {dimension!r}")
    agg = (
        selected.filter("eligible")
        .groupBy(F.col(dimension).cast("string").alias("dimension_value"))
        .agg(*count_rates(selected))
    )
    w = Window.partitionBy()
    total_late = F.sum("late_orders").over(w)
    total_eligible = F.sum("eligible_orders").over(w)
    low, high = rate_interval(F.col("late_orders"), F.col("eligible_orders"))
    rate = ratio("late_orders", "eligible_orders")
    return agg.select(
        "dimension_value",
        "eligible_orders",
        "late_orders",
        rate.alias("late_rate"),
        ratio(F.col("late_orders"), F.greatest(total_late, F.lit(1))).alias("share_of_late"),
        (F.col("eligible_orders") < F.lit(MIN_VOLUME)).alias("low_volume"),
        low.alias("ci_low"),
        high.alias("ci_high"),
        ((rate - ratio(total_late, total_eligible)) * F.lit(100.0)).alias("rate_delta_pp"),
    )


def standardized_rates(
    orders: DataFrame, groupings: Sequence[str] = ("market", "region", "order_year"), stratum: str = "shipping_mode"
) -> DataFrame:
    """Late rate per group reweighted to the overall mix of ``stratum``.

    One grouping-sets pass yields both the (group, mode) cells and the overall mode
    sizes.  The reweighted rate is null when a group lacks a mode that occurs overall.
    """
    sets = [[g, stratum] for g in groupings] + [[stratum]]
    dims = [*groupings, stratum]
    cells = (
        orders.filter("eligible")
        .groupingSets(sets, *dims)
        .agg(*count_rates(orders), *[F.grouping(g).alias(f"_g_{g}") for g in groupings])
    )
    is_weight_row = F.lit(True)
    for g in groupings:
        is_weight_row = is_weight_row & (F.col(f"_g_{g}") == 1)
    grouping_name = F.lit(None).cast("string")
    group_value = F.lit(None).cast("string")
    for g in groupings:
        grouping_name = F.when(F.col(f"_g_{g}") == 0, F.lit(g)).otherwise(grouping_name)
        group_value = F.when(F.col(f"_g_{g}") == 0, F.col(g).cast("string")).otherwise(group_value)
    everything = Window.partitionBy()
    weights = cells.filter(is_weight_row).select(
        F.col(stratum).alias("_stratum"),
        ratio(F.col("eligible_orders"), F.sum("eligible_orders").over(everything)).alias("_weight"),
        F.count(F.lit(1)).over(everything).alias("_modes_overall"),
    )
    group_cells = cells.filter(~is_weight_row).select(
        grouping_name.alias("grouping"),
        group_value.alias("group_value"),
        F.col(stratum).alias("_stratum"),
        "eligible_orders",
        "late_orders",
    ).filter(F.col("group_value").isNotNull())
    joined = group_cells.join(weights, "_stratum", "left")
    agg = joined.groupBy("grouping", "group_value").agg(
        F.sum("late_orders").alias("late_orders"),
        F.sum("eligible_orders").alias("eligible_orders"),
        F.sum(ratio("late_orders", "eligible_orders") * F.col("_weight")).alias("_weighted"),
        F.count_distinct("_stratum").alias("modes_present"),
        F.max("_modes_overall").alias("_modes_overall"),
        F.min("eligible_orders").alias("smallest_mode_orders"),
    )
    return agg.select(
        "grouping",
        "group_value",
        "late_orders",
        "eligible_orders",
        ratio("late_orders", "eligible_orders").alias("late_rate"),
        F.when(F.col("modes_present") >= F.col("_modes_overall"), F.col("_weighted")).alias("mode_standardized_rate"),
        "modes_present",
        "smallest_mode_orders",
    )


def population_robustness(orders: DataFrame) -> DataFrame:
    """Overall late rate for primary, final-month-excluded and COMPLETE/CLOSED populations.

    Orders are first reduced to one row per month; the final month (over all orders,
    canceled included) is a window maximum over those few rows.
    """
    monthly = orders.groupBy("order_month").agg(
        count_orders(orders, "eligible").alias("e"),
        count_orders(orders, F.col("eligible") & F.col("is_late")).alias("l"),
        count_orders(orders, "sensitivity_eligible").alias("se"),
        count_orders(orders, F.col("sensitivity_eligible") & F.col("is_late")).alias("sl"),
    )
    final = F.max("order_month").over(Window.partitionBy())
    not_final = F.coalesce(F.col("order_month") != final, F.lit(False))
    marked = monthly.withColumn("_keep", not_final)
    totals = marked.agg(
        F.sum("e").alias("pe"),
        F.sum("l").alias("pl"),
        F.sum(F.when(F.col("_keep"), F.col("e")).otherwise(0)).alias("xe"),
        F.sum(F.when(F.col("_keep"), F.col("l")).otherwise(0)).alias("xl"),
        F.sum("se").alias("ce"),
        F.sum("sl").alias("cl"),
    )
    rows = totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("primary").alias("population"), F.col("pe").alias("e"), F.col("pl").alias("l")),
                F.struct(F.lit("exclude_final_month").alias("population"), F.col("xe").alias("e"), F.col("xl").alias("l")),
                F.struct(F.lit("complete_closed").alias("population"), F.col("ce").alias("e"), F.col("cl").alias("l")),
            )
        )
    )
    return rows.select(
        "population",
        F.coalesce(F.col("e"), F.lit(0)).cast("bigint").alias("eligible_orders"),
        F.coalesce(F.col("l"), F.lit(0)).cast("bigint").alias("late_orders"),
        ratio("l", "e").alias("late_rate"),
    )


def rate_extremes(orders: DataFrame) -> DataFrame:
    """Highest and lowest late rate among markets, regions, modes and quarters.

    Groups are ordered by rate descending, then volume descending, then value; the
    first is the highest and the last the lowest.
    """
    dims = ("market", "region", "shipping_mode", "order_quarter")
    labelled = orders.filter("eligible").withColumn("order_quarter", quarter_label("order_date"))
    agg = labelled.groupingSets([[d] for d in dims], *dims).agg(
        *count_rates(orders), *[F.grouping(d).alias(f"_g_{d}") for d in dims]
    )
    dimension = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for d in dims:
        dimension = F.when(F.col(f"_g_{d}") == 0, F.lit(d)).otherwise(dimension)
        value = F.when(F.col(f"_g_{d}") == 0, F.col(d).cast("string")).otherwise(value)
    groups = agg.select(
        dimension.alias("dimension"),
        value.alias("group_value"),
        ratio("late_orders", "eligible_orders").alias("late_rate"),
        "eligible_orders",
    ).filter(F.col("group_value").isNotNull())
    order = [F.col("late_rate").desc(), F.col("eligible_orders").desc(), F.col("group_value").asc()]
    reverse = [F.col("late_rate").asc(), F.col("eligible_orders").asc(), F.col("group_value").desc()]
    ranked = groups.withColumn("_first", F.row_number().over(Window.partitionBy("dimension").orderBy(*order))).withColumn(
        "_last", F.row_number().over(Window.partitionBy("dimension").orderBy(*reverse))
    )
    highest = ranked.filter(F.col("_first") == 1).withColumn("extreme", F.lit("highest"))
    lowest = ranked.filter(F.col("_last") == 1).withColumn("extreme", F.lit("lowest"))
    cols = ["dimension", "extreme", "group_value", "late_rate", "eligible_orders"]
    return highest.select(*cols).unionByName(lowest.select(*cols))


def category_rates(items: DataFrame, eligible_statuses: Sequence[str], late_status: str, min_volume: int = MIN_VOLUME) -> DataFrame:
    """Late rate per product category; an order counts once in each category it has items of.

    ``items`` is the clean item table.  One shuffle gives each order its categories.  A row
    that stands for all categories travels with them, so that the overall figures count
    each order once without a second scan.
    """
    category = F.struct("product_category_id", "product_category", F.lit(False).alias("_all"))
    orders = items.groupBy("order_id").agg(F.min("delivery_status").alias("_status"), F.collect_set(category).alias("_categories"))
    orders = orders.filter(F.col("_status").isin(*eligible_statuses))
    everything = F.array(F.struct(F.lit(None).alias("product_category_id"), F.lit(None).alias("product_category"), F.lit(True).alias("_all")))
    counted = orders.select(
        (F.col("_status") == late_status).alias("_late"),
        (F.size("_categories") > 1).alias("_shared"),
        F.inline(F.concat("_categories", everything)),
    ).groupBy("_all", "product_category_id", "product_category")
    rates = with_rate(counted.agg(
        F.count(F.lit(1)).alias("eligible_orders"), F.count_if("_shared").alias("shared_orders"), F.count_if("_late").alias("late_orders")
    ))
    few = Window.partitionBy()
    all_late, all_orders = (F.max(F.when(F.col("_all"), F.col(c))).over(few) for c in ("late_orders", "eligible_orders"))
    compared = rates.withColumn("late_order_share", ratio(F.col("late_orders"), all_late)).withColumn(
        "pp_vs_filtered_overall", (F.col("late_rate") - ratio(all_late, all_orders)) * 100.0
    )
    return compared.filter(~F.col("_all")).select(
        "product_category_id", "product_category", "eligible_orders", "shared_orders", *RATE_COLUMNS[1:-1],
        (F.col("eligible_orders") < min_volume).alias("low_volume"),
    )


def change_effects(orders: DataFrame, by: Sequence[str] = ("market", "shipping_mode")) -> DataFrame:
    """What moved the late rate from one calendar year to the next, in percentage points per group.

    A group seen in both years has a rate effect (it became more or less reliable) and a
    mix effect (its share of orders changed); a group seen in one of them has a coverage
    effect.  The effects of a year add up to the change of its overall rate.
    """
    yearly = orders.filter("eligible").groupBy("order_year", *by).agg(*count_rates(orders))
    sides = [yearly.withColumn("_side", F.lit(1)), yearly.withColumn("_side", F.lit(0)).withColumn("order_year", F.col("order_year") + 1)]
    counts = [
        F.coalesce(F.sum(F.when(F.col("_side") == side, F.col(c))), F.lit(0)).alias(f"{name}{side}")
        for side in (0, 1)
        for name, c in (("n", "eligible_orders"), ("k", "late_orders"))
    ]
    pairs = sides[0].unionByName(sides[1]).groupBy("order_year", *by).agg(*counts)
    year = Window.partitionBy("order_year")
    for c in ("n0", "k0", "n1", "k1"):
        pairs = pairs.withColumn(f"all_{c}", F.sum(c).over(year))
    pairs = pairs.filter("all_n0 > 0 and all_n1 > 0")
    s0, s1, r0, r1 = ratio("n0", "all_n0"), ratio("n1", "all_n1"), ratio("k0", "n0"), ratio("k1", "n1")
    mean = (ratio("all_k0", "all_n0") + ratio("all_k1", "all_n1")) / 2
    both = (F.col("n0") > 0) & (F.col("n1") > 0)
    coverage = F.when(both, 0.0).when(F.col("n1") > 0, s1 * (r1 - mean)).otherwise(-s0 * (r0 - mean))
    return pairs.select(
        "order_year",
        *by,
        F.col("n0").alias("previous_orders"),
        F.col("n1").alias("orders"),
        (F.when(both, (s0 + s1) / 2 * (r1 - r0)).otherwise(0.0) * 100).alias("rate_effect_pp"),
        (F.when(both, (s1 - s0) * ((r0 + r1) / 2 - mean)).otherwise(0.0) * 100).alias("mix_effect_pp"),
        (coverage * 100).alias("coverage_effect_pp"),
    )
