"""Monthly trends, comparable runs and report endpoints.

Every window here runs over rows that are already aggregated to one per month (or
market and month), so even a window without a partition key sees at most a few
hundred rows.  Two monthly trends exist on purpose: ``observed_trend`` offsets by
rows of observed months, ``calendar_trend`` fills the calendar first, so they differ
as soon as a month is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.stats import rate_interval, ratio
from quayside.operators.rates import MIN_VOLUME, count_rates



def monthly_counts(orders: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Eligible and late orders per observed (group, month)."""
    return orders.filter("eligible").groupBy(*by, "order_month").agg(*count_rates(orders))


def observed_trend(orders: DataFrame) -> DataFrame:
    """Monthly rate over observed months with lags of 1 and 12 rows and a 3-row roll."""
    monthly = monthly_counts(orders)
    order = Window.orderBy("order_month")
    trailing = order.rowsBetween(-2, Window.currentRow)
    rate = ratio("late_orders", "eligible_orders")
    low, high = rate_interval(F.col("late_orders"), F.col("eligible_orders"))
    with_rate = monthly.withColumn("late_rate", rate)
    roll_e = F.sum("eligible_orders").over(trailing)
    roll_l = F.sum("late_orders").over(trailing)
    return with_rate.select(
        "order_month",
        "eligible_orders",
        "late_orders",
        "late_rate",
        low.alias("late_rate_ci_low"),
        high.alias("late_rate_ci_high"),
        ((F.col("late_rate") - F.lag("late_rate", 1).over(order)) * 100.0).alias("change_vs_prior_month_pp"),
        ((F.col("late_rate") - F.lag("late_rate", 12).over(order)) * 100.0).alias("change_vs_prior_year_pp"),
        roll_e.alias("rolling_3m_eligible"),
        roll_l.alias("rolling_3m_late"),
        ratio(roll_l, roll_e).alias("rolling_3m_rate"),
        (F.col("eligible_orders") < F.lit(MIN_VOLUME)).alias("low_volume"),
    )


def month_calendar(bounds: DataFrame, start: str = "start", end: str = "end") -> DataFrame:
    """Explode a one-row frame of month bounds into one row per calendar month.

    A reversed range gives no rows rather than an error.
    """
    s, e = F.col(start), F.col(end)
    months = F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array().cast("array<date>"))
    return bounds.select(F.explode(months).alias("order_month"))


def calendar_trend(
    orders: DataFrame,
    start: object | None = None,
    end: object | None = None,
    bounds_from: DataFrame | None = None,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Monthly rate on a complete calendar from ``start`` to ``end`` (inclusive).

    With ``by``, every group with eligible orders gets the whole calendar.

    Missing bounds default to the first and last order month of ``bounds_from``
    (all orders by default).  Empty months have zero counts and a null rate; the
    rolling rate sums the two previous calendar months inside the range.
    """
    source = orders if bounds_from is None else bounds_from
    lo: Column = F.lit(start).cast("date") if start is not None else F.min("order_month")
    hi: Column = F.lit(end).cast("date") if end is not None else F.max("order_month")
    bounds = source.agg(F.trunc(lo, "month").alias("start"), F.trunc(hi, "month").alias("end"))
    calendar = month_calendar(bounds)
    if by:
        months = calendar.agg(F.collect_list("order_month")).scalar()
        calendar = orders.filter("eligible").select(*by).distinct().select(*by, F.explode(months).alias("order_month"))
    monthly = monthly_counts(orders, by)
    dense = calendar.join(monthly, [*by, "order_month"], "left").select(
        *by,
        "order_month",
        F.coalesce("eligible_orders", F.lit(0)).cast("bigint").alias("eligible_orders"),
        F.coalesce("late_orders", F.lit(0)).cast("bigint").alias("late_orders"),
    )
    order = Window.partitionBy(*by).orderBy("order_month")
    trailing = order.rowsBetween(-2, Window.currentRow)
    roll_e = F.sum("eligible_orders").over(trailing)
    roll_l = F.sum("late_orders").over(trailing)
    with_rate = dense.withColumn("late_rate", ratio("late_orders", "eligible_orders"))
    return with_rate.select(
        *by,
        "order_month",
        "eligible_orders",
        "late_orders",
        "late_rate",
        roll_e.alias("rolling_3m_orders"),
        roll_l.alias("rolling_3m_late"),
        ratio(roll_l, roll_e).alias("rolling_3m_rate"),
        ((F.col("late_rate") - F.lag("late_rate", 1).over(order)) * 100.0).alias("mom_pp"),
        ((F.col("late_rate") - F.lag("late_rate", 12).over(order)) * 100.0).alias("yoy_pp"),
    )


def trend_endpoints(trend: DataFrame) -> DataFrame:
    """Report endpoints of a calendar trend, in one aggregate over its few rows."""
    indexed = trend.withColumn("_i", F.row_number().over(Window.orderBy("order_month"))).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy())
    )
    i, n = F.col("_i"), F.col("_n")

    def at(cond: Column, c: str) -> Column:
        return F.max(F.when(cond, F.col(c)))

    nonempty = F.when(F.col("eligible_orders") > 0, i)
    return indexed.agg(
        at(i == 1, "order_month").alias("first_month"),
        at(i == 1, "late_rate").alias("first_rate"),
        at(i == n, "order_month").alias("last_month"),
        at(i == n, "late_rate").alias("last_rate"),
        at(i == 3, "order_month").alias("first_full_window_month"),
        at(i == 3, "rolling_3m_rate").alias("first_full_window_rate"),
        F.max_by("order_month", nonempty).alias("latest_nonempty_month"),
        F.max_by("late_rate", nonempty).alias("latest_nonempty_rate"),
        at(i == n, "rolling_3m_rate").alias("last_rolling_rate"),
        at(i == n - 1, "rolling_3m_rate").alias("prior_rolling_rate"),
    )


def comparable_runs(
    orders: DataFrame, floor: int = 100, min_months: int = 6, by: str = "market"
) -> DataFrame:
    """Monthly rows of every maximal run of consecutive qualifying months per group.

    A month qualifies when the group has at least ``floor`` eligible orders in it.
    Because ``floor`` is positive, months without orders never qualify, so the
    calendar need not be materialised: consecutive qualifying months share the
    island key (month index minus row number) within the group.
    """
    if floor < 1:
        raise ValueError("floor must be at least 1 order")
    monthly = monthly_counts(orders.filter(F.col(by).isNotNull()), (by,))
    qualifying = monthly.filter(F.col("eligible_orders") >= floor)
    month_index = F.year("order_month") * 12 + F.month("order_month")
    w = Window.partitionBy(by).orderBy("order_month")
    islands = qualifying.withColumn("_island", month_index - F.row_number().over(w))
    run = Window.partitionBy(by, "_island")
    with_run = (
        islands.withColumn("_months", F.count(F.lit(1)).over(run))
        .withColumn("_start", F.min("order_month").over(run))
        .withColumn("_end", F.max("order_month").over(run))
        .filter(F.col("_months") >= min_months)
    )
    run_id = F.concat(
        F.col(by).cast("string"),
        F.lit(" | "),
        F.date_format("_start", "yyyy-MM"),
        F.lit(" to "),
        F.date_format("_end", "yyyy-MM"),
    )
    return with_run.select(
        F.col(by),
        run_id.alias("run_id"),
        "order_month",
        "eligible_orders",
        "late_orders",
        ratio("late_orders", "eligible_orders").alias("late_rate"),
    )


def run_changes(runs: DataFrame, edge: int = 3, by: str = "market") -> DataFrame:
    """Per run: span, totals and the change between pooled first and last ``edge`` months."""
    asc = Window.partitionBy("run_id").orderBy("order_month")
    desc = Window.partitionBy("run_id").orderBy(F.col("order_month").desc())
    ranked = runs.withColumn("_a", F.row_number().over(asc)).withColumn("_d", F.row_number().over(desc))
    first = F.col("_a") <= edge
    last = F.col("_d") <= edge

    def part(cond: Column, c: str) -> Column:
        return F.sum(F.when(cond, F.col(c)).otherwise(0)).cast("bigint")

    agg = ranked.groupBy(by, "run_id").agg(
        F.min("order_month").alias("start_month"),
        F.max("order_month").alias("end_month"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.sum("eligible_orders").cast("bigint").alias("eligible_orders"),
        F.sum("late_orders").cast("bigint").alias("late_orders"),
        part(first, "eligible_orders").alias("first_3m_eligible"),
        part(first, "late_orders").alias("first_3m_late"),
        part(last, "eligible_orders").alias("last_3m_eligible"),
        part(last, "late_orders").alias("last_3m_late"),
    )
    first_rate = ratio("first_3m_late", "first_3m_eligible")
    last_rate = ratio("last_3m_late", "last_3m_eligible")
    return agg.select(
        by,
        "run_id",
        "start_month",
        "end_month",
        "months",
        "eligible_orders",
        "late_orders",
        "first_3m_eligible",
        "first_3m_late",
        first_rate.alias("first_3m_rate"),
        "last_3m_eligible",
        "last_3m_late",
        last_rate.alias("last_3m_rate"),
        ((last_rate - first_rate) * 100.0).alias("change_pp"),
    )
