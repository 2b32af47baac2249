"""Channel and signup-cohort comparisons of scored customers.

All inputs here are customer rows already reduced to one per account; every
grouping is by channel, cohort or segment, so the aggregates are small and the
shares are windows over those few aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.stats import ratio
from quayside.operators.rfm import SEGMENTS

SEGMENT_SHARE_COLUMNS = tuple(
    (seg, "share_" + seg.lower().replace(" ", "_").replace("-", "_")) for seg in SEGMENTS
)


def channel_activation(customers: DataFrame, minimum: int = 50) -> DataFrame:
    """Per channel: accounts, ordering, buying and fully priced accounts, value, rates."""
    agg = customers.filter(F.col("acquisition_channel").isNotNull()).groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if("has_any_order").alias("any_order"),
        F.count_if("has_qualifying_purchase").alias("completed_buyers"),
        F.count_if("primary_eligible").alias("scored_buyers"),
        F.coalesce(F.sum("observed_partial_spend"), F.lit(0.0)).alias("observed_partial_value"),
    )
    return agg.select(
        "acquisition_channel",
        "accounts",
        "any_order",
        "completed_buyers",
        "scored_buyers",
        "observed_partial_value",
        ratio("completed_buyers", "accounts").alias("activation_rate"),
        ratio("scored_buyers", "completed_buyers").alias("price_coverage"),
        (F.col("scored_buyers") < minimum).alias("small_group"),
    )


def channel_segment_shares(scored: DataFrame) -> DataFrame:
    """Buyers, orders and value per channel and segment, with the share in the channel."""
    agg = (
        scored.filter(F.col("primary_eligible") & F.col("acquisition_channel").isNotNull())
        .groupBy("acquisition_channel", "segment")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.sum("frequency").cast("bigint").alias("orders"),
            F.sum("monetary").alias("value"),
        )
    )
    channel_total = F.sum("buyers").over(Window.partitionBy("acquisition_channel"))
    return agg.withColumn("segment_share", ratio(F.col("buyers"), channel_total))


def channel_cohort_coverage(customers: DataFrame) -> DataFrame:
    """Accounts per channel, signup year and eligibility class."""
    return (
        customers.filter(F.col("acquisition_channel").isNotNull())
        .groupBy("acquisition_channel", "signup_cohort", "eligibility")
        .agg(F.count(F.lit(1)).alias("accounts"))
    )


def _period_rows(scored: DataFrame, periods: dict[str, str]) -> DataFrame:
    """Primary buyers with a named channel, stacked once per period type."""
    base = scored.filter(F.col("primary_eligible") & F.col("acquisition_channel").isNotNull())
    frames = [base.withColumn("period_type", F.lit(p)).withColumn("cohort", F.col(c)) for p, c in periods.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _listed(spark, listed: dict[str, Sequence[str]]) -> DataFrame:
    """The listed cohorts of each period type, as a small fixed frame."""
    rows = [(p, c, i) for p, cohorts in listed.items() for i, c in enumerate(cohorts)]
    return spark.createDataFrame(rows, "period_type string, cohort string, cohort_index int")


def cohort_support(
    scored: DataFrame, periods: dict[str, str], listed: dict[str, Sequence[str]], minimum: int = 50
) -> DataFrame:
    """Buyers per channel and listed cohort (0 when none) and whether every listed
    cohort of the period type reaches ``minimum``.

    The channel-by-cohort grid joins each channel's period types with the listed
    cohorts on ``period_type``: the listed side is a handful of literal rows.
    """
    rows = _period_rows(scored, periods)
    counts = rows.groupBy("period_type", "acquisition_channel", "cohort").agg(F.count(F.lit(1)).alias("buyers"))
    channels = rows.select("period_type", "acquisition_channel").distinct()
    listed_df = F.broadcast(_listed(scored.sparkSession, listed))
    grid = channels.join(listed_df, "period_type", "inner")
    dense = grid.join(counts, ["period_type", "acquisition_channel", "cohort"], "left").select(
        "period_type", "acquisition_channel", "cohort", F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers")
    )
    w = Window.partitionBy("period_type", "acquisition_channel")
    return dense.withColumn("supported", F.min("buyers").over(w) >= minimum)


def cohort_weights(support: DataFrame, listed: dict[str, Sequence[str]]) -> DataFrame:
    """Common cohort weights pooled over supported channels; 0 where there are none."""
    pooled = support.filter("supported").groupBy("period_type", "cohort").agg(F.sum("buyers").alias("_b"))
    listed_df = F.broadcast(_listed(support.sparkSession, listed))
    dense = listed_df.join(pooled, ["period_type", "cohort"], "left").withColumn("_b", F.coalesce("_b", F.lit(0)))
    total = F.sum("_b").over(Window.partitionBy("period_type"))
    return dense.select(
        "period_type", "cohort", F.coalesce(ratio(F.col("_b"), total), F.lit(0.0)).alias("common_weight")
    )


def _metric_means() -> list[Column]:
    return [
        F.avg((F.col("frequency") >= 2).cast("int")).alias("repeat"),
        F.avg("monetary").alias("monetary"),
        F.avg("recency").alias("recency"),
        *[F.avg((F.col("segment") == seg).cast("int")).alias(name) for seg, name in SEGMENT_SHARE_COLUMNS],
    ]


METRIC_NAMES = ("repeat", "monetary", "recency", *[name for _, name in SEGMENT_SHARE_COLUMNS])


def cohort_metrics(scored: DataFrame, periods: dict[str, str]) -> DataFrame:
    """Raw means per channel and observed cohort (listed or not)."""
    rows = _period_rows(scored, periods)
    return rows.groupBy("period_type", "acquisition_channel", "cohort").agg(*_metric_means())


def cohort_adjusted(metrics: DataFrame, support: DataFrame, weights: DataFrame) -> DataFrame:
    """Per supported channel: sum over listed cohorts of its mean times the weight."""
    supported = support.filter("supported").select("period_type", "acquisition_channel", "cohort")
    cells = supported.join(metrics, ["period_type", "acquisition_channel", "cohort"], "left").join(
        weights, ["period_type", "cohort"], "left"
    )
    return cells.groupBy("period_type", "acquisition_channel").agg(
        *[F.sum(F.col(m) * F.col("common_weight")).alias(m) for m in METRIC_NAMES]
    )


def monthly_activation(accounts: DataFrame, audited: DataFrame) -> DataFrame:
    """Accounts whose first qualifying purchase falls in each month, per channel.

    ``activated`` counts first purchases in the month; ``cumulative_activated`` and
    ``activation_share`` (of all the channel's accounts) accumulate over the
    channel's months.  First purchases are one aggregate over qualifying orders;
    the running sums are windows over the aggregated channel-month rows.
    """
    first = (
        audited.filter("qualifying")
        .groupBy("customer_id")
        .agg(F.trunc(F.min("order_date").cast("date"), "month").alias("activation_month"))
    )
    named = accounts.filter(F.col("acquisition_channel").isNotNull()).select("customer_id", "acquisition_channel")
    sizes = named.groupBy("acquisition_channel").agg(F.count(F.lit(1)).alias("channel_accounts"))
    counts = (
        named.join(first, "customer_id", "inner")
        .groupBy("acquisition_channel", "activation_month")
        .agg(F.count(F.lit(1)).alias("activated"))
    )
    running = Window.partitionBy("acquisition_channel").orderBy("activation_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = counts.join(sizes, "acquisition_channel", "inner").withColumn(
        "cumulative_activated", F.sum("activated").over(running)
    )
    return out.select(
        "acquisition_channel",
        "activation_month",
        "activated",
        "cumulative_activated",
        "channel_accounts",
        ratio("cumulative_activated", "channel_accounts").alias("activation_share"),
    )
