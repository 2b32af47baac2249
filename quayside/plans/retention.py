"""Who comes back: purchase cohorts, segments over time and the retention experiment."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.stats import ratio
from quayside.operators import rfm
from quayside.operators.reshape import line_numbers
from quayside.operators.rfm import DEFAULT_SETTINGS, RfmSettings
from quayside.plans.customers import audited_orders, price_shop, scored_customers
from quayside.plans.outputs import job_folder, write_tables
from quayside.sources.tables import read_table

JOB = "retention"
REFERENCE_DATES = tuple(dt.date(*d) for d in ((2025, 1, 1), (2025, 4, 1), (2025, 7, 1), (2025, 10, 1), (2026, 1, 1)))
#: Days in which a segment's buyers should buy again; the others have 90.
HORIZONS = {"At risk": 60, "Lapsed low-frequency": 60}
DEFAULT_HORIZON = 90


def purchase_retention(spark: SparkSession, root: str, settings: RfmSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Per month of first purchase: the buyers who buy again in each later month, with orders and value.

    Orders are first reduced to one row per account and month.  Months without purchases
    are rows too, up to the last month of the order window.
    """
    orders = audited_orders(spark, root, settings).filter("qualifying")
    known = orders.join(read_table(spark, root, "web_accounts").select("customer_id"), "customer_id", "left_semi")
    monthly = known.groupBy("customer_id", F.trunc("order_date", "month").alias("_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("observed_merchandise").cast("double").alias("value")
    )
    cohorts = monthly.withColumn("cohort_month", F.min("_month").over(Window.partitionBy("customer_id")))
    since = F.months_between("_month", "cohort_month").cast("int")
    active = cohorts.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_buyers"), F.sum("orders").alias("orders"), F.sum("value").alias("value")
    )
    # From here on there is one row for each pair of months.
    last = F.months_between(F.lit(settings.window_end - dt.timedelta(days=1)).cast("date"), "cohort_month").cast("int")
    grid = active.filter("months_since = 0").select(
        "cohort_month", F.col("active_buyers").alias("cohort_buyers"), F.explode(F.sequence(F.lit(0), last)).alias("months_since")
    )
    zero = {"active_buyers": 0, "orders": 0, "value": 0.0}
    return grid.join(active, ["cohort_month", "months_since"], "left").fillna(zero).select(
        "cohort_month", "months_since", "cohort_buyers", "active_buyers", ratio("active_buyers", "cohort_buyers").alias("retention_rate"), "orders", "value"
    )


def segment_history(
    spark: SparkSession, root: str, dates: tuple[dt.date, ...] = REFERENCE_DATES, output: str | None = None, settings: RfmSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Scores and segments of all fully priced buyers at successive dates, beside their segment at the date before.

    Each order counts at every date whose preceding 24 months hold it, so one pass over the
    orders serves all dates, and one computation finds all score boundaries.  The
    number of buyers per date, previous segment and segment is written as ``segment_moves``.
    """
    days = F.array(*[F.lit(d) for d in sorted(dates)])
    completed = audited_orders(spark, root, settings).filter(F.col("status") == settings.qualifying_status)
    known = completed.join(read_table(spark, root, "web_accounts").select("customer_id"), "customer_id", "left_semi")
    day = F.to_date("order_date")
    dated = known.select("*", F.explode(F.filter(days, lambda d: (day < d) & (day >= F.add_months(d, -24)))).alias("reference_date"))
    buyers = dated.groupBy("reference_date", "customer_id").agg(
        F.datediff("reference_date", F.to_date(F.max("order_date"))).alias("recency"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("observed_merchandise").cast("double").alias("value"),
        F.bool_and("complete_price").alias("_complete"),
    )
    population = buyers.filter("_complete").drop("_complete").withColumn("definition", F.col("reference_date").cast("string")).checkpoint(eager=True)
    scored = rfm.apply_scores(population, rfm.score_boundaries(population)).withColumn("_at", F.array_position(days, F.col("reference_date")))
    before = Window.partitionBy("customer_id").orderBy("_at")
    previous = F.when(F.lag("_at").over(before) == F.col("_at") - 1, F.lag("segment").over(before))
    history = scored.select(
        "reference_date", "customer_id", "recency", "frequency", F.col("value").alias("monetary"), "R", "F", "M", "segment", previous.alias("previous_segment")
    )
    folder = output or job_folder(spark, JOB, root)
    write_tables({"segment_history": history}, folder)
    written = spark.read.parquet(f"{folder}/segment_history")
    moves = written.groupBy("reference_date", "previous_segment", "segment").agg(F.count(F.lit(1)).alias("buyers"))
    write_tables({"segment_moves": moves}, folder)
    return written


def draw_arms(buyers: DataFrame, share: float, seed: int) -> DataFrame:
    """Hold out ``share`` of each segment's buyers, rounded down: (customer_id, segment, arm).

    Buyers are numbered in the order of a keyed hash of their id, whatever the order of the
    rows; the numbering is distributed, so a segment may be of any size.
    """
    draw = F.sha2(F.concat_ws(":", F.lit(seed), F.col("customer_id")), 256)
    numbered = line_numbers(buyers.select("customer_id", "segment", draw.alias("_draw")), ["segment", "_draw", "customer_id"], "_n")
    sizes = numbered.groupBy("segment").agg(F.min("_n").alias("_first"), F.count(F.lit(1)).alias("_size"))
    held = F.col("_n") - F.col("_first") < F.floor(F.lit(Decimal(str(share))) * F.col("_size"))
    # One row a segment.
    return numbered.join(F.broadcast(sizes), "segment").select("customer_id", "segment", F.when(held, "holdout").otherwise("treated").alias("arm"))


def retention_experiment_run(
    spark: SparkSession, root: str, share: float = 0.2, seed: int = 2026, output: str | None = None, settings: RfmSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Whole retention experiment: draw a holdout per segment, then measure what every buyer purchased.

    The arms are written before any later order is read.  ``arm_outcomes`` has the purchase
    rate, orders and value per buyer of each segment and arm, ``arm_differences`` the treated
    arm's lead over the holdout.
    """
    folder = output or job_folder(spark, JOB, root)
    shop = price_shop(spark, root, settings)
    primary = scored_customers(spark, root, settings, shop).filter("primary_eligible")
    write_tables({"experiment_arms": draw_arms(primary, share, seed)}, folder)
    horizon = F.lit(DEFAULT_HORIZON)
    for segment, days in HORIZONS.items():
        horizon = F.when(F.col("segment") == segment, days).otherwise(horizon)
    arms = spark.read.parquet(f"{folder}/experiment_arms").withColumn("horizon_days", horizon)

    start = F.lit(settings.as_of)
    later = shop.orders.filter((F.col("status") == settings.qualifying_status) & (F.to_date("order_date") >= start))
    bought = later.join(arms, "customer_id").filter(F.to_date("order_date") < F.date_add(start, F.col("horizon_days")))
    followup = bought.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("followup_orders"), F.coalesce(F.sum("observed_merchandise").cast("double"), F.lit(0.0)).alias("followup_value")
    )
    outcomes = arms.join(followup, "customer_id", "left").fillna({"followup_orders": 0, "followup_value": 0.0})
    outcomes = outcomes.withColumn("purchased", F.col("followup_orders") > 0)
    columns = ["customer_id", "segment", "arm", "horizon_days", "followup_orders", "purchased", "followup_value"]
    write_tables({"experiment_outcomes": outcomes.select(*columns)}, folder)

    written = spark.read.parquet(f"{folder}/experiment_outcomes")
    measures = {"purchase_rate": F.col("purchased").cast("int"), "orders_per_buyer": F.col("followup_orders"), "value_per_buyer": F.col("followup_value")}
    by_arm = written.groupBy("segment", "arm").agg(F.count(F.lit(1)).alias("buyers"), *[F.avg(c).alias(n) for n, c in measures.items()])

    def mean(arm: str, c: F.Column) -> F.Column:
        return F.avg(F.when(F.col("arm") == arm, c))

    leads = written.groupBy("segment").agg(*[(mean("treated", c) - mean("holdout", c)).alias(f"{n}_difference") for n, c in measures.items()])
    write_tables({"arm_outcomes": by_arm, "arm_differences": leads}, folder)
    return written
