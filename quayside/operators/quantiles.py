"""Exact quantiles and ordered ranges that stay distributed at every size.

Spark's exact ``percentile`` keeps one buffer entry per distinct value of a group and
merges all of them in one task.  ``exact_percentiles`` gives the same answer (linear
interpolation between the order statistics at zero-based position (n - 1) * q) without
gathering a group anywhere:

1. equal values of a group are counted, so repeated values cost one row;
2. the counts are dealt into ranges of (group, value), which splits large groups;
3. the ranges' totals say which range holds each wanted position, and only those
   ranges are put in order to find the values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_ranges(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` dealt into ranges of the ``order`` columns, with the range number as ``_range``.

    All rows of a range precede those of the next one; rows that are equal in every
    ``order`` column share a range.  The result is checkpointed, as the ranges come from
    a sample and a second computation could number them otherwise.
    """
    return df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """One row per group and probability: ``(*by, prob_index, prob, percentile)``.

    Null values are ignored; a group without values has no rows.  Building the result
    runs one job, which stores the counted values.
    """
    # A group's columns travel as one struct, which equals itself where they are null.
    group = F.struct(*by) if by else F.struct(F.lit(0))
    values = df.select(group.alias("_g"), F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    counts = in_ranges(values.groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_c")), ["_g", "_v"])

    # One row per group and range: few, however many values a group has.
    totals = counts.groupBy("_g", "_range").agg(F.sum("_c").alias("_size"))
    whole = Window.partitionBy("_g")
    totals = totals.withColumn("_n", F.sum("_size").over(whole)).withColumn(
        "_before", F.sum("_size").over(whole.orderBy("_range")) - F.col("_size")
    )
    wanted = F.array(*[F.struct(F.lit(i).alias("prob_index"), F.lit(float(q)).alias("prob")) for i, q in enumerate(probs)])

    def position(w: Column) -> Column:
        return (F.col("_n") - 1) * w["prob"]

    def holds(start: str, size: str, w: Column) -> Column:
        """Whether ``size`` values from place ``start`` on hold a neighbour of the wanted position."""
        return (F.floor(position(w)) < F.col(start) + F.col(size)) & (F.ceil(position(w)) >= F.col(start))

    ranges = totals.filter(F.exists(wanted, lambda w: holds("_before", "_size", w))).drop("_size")
    ordered = Window.partitionBy("_g", "_range").orderBy("_v")
    placed = counts.join(ranges, ["_g", "_range"]).withColumn("_start", F.col("_before") + F.sum("_c").over(ordered) - F.col("_c"))
    hits = placed.withColumn("_w", F.explode(wanted)).filter(holds("_start", "_c", F.col("_w")))
    # The values found are the lower and the upper order statistic, or one that is both.
    found = hits.groupBy("_g", "_w", "_n").agg(F.min("_v").alias("_low"), F.max("_v").alias("_high"))
    share = position(F.col("_w")) - F.floor(position(F.col("_w")))
    exact = F.col("_low") + (F.col("_high") - F.col("_low")) * share
    return found.select(*(F.col("_g")[b].alias(b) for b in by), "_w.prob_index", "_w.prob", exact.alias("percentile"))
