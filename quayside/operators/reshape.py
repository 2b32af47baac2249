"""Reshaping helpers: pivots, shares and distributed row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.stats import ratio


def share_within(df: DataFrame, by: Sequence[str], measure: str, name: str) -> DataFrame:
    """A row's share of its group's total (grand total when ``by`` is empty).

    Meant for aggregated rows: without ``by`` the window sees the whole frame.
    """
    w = Window.partitionBy(*by) if by else Window.partitionBy()
    return df.withColumn(name, ratio(F.col(measure), F.sum(measure).over(w)))


def pivot_counts(
    df: DataFrame, row: str, column: str, value: str, labels: Sequence[tuple[str, str]]
) -> DataFrame:
    """Wide, zero-filled matrix: one column per listed label (label, column name)."""
    wide = df.groupBy(row).pivot(column, [lbl for lbl, _ in labels]).agg(F.sum(value))
    return wide.select(
        row, *[F.coalesce(F.col(f"`{lbl}`"), F.lit(0)).cast("bigint").alias(name) for lbl, name in labels]
    )


def line_numbers(df: DataFrame, order: Sequence[str], name: str = "line_no", start: int = 1) -> DataFrame:
    """Number rows 1..n in ``order`` without moving them all to one partition.

    Rows are range-partitioned and sorted on ``order``; the position inside a
    partition comes from ``monotonically_increasing_id`` and each partition's offset
    from a count per partition (one small row per partition).  The sorted frame is
    checkpointed first so both uses see the same partitions.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    counts = sorted((r["_pid"], r["n"]) for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    spark = df.sparkSession
    offsets_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset long")
    local = F.col("_mono") - (F.col("_pid").cast("long") * F.lit(1 << 33))
    numbered = tagged.join(F.broadcast(offsets_df), "_pid", "inner")
    return numbered.withColumn(name, (F.col("_offset") + local + F.lit(start)).cast("int")).drop(
        "_pid", "_mono", "_offset"
    )
