"""Joins with declared cardinality, membership flags and lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CardinalityError(ValueError):
    """A join key that should be unique repeats."""


def repeated_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Key values that occur more than once."""
    return df.groupBy(*on).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def checked_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left", cardinality: str = "m:1"
) -> DataFrame:
    """Join after checking that the keys are unique where ``cardinality`` says so.

    ``"1:1"`` checks both sides, ``"m:1"`` the right, ``"1:m"`` the left.  Each check
    is one grouped count (an action); skip it for sides that come out of a
    ``groupBy`` on the same keys, which are unique by construction.
    """
    sides = {"1:1": (left, right), "m:1": (right,), "1:m": (left,), "m:m": ()}[cardinality]
    for side in sides:
        if repeated_keys(side, on).limit(1).count():
            raise CardinalityError(f"join keys {list(on)} repeat where {cardinality} was declared")
    return left.join(right, list(on), how)


def mark_exists(left: DataFrame, right: DataFrame, key: str, name: str) -> DataFrame:
    """Add a boolean ``name``: whether the row's key occurs in ``right``."""
    keys = right.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(name, F.lit(True))
    return left.join(keys, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def keep_existing(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` whose key occurs in ``right`` (a semi join)."""
    return left.join(right.select(key), key, "left_semi")


def lookup(df: DataFrame, mapping: DataFrame, key: str) -> DataFrame:
    """Attach the columns of a mapping with one row per key (left join).

    Adaptive execution broadcasts the mapping when its measured size is small.
    """
    return df.join(mapping, key, "left")


def join_to_unique(left: DataFrame, right: DataFrame, on: str, name: str) -> DataFrame:
    """Left join to a table with one row per key; a repeated key stops the job that runs the plan.

    The check is part of the plan: the right side is grouped by the join key, which the join
    needs to do anyway, so it takes neither a job nor a shuffle of its own.  ``name`` is what
    the error calls the table.  Rows without a key match nothing and may repeat.
    """
    others = [c for c in right.columns if c != on]
    grouped = right.filter(F.col(on).isNotNull()).groupBy(on).agg(F.count(F.lit(1)).alias("_n"), F.first(F.struct(*others)).alias("_row"))
    message = F.concat(F.lit(f"{name} repeats {on} "), F.col(on).cast("string"))
    checked = grouped.select(on, F.when(F.col("_n") > 1, F.raise_error(message)).otherwise(F.col("_row")).alias("_row"))
    return left.join(checked, on, "left").select(*left.columns, *[F.col("_row")[c].alias(c) for c in others])
