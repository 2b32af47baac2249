"""Display labels and money rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_label(c: Column | str, decimals: int = 1) -> Column:
    """A share as a percentage label: 0.358 -> '35.8%'."""
    return F.concat(F.format_number(_col(c) * 100.0, decimals), F.lit("%"))


def points_label(c: Column | str, decimals: int = 1) -> Column:
    """A signed change in percentage points: 2.79 -> '+2.8 pp', -0.4 -> '-0.4 pp'."""
    v = _col(c)
    sign = F.when(v > 0, F.lit("+")).otherwise(F.lit(""))
    return F.when(v.isNotNull(), F.concat(sign, F.format_number(v, decimals), F.lit(" pp")))


def currency_label(c: Column | str, symbol: str = "$") -> Column:
    """Money with thousands separators and two decimals: 152330.7 -> '$152,330.70'."""
    v = _col(c)
    return F.when(
        v.isNotNull(),
        F.concat(F.when(v < 0, F.lit("-")).otherwise(F.lit("")), F.lit(symbol), F.format_number(F.abs(v), 2)),
    )


def month_label(c: Column | str) -> Column:
    """A month as 'YYYY-MM'."""
    return F.date_format(_col(c), "yyyy-MM")


def round_money(c: Column | str) -> Column:
    """Round to cents, half to even (banker's rounding), as a decimal."""
    return F.bround(_col(c).cast("decimal(38,6)"), 2).cast("decimal(38,2)")
