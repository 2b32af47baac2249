"""Date and time expressions.

Timestamps carry no time zone (``timestamp_ntz``).  Parsing builds the value from its
parts, so the session time zone and daylight-saving gaps never shift it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export timestamps look like 2/27/2023 14:33: no leading zeros on month, day or hour.
EXPORT_TIMESTAMP_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_export_timestamp(c: Column | str) -> Column:
    """Parse ``M/D/YYYY H:MM`` text into ``timestamp_ntz``; anything else gives null."""
    # One replacement writes the parts in ISO order, and any other text without digits,
    # so the text is looked at once and the cast gives null for what is no date.
    parts = F.regexp_replace(_col(c), f"{EXPORT_TIMESTAMP_PATTERN}|(?s)^.*$", "$3-$1-$2 $4:$5")
    return parts.try_cast("timestamp_ntz")


def month_start(c: Column | str) -> Column:
    """First day of the month as a ``date``."""
    return F.trunc(_col(c).cast("date"), "month")


def quarter_label(c: Column | str) -> Column:
    """Calendar quarter label such as ``2023Q4``."""
    d = _col(c)
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))


def half_year_label(c: Column | str) -> Column:
    """Half-year label such as ``2024 H1`` (January-June) or ``2024 H2``."""
    d = _col(c)
    return F.concat(
        F.year(d).cast("string"), F.when(F.month(d) <= 6, F.lit(" H1")).otherwise(F.lit(" H2"))
    )


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(3_600_000_000.0)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Fractional days from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(86_400_000_000.0)
