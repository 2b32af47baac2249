"""Column expressions used across the operators; all run inside the JVM."""

from quayside.functions.dates import (
    elapsed_days,
    elapsed_hours,
    half_year_label,
    month_start,
    parse_export_timestamp,
    quarter_label,
)
from quayside.functions.stats import Z95, is_close, rate_interval, ratio
from quayside.functions.text import collapse_spaces, strip, title_label

__all__ = [
    "Z95",
    "collapse_spaces",
    "elapsed_days",
    "elapsed_hours",
    "half_year_label",
    "is_close",
    "month_start",
    "parse_export_timestamp",
    "quarter_label",
    "rate_interval",
    "ratio",
    "strip",
    "title_label",
]
