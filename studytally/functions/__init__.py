"""Column expressions used by the report operators."""

from studytally.functions.labels import (
    average_label,
    clock_label,
    compact_label,
    decimal_label,
    format_duration,
    spaced_label,
    to_hours,
)
from studytally.functions.timeparts import (
    combine_date_and_clock,
    day_of,
    hour_of,
    is_unknown_time,
    midnight,
    minute_of_day,
    parse_ts,
    after_cutoff,
    time_parts,
)

__all__ = [
    "after_cutoff",
    "average_label",
    "clock_label",
    "combine_date_and_clock",
    "compact_label",
    "day_of",
    "decimal_label",
    "format_duration",
    "hour_of",
    "is_unknown_time",
    "midnight",
    "minute_of_day",
    "parse_ts",
    "spaced_label",
    "time_parts",
    "to_hours",
]
