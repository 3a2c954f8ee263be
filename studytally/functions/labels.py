"""Duration labels and unit conversion, built from whole minutes.

Labels are computed from integer minutes (or from an average in minutes), never
from fractional hours, so no minute is lost to floating-point truncation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_hours(minutes: ColumnOrName) -> Column:
    """Minutes as a double number of hours."""
    return _col(minutes) / F.lit(60)


def _hours_and_minutes(minutes: Column) -> tuple[Column, Column]:
    whole = F.floor(minutes)
    return F.floor(whole / F.lit(60)), F.pmod(whole, F.lit(60))


def compact_label(minutes: ColumnOrName) -> Column:
    """``1h01`` style: whole hours, ``h``, two-digit remaining minutes."""
    c = _col(minutes)
    h, m = _hours_and_minutes(c)
    return F.when(c.isNotNull(), F.format_string("%dh%02d", h, m))


def spaced_label(minutes: ColumnOrName) -> Column:
    """``1h 01m`` style."""
    c = _col(minutes)
    h, m = _hours_and_minutes(c)
    return F.when(c.isNotNull(), F.format_string("%dh %02dm", h, m))


def decimal_label(minutes: ColumnOrName) -> Column:
    """``1.02 h`` style: hours rounded to two decimals."""
    c = _col(minutes)
    return F.when(c.isNotNull(), F.format_string("%.2f h", to_hours(c)))


def average_label(avg_minutes: ColumnOrName) -> Column:
    """Compact label of an average: floor(avg / 60), ``h``, floor(avg) mod 60."""
    a = _col(avg_minutes)
    return F.when(a.isNotNull(), F.format_string("%dh%02d", F.floor(a / F.lit(60)), F.pmod(F.floor(a), F.lit(60))))


def clock_label(ts: ColumnOrName) -> Column:
    """Unpadded hour and two-digit minute of a naive timestamp, e.g. ``9:05``."""
    t = _col(ts)
    return F.format_string("%d:%02d", F.hour(t), F.minute(t))


_STYLES = {"compact": compact_label, "spaced": spaced_label, "decimal": decimal_label}


def format_duration(minutes: ColumnOrName, style: str = "compact") -> Column:
    """Duration label in one of the styles ``compact`` (1h01), ``spaced`` (1h 01m) or ``decimal`` (1.02 h)."""
    try:
        return _STYLES[style](minutes)
    except KeyError:
        raise ValueError(f"unknown duration style {style!r}; use one of {sorted(_STYLES)}") from None
