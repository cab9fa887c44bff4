"""Clock parsing and exact day arithmetic on UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Accepted text layouts: 'yyyy-MM-dd HH:mm:ss', or the same with a 'T' separator.
TEXT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"


def parse_text_time(col: Column | str) -> Column:
    """Trimmed text to a UTC timestamp; any other layout, blank, zero or impossible date is null."""
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(
        text.rlike(TEXT_TIME_PATTERN),
        F.try_to_timestamp(F.regexp_replace(text, "T", " "), F.lit("yyyy-MM-dd HH:mm:ss")),
    )


def micros(col: Column | str) -> Column:
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """(later - earlier) in fractional days, from exact microsecond differences."""
    return (micros(later) - micros(earlier)) / F.lit(MICROS_PER_DAY)


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    return (micros(later) - micros(earlier)) / F.lit(MICROS_PER_HOUR)


def nan_to_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)
