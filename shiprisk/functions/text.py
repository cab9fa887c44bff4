"""Cleaning of zip prefixes, states, cities, categories and text flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_zip(col: Column | str) -> Column:
    """Trim, drop one trailing '.0', then left-pad 1 to 5 digits to 5; anything else is null."""
    stripped = F.regexp_replace(F.trim(_c(col)), r"\.0$", "")
    return F.when(stripped.rlike(r"^[0-9]{1,5}$"), F.lpad(stripped, 5, "0"))


def clean_state(col: Column | str) -> Column:
    """Trimmed upper case; blank becomes null."""
    s = F.upper(F.trim(_c(col)))
    return F.when(s != "", s)


def clean_city(col: Column | str) -> Column:
    """Trimmed, inner white space collapsed to one space, lower case; accents are kept."""
    return F.lower(F.regexp_replace(F.trim(_c(col)), r"\s+", " "))


def clean_category(col: Column | str, missing: str = "unknown") -> Column:
    """Trimmed lower case; null or empty becomes ``missing``."""
    s = F.lower(F.trim(_c(col)))
    return F.when(s.isNull() | (s == ""), F.lit(missing)).otherwise(s)


def text_flag(col: Column | str) -> Column:
    """A text flag is true when it reads 1, true or yes (any case, padded); null is false."""
    return F.coalesce(F.lower(F.trim(_c(col))).isin("1", "true", "yes"), F.lit(False))
