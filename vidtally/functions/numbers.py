"""Validating and casting counters that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_INT = "^[0-9]+\\z"  # unlike $, \\z does not match before a final line feed
DROP_COUNTER = "^[0-9]+(\\.0)?\\z"


def decimal_int(c: Column) -> Column:
    """Text of ASCII digits only, as a BIGINT; anything else (or overflow) is NULL."""
    return F.when(c.rlike(DECIMAL_INT), c.try_cast("long"))


def drop_counter(c: Column) -> Column:
    """A drop-sheet counter: digits with an optional trailing ``.0``; anything else is NULL."""
    return F.when(c.rlike(DROP_COUNTER), F.regexp_replace(c, "\\.0$", "").try_cast("long"))


def is_decimal_int(c: Column) -> Column:
    return c.rlike(DECIMAL_INT) & c.try_cast("long").isNotNull()


def minutes(seconds: Column) -> Column:
    """Seconds as minutes rounded half away from zero to four places, computed in decimal."""
    return F.round(seconds.cast("decimal(20,0)") / F.lit(60).cast("decimal(2,0)"), 4).cast("double")
