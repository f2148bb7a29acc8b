"""Date and duration expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 durations in days, hours, minutes and seconds: PnDTnHnMnS, every part optional.
ISO_DURATION = "^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?\\z"


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def parse_utc_date(text: Column) -> Column:
    """UTC date of an ISO timestamp text such as ``2024-06-02T11:39:27Z`` or ``...27.5Z``."""
    return utc_date(F.try_to_timestamp(text))


def duration_seconds(text: Column) -> Column:
    """Seconds of an ISO 8601 duration; any text outside the day-to-second form gives 0."""
    ok = text.rlike(ISO_DURATION)

    def part(i: int, weight: int) -> Column:
        return F.try_multiply(F.coalesce(F.regexp_extract(text, ISO_DURATION, i).try_cast("long"), F.lit(0)), F.lit(weight))

    total = F.try_add(F.try_add(part(1, 86400), part(2, 3600)), F.try_add(part(3, 60), part(4, 1)))
    return F.when(ok, F.coalesce(total, F.lit(0))).otherwise(F.lit(0)).cast("long")


def file_day(drop_file: Column) -> Column:
    """The date in a drop file's name ``Extraction_YYYY-MM-DD[ suffix].xlsx``."""
    return F.try_to_date(F.regexp_extract(drop_file, "Extraction_([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")


def age_days(created: Column, day: Column) -> Column:
    """Whole days from creation to snapshot."""
    return F.datediff(day, created)


def age_years(created: Column, day: Column) -> Column:
    """Age in years of 365.25 days."""
    return F.datediff(day, created).cast("double") / F.lit(365.25)
