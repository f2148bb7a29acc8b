"""Exact order statistics of groups of any size.

A window over a group, or a function that collects it, puts the group into one task.  Here all rows are put in
order of (group, value) over many tasks, so a group becomes a run of consecutive places, and its median is
looked up at the places in the middle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidtally.operators.ordinals import dense_ordinal


def in_value_order(df: DataFrame, group: Sequence[str], value: str) -> tuple[DataFrame, DataFrame]:
    """``df`` with ``_at``, each row's place in the order of (group, value), and one row per group with its first
    place ``_start`` and its number of rows ``_n``."""
    # Equal values are told apart, because rows with the same key would all go to one range.
    rows = dense_ordinal(df.withColumn("_row", F.monotonically_increasing_id()), [*group, value, "_row"], "_at").drop("_row")
    return rows, rows.groupBy(*group).agg(F.min("_at").alias("_start"), F.count(F.lit(1)).alias("_n"))


def values_at(rows: DataFrame, groups: DataFrame, group: Sequence[str], value: str, places: Column) -> DataFrame:
    """``groups`` with ``_values``, a map from each of ``places`` (an array of places, few per group) to the value there."""
    wanted = groups.select(*group, F.explode(F.array_distinct(places)).alias("_at"))
    found = wanted.join(rows.select("_at", F.col(value).alias("_value")), "_at")
    return groups.join(found.groupBy(*group).agg(F.map_from_entries(F.collect_list(F.struct("_at", "_value"))).alias("_values")), list(group))


def middle(values: Column, low: Column, high: Column) -> Column:
    """Mean of the values at two places, as double."""
    return (values[low].cast("double") + values[high].cast("double")) / 2


def group_medians(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """(group, n, median) of the rows whose ``value`` is not NULL; the median of an even number is the mean of the middle two."""
    rows, groups = in_value_order(df.select(*group, value).where(F.col(value).isNotNull()), group, value)
    low, high = (F.col("_start") + F.floor((F.col("_n") - k) / 2) for k in (1, 0))
    found = values_at(rows, groups, group, value, F.array(low, high))
    return found.select(*group, F.col("_n").alias("n"), middle(F.col("_values"), low, high).alias("median"))
