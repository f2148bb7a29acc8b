"""Top-k per group that tolerates a hot group.

A window over a group that holds a third of the rows lands in one task.  The
rows are first cut to the top k inside each (group, salt) bucket, where the
salt is a hash of a row key; at most ``k * salts`` rows per group reach the
final per-group window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    salt_cols: Sequence[str], salts: int = 32, rank_col: str = "rank") -> DataFrame:
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salts)))
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    partial = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return partial.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top k (Spark plans ``orderBy().limit()`` as a distributed take-ordered),
    then a rank over at most k rows."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
