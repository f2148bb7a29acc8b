"""Reading the watch list file: one JSON object mapping a free-form label to a channel id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_watchlist_json(spark: SparkSession, path: str) -> DataFrame:
    """(label, channel_id) rows from one or more watch-list JSON files (each file one object)."""
    raw = spark.read.text(path, wholetext=True)
    pairs = F.from_json(F.col("value"), "map<string,string>")
    return raw.select(F.explode(pairs).alias("label", "channel_id"))
