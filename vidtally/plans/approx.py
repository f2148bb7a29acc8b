"""Approximate aggregates with stated error bounds.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg`` /
``hll_sketch_estimate``): a fixed-size binary sketch per group, merged from
map-side partial sketches, independent of row order and partitioning.  The
relative standard error is about 1.04 / sqrt(2^lgK).  Quantiles use
``percentile_approx`` (a mergeable Greenwald-Khanna summary) with accuracy
10,000, i.e. a rank error of at most 1/10,000 of each day's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidtally.functions import text as tx
from vidtally.plans.snapshots import video_deltas
from vidtally.sources.tables import Tables

# Sketch sizes (log2 of the register count).  Titles are allowed 5% error and
# estimated with a standard error of 1%.  Daily videos are allowed 2%:
# lgK 16 gives about 0.4% (64 KB per day; there is one group per day).
TITLE_ERROR = 0.01
VIDEO_LG_K = 16
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str, lg_k: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def approx_distinct_titles(drop_videos: DataFrame, error: float = TITLE_ERROR) -> DataFrame:
    """Estimated distinct non-NULL titles per channel and drop day (0 when there is none).

    The registers of this estimate merge the same way in any order, so it does not depend on the rows' layout."""
    return drop_videos.groupBy("ChannelID", "ExtractionDay").agg(
        F.approx_count_distinct("title", error).cast("double").alias("titles"))


def approx_distinct_titles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_titles(Tables(spark, folder).drop_videos)


def approx_daily_active_videos(video_pulls: DataFrame, lg_k: int = VIDEO_LG_K) -> DataFrame:
    """Estimated distinct video ids requested per extraction day."""
    return video_pulls.groupBy(F.col("extraction_day").alias("ExtractionDay")).agg(
        approx_distinct("video_id", lg_k).alias("videos"))


def approx_daily_active_videos_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_daily_active_videos(Tables(spark, folder).video_pulls)


def approx_view_gain_quantiles(video_variables: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per snapshot day: number of daily view gains and their approximate 50th/90th/99th percentiles."""
    gains = video_deltas(video_variables).select("ExtractionDay", "viewCount_delta")
    q = gains.groupBy("ExtractionDay").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("viewCount_delta", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select("ExtractionDay", "n", *[F.col("_q")[i].cast("long").alias(c) for i, c in
                                            enumerate(["p50", "p90", "p99"])])


def approx_view_gain_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_view_gain_quantiles(Tables(spark, folder).video_variables)


def approx_top_title_words(drop_videos: DataFrame, support: float = 0.01, max_rows: int = 100) -> DataFrame:
    """Heavy-hitter title terms over every drop row: words above ``support`` of all tokens.

    Term counts are aggregated with map-side partial aggregation, so each task
    ships one row per distinct term it saw; the reported counts are exact,
    which is within any error bound.  A word above 1% of N can only be one of
    fewer than 100 such words, so the ``max_rows`` cut never drops one."""
    terms = drop_videos.select(F.explode(tx.terms(F.col("title"))).alias("word"))
    counts = terms.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_N"))
    heavy = counts.crossJoin(F.broadcast(total)).where(F.col("n") > F.col("_N") * F.lit(support))
    return heavy.orderBy(F.desc("n"), "word").limit(max_rows).select("word", F.col("n").cast("double").alias("est_count"))


def approx_top_title_words_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_title_words(Tables(spark, folder).drop_videos)
