"""Where views come from and when they jump: gains by age of video, and days out of line with a video's recent ones."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidtally.functions.dates import age_days
from vidtally.plans.snapshots import VIDEO_DELTAS_SQL, video_deltas
from vidtally.sources.tables import Tables


def catalogue_views(video_variables: DataFrame, video_statics: DataFrame) -> DataFrame:
    """Views gained per channel, day and age band of its videos ('week', 'month', 'year', 'older'), with the band's share of the day.

    A video's first snapshot counts with all its views if the video was created since the previous snapshot day of any video."""
    days = video_variables.select("ExtractionDay").distinct()
    # One row per calendar day, so one task orders them easily.
    known = days.withColumn("_before", F.lag("ExtractionDay").over(Window.orderBy("ExtractionDay")))
    series = Window.partitionBy("video_id").orderBy("ExtractionDay")
    counts = video_variables.select("video_id", "ExtractionDay", "viewCount", F.lag("viewCount").over(series).alias("_last"),
                                    F.lag("ExtractionDay").over(series).isNull().alias("_first"))
    pairs = counts.join(F.broadcast(known), "ExtractionDay").join(video_statics.select("video_id", "ChannelID", "CreatedOn"), "video_id")
    gain = F.when(~F.col("_first"), F.col("viewCount") - F.col("_last")).when(F.col("CreatedOn") >= F.col("_before"), F.col("viewCount"))
    age = age_days(F.col("CreatedOn"), F.col("ExtractionDay"))
    band = F.when(age < 7, "week").when(age < 30, "month").when(age < 365, "year").otherwise("older")
    bands = pairs.select("ChannelID", "ExtractionDay", band.alias("band"), gain.alias("gain")).where(F.col("gain").isNotNull()).groupBy(
        "ChannelID", "ExtractionDay", "band").agg(F.count(F.lit(1)).alias("videos"), F.sum("gain").alias("gain"))
    total = F.sum("gain").over(Window.partitionBy("ChannelID", "ExtractionDay"))  # four bands at most
    return bands.withColumn("share", F.when(total != 0, F.col("gain") / total))


def catalogue_views_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return catalogue_views(t.video_variables, t.video_statics)


CATALOGUE_VIEWS_SQL = f"""
WITH d AS ({VIDEO_DELTAS_SQL}),
g AS (
  SELECT s.ChannelID, v.ExtractionDay, datediff('day', s.CreatedOn, v.ExtractionDay) AS age,
         CASE WHEN d.video_id IS NOT NULL THEN d.viewCount_delta
              WHEN s.CreatedOn >= (SELECT max(ExtractionDay) FROM video_variables o WHERE o.ExtractionDay < v.ExtractionDay) THEN v.viewCount END AS gain
  FROM video_variables v JOIN video_statics s USING (video_id) LEFT JOIN d ON d.video_id = v.video_id AND d.ExtractionDay = v.ExtractionDay
), b AS (
  SELECT ChannelID, ExtractionDay, CASE WHEN age < 7 THEN 'week' WHEN age < 30 THEN 'month' WHEN age < 365 THEN 'year' ELSE 'older' END AS band,
         count(*) AS videos, CAST(sum(gain) AS BIGINT) AS gain
  FROM g WHERE gain IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, gain / nullif(sum(gain) OVER (PARTITION BY ChannelID, ExtractionDay), 0) AS share FROM b
"""


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _median(values: Column) -> Column:
    """Median of a short array of doubles, the mean of the middle two if their number is even."""
    def middle(ordered: Column) -> Column:
        n = F.size(ordered)
        return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2

    return _let(F.sort_array(values), middle)


def unusual_view_days(video_variables: DataFrame, n: int = 14, factor: float = 5.0, least: int = 5) -> DataFrame:
    """Days on which a video's views per day differ from the median of its ``n`` last changes by more than ``factor`` times
    their median deviation (1 at least).  Days with fewer than ``least`` changes before them are passed over."""
    rates = video_deltas(video_variables).select("video_id", "ExtractionDay", (F.col("viewCount_delta") / F.col("days_delta")).alias("rate"))
    last = Window.partitionBy("video_id").orderBy("ExtractionDay").rowsBetween(-n, -1)
    recent = rates.withColumn("_last", F.collect_list("rate").over(last)).where(F.size("_last") >= least)
    judged = _let(_median(F.col("_last")), lambda usual: F.struct(
        usual.alias("usual"), _median(F.transform("_last", lambda r: F.abs(r - usual))).alias("spread")))
    # Spark does not copy expressions across a generator, so the medians are not worked out again for the filter.
    return (recent.select("video_id", "ExtractionDay", "rate", F.inline(F.array(judged)))
            .where(F.abs(F.col("rate") - F.col("usual")) > factor * F.greatest("spread", F.lit(1.0))))


def unusual_view_days_job(spark: SparkSession, folder: str) -> DataFrame:
    return unusual_view_days(Tables(spark, folder).video_variables)


UNUSUAL_VIEW_DAYS_SQL = f"""
WITH r AS (SELECT video_id, ExtractionDay, viewCount_delta / days_delta AS rate FROM ({VIDEO_DELTAS_SQL})),
l AS (SELECT *, list(rate) OVER (PARTITION BY video_id ORDER BY ExtractionDay ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS p FROM r),
u AS (SELECT *, list_median(p) AS usual FROM l WHERE len(p) >= 5),
s AS (SELECT *, list_median(list_transform(p, lambda x: abs(x - usual))) AS spread FROM u)
SELECT video_id, ExtractionDay, rate, usual, spread FROM s WHERE abs(rate - usual) > 5 * greatest(spread, 1)
"""
