"""Short-horizon forecasts of running totals, chosen by a backtest inside the training window.

For an anchor day A every entity gets candidate forecasts for A + h: its value
on A (carry forward) and the value on A plus h times a least-squares slope of
its last k snapshots up to A, optionally damped.  The candidate is chosen by
replaying the same forecast one horizon earlier (anchor A - h, target A, both
inside the training rows), using the error measure the forecast is evaluated with.
Everything is window functions and grouped aggregates; nothing is collected
except the handful of backtest scores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidtally.sources.tables import Tables

HORIZON = 7
WINDOWS = (2, 3, 5, 8, 16)
DAMPING = (1.0, 0.75, 0.5)


def _candidates(history: DataFrame, key: str, value: str, anchor: dt.date, horizon: int) -> DataFrame:
    """Per entity with a snapshot on ``anchor``: the anchor value and one column per candidate."""
    hist = history.where(F.col("ExtractionDay") <= F.lit(anchor))
    ranked = hist.withColumn("_r", F.row_number().over(Window.partitionBy(key).orderBy(F.desc("ExtractionDay")))) \
        .withColumn("_x", F.datediff("ExtractionDay", F.lit(anchor)).cast("double"))
    y = F.col(value).cast("double")
    aggs = [F.max(F.when(F.col("ExtractionDay") == F.lit(anchor), y)).alias("_anchor")]
    aggs += [F.regr_slope(F.when(F.col("_r") <= k, y), F.when(F.col("_r") <= k, F.col("_x"))).alias(f"_s{k}")
             for k in WINDOWS]
    feats = ranked.groupBy(key).agg(*aggs).where(F.col("_anchor").isNotNull())
    cols = {"cf": F.col("_anchor")}
    for k in WINDOWS:
        for d in DAMPING:
            step = F.coalesce(F.col(f"_s{k}"), F.lit(0.0)) * F.lit(horizon * d)
            cols[f"k{k}_d{int(d * 100)}"] = F.greatest(F.col("_anchor") + step, F.lit(0.0))
    return feats.select(key, *[c.alias(n) for n, c in cols.items()])


def _choose(history: DataFrame, key: str, value: str, anchor: dt.date, horizon: int, score: str,
            default: str) -> str:
    """Backtest anchor - horizon -> anchor; return the best candidate (``default`` unless beaten)."""
    back = _candidates(history, key, value, anchor - dt.timedelta(days=horizon), horizon)
    truth = history.where(F.col("ExtractionDay") == F.lit(anchor)).select(key, F.col(value).cast("double").alias("_y"))
    joined = back.join(truth, key)
    names = [c for c in back.columns if c != key]
    err = (lambda c: F.abs(F.col(c) - F.col("_y")))
    def agg(c: Column) -> Column:
        # Medians are approximate (bounded memory per aggregate); 1/10,000 rank error is ample
        # for choosing between candidate rules.
        return F.avg(c) if score == "mean" else F.percentile_approx(c, 0.5, 10_000)

    row = joined.agg(*[agg(err(c)).alias(c) for c in names]).first()
    if row is None or row[default] is None:
        return default
    best = min(names, key=lambda c: (row[c] if row[c] is not None else float("inf"), c != default))
    return best if row[best] < row[default] else default


def forecast(history: DataFrame, key: str, value: str, horizon: int = HORIZON, score: str = "mean",
             default: str = "cf") -> DataFrame:
    """Forecast ``value`` at T (the last day) from rows up to T - horizon, for entities
    with snapshots on both T - horizon and T.  Returns (key, predicted)."""
    last = history.agg(F.max("ExtractionDay")).first()[0]
    anchor = last - dt.timedelta(days=horizon)
    training = history.where(F.col("ExtractionDay") <= F.lit(anchor))
    chosen = _choose(training, key, value, anchor, horizon, score, default)
    cands = _candidates(training, key, value, anchor, horizon)
    on_last = history.where(F.col("ExtractionDay") == F.lit(last)).select(key).distinct()
    return cands.join(on_last, key, "left_semi").select(key, F.col(chosen).cast("double").alias("predicted"))


def subscriber_forecast(channel_evolution: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Channel subscribers a horizon past the training window (evaluated by mean absolute error)."""
    return forecast(channel_evolution, "ChannelID", "subscribers", horizon, "mean", "cf")


def views_forecast(video_variables: DataFrame, video_statics: DataFrame | None = None,
                   horizon: int = HORIZON) -> DataFrame:
    """Video views a horizon past the training window (evaluated by median absolute error); the
    default is the two-snapshot trend, replaced only when the backtest finds a better rule."""
    return forecast(video_variables, "video_id", "viewCount", horizon, "median", "k2_d100")


def subscriber_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return subscriber_forecast(Tables(spark, folder).channel_evolution)


def views_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return views_forecast(t.video_variables, t.video_statics)
