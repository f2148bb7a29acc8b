"""Properties that must hold on the stored tables whatever their content."""

from pyspark.sql import functions as F
from vidtally.plans import snapshots
from vidtally.sources.tables import Tables


def test_deltas_sum_to_last_minus_first(spark, sf001):
    ce = Tables(spark, sf001).channel_evolution
    sums = snapshots.channel_deltas(ce).groupBy("ChannelID").agg(F.sum("views_delta").alias("s"))
    ends = ce.groupBy("ChannelID").agg(F.max_by("views", "ExtractionDay").alias("last"),
                                       F.min_by("views", "ExtractionDay").alias("first"))
    bad = sums.join(ends, "ChannelID").where(F.coalesce(F.col("s"), F.lit(0)) != F.col("last") - F.col("first"))
    assert bad.count() == 0


def test_long_tables_have_8n_minus_4_rows(spark, sf001):
    t = Tables(spark, sf001)
    ce, cd = t.channel_evolution, t.channel_details
    n = ce.groupBy("ChannelID").count()
    with_dims = n.join(cd.select("ChannelID", F.lit(True).alias("d")), "ChannelID", "left")
    rows = snapshots.channel_over_time(ce, cd).groupBy("ChannelID").agg(F.count(F.lit(1)).alias("r"))
    expect = F.when(F.col("d").isNotNull(), 8 * F.col("count") - 4).otherwise(7 * F.col("count") - 4)
    assert with_dims.join(rows, "ChannelID").where(F.col("r") != expect).count() == 0

    vv, vs = t.video_variables, t.video_statics
    long_rows = snapshots.video_over_time(vv, vs)
    per_series = long_rows.groupBy("ChannelID", "video_id").agg(
        F.count(F.lit(1)).alias("r"), F.countDistinct("ExtractionDay").alias("n"))
    expect = F.when(F.col("ChannelID").isNull(), 3 * F.col("n")).otherwise(8 * F.col("n") - 4)
    assert per_series.where(F.col("r") != expect).count() == 0
