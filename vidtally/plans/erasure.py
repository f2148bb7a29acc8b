"""Erasing channels on request: every row about them and their videos leaves the stored tables, the drops and the raw responses.

Each table is first written anew without those rows, and only then replaced, so a stop at any moment loses nothing: started
again under the same name, the erasure finishes the tables that are left.  Video snapshots and video responses come first,
because which channels a video belongs to is read from the tables that are erased after them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidtally import schemas
from vidtally.functions.text import trim_space
from vidtally.plans.ingest import parse_channel_pulls, parse_video_pulls
from vidtally.plans.store import PARTITION, SnapshotStore
from vidtally.session import cut_lineage

ORDER = ["video_variables", "video_pulls", "video_statics", "drop_videos", "drop_channels", "channel_details", "channel_evolution",
         "watch_list", "playlist_pages", "channel_pulls"]
STEPS = "run string, table string, step string, removed long, changed long, kept long"


def _among(column: str | Column, ids: list[str]) -> Column:
    """Whether ``column`` holds one of ``ids``, white space around it aside; false for NULL."""
    return F.coalesce(trim_space(F.col(column) if isinstance(column, str) else column).isin(ids), F.lit(False))


def _with_channel(video_pulls: DataFrame) -> DataFrame:
    """The responses with the channel that they give for their video (NULL where they give none)."""
    channel = F.when(F.col("json_ok"), F.get("j.items", F.lit(0))["snippet"]["channelId"])
    return parse_video_pulls(video_pulls).withColumn("_channel", channel)


def videos_to_forget(store: SnapshotStore, ids: list[str]) -> DataFrame:
    """Ids of the videos that belong to channels of ``ids`` only, by any table that names a video's channel."""
    named = (store.read("video_statics").select("video_id", "ChannelID").union(store.read("drop_videos").select("video_id", "ChannelID"))
             .union(_with_channel(store.read("video_pulls")).select("video_id", "_channel"))).where("ChannelID is not null")
    return named.groupBy("video_id").agg(F.bool_and(_among("ChannelID", ids)).alias("all")).where("all").select("video_id")


def without_channels(channel_pulls: DataFrame, ids: list[str]) -> DataFrame:
    """Channel responses that neither ask for nor hold a channel of ``ids``, with ``_changed`` where something was taken out.

    A response that asked for one and cannot be parsed is left out as a whole."""
    asked = F.split("request_ids", ",")
    is_asked, is_given = F.exists(asked, lambda i: _among(i, ids)), F.exists("j.items", lambda i: _among(i["id"], ids))
    rows = (parse_channel_pulls(channel_pulls).withColumn("_given", F.coalesce(F.col("json_ok") & is_given, F.lit(False)))
            .withColumn("_changed", F.coalesce(is_asked, F.lit(False)) | F.col("_given")))
    # Parsed as variants, all other fields of the response stay, those that no job reads included.
    fields = F.try_parse_json("body").cast("map<string,variant>")
    others = F.transform_values(fields, lambda name, value: F.when(name == "items", F.to_variant_object(F.filter(
        value.cast("array<variant>"), lambda i: ~_among(F.try_variant_get(i, "$.id", "string"), ids)))).otherwise(value))
    return (rows.withColumns({"request_ids": F.when(F.col("_changed"), F.array_join(F.filter(asked, lambda i: ~_among(i, ids)), ",")).otherwise(F.col("request_ids")),
                              "body": F.when(F.col("_given"), F.to_json(others)).otherwise(F.col("body"))})
            .where(~F.col("_changed") | (F.col("json_ok") & F.col("body").isNotNull())).select(*channel_pulls.columns, "_changed"))


def _kept_rows(store: SnapshotStore, table: str, ids: list[str], videos: DataFrame | None) -> DataFrame:
    rows = store.read(table)
    if table == "channel_pulls":
        return without_channels(rows, ids)
    if table == "video_pulls":
        kept = _with_channel(rows).where(~_among("_channel", ids)).select(*rows.columns).join(videos, "video_id", "left_anti")
    elif table == "video_variables":
        kept = rows.join(videos, "video_id", "left_anti")
    elif table == "playlist_pages":
        kept = rows.where(~_among("playlist_id", ["UU" + i[2:] for i in ids]))
    else:
        kept = rows.where(~_among("channel_id" if table == "watch_list" else "ChannelID", ids))
    return kept.select(*rows.columns, F.lit(False).alias("_changed"))


def _replace(store: SnapshotStore, table: str, rows: DataFrame) -> None:
    # All old files have to go, also those of days without any row left.
    w = rows.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", "zstd")
    if PARTITION.get(table):
        w = w.partitionBy(PARTITION[table])
    w.parquet(store.path(table))


def forget_channels(store: SnapshotStore, channel_ids: Iterable[str], run: str) -> DataFrame:
    """Erase ``channel_ids`` and their videos from all ten tables under the store's folder.

    A video that also belongs to another channel keeps its snapshots, and loses only the responses that name an erased channel.
    Channel responses stay without the erased channels.  ``run`` names the request: repeated after a stop, it goes on where it
    was, which has to happen before anything else writes to the tables.  Tables without such rows are not written.  Returns the rows removed, changed and kept per table."""
    spark, ids = store.spark, sorted({i.strip() for i in channel_ids} - {""})
    log, work = f"{store.root}/erasures", f"{store.root}/erasing"
    spark.createDataFrame([], STEPS).write.mode("append").parquet(log)

    def note(table: str, step: str, counts: tuple[int, int, int]) -> None:
        spark.createDataFrame([(run, table, step, *counts)], STEPS).coalesce(1).write.mode("append").parquet(log)

    done = {(r.table, r.step): (r.removed, r.changed, r.kept) for r in spark.read.schema(STEPS).parquet(log).where(F.col("run") == run).collect()}
    videos = None
    for table in ORDER:
        if (table, "replaced") in done:
            continue
        path = f"{work}/{table}"
        if (table, "written") not in done:
            if videos is None and table in ("video_variables", "video_pulls"):
                videos = cut_lineage(videos_to_forget(store, ids), "videos to forget")
            _kept_rows(store, table, ids, videos).write.mode("overwrite").option("compression", "zstd").parquet(path)
            kept, changed = spark.read.parquet(path).agg(F.count(F.lit(1)), F.count_if("_changed")).first()
            done[table, "written"] = (store.read(table).count() - kept, changed, kept)
            note(table, "written", done[table, "written"])
        counts = done[table, "written"]
        new = spark.read.parquet(path)
        if counts[0] or counts[1]:
            _replace(store, table, new.drop("_changed"))
        note(table, "replaced", counts)
        spark.createDataFrame([], new.schema).write.mode("overwrite").parquet(path)  # the copy is no longer needed
        done[table, "replaced"] = counts
    return spark.createDataFrame([(t, *done[t, "replaced"]) for t in schemas.TABLES], "table string, removed long, changed long, kept long")
