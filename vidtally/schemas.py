"""Declared schemas of the stored tables, the raw inputs and the drop sheets.

Every read goes through these, so no boundary infers a schema.
"""

from pyspark.sql import types as T

S, L, D, I, TS, DB = T.StringType(), T.LongType(), T.DateType(), T.IntegerType(), T.TimestampType(), T.DoubleType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CHANNEL_DETAILS = _struct(("ChannelName", S), ("CreatedOn", D), ("UploadPlaylist", S), ("ChannelID", S))
CHANNEL_EVOLUTION = _struct(("ChannelID", S), ("ExtractionDay", D), ("views", L), ("subscribers", L), ("videoNr", L))
VIDEO_STATICS = _struct(("ChannelID", S), ("video_id", S), ("CreatedOn", D), ("title", S), ("descr", S), ("duration", L))
VIDEO_VARIABLES = _struct(("video_id", S), ("ExtractionDay", D), ("viewCount", L), ("likeCount", L), ("commentCount", L))

WATCH_LIST = _struct(("label", S), ("channel_id", S))
CHANNEL_PULLS = _struct(("pull_id", L), ("extraction_day", D), ("pulled_at", TS), ("request_ids", S), ("http_status", I), ("body", S))
PLAYLIST_PAGES = _struct(("page_id", L), ("playlist_id", S), ("extraction_day", D), ("page_token", S), ("pulled_at", TS), ("body", S))
VIDEO_PULLS = _struct(("pull_id", L), ("video_id", S), ("extraction_day", D), ("pulled_at", TS), ("body", S))

DROP_CHANNELS = _struct(
    ("drop_file", S), ("sheet_row", I), ("file_modified", TS), ("ChannelName", S), ("CreatedOn", D), ("views", L),
    ("subscribers", L), ("videoNr", L), ("UploadPlaylist", S), ("ChannelID", S), ("ExtractionDay", D),
)
DROP_VIDEOS = _struct(
    ("drop_file", S), ("sheet_row", I), ("file_modified", TS), ("ChannelID", S), ("video_id", S), ("CreatedOn", D),
    ("title", S), ("descr", S), ("duration", L), ("ExtractionDay", D), ("viewCount", S), ("likeCount", S),
    ("commentCount", S),
)

TABLES = {
    "channel_details": CHANNEL_DETAILS,
    "channel_evolution": CHANNEL_EVOLUTION,
    "video_statics": VIDEO_STATICS,
    "video_variables": VIDEO_VARIABLES,
    "watch_list": WATCH_LIST,
    "channel_pulls": CHANNEL_PULLS,
    "playlist_pages": PLAYLIST_PAGES,
    "video_pulls": VIDEO_PULLS,
    "drop_channels": DROP_CHANNELS,
    "drop_videos": DROP_VIDEOS,
}

# Primary keys of the four stored tables.
KEYS = {
    "channel_details": ["ChannelID"],
    "channel_evolution": ["ChannelID", "ExtractionDay"],
    "video_statics": ["ChannelID", "video_id"],
    "video_variables": ["video_id", "ExtractionDay"],
}

# Bodies of the platform's API responses, limited to the fields the jobs read.
# Counters are declared as text and validated after parsing.
CHANNEL_RESPONSE = T.StructType([
    T.StructField("items", T.ArrayType(_struct(
        ("id", S),
        ("snippet", _struct(("title", S), ("publishedAt", S))),
        ("statistics", _struct(("viewCount", S), ("subscriberCount", S), ("videoCount", S))),
        ("contentDetails", _struct(("relatedPlaylists", _struct(("uploads", S))))),
    ))),
    T.StructField("_corrupt_record", S),
])

PLAYLIST_RESPONSE = T.StructType([
    T.StructField("nextPageToken", S),
    T.StructField("pageInfo", _struct(("totalResults", L))),
    T.StructField("items", T.ArrayType(_struct(("snippet", _struct(("resourceId", _struct(("videoId", S))),))))),
    T.StructField("_corrupt_record", S),
])

VIDEO_RESPONSE = T.StructType([
    T.StructField("items", T.ArrayType(_struct(
        ("id", S),
        ("snippet", _struct(("publishedAt", S), ("channelId", S), ("title", S), ("description", S))),
        ("contentDetails", _struct(("duration", S))),
        ("statistics", _struct(("viewCount", S), ("likeCount", S), ("commentCount", S))),
    ))),
    T.StructField("_corrupt_record", S),
])

JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false",
                "allowNonNumericNumbers": "false"}
