"""Declared schemas: the raw message, the landing record and the serving row.

Declaring them avoids an inference pass over the input on every run and
makes a value of the wrong type a detectable error instead of a silent
change of column type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CORRUPT_FIELD = "_corrupt_record"

AUTHOR_STRUCT = StructType([
    StructField("id", LongType()),
    StructField("name", StringType()),
    StructField("screen_name", StringType()),
    StructField("location", StringType()),
    StructField("profile_image_url", StringType()),
    StructField("followers_count", LongType()),
    StructField("friends_count", LongType()),
    StructField("favourites_count", LongType()),
    StructField("listed_count", LongType()),
    StructField("statuses_count", LongType()),
])

ORIGINAL_POST_STRUCT = StructType([
    StructField("id", LongType()),
    StructField("created_at", StringType()),
    StructField("text", StringType()),
    StructField("retweet_count", LongType()),
    StructField("favorite_count", LongType()),
    StructField("retweeted", BooleanType()),
    StructField("favorited", BooleanType()),
    StructField("user", AUTHOR_STRUCT),
])

# Every path of a raw message that the ingest reads, with its type.  The
# retweeter object ``user`` is kept as raw JSON text: only its id is used,
# and a value of any shape there never rejects a message.
MESSAGE_SCHEMA = StructType([
    StructField("lang", StringType()),
    StructField("created_at", StringType()),
    StructField("id", LongType()),
    StructField("retweeted_status", ORIGINAL_POST_STRUCT),
    StructField("user", StringType()),
])

MESSAGE_SCHEMA_WITH_CORRUPT = StructType(MESSAGE_SCHEMA.fields + [StructField(CORRUPT_FIELD, StringType())])

# The 19 paths flattened into a landing record, in landing order, with their landing names.
FLATTENED_PATHS = (
    ("created_at", "status_created_at"),
    ("id", "status_id"),
    ("retweeted_status.id", "rt_status_id"),
    ("retweeted_status.retweet_count", "rt_status_retweet_count"),
    ("retweeted_status.favorite_count", "rt_status_favorite_count"),
    ("retweeted_status.text", "rt_status_text"),
    ("retweeted_status.retweeted", "rt_status_retweeted"),
    ("retweeted_status.created_at", "rt_status_created_at"),
    ("retweeted_status.favorited", "rt_status_favorited"),
    ("retweeted_status.user.friends_count", "rt_status_user_friends_count"),
    ("retweeted_status.user.location", "rt_status_user_location"),
    ("retweeted_status.user.id", "rt_status_user_id"),
    ("retweeted_status.user.favourites_count", "rt_status_user_favourites_count"),
    ("retweeted_status.user.screen_name", "rt_status_user_screen_name"),
    ("retweeted_status.user.profile_image_url", "rt_status_user_profile_image"),
    ("retweeted_status.user.name", "rt_status_user_name"),
    ("retweeted_status.user.followers_count", "rt_status_user_followers_count"),
    ("retweeted_status.user.listed_count", "rt_status_user_listed_count"),
    ("retweeted_status.user.statuses_count", "rt_status_user_statuses_count"),
)

# Paths the ingest reads: the language filter, the retweeter's id, the flattened paths and all their parents.
READ_PATHS = frozenset(
    ["lang", "user", "user.id", "retweeted_status", "retweeted_status.user"] + [p for p, _ in FLATTENED_PATHS]
)

LANDING_COLUMNS = tuple(name for _, name in FLATTENED_PATHS) + ("searched_names", "sentiment")

# Landing records as stored: every value is text except rt_status_retweeted.
LANDING_SCHEMA = StructType(
    [StructField(name, BooleanType() if name == "rt_status_retweeted" else StringType()) for name in LANDING_COLUMNS]
    + [StructField("retweeter_id", StringType())]
)

# Stored landing tables also carry where and when each record landed.
LANDED_TABLE_SCHEMA = StructType(
    LANDING_SCHEMA.fields + [StructField("landed_at", TimestampType()), StructField("landing_file", StringType())]
)

# The serving table, in its column order.
SERVING_COLUMNS = (
    "rt_status_user_followers_count",
    "rt_status_user_friends_count",
    "rt_status_user_statuses_count",
    "rt_status_retweet_count",
    "rt_status_user_listed_count",
    "rt_status_user_id",
    "rt_status_created_at",
    "status_created_at",
    "rt_status_user_name",
    "rt_status_user_favourites_count",
    "status_id",
    "rt_status_text",
    "rt_status_user_location",
    "sentiment",
)

# Serving columns stored as INT.
SERVING_INT_COLUMNS = (
    "rt_status_user_followers_count",
    "rt_status_user_friends_count",
    "rt_status_user_statuses_count",
    "rt_status_retweet_count",
    "rt_status_user_listed_count",
    "rt_status_user_favourites_count",
    "sentiment",
)
