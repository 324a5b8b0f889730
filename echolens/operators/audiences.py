"""Where audiences live, and how far dropped profiles hide campaigns' penetration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echolens.functions.text import is_ascii
from echolens.operators import feed as feed_rules
from echolens.operators.geo import UNKNOWN_PLACE, author_places, geo_penetration, location_key, place_audiences, place_names
from echolens.operators.network import clean_follows
from echolens.operators.typed import latest_author_snapshot, typed_retweets
from echolens.session import cut_lineage


def home_places(profiles: DataFrame, places: DataFrame) -> DataFrame:
    """``user_id`` and ``place`` of the users whose location names a known place (the smallest, if profiles repeat)."""
    keyed = profiles.select(F.col("author_id").alias("user_id"), location_key(F.col("location")).alias("_alias")).where(F.col("_alias") != "")
    return keyed.join(place_names(places), "_alias").groupBy("user_id").agg(F.min("_place").alias("place"))


def audience_places(typed: DataFrame, follows: DataFrame, profiles: DataFrame, places: DataFrame) -> DataFrame:
    """Followers of each retweeted author by place, with their share and the part of the place's audience they make up."""
    authors = typed.where(F.col("author_id").isNotNull()).select("author_id").distinct()
    pairs = clean_follows(follows).select(F.col("follower_id").alias("user_id"), F.col("followee_id").alias("author_id"))
    homes = pairs.join(authors, "author_id", "left_semi").join(home_places(profiles, places), "user_id", "left")
    counts = homes.groupBy("author_id", F.coalesce("place", F.lit(UNKNOWN_PLACE)).alias("place")).agg(F.count("*").alias("followers"))
    followers = F.col("followers").cast("double")
    return counts.join(place_audiences(places), "place", "left").select(
        "author_id", "place", "followers",
        (followers / F.sum("followers").over(Window.partitionBy("author_id"))).alias("share"),
        F.when((F.col("place") != UNKNOWN_PLACE) & (F.col("audience") != 0), followers / F.col("audience")).alias("penetration"))


def penetration_gap(feed: DataFrame, campaigns: DataFrame, places: DataFrame) -> DataFrame:
    """Penetration per topic and place as the ingest lands the feed, and as it would be with accented profiles kept.

    The feed is read once: with profiles of any characters accepted, what the
    plain rules land are the rows whose names and locations are ASCII.
    """
    checked = feed_rules.classify(feed_rules.parse_messages(feed))
    reason = F.col("reject_reason")
    kept = checked.where(F.col("is_english") & (reason.isNull() | (reason == feed_rules.NON_ASCII_PROFILE)))
    flat = feed_rules.flatten(kept)
    landed = cut_lineage(feed_rules.tag_campaigns(flat, campaigns).withColumns({
        "landed_at": F.col("received_at"), "landing_file": F.lpad(F.col("arrival_id").cast("string"), 20, "0"), "sentiment": F.lit(None).cast("string"),
        "plain": is_ascii(F.col("rt_status_user_name")) & is_ascii(F.col("rt_status_user_location")),
    }))

    def by_place(rows: DataFrame) -> DataFrame:
        typed = typed_retweets(rows)
        return geo_penetration(typed, author_places(latest_author_snapshot(typed), places), places).drop("share")

    measures = ("authors", "retweets", "penetration")
    full = by_place(landed).withColumnsRenamed({c: f"full_{c}" for c in measures})
    both = by_place(landed.where("plain")).join(full, ["topic", "place"], "full")
    # A place without a row on one side has a penetration of 0 there, if it has one at all.
    a, b = F.col("penetration"), F.col("full_penetration")
    return both.select(
        "topic", "place", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("authors", "full_authors", "retweets", "full_retweets")],
        F.coalesce(a, F.when(b.isNotNull(), 0.0)).alias("penetration"), F.coalesce(b, F.when(a.isNotNull(), 0.0)).alias("full_penetration"))
