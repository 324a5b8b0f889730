"""Ready-made jobs: each reads the tables under a folder and returns a DataFrame.

Every function here takes ``(spark, root)`` where ``root`` is the folder
holding the stored tables (``<root>/<table>.parquet``).  They only wire
tables to operators; the logic lives in ``echolens.operators``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echolens.operators import activity, audiences, author_days, backfill, budget, coordination, cube, geo, influence, network, reach, recommendations, seeding, topics
from echolens.operators import approx as approx_ops
from echolens.operators import daily_ranks as daily_ops
from echolens.operators import feed as feed_ops
from echolens.operators import profiles as profile_ops
from echolens.operators import landing as landing_ops
from echolens.operators import learning as learning_ops
from echolens.operators import texts as text_ops
from echolens.operators import typed as typed_ops
from echolens.session import shared_scratch
from echolens.sources.tables import Tables
from echolens.streaming.refresh import read_typed_table, write_typed_table

TOP_K = 10
RECOMMEND_FROM = dt.datetime(2026, 10, 20)
EARLIER_BUDGET = dt.datetime(2026, 10, 16, tzinfo=dt.timezone.utc)
NEW_TOPIC, NEW_TERMS = "harbour", ["harbour", "morning coffee"]


def _typed(spark: SparkSession, root: str) -> DataFrame:
    return typed_ops.typed_retweets(Tables(spark, root).landed_records)


# ------------------------------------------------------------ base tables

def typed_retweets(spark: SparkSession, root: str) -> DataFrame:
    """Store the typed, deduplicated retweets by topic and date, and read them back."""
    path = shared_scratch(spark, "typed-retweets")
    write_typed_table(_typed(spark, root), path)
    return read_typed_table(spark, path)


def latest_post_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Newest observed state of each post per topic."""
    return typed_ops.latest_post_snapshot(_typed(spark, root))


def latest_author_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Newest observed profile of each author per topic."""
    return typed_ops.latest_author_snapshot(_typed(spark, root))


def latest_costs(spark: SparkSession, root: str) -> DataFrame:
    """Current price of each author from their latest quote."""
    return typed_ops.latest_costs(Tables(spark, root).author_costs)


# -------------------------------------------------------------- influence

def _metrics(typed: DataFrame) -> DataFrame:
    return influence.author_metrics(typed)


def _scores(typed: DataFrame) -> DataFrame:
    return influence.influence_scores(influence.scaled_author_features(_metrics(typed)))


def author_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Reach counters per author and topic from latest snapshots."""
    return _metrics(_typed(spark, root))


def scaled_author_features(spark: SparkSession, root: str) -> DataFrame:
    """Min-max scaled influence features per topic."""
    return influence.scaled_author_features(_metrics(_typed(spark, root)))


def influence_scores(spark: SparkSession, root: str) -> DataFrame:
    """Influence score per author and topic."""
    return _scores(_typed(spark, root))


def _top_influencers(typed: DataFrame, k: int = TOP_K) -> DataFrame:
    return influence.top_influencers(_scores(typed), typed_ops.latest_author_snapshot(typed), k)


def top_influencers(spark: SparkSession, root: str) -> DataFrame:
    """The ten most influential authors of each topic."""
    return _top_influencers(_typed(spark, root))


def influencer_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Engagement per post, per follower and per cent of cost."""
    t = Tables(spark, root)
    return influence.influencer_efficiency(_metrics(_typed(spark, root)), typed_ops.latest_costs(t.author_costs))


def top_efficient_influencers(spark: SparkSession, root: str) -> DataFrame:
    """The ten authors per topic with most engagement per cent of cost."""
    return influence.top_efficient_influencers(influencer_efficiency(spark, root), TOP_K)


# ------------------------------------------------------------------ time

def sentiment_summary(spark: SparkSession, root: str) -> DataFrame:
    return activity.sentiment_summary(_typed(spark, root))


def campaign_activity(spark: SparkSession, root: str) -> DataFrame:
    return activity.campaign_activity(_typed(spark, root))


def hourly_topic_volume(spark: SparkSession, root: str) -> DataFrame:
    return activity.hourly_topic_volume(_typed(spark, root))


def daily_top_posts(spark: SparkSession, root: str) -> DataFrame:
    return activity.daily_top_posts(_typed(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return activity.late_arrivals(_typed(spark, root))


def retweet_latency(spark: SparkSession, root: str) -> DataFrame:
    return activity.retweet_latency(_typed(spark, root))


def post_engagement_growth(spark: SparkSession, root: str) -> DataFrame:
    return activity.post_engagement_growth(_typed(spark, root))


def follower_growth_daily(spark: SparkSession, root: str) -> DataFrame:
    return activity.follower_growth_daily(_typed(spark, root))


# ---------------------------------------------------------------- topics

def trending_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return topics.trending_hashtags(_typed(spark, root))


def trending_words(spark: SparkSession, root: str) -> DataFrame:
    return topics.trending_words(_typed(spark, root))


def hashtag_pairs(spark: SparkSession, root: str) -> DataFrame:
    return topics.hashtag_pairs(_typed(spark, root))


def hashtag_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return topics.hashtag_sentiment(_typed(spark, root))


def term_matches(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return topics.term_matches(t.landed_records, t.campaigns)


def topic_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return topics.topic_mismatches(_typed(spark, root), Tables(spark, root).campaigns)


# ------------------------------------------------------------------- geo

def _placed(typed: DataFrame, places: DataFrame) -> DataFrame:
    return geo.author_places(typed_ops.latest_author_snapshot(typed), places)


def author_places(spark: SparkSession, root: str) -> DataFrame:
    return _placed(_typed(spark, root), Tables(spark, root).places)


def geo_penetration(spark: SparkSession, root: str) -> DataFrame:
    typed, places = _typed(spark, root), Tables(spark, root).places
    return geo.geo_penetration(typed, _placed(typed, places), places)


def place_sentiment(spark: SparkSession, root: str) -> DataFrame:
    typed, places = _typed(spark, root), Tables(spark, root).places
    return geo.place_sentiment(typed, _placed(typed, places))


def unresolved_locations(spark: SparkSession, root: str) -> DataFrame:
    return geo.unresolved_locations(_typed(spark, root), Tables(spark, root).places)


def top_influencers_by_place(spark: SparkSession, root: str) -> DataFrame:
    typed, places = _typed(spark, root), Tables(spark, root).places
    return geo.top_influencers_by_place(_scores(typed), _placed(typed, places), 5)


def _allocation(landed: DataFrame, costs: DataFrame, places: DataFrame, campaigns: DataFrame) -> DataFrame:
    typed = typed_ops.typed_retweets(landed)
    placed = _placed(typed, places)
    eff = influence.influencer_efficiency(_metrics(typed), typed_ops.latest_costs(costs))
    return budget.budget_allocation(eff, geo.geo_penetration(typed, placed, places), placed, campaigns)


def budget_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Each campaign's budget in cents over places, then over their authors."""
    t = Tables(spark, root)
    return _allocation(t.landed_records, t.author_costs, t.places, t.campaigns)


def budget_drift(spark: SparkSession, root: str) -> DataFrame:
    """Publish the budgets as they were on 16 October 2026 and as they are now; return each author's change."""
    t, path = Tables(spark, root), shared_scratch(spark, "budgets")
    before = _allocation(t.landed_records.where(F.col("landed_at") < F.lit(EARLIER_BUDGET)), t.author_costs.where(F.col("quoted_at") < F.lit(EARLIER_BUDGET)), t.places, t.campaigns)
    budget.publish_allocation(before, path, "earlier")
    budget.publish_allocation(budget_allocation(spark, root), path, "latest")
    return budget.budget_drift(budget.read_allocation(spark, path, "earlier"), budget.read_allocation(spark, path, "latest"))


def audience_places(spark: SparkSession, root: str) -> DataFrame:
    """Where the followers of each retweeted author live."""
    t, typed = Tables(spark, root), _typed(spark, root)
    return audiences.audience_places(typed, t.follows, profile_ops.author_profile_upsert(t.author_profiles, typed), t.places)


def penetration_gap(spark: SparkSession, root: str) -> DataFrame:
    """How far penetration is understated because the ingest drops authors with accented names or places."""
    t = Tables(spark, root)
    return audiences.penetration_gap(t.feed_messages, t.campaigns, t.places)


def dashboard_cube(spark: SparkSession, root: str) -> DataFrame:
    """Publish all subtotals by topic, day, place and mood as a new version of one table, and read it back.

    Retweets are deduplicated once and stored, as both the counts and the authors' places need them.
    """
    path = shared_scratch(spark, "dashboard-retweets")
    _typed(spark, root).drop("text").write.parquet(path)
    typed = spark.read.parquet(path)
    return profile_ops.write_next_version(cube.dashboard_cube(typed, _placed(typed, Tables(spark, root).places)), shared_scratch(spark, "dashboard"))


# --------------------------------------------------------------- network

def retweet_edges(spark: SparkSession, root: str) -> DataFrame:
    return network.retweet_edges(_typed(spark, root))


def retweeter_activity(spark: SparkSession, root: str) -> DataFrame:
    return network.retweeter_activity(_typed(spark, root))


def top_superfans(spark: SparkSession, root: str) -> DataFrame:
    return network.top_superfans(network.retweet_edges(_typed(spark, root)))


def follow_degrees(spark: SparkSession, root: str) -> DataFrame:
    return network.follow_degrees(Tables(spark, root).follows)


def follower_overlap(spark: SparkSession, root: str) -> DataFrame:
    typed = _typed(spark, root)
    return network.follower_overlap(_top_influencers(typed), Tables(spark, root).follows)


def influencer_network(spark: SparkSession, root: str) -> DataFrame:
    typed = _typed(spark, root)
    return network.influencer_network(_top_influencers(typed), network.retweet_edges(typed))


def cascade_reach(spark: SparkSession, root: str) -> DataFrame:
    return reach.cascade_reach(_typed(spark, root), Tables(spark, root).follows)


def approx_cascade_reach(spark: SparkSession, root: str) -> DataFrame:
    return network.approx_cascade_reach(_typed(spark, root), Tables(spark, root).follows)


def cascade_depth(spark: SparkSession, root: str) -> DataFrame:
    return network.cascade_depth(_typed(spark, root), Tables(spark, root).follows)


def cascade_summary(spark: SparkSession, root: str) -> DataFrame:
    return network.cascade_summary(cascade_depth(spark, root))


def author_depth_influence(spark: SparkSession, root: str) -> DataFrame:
    typed = _typed(spark, root)
    cascades = network.cascade_depth(typed, Tables(spark, root).follows)
    return influence.influence_with_depth(_metrics(typed), cascades)


def retweet_pagerank(spark: SparkSession, root: str) -> DataFrame:
    edges = network.retweet_edges(_typed(spark, root))
    return network.pagerank(network.weighted_retweet_graph(edges))


def retweet_communities(spark: SparkSession, root: str) -> DataFrame:
    return network.retweet_communities(network.retweet_edges(_typed(spark, root)))


# ------------------------------------------------------------- campaigns

def campaign_report(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per campaign over its active period."""
    typed = _typed(spark, root)
    camp = Tables(spark, root).campaigns
    c = camp.select("campaign_id", F.col("topic").alias("_ct"), "starts_at", "ends_at")
    rows = typed.join(
        c,
        (typed["topic"] == c["_ct"]) & (typed["retweeted_at"] >= c["starts_at"]) & (typed["retweeted_at"] < c["ends_at"]),
    )
    agg = rows.groupBy("campaign_id").agg(
        F.count("*").alias("retweets"),
        F.count_distinct("post_id").alias("posts"),
        F.count_distinct("author_id").alias("authors"),
        F.count_distinct("retweeter_id").alias("retweeters"),
        F.avg("sentiment").alias("mean_sentiment"),
        F.min("retweeted_at").alias("first_at"),
        F.max("retweeted_at").alias("last_at"),
    )
    out = camp.join(agg, "campaign_id", "left")
    return out.select(
        "campaign_id", "topic",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("retweets", "posts", "authors", "retweeters")],
        "mean_sentiment", "first_at", "last_at", "budget_cents",
    )


def cross_topic_authors(spark: SparkSession, root: str) -> DataFrame:
    """Authors and retweeters seen under more than one topic, per topic pair."""
    typed = _typed(spark, root)

    def pair_counts(col: str, name: str) -> DataFrame:
        per_user = typed.where(F.col(col).isNotNull() & F.col("topic").isNotNull()).select(col, "topic").distinct()
        topics_of = per_user.groupBy(col).agg(F.array_sort(F.collect_list("topic")).alias("ts"))
        ts = F.col("ts")
        pairs = F.flatten(F.transform(ts, lambda a, i: F.transform(F.slice(ts, i + 2, F.size(ts)), lambda b: F.struct(a.alias("topic_a"), b.alias("topic_b")))))
        return topics_of.select(F.explode(pairs).alias("p")).groupBy(
            F.col("p.topic_a").alias("topic_a"), F.col("p.topic_b").alias("topic_b")
        ).agg(F.count("*").alias(name))

    both = pair_counts("author_id", "shared_authors").join(pair_counts("retweeter_id", "shared_retweeters"), ["topic_a", "topic_b"], "full")
    return both.select(
        "topic_a", "topic_b",
        F.coalesce("shared_authors", F.lit(0)).alias("shared_authors"),
        F.coalesce("shared_retweeters", F.lit(0)).alias("shared_retweeters"),
    )


# ------------------------------------------------------------- feed side

def feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landing records of the whole feed table, computed as one batch.

    The restartable streaming form of the same transform is
    ``echolens.streaming.ingest.run_feed_ingest``.
    """
    t = Tables(spark, root)
    landed, _ = feed_ops.ingest(t.feed_messages, t.campaigns, t.lexicon)
    return landed.drop("arrival_id", "received_at")


def feed_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected feed messages with the first reason that applies."""
    t = Tables(spark, root)
    _, rejects = feed_ops.ingest(t.feed_messages, t.campaigns, t.lexicon)
    return rejects


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return feed_ops.reject_summary(t.feed_messages, t.campaigns)


def language_mix(spark: SparkSession, root: str) -> DataFrame:
    return feed_ops.language_mix(Tables(spark, root).feed_messages)


def feed_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return feed_ops.schema_drift(Tables(spark, root).feed_messages)


# ---------------------------------------------------------- landing side

def serving_rows(spark: SparkSession, root: str) -> DataFrame:
    """Serving rows of one month (October 2026) of landed records, as a batch transform."""
    landed = Tables(spark, root).landed_records
    return landing_ops.serving_rows(landed.where(landing_ops.month_prefix_filter("2026-10")))


def cast_failures(spark: SparkSession, root: str) -> DataFrame:
    return landing_ops.cast_failures(Tables(spark, root).landed_records)


def landing_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return landing_ops.landing_duplicates(Tables(spark, root).landed_records)


def landing_file_stats(spark: SparkSession, root: str) -> DataFrame:
    return landing_ops.landing_file_stats(Tables(spark, root).landed_records)


# ----------------------------------------------------------------- texts

def clean_post_text(spark: SparkSession, root: str) -> DataFrame:
    return text_ops.clean_post_text(Tables(spark, root).landed_records)


def post_sentiment(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return text_ops.post_sentiment(t.landed_records, t.lexicon)


def sentiment_rescore(spark: SparkSession, root: str) -> DataFrame:
    return text_ops.sentiment_rescore(_typed(spark, root), Tables(spark, root).lexicon)


# ------------------------------------------------------------ approximate

def approx_distinct_retweeters(spark: SparkSession, root: str) -> DataFrame:
    return approx_ops.approx_distinct_retweeters(_typed(spark, root))


def approx_follower_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_ops.approx_follower_quantiles(typed_ops.latest_author_snapshot(_typed(spark, root)))


def approx_trending_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return approx_ops.heavy_hitter_hashtags(_typed(spark, root))


# --------------------------------------------------------------- authors

def author_profile_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Store the author dimension, merge the newest landed snapshots into it, and read it back."""
    path = shared_scratch(spark, "author-profiles")
    profile_ops.write_next_version(Tables(spark, root).author_profiles, path)
    return profile_ops.merge_author_dimension(spark, path, _typed(spark, root))


def author_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Store the history of the author profiles, merge the landed states into it, and read it back."""
    path, profiles, typed = shared_scratch(spark, "author-history"), Tables(spark, root).author_profiles, _typed(spark, root)
    profile_ops.merge_history_table(spark, path, profile_ops.profile_states(profiles, typed.limit(0)))
    return profile_ops.merge_history_table(spark, path, profile_ops.profile_states(profiles.limit(0), typed))


def daily_influencer_ranks(spark: SparkSession, root: str) -> DataFrame:
    return daily_ops.daily_influencer_ranks(_typed(spark, root))


def influence_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Scores with ranks (null beyond the top ten) over all stored retweets."""
    return influence.influence_with_ranks(_scores(_typed(spark, root)), TOP_K)


# -------------------------------------------------------------- learning

def engagement_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of each later post's final retweet count from its first two hours."""
    return learning_ops.engagement_forecast(_typed(spark, root))


def viral_post_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Early probability that a later post ends in its topic's top tenth."""
    return learning_ops.viral_post_classifier(_typed(spark, root))


def author_day_features(spark: SparkSession, root: str) -> DataFrame:
    """What was known of each author when a day began, and the retweets that the day brought."""
    return author_days.author_day_features(_typed(spark, root), Tables(spark, root).author_costs)


def author_segments(spark: SparkSession, root: str) -> DataFrame:
    """K-means segments of authors by scaled reach features."""
    return learning_ops.author_segments(influence.scaled_author_features(_metrics(_typed(spark, root))))


# ------------------------------------------------------ campaign planning

def campaign_seed_authors(spark: SparkSession, root: str) -> DataFrame:
    """Ten authors per campaign, within its budget, chosen by the new followers each adds."""
    t = Tables(spark, root)
    return seeding.campaign_seed_authors(_typed(spark, root), t.follows, typed_ops.latest_costs(t.author_costs), t.campaigns)


def campaign_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Land a new campaign's retweets from all that is stored, and read its records back."""
    t = Tables(spark, root)
    found = backfill.campaign_history(t.landed_records, t.feed_messages, t.lexicon, NEW_TOPIC, NEW_TERMS)
    return backfill.land_history(found, shared_scratch(spark, "backfill"), NEW_TOPIC)


def coordinated_retweeters(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of users who keep retweeting the same posts within ten minutes of each other."""
    return coordination.coordinated_retweeters(_typed(spark, root))


def amplifier_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per user and topic: the further retweets that their own retweets set off."""
    return network.amplifier_impact(_typed(spark, root), Tables(spark, root).follows)


def retweeter_reach_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct followers reached per topic and day by the first retweet of each user."""
    return reach.retweeter_reach_daily(_typed(spark, root), Tables(spark, root).follows)


def author_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten authors whom each user is likely to retweet next, learned from what was known before 20 October 2026."""
    return recommendations.author_recommendations(_typed(spark, root), Tables(spark, root).follows, RECOMMEND_FROM)
