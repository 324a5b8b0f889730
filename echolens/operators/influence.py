"""Author reach metrics, scaling, influence scores, rankings and efficiency.

Counters in retweets are snapshots, so post counters are summed only over
each post's latest snapshot and author counters come from the author's
latest snapshot.  Per-topic extremes are computed as a tiny aggregate and
joined back (adaptive execution broadcasts it), never as a window over a
whole topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolens.operators.ranking import round_significant, top_k
from echolens.operators.typed import latest_author_snapshot, latest_post_snapshot

# What author_metrics reads of a typed retweet besides its topic and id.
SCORED = ("retweeted_at", "post_id", "author_id", "retweet_count", "favorite_count", "followers", "friends", "favourites", "listed", "statuses")
SCALED_FEATURES = (("retweet_sum", "s_retweets"), ("favorite_sum", "s_favorites"), ("followers", "s_followers"))


def author_metrics(typed: DataFrame) -> DataFrame:
    """Per ``(topic, author_id)``: posts, rows observed, post counters summed
    over latest post snapshots, and the latest profile counters."""
    keys = ["topic", "author_id"]
    # The snapshots carry texts and names too; left empty here, they aren't sorted and shuffled along.
    typed = typed.select("topic", "status_id", *SCORED, *[F.lit(None).cast("string").alias(c) for c in ("text", "location", "author_name", "screen_name")])
    observed = typed.groupBy(*keys).agg(
        F.count_distinct("post_id").alias("posts"),
        F.count("*").alias("retweets_observed"),
    )
    sums = latest_post_snapshot(typed).groupBy(*keys).agg(
        F.sum("retweet_count").alias("retweet_sum"),
        F.sum("favorite_count").alias("favorite_sum"),
    )
    profile = latest_author_snapshot(typed).select(*keys, "followers", "friends", "listed", "statuses")
    cond_s = (observed["topic"] == sums["topic"]) & observed["author_id"].eqNullSafe(sums["author_id"])
    out = observed.join(sums, cond_s, "left").select(observed["*"], "retweet_sum", "favorite_sum")
    cond_p = (out["topic"] == profile["topic"]) & out["author_id"].eqNullSafe(profile["author_id"])
    return out.join(profile, cond_p, "left").select(
        out["topic"], out["author_id"], "posts", "retweets_observed", "retweet_sum", "favorite_sum",
        "followers", "friends", "listed", "statuses",
    )


def min_max_scale(df: DataFrame, features, by=("topic",)) -> DataFrame:
    """Add min-max scaled columns: ``[(source, target), ...]`` within groups ``by``.

    ``(x - min) / (max - min)`` over the group's non-null values; 0.5 when
    max equals min; null when x is null.
    """
    by = list(by)
    aggs = []
    for src, _ in features:
        aggs += [F.min(src).alias(f"_min_{src}"), F.max(src).alias(f"_max_{src}")]
    bounds = df.groupBy(*by).agg(*aggs).withColumnsRenamed({c: f"_by_{c}" for c in by})
    cond = None
    for c in by:
        part = df[c].eqNullSafe(bounds[f"_by_{c}"])
        cond = part if cond is None else cond & part
    joined = df.join(bounds, cond, "left").drop(*[f"_by_{c}" for c in by])
    cols = {}
    for src, dst in features:
        lo, hi, x = F.col(f"_min_{src}"), F.col(f"_max_{src}"), F.col(src)
        cols[dst] = F.when(x.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.5)).otherwise(
            (x - lo).cast("double") / (hi - lo).cast("double")
        )
    drop = [c for src, _ in features for c in (f"_min_{src}", f"_max_{src}")]
    return joined.withColumns(cols).drop(*drop)


def scaled_author_features(metrics: DataFrame) -> DataFrame:
    return min_max_scale(metrics, SCALED_FEATURES).select(
        "topic", "author_id", "s_retweets", "s_favorites", "s_followers"
    )


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0.0))


def influence_score_column():
    """Mean of the three scaled features, a null feature counting 0."""
    return (_zero("s_retweets") + _zero("s_favorites") + _zero("s_followers")) / F.lit(3.0)


def influence_scores(scaled: DataFrame) -> DataFrame:
    """Influence score per ``(topic, author_id)``."""
    return scaled.select("topic", "author_id", influence_score_column().alias("score"))


def rank_scores(scores: DataFrame, k: int, by=("topic",)) -> DataFrame:
    """Top ``k`` authors per group by score (rounded to 6 decimals), then author id."""
    order = [F.round("score", 6).desc(), F.col("author_id").asc_nulls_last()]
    return top_k(scores, by, order, k, salt_cols=["author_id"])


def top_influencers(scores: DataFrame, author_snapshot: DataFrame, k: int = 10) -> DataFrame:
    ranked = rank_scores(scores, k)
    names = author_snapshot.select("topic", "author_id", "screen_name")
    cond = (ranked["topic"] == names["topic"]) & ranked["author_id"].eqNullSafe(names["author_id"])
    return ranked.join(names, cond, "left").select(
        ranked["topic"], "rank", ranked["author_id"], "screen_name", "score"
    )


def influence_with_ranks(scores: DataFrame, k: int = 10) -> DataFrame:
    """Every author's score with its rank, null beyond ``k``."""
    ranked = rank_scores(scores, k).select(F.col("topic").alias("_t"), F.col("author_id").alias("_a"), "rank")
    cond = (scores["topic"] == ranked["_t"]) & scores["author_id"].eqNullSafe(ranked["_a"])
    return scores.join(ranked, cond, "left").select("topic", "author_id", "score", "rank")


def influencer_efficiency(metrics: DataFrame, current_costs: DataFrame) -> DataFrame:
    """Engagement per post, per follower and per cent of cost."""
    costs = current_costs.select("author_id", "cost_cents")
    joined = metrics.join(costs, metrics["author_id"] == costs["author_id"], "left").select(
        metrics["*"], "cost_cents"
    )
    engagement = F.coalesce(F.col("retweet_sum"), F.lit(0)) + F.coalesce(F.col("favorite_sum"), F.lit(0))

    def ratio(div: str):
        return F.when(F.col(div) != 0, F.col("engagement").cast("double") / F.col(div).cast("double"))

    return joined.withColumn("engagement", engagement.cast("bigint")).select(
        "topic", "author_id", "engagement", "cost_cents",
        ratio("posts").alias("per_post"),
        ratio("followers").alias("per_follower"),
        ratio("cost_cents").alias("per_cent"),
    )


def top_efficient_influencers(efficiency: DataFrame, k: int = 10) -> DataFrame:
    rows = efficiency.where(F.col("per_cent").isNotNull())
    order = [round_significant(F.col("per_cent"), 9).desc(), F.col("author_id").asc_nulls_last()]
    return top_k(rows, ["topic"], order, k, salt_cols=["author_id"]).select(
        "topic", "rank", "author_id", "engagement", "cost_cents", "per_cent"
    )


def influence_with_depth(metrics: DataFrame, cascades: DataFrame) -> DataFrame:
    """Influence score with a fourth feature: the author's deepest cascade."""
    deepest = cascades.groupBy("topic", "author_id").agg(F.max("max_depth").alias("max_depth"))
    cond = (metrics["topic"] == deepest["topic"]) & metrics["author_id"].eqNullSafe(deepest["author_id"])
    joined = metrics.join(deepest, cond, "left").select(metrics["*"], "max_depth")
    scaled = min_max_scale(joined, list(SCALED_FEATURES) + [("max_depth", "s_depth")])
    score = (_zero("s_retweets") + _zero("s_favorites") + _zero("s_followers") + _zero("s_depth")) / F.lit(4.0)
    return scaled.select("topic", "author_id", F.col("max_depth").cast("int").alias("max_depth"), score.alias("score"))
