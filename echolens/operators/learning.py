"""Models over posts and authors, trained and applied with Spark ML.

Early-signal features describe each post by its first two observed hours
only (rows with ``retweeted_at < first_seen + 2 hours``): how many times it
was seen, its counters then, its author's profile counters in those rows,
how old it was when first seen, and its topic.  Posts first seen before a
cut-off day train the models; later posts are scored.

* ``engagement_forecast`` - gradient-boosted trees on ``ln(1 + retweets)``;
* ``viral_post_classifier`` - regularised logistic regression on standardised
  features, flagging posts that end in their topic's top tenth (the 90th percentile, nearest rank, of the
  training posts' final retweet counts);
* ``author_segments`` - k-means over scaled reach features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echolens.operators.typed import latest_post_snapshot

EARLY_HOURS = 2
TRAIN_CUTOFF = dt.datetime(2026, 10, 20, tzinfo=dt.timezone.utc)
NUMERIC_FEATURES = (
    "f_rows", "f_retweets", "f_favorites", "f_followers", "f_listed", "f_statuses", "f_friends", "f_age_hours",
    "f_span_hours", "f_retweeters",
)


def _log1p(c):
    return F.log1p(F.greatest(F.coalesce(c.cast("double"), F.lit(0.0)), F.lit(0.0)))


def post_examples(typed: DataFrame, hours: int = EARLY_HOURS) -> DataFrame:
    """One row per post with a known final retweet count: early features and the label."""
    snap = latest_post_snapshot(typed).where(F.col("retweet_count").isNotNull()).select(
        "topic", "post_id", F.col("retweet_count").alias("label_count"), "first_seen"
    )
    horizon = F.unix_micros("first_seen") + F.lit(hours * 3_600_000_000)
    early = (
        typed.join(snap, ["topic", "post_id"])
        .where(F.unix_micros("retweeted_at") < horizon)
        .groupBy("topic", "post_id", "label_count", "first_seen")
        .agg(
            F.count("*").alias("_rows"),
            F.max("retweet_count").alias("_rt"),
            F.max("favorite_count").alias("_fav"),
            F.max("followers").alias("_followers"),
            F.max("listed").alias("_listed"),
            F.max("statuses").alias("_statuses"),
            F.max("friends").alias("_friends"),
            F.min("post_created_at").alias("_created"),
            F.max("retweeted_at").alias("_last"),
            F.approx_count_distinct("retweeter_id").alias("_retweeters"),
        )
    )
    def hours_between(a, b):
        return (F.unix_micros(a) - F.unix_micros(b)).cast("double") / F.lit(3_600_000_000.0)

    return early.select(
        "topic", "post_id", "label_count", "first_seen",
        _log1p(F.col("_rows")).alias("f_rows"),
        _log1p(F.col("_rt")).alias("f_retweets"),
        _log1p(F.col("_fav")).alias("f_favorites"),
        _log1p(F.col("_followers")).alias("f_followers"),
        _log1p(F.col("_listed")).alias("f_listed"),
        _log1p(F.col("_statuses")).alias("f_statuses"),
        _log1p(F.col("_friends")).alias("f_friends"),
        F.coalesce(hours_between(F.col("first_seen"), F.col("_created")), F.lit(0.0)).alias("f_age_hours"),
        F.coalesce(hours_between(F.col("_last"), F.col("first_seen")), F.lit(0.0)).alias("f_span_hours"),
        _log1p(F.col("_retweeters")).alias("f_retweeters"),
    )


def _split(examples: DataFrame, cutoff: dt.datetime):
    train = examples.where(F.col("first_seen") < F.lit(cutoff))
    later = examples.where(F.col("first_seen") >= F.lit(cutoff))
    return train, later


def _featurize():
    return [
        StringIndexer(inputCol="topic", outputCol="_topic_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_topic_ix"], outputCols=["_topic_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=list(NUMERIC_FEATURES) + ["_topic_vec"], outputCol="features"),
    ]


def engagement_forecast(typed: DataFrame, cutoff: dt.datetime = TRAIN_CUTOFF, seed: int = 7) -> DataFrame:
    """Predicted final retweet count of every post first seen on or after ``cutoff``."""
    train, later = _split(post_examples(typed), cutoff)
    train = train.withColumn("label", F.log1p(F.col("label_count").cast("double")))
    model = Pipeline(stages=_featurize() + [
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=30, maxDepth=4, stepSize=0.1, seed=seed)
    ]).fit(train)
    scored = model.transform(later)
    return scored.select("topic", "post_id", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted"))


def topic_p90(train: DataFrame) -> DataFrame:
    """Per topic, the 90th percentile (nearest rank) of training posts' final retweet counts.

    Computed over the distinct counts of each topic with their frequencies,
    so the ordered window holds one row per distinct count, not per post.
    """
    hist = train.groupBy("topic", "label_count").agg(F.count("*").alias("_n"))
    w = Window.partitionBy("topic").orderBy("label_count").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("_cum", F.sum("_n").over(w)).withColumn("_total", F.sum("_n").over(Window.partitionBy("topic")))
    rank = F.ceil(F.lit(0.9) * F.col("_total"))
    return cum.where(F.col("_cum") >= rank).groupBy("topic").agg(F.min("label_count").alias("p90"))


def labelled_examples(typed: DataFrame, cutoff: dt.datetime = TRAIN_CUTOFF):
    """Training and later examples labelled 1 when they reach their topic's training p90."""
    train, later = _split(post_examples(typed), cutoff)
    p90 = topic_p90(train)

    def lab(df: DataFrame) -> DataFrame:
        return df.join(p90, "topic", "left").withColumn(
            "label", F.when(F.col("label_count") >= F.col("p90"), 1.0).otherwise(0.0)
        )

    return lab(train), lab(later)


def viral_post_classifier(typed: DataFrame, cutoff: dt.datetime = TRAIN_CUTOFF) -> DataFrame:
    """Probability that each later post ends among its topic's most retweeted tenth."""
    train, later = labelled_examples(typed, cutoff)
    model = Pipeline(stages=_featurize() + [
        StandardScaler(inputCol="features", outputCol="scaled_features"),
        LogisticRegression(featuresCol="scaled_features", labelCol="label", regParam=0.01),
    ]).fit(train)
    scored = model.transform(later)
    return scored.select("topic", "post_id", vector_to_array("probability")[1].alias("probability"))


def author_segments(scaled: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means segment of every author from scaled retweets, favourites and followers."""
    feats = ["s_retweets", "s_favorites", "s_followers"]
    filled = scaled.fillna(0.0, subset=feats)
    assembled = VectorAssembler(inputCols=feats, outputCol="features").transform(filled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(assembled)
    return model.transform(assembled).select("topic", "author_id", "segment", *feats)
