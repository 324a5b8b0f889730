"""Authors whom each user is likely to retweet next.

A user's candidates are the authors they follow, authors whom the accounts they
follow have retweeted, and the most popular authors.  A logistic model weighs how a
candidate was found.  It learns from the past: features of one period, and the
retweets of the days that came after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolens.operators.network import clean_follows
from echolens.operators.ranking import top_k
from echolens.session import cut_lineage

FEATURES = ["followed", "friends", "popularity", "friends_share"]
PAIR = ["user_id", "author_id"]


def interactions(typed: DataFrame) -> DataFrame:
    """Each user's first retweet ``at`` of each author, in any topic."""
    known = F.col("retweeter_id").isNotNull() & F.col("author_id").isNotNull() & F.col("retweeted_at").isNotNull() & (F.col("retweeter_id") != F.col("author_id"))
    return typed.where(known).groupBy(F.col("retweeter_id").alias("user_id"), "author_id").agg(F.min("retweeted_at").alias("at"))


def candidates(earlier: DataFrame, follows: DataFrame, k: int) -> DataFrame:
    """``user_id``, ``author_id`` and features of authors whom each user of ``earlier`` has not retweeted.

    There are at least ``k`` for each user, unless fewer authors remain: a user who has
    retweeted n authors also gets the ``k`` + n + 1 most popular ones.
    """
    users = earlier.groupBy("user_id").agg(F.count("*").alias("known"))
    popular = earlier.groupBy("author_id").agg(F.count("*").alias("retweeters"))
    follows = clean_follows(follows).select(F.col("follower_id").alias("user_id"), "followee_id").join(users.select("user_id"), "user_id", "left_semi")
    followed = follows.select("user_id", F.col("followee_id").alias("author_id"), F.lit(1).alias("followed"), F.lit(0).alias("friends"))
    of_friends = follows.join(earlier.select(F.col("user_id").alias("followee_id"), "author_id"), "followee_id").select("user_id", "author_id", F.lit(0).alias("followed"), F.lit(1).alias("friends"))

    most = users.agg(F.max("known")).first()[0] or 0
    # As many as the user with most authors needs; they are ranked in buckets before.
    ranked = top_k(popular, [F.lit(0)], [F.col("retweeters").desc(), F.col("author_id").asc()], most + k + 1, salt_cols=["author_id"]).select("author_id", "rank")
    shown = users.select("user_id", F.explode(F.sequence(F.lit(1), (F.col("known") + k + 1).cast("int"))).alias("rank"))
    top = shown.join(ranked, "rank").select("user_id", "author_id", F.lit(0).alias("followed"), F.lit(0).alias("friends"))

    found = followed.union(of_friends).union(top).where(F.col("user_id") != F.col("author_id")).groupBy(*PAIR).agg(F.max("followed").alias("followed"), F.sum("friends").alias("friends"))
    found = found.join(popular, "author_id").join(earlier.select(*PAIR), PAIR, "left_anti")
    return found.select(*PAIR, F.col("followed").cast("double").alias("followed"), F.log1p("friends").alias("friends"), F.log1p("retweeters").alias("popularity"),
                        (F.col("friends") / F.col("retweeters")).alias("friends_share"))


def author_recommendations(typed: DataFrame, follows: DataFrame, until: dt.datetime, learn_days: int = 7, k: int = 10) -> DataFrame:
    """Up to ``k`` authors for each user, most likely first, from what was known before ``until``.

    The model learns which candidates were retweeted in the last ``learn_days`` before it.
    """
    before = lambda time: F.col("at") < F.lit(time.replace(tzinfo=dt.timezone.utc))
    pairs = cut_lineage(interactions(typed).where(before(until)))
    past = pairs.where(before(until - dt.timedelta(days=learn_days)))
    later = pairs.join(past.select(*PAIR), PAIR, "left_anti").select(*PAIR, F.lit(1.0).alias("label"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    examples = cut_lineage(candidates(past, follows, k).join(later, PAIR, "left").fillna(0.0, ["label"]))
    current = candidates(pairs, follows, k)
    if examples.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=0.001).fit(assembler.transform(examples))
        scored = model.transform(assembler.transform(current)).select(*PAIR, vector_to_array("probability")[1].alias("score"))
    else:  # nothing to learn from: the most popular first
        scored = current.select(*PAIR, F.col("popularity").alias("score"))
    return top_k(scored, ["user_id"], [F.col("score").desc(), F.col("author_id").asc()], k, salt_cols=["author_id"]).select("user_id", "rank", "author_id")
