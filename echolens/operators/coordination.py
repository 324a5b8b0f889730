"""Users who keep retweeting the same posts within minutes of each other.

Most users retweet the few most popular posts, so pairs are not looked for there.
Posts have one order of popularity.  If two users have three posts in common, the
least popular of these is not among the two most popular ones of either.  Pairs
are therefore found on each user's other posts, and counted on all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echolens.operators.ranking import top_k


def _near_in_time(left: DataFrame, right: DataFrame, keys: list[str], seconds: int) -> DataFrame:
    """Pairs of rows with equal ``keys`` whose times ``at`` and ``other_at`` (microseconds) are near each other.

    Time is cut into slices, so that only rows of neighbouring slices meet.
    """
    width = seconds * 1_000_000
    part: Column = F.floor(F.col("at") / width)
    around = F.explode(F.array(part - 1, part, part + 1))
    x, y = left.withColumn("slice", part), right.withColumn("slice", around).withColumnRenamed("at", "other_at")
    return x.join(y, [*keys, "slice"]).where(F.abs(F.col("at") - F.col("other_at")) <= width)


def coordinated_retweeters(typed: DataFrame, seconds: int = 600, least_posts: int = 3) -> DataFrame:
    """Pairs of users who coincide on at least ``least_posts`` posts, within ``seconds`` each time.

    ``share`` is the number of these posts over all posts of the user who retweeted fewer.
    """
    known = F.col("retweeter_id").isNotNull() & F.col("post_id").isNotNull() & F.col("retweeted_at").isNotNull()
    rows = typed.where(known).select(F.col("retweeter_id").alias("user"), "post_id", F.unix_micros("retweeted_at").alias("at")).distinct()
    posts = rows.select("user", "post_id").distinct()
    totals = posts.groupBy("user").agg(F.count("*").alias("total")).where(F.col("total") >= least_posts)
    rows = rows.join(totals.select("user"), "user", "left_semi")

    popular = posts.join(posts.groupBy("post_id").agg(F.count("*").alias("users")), "post_id").join(totals, "user", "left_semi")
    skipped = top_k(popular, ["user"], [F.col("users").desc(), F.col("post_id").asc()], least_posts - 1, salt_cols=["post_id"])
    telling = rows.join(skipped.select("user", "post_id"), ["user", "post_id"], "left_anti")
    pairs = _near_in_time(telling.withColumnRenamed("user", "user_a"), telling.withColumnRenamed("user", "user_b"), ["post_id"], seconds)
    pairs = pairs.where(F.col("user_a") < F.col("user_b")).select("user_a", "user_b").distinct()

    of_a = pairs.join(rows.withColumnRenamed("user", "user_a"), "user_a")
    together = _near_in_time(of_a, rows.withColumnRenamed("user", "user_b"), ["user_b", "post_id"], seconds)
    counted = together.select("user_a", "user_b", "post_id").distinct().groupBy("user_a", "user_b").agg(F.count("*").alias("posts")).where(F.col("posts") >= least_posts)
    both = counted.join(totals.toDF("user_a", "total_a"), "user_a").join(totals.toDF("user_b", "total_b"), "user_b")
    return both.select("user_a", "user_b", "posts", (F.col("posts") / F.least("total_a", "total_b")).alias("share"))
