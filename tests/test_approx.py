"""Approximate reports stay within their stated error bounds of the exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from echolens.operators import approx, topics
from echolens.operators.typed import latest_author_snapshot
from echolens.plans import jobs

from conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_retweeters_within_five_percent(spark, scale):
    typed = jobs.typed_retweets(spark, data_dir(scale))
    est = approx.approx_distinct_retweeters(typed)
    from echolens.functions.parsing import utc_day
    exact = typed.where(F.col("retweeter_id").isNotNull()).groupBy("topic", "author_id", utc_day("retweeted_at").alias("day")).agg(
        F.count_distinct("retweeter_id").alias("n"), F.count("*").alias("rows"))
    j = est.join(exact, ["topic", "author_id", "day"], "full").collect()
    assert all(r.n is not None and r.retweets == r.rows for r in j)
    assert all(abs(r.retweeters_estimate - r.n) <= 0.05 * r.n for r in j)


def test_follower_quantile_ranks(spark):
    snap = latest_author_snapshot(jobs.typed_retweets(spark, data_dir("sf0.01")))
    got = {r.topic: r for r in approx.approx_follower_quantiles(snap).collect()}
    values = {}
    for r in snap.where(F.col("followers").isNotNull()).collect():
        values.setdefault(r.topic, []).append(r.followers)
    for topic, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[topic].authors == n
        for q in (0.25, 0.5, 0.75, 0.9):
            v = getattr(got[topic], f"p{int(q * 100)}")
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            assert lo - slack <= target <= hi + slack, (topic, q)


def test_heavy_hitters_bounds(spark):
    typed = jobs.typed_retweets(spark, data_dir("sf0.01"))
    exact_rows = topics._texts_with_counts(typed).select("topic", "n", F.explode(topics.hashtags("text")).alias("hashtag"))
    exact = {(r.topic, r.hashtag): r.c for r in exact_rows.groupBy("topic", "hashtag").agg(F.sum("n").alias("c")).collect()}
    totals = {r.topic: r.c for r in typed.groupBy("topic").agg(F.count("*").alias("c")).collect()}
    for capacity in (5, 500):
        got = approx.heavy_hitter_hashtags(typed, 20, capacity).collect()
        by_topic = {}
        for r in got:
            by_topic.setdefault(r.topic, {})[r.hashtag] = r.retweets_estimate
        for topic, est in by_topic.items():
            n = totals[topic]
            counts = sorted((c for (t, _), c in exact.items() if t == topic), reverse=True)
            c20 = counts[min(19, len(counts) - 1)]
            bound = n / (capacity + 1)
            assert len(est) <= 20
            for tag, e in est.items():
                assert exact[(topic, tag)] - bound <= e <= exact[(topic, tag)]
            if capacity == 500:
                for (t, tag), c in exact.items():
                    if t == topic and c > c20 + 0.02 * n:
                        assert tag in est
                for tag in est:
                    assert exact[(topic, tag)] >= c20 - 0.02 * n


def test_approx_reach_within_five_percent(spark):
    root = data_dir("sf0.01")
    exact = {(r.topic, r.post_id): (r.spreaders, r.reach) for r in jobs.cascade_reach(spark, root).collect()}
    got = jobs.approx_cascade_reach(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        spreaders, reach = exact[(r.topic, r.post_id)]
        assert r.spreaders == spreaders
        assert abs(r.reach_estimate - reach) <= 0.05 * reach
