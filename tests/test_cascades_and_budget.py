"""Cascade inference and budget splitting on small hand-built inputs."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from echolens.operators.budget import _split
from echolens.operators.network import cascade_depth

T0 = dt.datetime(2026, 10, 1, 12, 0)


def _typed(spark, rows):
    schema = "topic string, status_id long, retweeted_at timestamp, post_id long, author_id long, retweeter_id long"
    return spark.createDataFrame(rows, schema)


def test_cascade_example(spark):
    # Author 1 posts; users 2, 3, 4 and 5 retweet in that order.
    rows = [("t", 100 + u, T0 + dt.timedelta(minutes=u), 9, 1, u) for u in (2, 3, 4, 5)]
    # A repeat retweet by user 3 and the author's own retweet are ignored.
    rows += [("t", 200, T0 + dt.timedelta(hours=1), 9, 1, 3), ("t", 201, T0, 9, 1, 1)]
    follows = spark.createDataFrame(
        [(2, 1), (3, 1), (3, 2), (4, 3), (4, 5), (4, 5), (5, 5)], "follower_id long, followee_id long"
    ).withColumn("crawled_at", F.lit(T0))
    out = cascade_depth(_typed(spark, rows), follows).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.author_id, r.size, r.max_depth, r.non_primary) == (1, 4, 3, 2)


def test_cascade_tie_on_time_uses_status_id(spark):
    rows = [("t", 11, T0, 9, 1, 2), ("t", 10, T0, 9, 1, 3)]
    follows = spark.createDataFrame([(2, 3)], "follower_id long, followee_id long").withColumn("crawled_at", F.lit(T0))
    r = cascade_depth(_typed(spark, rows), follows).first()
    assert (r.size, r.max_depth, r.non_primary) == (2, 2, 1)


def _split_rows(spark, budget, weights):
    items = spark.createDataFrame([("c", k, w, budget) for k, w in weights], "topic string, key string, w long, B long")
    return {r.key: r.cents for r in _split(items, ["topic"], "key", "B").collect()}


def test_budget_example(spark):
    assert _split_rows(spark, 100, [("a", 5), ("b", 5), ("c", 5)]) == {"a": 34, "b": 33, "c": 33}


@settings(max_examples=15, deadline=None)
@given(
    budget=st.integers(min_value=0, max_value=10**12),
    weights=st.lists(st.integers(min_value=1, max_value=10**12), min_size=1, max_size=8),
)
def test_budget_parts_sum_exactly(spark, budget, weights):
    got = _split_rows(spark, budget, [(f"k{i}", w) for i, w in enumerate(weights)])
    assert sum(got.values()) == budget
    total = sum(weights)
    for i, w in enumerate(weights):
        assert abs(got[f"k{i}"] - budget * w / total) <= 1
