"""Seed authors, audiences, amplifiers and coordinated users against plain versions on small made-up graphs."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from echolens.operators.coordination import coordinated_retweeters
from echolens.operators.network import amplifier_impact
from echolens.operators.reach import distinct_reach
from echolens.operators.seeding import campaign_seed_authors

T0 = dt.datetime(2026, 10, 1, 12, 0)
TYPED = "topic string, status_id long, retweeted_at timestamp, post_id long, author_id long, retweeter_id long"


def follows_of(spark, pairs):
    return spark.createDataFrame(pairs, "follower_id long, followee_id long").withColumn("crawled_at", F.lit(T0))


def plainly_chosen(budget, prices, audience, k):
    covered, out = set(), []
    while len(out) < k:
        offers = [(-len(audience[a] - covered), c, a) for a, c in prices.items() if c <= budget and audience[a] - covered]
        if not offers:
            break
        gain, cost, author = min(offers)
        covered |= audience[author]
        budget -= cost
        out.append((len(out) + 1, author, cost, -gain, len(covered), budget))
    return out


def test_seed_authors_equal_a_plain_greedy_run(spark):
    draw = random.Random(3)
    pairs = [(draw.randrange(60), 100 + draw.randrange(12)) for _ in range(260)] + [(100, 100)]
    audience = defaultdict(set)
    for a, b in pairs:
        if a != b:
            audience[b].add(a)
    prices = {100 + i: draw.choice([0, 10, 10, 25, 60]) for i in range(12)}
    typed = spark.createDataFrame([(t, i, T0, 1, a, 5) for t in ("x", "y") for i, a in enumerate(prices) if t == "x" or a % 2], TYPED)
    costs = spark.createDataFrame([*prices.items(), (111, None), (999, 1)][:11] + [(999, 1)], "author_id long, cost_cents long")
    known = dict(list(prices.items())[:11])
    campaigns = spark.createDataFrame([(1, "x", 90), (2, "y", 10_000), (3, "z", 10_000), (4, "x", 0)], "campaign_id long, topic string, budget_cents long")
    got = defaultdict(list)
    for r in campaign_seed_authors(typed, follows_of(spark, pairs), costs, campaigns, 5).orderBy("campaign_id", "rank").collect():
        got[r.campaign_id].append((r["rank"], r.author_id, r.cost_cents, r.new_followers, r.total_reach, r.budget_left))
    odd = {a: c for a, c in known.items() if a % 2}
    expected = {1: plainly_chosen(90, known, audience, 5), 2: plainly_chosen(10_000, odd, audience, 5), 4: plainly_chosen(0, known, audience, 5)}
    assert dict(got) == {k: v for k, v in expected.items() if v}


@pytest.mark.parametrize("large", [1, 4, 1000])
def test_reach_counts_each_follower_once(spark, large):
    draw = random.Random(4)
    pairs = [(draw.randrange(300), draw.choice([1, 1, 1, 2, 3, 4, 5])) for _ in range(900)]
    groups = {"a": [1, 2], "b": [3, 4, 5], "c": [5], "d": [77]}
    members = spark.createDataFrame([(g, u) for g, us in groups.items() for u in us], "g string, user_id long")
    got = {r.g: r.reach for r in distinct_reach(members, ["g"], follows_of(spark, pairs), large).collect()}
    assert got == {g: len({a for a, b in pairs if b in us and a != b}) for g, us in groups.items() if g != "d"}


def test_a_long_chain_of_retweets(spark):
    length = 70
    rows = [("t", u, T0 + dt.timedelta(minutes=u), 9, 1, u) for u in range(2, length + 2)]
    got = amplifier_impact(spark.createDataFrame(rows, TYPED), follows_of(spark, [(u, u - 1) for u in range(2, length + 2)])).collect()
    assert {r.user_id: (r.retweets, r.direct, r.triggered, r.max_layers) for r in got} == {
        u: (1, min(1, length + 1 - u), length + 1 - u, length + 1 - u) for u in range(2, length + 2)}


def test_coordinated_users_are_found_among_hot_posts(spark):
    draw = random.Random(5)
    rows = [("t", i, T0 + dt.timedelta(seconds=draw.randrange(9000)), draw.choice([1, 1, 1, 2, 2, 3, 4, 5, 6]), 1, draw.randrange(40)) for i in range(900)]
    rows += [("t", 901, None, 1, 1, 2), ("t", 902, T0, None, 1, 2), ("other topic", 5, *rows[5][2:])]
    at = defaultdict(list)
    for _, _, t, post, _, user in rows:
        if t and post:
            at[user, post].append(t)
    posts = Counter(u for u, _ in at)
    together = Counter((a, b) for (a, p) in at for (b, q) in at if a < b and p == q and any(abs((x - y).total_seconds()) <= 600 for x in at[a, p] for y in at[b, q]))
    got = {(r.user_a, r.user_b): (r.posts, r.share) for r in coordinated_retweeters(spark.createDataFrame(rows, TYPED)).collect()}
    assert got == {k: (n, n / min(posts[k[0]], posts[k[1]])) for k, n in together.items() if n >= 3}
