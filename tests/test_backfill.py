"""A new campaign's history against a row-by-row search, and over repeated runs."""

import re

import pytest

from echolens.operators import backfill
from echolens.plans import jobs
from echolens.sources.tables import Tables

from conftest import data_dir
from test_feed_rules import classify, matching_topics


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_holds_each_matching_retweet_once(spark, scale):
    t = Tables(spark, data_dir(scale))
    campaign = [("new", jobs.NEW_TERMS)]
    copies = []
    for r in t.landed_records.collect():
        if r.rt_status_text and matching_topics(r.rt_status_text, campaign):
            copies.append((r.landed_at, 0, r.landing_file, r.status_id, r.rt_status_user_id, r.rt_status_retweet_count))
    for r in t.feed_messages.collect():
        reason, m = classify(r.value)
        if reason is None and matching_topics(m["retweeted_status"]["text"], campaign):
            text = lambda v: "None" if v is None else str(v)
            post = m["retweeted_status"]
            copies.append((r.received_at, 1, f"{r.arrival_id:020}", text(m["id"]), text(post["user"]["id"]), text(post["retweet_count"])))
    want = {}
    for *_, status, author, count in sorted(copies, key=lambda c: (c[:3], c[3:])):
        if re.fullmatch(r"[+-]?[0-9]+", status or ""):
            want.setdefault(status, (author, count))
    got = jobs.campaign_backfill(spark, data_dir(scale)).collect()
    assert {r.status_id: (r.rt_status_user_id, r.rt_status_retweet_count) for r in got} == want
    assert len(got) == len(want) and {c[1] for c in copies} == {0, 1}
    assert {r.searched_names for r in got} == {jobs.NEW_TOPIC} and {r.sentiment for r in got} <= {-1, 0, 1}


def test_a_second_run_adds_nothing_and_leaves_other_topics(spark, scratch_dir):
    t = Tables(spark, data_dir("odd"))
    found = backfill.campaign_history(t.landed_records, t.feed_messages, t.lexicon, "a", jobs.NEW_TERMS).cache()
    other = backfill.campaign_history(t.landed_records, t.feed_messages, t.lexicon, "b", ["coffee"])
    before = backfill.land_history(other, scratch_dir, "b").collect()
    half = found.where("crc32(status_id) % 2 = 0")
    backfill.land_history(half, scratch_dir, "a")
    for _ in range(2):
        rows = backfill.land_history(found, scratch_dir, "a")
        assert rows.count() == rows.select("status_id").distinct().count() == found.count() > half.count()
    assert sorted(map(str, backfill.read_topic(spark, scratch_dir, "b").collect())) == sorted(map(str, before))
