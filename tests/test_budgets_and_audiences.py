"""Published budget runs, and penetration with and without accented profiles."""

import pytest

from echolens.operators import budget
from echolens.operators.reference_sql import reference_sql
from echolens.plans import jobs
from echolens.sources.tables import Tables

from compare import duckdb_result
from conftest import data_dir
from test_feed_rules import classify, matching_topics

THEN = "TIMESTAMPTZ '2026-10-16 00:00:00+00'"
AS_OF = f"""WITH landed_records AS (SELECT * FROM main.landed_records WHERE landed_at < {THEN}),
author_costs AS (SELECT * FROM main.author_costs WHERE quoted_at < {THEN})"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_budget_changes_between_two_runs(spark, scale):
    root, sql = data_dir(scale), reference_sql("budget_allocation")
    _, earlier = duckdb_result(root, f"{AS_OF} SELECT * FROM ({sql})")
    _, later = duckdb_result(root, sql)
    a, b = ({(topic, author): (place, cents) for topic, place, author, cents in run} for run in (earlier, later))
    none = (None, 0)
    want = {k: (a.get(k, none)[0], b.get(k, none)[0], a.get(k, none)[1], b.get(k, none)[1], b.get(k, none)[1] - a.get(k, none)[1]) for k in a.keys() | b.keys()}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.budget_drift(spark, root).collect()} == want and b


def test_a_budget_run_is_replaced_when_published_again(spark, scratch_dir):
    schema = "topic string, place string, author_id long, cents long"
    for rows in ([("t", "p", 1, 5), ("t", "p", 2, 6)], [("t", "q", 1, 7)], []):
        budget.publish_allocation(spark.createDataFrame(rows, schema), scratch_dir, "latest")
        assert sorted(map(tuple, budget.read_allocation(spark, scratch_dir, "latest").collect())) == rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_penetration_gap_matches_a_row_by_row_reading(spark, scale):
    t = Tables(spark, data_dir(scale))
    campaigns = [(r.topic, list(r.terms)) for r in t.campaigns.collect() if r.topic and r.terms]
    alias, audience = {}, {}
    for r in t.places.collect():
        if r.place is not None:
            audience[r.place] = max(audience.get(r.place, 0), r.audience or 0)
            if r.alias is not None:
                alias[r.alias] = min(alias.get(r.alias, r.place), r.place)

    copies = {False: {}, True: {}}  # the copy of each retweet that landed first, by the plain rules and with all profiles
    for r in sorted(t.feed_messages.collect(), key=lambda r: (r.received_at, r.arrival_id)):
        reason, message = classify(r.value)
        if reason in (None, "non_ascii_profile") and message["id"] is not None:
            for topic in matching_topics(message["retweeted_status"]["text"], campaigns):
                for full in (False, True) if reason is None else (True,):
                    copies[full].setdefault((topic, message["id"]), message)

    def by_place(rows):
        month = {m: f"{i:02}" for i, m in enumerate("Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split(), 1)}
        at = lambda m: (lambda p: (p[5], month[p[1]], p[2], p[3]))(m["created_at"].split()) if m["created_at"] else ("",)
        newest, out = {}, {}
        for (topic, _), m in sorted(rows.items(), key=lambda x: (at(x[1]), x[0][1])):
            newest[topic, m["retweeted_status"]["user"]["id"]] = m["retweeted_status"]["user"]["location"]
        for (topic, _), m in rows.items():
            author = m["retweeted_status"]["user"]["id"]
            key = (newest[topic, author] or "").rsplit(",", 1)[-1].strip(" \t\n\x0b\f\r").lower()
            counted = out.setdefault((topic, alias.get(key, "unknown") if key else "unknown"), [set(), 0])
            counted[0].update({author} - {None})
            counted[1] += 1
        return {k: (len(authors), n) for k, (authors, n) in out.items()}

    plain, full = by_place(copies[False]), by_place(copies[True])
    want = {}
    for k in plain.keys() | full.keys():
        (a, n), (fa, fn), size = plain.get(k, (0, 0)), full.get(k, (0, 0)), audience.get(k[1], 0) if k[1] != "unknown" else 0
        want[k] = (a, fa, n, fn, pytest.approx(a / size) if size else None, pytest.approx(fa / size) if size else None)
    got = {(r.topic, r.place): tuple(r)[2:] for r in jobs.penetration_gap(spark, data_dir(scale)).collect()}
    assert got == want and sum(v[1] for v in full.values()) > sum(v[1] for v in plain.values())
