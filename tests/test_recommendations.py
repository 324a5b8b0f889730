"""Recommended authors on stored retweets: whole lists, nothing known already, and more hits than popularity."""

from collections import Counter

from echolens.operators.recommendations import interactions
from echolens.operators.typed import typed_retweets
from echolens.plans import jobs
from echolens.sources.tables import Tables

from conftest import data_dir


def test_recommendations_beat_the_most_popular_authors(spark):
    root = data_dir("sf0.01")
    found = [(r.user_id, r.author_id) for r in jobs.author_recommendations(spark, root).collect()]
    pairs = interactions(typed_retweets(Tables(spark, root).landed_records)).collect()
    early = {(r.user_id, r.author_id) for r in pairs if r["at"] < jobs.RECOMMEND_FROM}
    later = {(r.user_id, r.author_id) for r in pairs} - early
    popular = Counter(a for _, a in early)
    order = sorted(popular, key=lambda a: (-popular[a], a))
    plain = [(u, a) for u in {u for u, _ in early} for a in [a for a in order if a != u and (u, a) not in early][:10]]
    assert len(found) == len(set(found)) == len(plain) and not early & set(found)
    assert Counter(u for u, _ in found) == Counter(u for u, _ in plain)
    assert len(later & set(found)) > len(later & set(plain))
