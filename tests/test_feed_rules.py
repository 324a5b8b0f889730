"""The feed ingest against an independent, row-by-row reading of its rules.

Each stored feed message is parsed with Python's json module, classified by
the documented reject rules, matched against the campaign terms and
flattened; the Spark job must produce exactly the same rejects and landed
records.  Every message must end up landed, rejected or filtered once.
"""

import json
import re

import pytest

from echolens.operators.feed import flat_messages, ingest, outcomes
from echolens.sources.tables import Tables

from conftest import data_dir

INT64 = (-(2**63), 2**63 - 1)
AUTHOR_TYPES = {"id": "int", "name": "str", "screen_name": "str", "location": "str", "profile_image_url": "str",
                "followers_count": "int", "friends_count": "int", "favourites_count": "int", "listed_count": "int",
                "statuses_count": "int"}
POST_TYPES = {"id": "int", "created_at": "str", "text": "str", "retweet_count": "int", "favorite_count": "int",
              "retweeted": "bool", "favorited": "bool", "user": AUTHOR_TYPES}
MESSAGE_TYPES = {"lang": "str", "created_at": "str", "id": "int", "retweeted_status": POST_TYPES}
FLAT = [("created_at",), ("id",)] + [("retweeted_status", k) for k in
        ("id", "retweet_count", "favorite_count", "text", "retweeted", "created_at", "favorited")] + [
        ("retweeted_status", "user", k) for k in ("friends_count", "location", "id", "favourites_count", "screen_name",
                                                  "profile_image_url", "name", "followers_count", "listed_count",
                                                  "statuses_count")]


def _typed_ok(obj, types) -> bool:
    for key, t in types.items():
        if key not in obj or obj[key] is None:
            continue
        v = obj[key]
        if isinstance(t, dict):
            if not isinstance(v, dict) or not _typed_ok(v, t):
                return False
        elif t == "int":
            if isinstance(v, bool) or not isinstance(v, int) or not INT64[0] <= v <= INT64[1]:
                return False
        elif t == "bool":
            if not isinstance(v, bool):
                return False
        elif not isinstance(v, str):
            return False
    return True


def _get(obj, path):
    cur = obj
    for k in path:
        if not isinstance(cur, dict) or k not in cur:
            return False, None
        cur = cur[k]
    return True, cur


def _ascii(s):
    return s is None or all(ord(c) < 128 for c in s)


def classify(value):
    """(outcome, parsed message) by the documented rules, without campaign matching."""
    try:
        obj = json.loads(value) if value and value.strip() else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict) or not _typed_ok(obj, MESSAGE_TYPES):
        return "malformed_json", None
    if obj.get("lang") != "en":
        return "non_english", obj
    if obj.get("retweeted_status") is None:
        return "not_retweet", obj
    if not all(_get(obj, p)[0] for p in FLAT) or obj["retweeted_status"].get("text") is None:
        return "missing_field", obj
    user = obj["retweeted_status"]["user"]
    if not (_ascii(user.get("name")) and _ascii(user.get("location"))):
        return "non_ascii_profile", obj
    return None, obj


def matching_topics(text, campaigns):
    runs = set(re.findall(r"[a-z0-9_]+", text.lower()))
    out = []
    for topic, terms in campaigns:
        if any(t.split() and all(w in runs for w in t.split()) for t in terms):
            out.append(topic)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_rules(spark, scale):
    t = Tables(spark, data_dir(scale))
    feed = t.feed_messages.collect()
    campaigns = [(r.topic, list(r.terms)) for r in t.campaigns.orderBy("campaign_id").collect() if r.topic and r.terms]
    want_rejects, want_landed, want_outcomes = {}, [], {}
    for r in feed:
        reason, obj = classify(r.value)
        if reason is None:
            topics = matching_topics(obj["retweeted_status"]["text"], campaigns)
            want_outcomes[r.arrival_id] = "landed" if topics else "no_term"
            for topic in topics:
                user = obj["retweeted_status"]["user"]
                want_landed.append((str(obj["id"]) if obj["id"] is not None else "None", topic,
                                    "None" if user["location"] is None else user["location"]))
        else:
            want_outcomes[r.arrival_id] = reason
            if reason != "non_english":
                want_rejects[r.arrival_id] = reason
    landed, rejects = ingest(t.feed_messages, t.campaigns, t.lexicon)
    got_rejects = {r.arrival_id: r.reject_reason for r in rejects.collect()}
    assert got_rejects == want_rejects
    got_landed = sorted((r.status_id, r.searched_names, r.rt_status_user_location) for r in landed.collect())
    assert got_landed == sorted(want_landed)
    got_outcomes = {r.arrival_id: r.outcome for r in outcomes(t.feed_messages, t.campaigns).collect()}
    assert got_outcomes == want_outcomes
    assert len(got_outcomes) == len(feed)


def test_landed_text_is_ascii_and_values_are_text(spark):
    t = Tables(spark, data_dir("odd"))
    landed, _ = ingest(t.feed_messages, t.campaigns, t.lexicon)
    for r in landed.collect():
        assert all(ord(c) < 128 for c in r.rt_status_text)
        assert r.rt_status_favorited in ("True", "False", "None")
        assert r.sentiment in (-1, 0, 1)


def _paths(obj, base=""):
    out = set()
    if isinstance(obj, dict):
        for k, v in obj.items():
            p = k if base == "" else f"{base}.{k}"
            out.add(p)
            out |= _paths(v, p)
    elif isinstance(obj, list):
        for item in obj:
            out |= _paths(item, base + "[]")
    return out


def test_schema_drift_counts_every_key_path(spark):
    from echolens.operators.feed import schema_drift
    from echolens.schemas import READ_PATHS

    t = Tables(spark, data_dir("odd"))
    want = {}
    for r in t.feed_messages.collect():
        try:
            obj = json.loads(r.value) if r.value else None
        except ValueError:
            continue
        if isinstance(obj, dict):
            for p in _paths(obj):
                want[p] = want.get(p, 0) + 1
    got = {r.path: (r.messages, r.read) for r in schema_drift(t.feed_messages).collect()}
    assert {p: c for p, (c, _) in got.items()} == want
    assert all(read == (p in READ_PATHS) for p, (_, read) in got.items())


def test_language_mix_by_day(spark):
    from echolens.operators.feed import language_mix

    t = Tables(spark, data_dir("odd"))
    want = {}
    for r in t.feed_messages.collect():
        try:
            obj = json.loads(r.value) if r.value else None
        except ValueError:
            obj = None
        if not isinstance(obj, dict):
            lang, rt = "<malformed>", False
        else:
            lang = "<absent>" if "lang" not in obj else "<null>" if obj["lang"] is None else str(obj["lang"])
            rt = obj.get("retweeted_status") is not None
        key = (r.received_at.date(), lang)
        n, k = want.get(key, (0, 0))
        want[key] = (n + 1, k + int(rt))
    got = {(r.day, r.lang): (r.messages, r.retweets) for r in language_mix(t.feed_messages).collect()}
    assert got == want


# An invented retweet that the ingest accepts.
MESSAGE = {
    "created_at": "Sun Nov 01 00:00:20 +0000 2026", "id": 1, "lang": "en", "text": "RT", "user": {"id": 9},
    "retweeted_status": {"id": 2, "created_at": "Sat Oct 31 00:00:20 +0000 2026", "text": "new camera here", "retweet_count": 1, "favorite_count": 2, "retweeted": False, "favorited": False,
                         "user": {"id": 3, "name": "Ann", "screen_name": "ann", "location": None, "profile_image_url": "http://p.example/1", "followers_count": 1, "friends_count": 1,
                                  "favourites_count": 1, "listed_count": 1, "statuses_count": 1}}}


def _changed(path, value):
    message = json.loads(json.dumps(MESSAGE))
    at = message
    for key in path[:-1]:
        at = at[key]
    at[path[-1]] = value
    return json.dumps(message)


def _feed(spark, values):
    import datetime as dt

    return spark.createDataFrame([(i, dt.datetime(2026, 11, 1), v) for i, v in enumerate(values)], "arrival_id long, received_at timestamp, value string")


def test_incomplete_and_wrongly_typed_messages_are_malformed(spark):
    from echolens.operators.feed import language_mix, reject_summary

    good = json.dumps(MESSAGE)
    trailing = [good + " xyz", good + "}", good + " " + good, good + "," + good, good + "] x"]
    typed = [_changed(("created_at",), 5), _changed(("retweeted_status", "text"), 5), _changed(("retweeted_status", "user", "name"), 7), _changed(("retweeted_status", "user", "location"), {"city": "x"})]
    feed = _feed(spark, [good, good + " \n", "[" + good + "]", "5", "", *trailing, *typed])
    campaigns = spark.createDataFrame([(i, f"word{i}", [f"word{i}"]) for i in range(1500)] + [(1500, "camera", ["camera"])], "campaign_id long, topic string, terms array<string>")
    lexicon = spark.createDataFrame([("new", 500)], "word string, milli int")
    landed, rejects = ingest(feed, campaigns, lexicon)
    assert sorted((r.arrival_id, r.searched_names, r.sentiment) for r in landed.collect()) == [(0, "camera", 1), (1, "camera", 1)]
    assert {(r.arrival_id, r.reject_reason) for r in rejects.collect()} == {(i, "malformed_json") for i in range(2, 5 + len(trailing) + len(typed))}
    assert {r.outcome: r.messages for r in reject_summary(feed, campaigns).collect()} == {"landed": 2, "malformed_json": 3 + len(trailing) + len(typed)}
    assert {r.lang: r.messages for r in language_mix(feed).collect()} == {"en": 2 + len(typed), "<malformed>": 3 + len(trailing)}


def test_deeply_nested_keys_are_counted(spark):
    from echolens.operators.feed import schema_drift

    value = "1"
    for _ in range(70):
        value = '{"a":' + value + "}"
    assert schema_drift(_feed(spark, [value])).count() == 70


def test_rows_kept_between_the_outputs_are_flat(spark):
    """Only rejected messages keep their text, and none keeps a parsed form of the whole message."""
    feed = spark.createDataFrame([(1, '{"lang": "fr", "more": "made up for the test"}'), (2, "{broken")], "arrival_id long, value string")
    flat = flat_messages(feed)
    assert {"value", "m", "v"}.isdisjoint(flat.columns)
    assert [(r.arrival_id, r.reject_reason, r.rejected) for r in flat.orderBy("arrival_id").collect()] == [(1, None, None), (2, "malformed_json", "{broken")]
