"""Hand-traced cases for text cleaning, tokens, hashtags, terms and sentiment."""

import pytest
from pyspark.sql import functions as F

from echolens.functions.sentiment import score_texts
from echolens.functions.text import clean_text, hashtags, strip_non_ascii, term_runs, trend_words

CLEAN_CASES = [
    ("@bob_smith hi", "_smith hi"),
    ("a@b.com", "a .com"),
    ("good, bad!", "good bad!"),
    ("wow!!! ok", "wow!! ok"),
    ("nice :) day", "nice : day"),
    ("#tag stays", "#tag stays"),
    ("don't stop", "don't stop"),
    ("see https://x.test/a now", "see now"),
    ("https://x.test/a first", "https://x.test/a first"),
    ("look: https://x.test/a", "look https://x.test/a"),
    ("a\nhttps://x.test/a", "a https://x.test/a"),
    ("@bob https://x.test/a", ""),
]

# A small lexicon made up for these tests.
TEST_LEXICON = [("best", 1000), ("great", 750), ("happy", 625), ("good", 500), ("boring", -375), ("bad", -500), ("awful", -875)]

SENTIMENT_CASES = [
    ("Great light, very good day!", 0.75, 1),
    ("Awful queue, bad coffee", -0.6875, -1),
    ("This is not good", -0.25, -1),
    ("not very good", -0.375, -1),
    ("Never boring, really happy", 0.5625, 1),
    ("Good view, bad caf", 0.0, 0),
    ("Harbour at noon", 0.0, 0),
    ("it isn't good", -0.25, -1),
    ("I don't feel good", 0.5, 1),
    ("best best best", 1.0, 1),
    ("extremely best", 1.0, 1),
]


def test_scorer_cleaning(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CLEAN_CASES)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", clean_text("t").alias("c")).collect()}
    for i, (_, want) in enumerate(CLEAN_CASES):
        assert got[i] == want, CLEAN_CASES[i]


def test_strip_non_ascii(spark):
    row = spark.createDataFrame([("café ok… 😀",)], "t string").select(strip_non_ascii("t").alias("s")).first()
    assert row.s == "caf ok "


def test_hashtags_terms_and_words(spark):
    df = spark.createDataFrame([("#Photo and #photo x#no #a_b1 https://h.test/#frag\t#tab",)], "t string")
    row = df.select(hashtags("t").alias("h"), term_runs("t").alias("r"), trend_words("t").alias("w")).first()
    assert sorted(row.h) == ["a_b1", "photo", "tab"]
    assert "photo" in row.r and "a_b1" in row.r
    assert "and" not in row.w and "x" not in row.w and "photo" in row.w


@pytest.mark.parametrize("more_words", [0, 25_000])
def test_sentiment_cases(spark, more_words):
    texts = spark.createDataFrame([(t,) for t, _, _ in SENTIMENT_CASES] + [(None,)], "text string")
    lexicon = spark.createDataFrame(TEST_LEXICON, "word string, milli int").union(
        spark.range(more_words).selectExpr("concat('unseen', id)", "500"))
    rows = score_texts(texts, "text", lexicon).collect()
    got = {r.text: (r.polarity, r.label) for r in rows}
    for text, polarity, label in SENTIMENT_CASES:
        assert got[text][0] == pytest.approx(polarity), text
        assert got[text][1] == label, text
    assert got[None] == (None, None)
