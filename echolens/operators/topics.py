"""Hashtags, words and campaign terms in post texts.

Texts are analysed once per distinct ``(topic, post, text)``: typed rows are
first counted per text, so a post retweeted a million times is tokenised once
and never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolens.functions.parsing import decimal_long
from echolens.functions.text import DEFAULT_STOP_WORDS, hashtags, term_runs, trend_words
from echolens.operators.ranking import top_k


def _texts_with_counts(typed: DataFrame, extra=()) -> DataFrame:
    """Typed rows pre-aggregated to one row per ``(topic, post_id, text, *extra)``."""
    return typed.groupBy("topic", "post_id", "text", *extra).agg(F.count("*").alias("n"))


def _term_ranking(exploded: DataFrame, term: str, k: int) -> DataFrame:
    counts = exploded.groupBy("topic", term).agg(
        F.sum("n").alias("retweets"), F.count_distinct("post_id").alias("posts")
    )
    order = [F.col("retweets").desc(), F.col(term).asc()]
    return top_k(counts, ["topic"], order, k, salt_cols=[term]).select("topic", "rank", term, "retweets", "posts")


def trending_hashtags(typed: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` hashtags per topic by rows containing them, with distinct posts."""
    ex = _texts_with_counts(typed).select("topic", "post_id", "n", F.explode(hashtags("text")).alias("hashtag"))
    return _term_ranking(ex, "hashtag", k)


def trending_words(typed: DataFrame, k: int = 20, stop_words=DEFAULT_STOP_WORDS) -> DataFrame:
    """Top ``k`` non-stop words per topic by rows containing them."""
    ex = _texts_with_counts(typed).select("topic", "post_id", "n", F.explode(trend_words("text", stop_words)).alias("word"))
    return _term_ranking(ex, "word", k)


def hashtag_pairs(typed: DataFrame, min_retweets: int = 5) -> DataFrame:
    """Co-occurring hashtag pairs per topic (pairs within one post's own tags)."""
    tags = F.array_sort(hashtags("text"))
    pairs = F.flatten(
        F.transform(
            tags,
            lambda a, i: F.transform(F.slice(tags, i + 2, F.size(tags)), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))),
        )
    )
    ex = _texts_with_counts(typed).select("topic", "post_id", "n", F.explode(pairs).alias("p"))
    return (
        ex.groupBy("topic", F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b"))
        .agg(F.sum("n").alias("retweets"), F.count_distinct("post_id").alias("posts"))
        .where(F.col("retweets") >= min_retweets)
    )


def hashtag_sentiment(typed: DataFrame, min_retweets: int = 10) -> DataFrame:
    """Landed sentiment around each hashtag per topic."""
    ex = _texts_with_counts(typed, ["sentiment"]).select(
        "topic", "sentiment", "n", F.explode(hashtags("text")).alias("hashtag")
    )
    s, n = F.col("sentiment"), F.col("n")
    g = ex.groupBy("topic", "hashtag").agg(
        F.sum("n").alias("retweets"),
        F.sum(F.when(s == 1, n).otherwise(0)).alias("positive"),
        F.sum(F.when(s == -1, n).otherwise(0)).alias("negative"),
        F.sum(n * s).alias("_sum"),
        F.sum(F.when(s.isNotNull(), n).otherwise(0)).alias("_known"),
    )
    return g.where(F.col("retweets") >= min_retweets).select(
        "topic", "hashtag", "retweets", F.col("positive").cast("bigint").alias("positive"),
        F.col("negative").cast("bigint").alias("negative"),
        F.when(F.col("_known") > 0, F.col("_sum").cast("double") / F.col("_known").cast("double")).alias("mean_sentiment"),
    )


def campaign_term_words(campaigns: DataFrame) -> DataFrame:
    """One row per word of each campaign term, with the term's position and word count."""
    terms = campaigns.select("campaign_id", "topic", F.posexplode("terms").alias("term_pos", "term"))
    words = terms.withColumn("_words", F.array_distinct(F.filter(F.split("term", " "), lambda w: w != "")))
    return words.select(
        "campaign_id", "topic", "term_pos", "term", F.size("_words").alias("n_words"), F.explode("_words").alias("word")
    )


def match_terms(texts: DataFrame, key_cols, text_col: str, campaigns: DataFrame, same_topic: bool = False) -> DataFrame:
    """Campaign terms found in each text.

    A term matches when all its words occur among the text's ``[a-z0-9_]``
    runs.  Runs are exploded and equi-joined with the (small) table of term
    words; a term matches when every one of its words was found.  With
    ``same_topic`` only the campaign whose topic equals the row's ``topic``
    is tried.  Output: one row per matched term, ``key_cols, campaign_id,
    term_pos, term``.
    """
    key_cols = list(key_cols)
    runs = texts.select(*key_cols, F.explode(term_runs(text_col)).alias("word"))
    words = campaign_term_words(campaigns)
    if same_topic:
        words = words.withColumnRenamed("topic", "_campaign_topic")
        cond = (runs["word"] == words["word"]) & (runs["topic"] == words["_campaign_topic"])
    else:
        cond = runs["word"] == words["word"]
    hits = runs.join(words, cond).select(*[runs[c] for c in key_cols], "campaign_id", "term_pos", "term", "n_words", words["word"])
    per_term = hits.groupBy(*key_cols, "campaign_id", "term_pos", "term", "n_words").agg(F.count("*").alias("_found"))
    return per_term.where(F.col("_found") == F.col("n_words")).select(*key_cols, "campaign_id", "term_pos", "term")


def terms_in_order(matched: DataFrame, key_cols) -> DataFrame:
    """Collect matched terms per key into an array in campaign order."""
    return matched.groupBy(*key_cols).agg(
        F.transform(F.array_sort(F.collect_set(F.struct("term_pos", "term"))), lambda s: s["term"]).alias("matched_terms")
    )


def term_matches(landed: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Every campaign whose terms a post text contains."""
    posts = (
        landed.select(decimal_long("rt_status_id").alias("post_id"), F.col("rt_status_text").alias("text"))
        .where(F.col("post_id").isNotNull())
        .distinct()
    )
    m = match_terms(posts, ["post_id", "text"], "text", campaigns)
    topics = campaigns.select("campaign_id", "topic")
    return terms_in_order(m.join(topics, "campaign_id"), ["post_id", "topic"])


def topic_mismatches(typed: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Share of retweets whose text holds no term of the topic they landed under."""
    per_text = typed.groupBy("topic", "text").agg(F.count("*").alias("n"))
    matched = match_terms(
        per_text.where(F.col("text").isNotNull()).select("topic", "text"), ["topic", "text"], "text", campaigns, same_topic=True
    ).select(F.col("topic").alias("_mt"), F.col("text").alias("_mx")).distinct().withColumn("_ok", F.lit(True))
    flagged = per_text.join(
        matched, per_text["topic"].eqNullSafe(matched["_mt"]) & (per_text["text"] == matched["_mx"]), "left"
    ).select("topic", "n", "_ok")
    g = flagged.groupBy("topic").agg(
        F.sum("n").alias("retweets"),
        F.sum(F.when(F.col("_ok").isNull(), F.col("n")).otherwise(0)).alias("mismatches"),
    )
    return g.select(
        "topic", "retweets", F.col("mismatches").cast("bigint").alias("mismatches"),
        (F.col("mismatches").cast("double") / F.col("retweets").cast("double")).alias("mismatch_share"),
    )
