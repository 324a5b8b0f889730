"""Post-text reports: cleaned texts, lexicon scores and relabelling.

Each distinct text is cleaned and scored once; retweet-level reports count
rows per text first and join the scores back on the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolens.functions.sentiment import score_texts
from echolens.functions.text import clean_text


def distinct_texts(landed: DataFrame) -> DataFrame:
    return landed.select(F.col("rt_status_text").alias("text")).distinct()


def clean_post_text(landed: DataFrame) -> DataFrame:
    """Each distinct post text with its scorer-cleaned form."""
    return distinct_texts(landed).select("text", clean_text("text").alias("cleaned"))


def post_sentiment(landed: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Polarity, lexicon hits and label of each distinct post text."""
    return score_texts(distinct_texts(landed), "text", lexicon).select("text", "polarity", "hits", "label")


def sentiment_rescore(typed: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Landed label against the lexicon label, counted per topic."""
    per_text = typed.groupBy("topic", "text", F.col("sentiment").alias("old_label")).agg(F.count("*").alias("n"))
    scored = score_texts(per_text, "text", lexicon, keep=("label",))
    return scored.groupBy("topic", "old_label", F.col("label").alias("new_label")).agg(F.sum("n").alias("retweets"))
