"""Lexicon sentiment scoring of post texts.

Rules (a lexicon method with intensifiers and negation):

1. Tokens are the word tokens of the lower-cased, scorer-cleaned text.
2. A token found in the lexicon contributes its polarity (``milli / 1000``).
3. It is multiplied by 1.5 when the previous token is an intensifier.
4. It is multiplied by -0.5 when the token before it - or before its
   intensifier - is a negator (``no``, ``not``, ``never`` or ends in ``n't``).
5. Each contribution is clipped to [-1, 1]; polarity is their mean, 0 with
   no hits.  The label is the sign of the polarity.

Contributions are summed exactly as integers in units of 1/4000 (``milli``
times 4, 6, -2 or -3), so cancelling words give a label of exactly 0.

Each distinct text is scored once: its tokens are joined with the lexicon
table, so a lexicon of any size is handled alike, and the scores are joined
back on the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echolens.functions.text import clean_text, word_tokens

# Words that strengthen the next sentiment word.
INTENSIFIERS = ("very", "really", "extremely")
# Words that flip the next sentiment word (plus any token ending in n't).
NEGATORS = ("no", "not", "never")

UNITS_PER_POLARITY = 4000
PLAIN, INTENSIFIED, NEGATED, NEGATED_INTENSIFIED = 4, 6, -2, -3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scoring_tokens(text: Column | str) -> Column:
    return word_tokens(F.lower(clean_text(text)))


def _is_intensifier(tok: Column) -> Column:
    return F.coalesce(tok.isin(*INTENSIFIERS), F.lit(False))


def _is_negator(tok: Column) -> Column:
    return F.coalesce(tok.isin(*NEGATORS) | tok.endswith("n't"), F.lit(False))


def _weight(prev1: Column, prev2: Column) -> Column:
    intensified = _is_intensifier(prev1)
    negated = F.when(intensified, _is_negator(prev2)).otherwise(_is_negator(prev1))
    return (
        F.when(intensified & negated, F.lit(NEGATED_INTENSIFIED))
        .when(intensified, F.lit(INTENSIFIED))
        .when(negated, F.lit(NEGATED))
        .otherwise(F.lit(PLAIN))
    )


def _clip(units: Column) -> Column:
    return F.least(F.greatest(units, F.lit(-UNITS_PER_POLARITY)), F.lit(UNITS_PER_POLARITY))


def score_distinct_texts(texts: DataFrame, text_col: str, lexicon: DataFrame) -> DataFrame:
    """Score each distinct text by exploding its tokens and joining the lexicon.

    ``texts`` must hold distinct values of ``text_col``.  The join and the
    regroup are ordinary shuffles, so lexicon size is not limited.
    """
    lex = (
        lexicon.where(F.col("word").isNotNull() & F.col("milli").isNotNull())
        .groupBy("word").agg(F.min("milli").alias("milli"))
    )
    toks = texts.where(F.col(text_col).isNotNull()).select(
        F.col(text_col).alias("_text"), scoring_tokens(text_col).alias("_toks")
    )
    exploded = toks.select(
        "_text",
        F.posexplode("_toks").alias("_pos", "_tok"),
        "_toks",
    ).select(
        "_text",
        "_tok",
        F.get("_toks", F.col("_pos") - 1).alias("_p1"),
        F.get("_toks", F.col("_pos") - 2).alias("_p2"),
    )
    hits = (
        exploded.join(lex, exploded["_tok"] == lex["word"])
        .select("_text", _clip(F.col("milli").cast("bigint") * _weight(F.col("_p1"), F.col("_p2"))).alias("_u"))
        .groupBy("_text")
        .agg(F.sum("_u").alias("_total"), F.count("*").alias("_hits"))
    )
    scored = texts.join(hits, texts[text_col].eqNullSafe(hits["_text"]), "left")
    total = F.coalesce(F.col("_total"), F.lit(0))
    n = F.coalesce(F.col("_hits"), F.lit(0))
    is_null = F.col(text_col).isNull()
    return scored.select(
        F.col(text_col),
        F.when(~is_null, F.when(n == 0, F.lit(0.0)).otherwise(total.cast("double") / (n.cast("double") * F.lit(float(UNITS_PER_POLARITY))))).alias("polarity"),
        F.when(~is_null, n.cast("int")).alias("hits"),
        F.when(~is_null, F.signum(total).cast("int")).alias("label"),
    )


def score_texts(df: DataFrame, text_col: str, lexicon: DataFrame, keep=("polarity", "hits", "label")) -> DataFrame:
    """Add sentiment columns for ``text_col`` to ``df``, scoring each distinct text once."""
    scores = score_distinct_texts(df.select(text_col).distinct(), text_col, lexicon)
    scores = scores.select(F.col(text_col).alias("_score_text"), *keep)
    return df.join(scores, df[text_col].eqNullSafe(scores["_score_text"]), "left").drop("_score_text")
