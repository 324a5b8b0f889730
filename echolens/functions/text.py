"""Text expressions: ASCII stripping, scorer-input cleaning, tokens, hashtags.

All of them are plain Spark regular-expression functions, so they run inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the cleaning and tokenising rules mean it: space, tab,
# newline, vertical tab, form feed, carriage return.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"

# The scorer's cleaning rule, applied as one left-to-right pass.  Alternatives:
# a mention ('@' and ASCII letters or digits); one character that is not an
# ASCII letter, digit, space or tab followed by one space; one space followed
# by a URL.  Each match becomes a single space.
SCORER_CLEAN_PATTERN = r"@[A-Za-z0-9]+|[^A-Za-z0-9 \t] | [A-Za-z0-9_]+://[^ \t\n\x0B\f\r]+"

# Pieces removed before counting words for trends.
MENTION_PATTERN = r"@[A-Za-z0-9_]*"
URL_PATTERN = r"[A-Za-z0-9_]+://[^ \t\n\x0B\f\r]+"

# Word tokens for sentiment and trends (an apostrophe suffix such as "n't" is kept).
WORD_TOKEN_PATTERN = r"[a-z0-9]+(?:'[a-z]+)?"
# Runs used for search-term matching.
TERM_RUN_PATTERN = r"[a-z0-9_]+"
# A hashtag starts the text or follows white space; group 2 is the tag.
HASHTAG_PATTERN = r"(^|[ \t\n\x0B\f\r])#([a-z0-9_]+)"

# Default stop list for trending words.
DEFAULT_STOP_WORDS = (
    "a", "an", "and", "the", "of", "to", "in", "on", "at",
    "for", "is", "it", "this", "that", "with", "just", "rt",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_non_ascii(c: Column | str) -> Column:
    """Delete every character outside 7-bit ASCII."""
    return F.regexp_replace(_col(c), r"[^\x00-\x7F]", "")


def is_ascii(c: Column | str) -> Column:
    """True when the text holds only 7-bit ASCII (null stays null)."""
    return ~_col(c).rlike(r"[^\x00-\x7F]")


def collapse_whitespace(c: Column | str) -> Column:
    """Turn every run of white space into one space and trim both ends."""
    return F.trim(F.regexp_replace(_col(c), WHITESPACE_CLASS + "+", " "))


def clean_text(c: Column | str) -> Column:
    """Clean a post the way the sentiment scorer's input is cleaned.

    Mentions, a symbol followed by a space, and a URL preceded by a space are
    replaced by a space in one pass; then white space is collapsed.  Case is kept.
    """
    return collapse_whitespace(F.regexp_replace(_col(c), SCORER_CLEAN_PATTERN, " "))


def thorough_clean(c: Column | str) -> Column:
    """Remove every mention, every URL and every '#', then lower-case."""
    c = F.regexp_replace(_col(c), MENTION_PATTERN, "")
    c = F.regexp_replace(c, URL_PATTERN, "")
    c = F.regexp_replace(c, "#", "")
    return F.lower(c)


def word_tokens(c: Column | str) -> Column:
    """Word tokens of already lower-cased text."""
    return F.regexp_extract_all(_col(c), F.lit(WORD_TOKEN_PATTERN), 0)


def trend_words(c: Column | str, stop_words=DEFAULT_STOP_WORDS) -> Column:
    """Distinct words of a post for trends: thorough cleaning, stop words and
    one-character words left out."""
    stops = F.array(*[F.lit(w) for w in stop_words]) if stop_words else F.array().cast("array<string>")
    words = F.array_distinct(word_tokens(thorough_clean(c)))
    return F.filter(words, lambda w: (F.length(w) > 1) & ~F.array_contains(stops, w))


def term_runs(c: Column | str) -> Column:
    """Distinct runs of ``[a-z0-9_]`` in the lower-cased text, for term matching."""
    return F.array_distinct(F.regexp_extract_all(F.lower(_col(c)), F.lit(TERM_RUN_PATTERN), 0))


def hashtags(c: Column | str) -> Column:
    """Distinct lower-case hashtags of a text."""
    return F.array_distinct(F.regexp_extract_all(F.lower(_col(c)), F.lit(HASHTAG_PATTERN), 2))
