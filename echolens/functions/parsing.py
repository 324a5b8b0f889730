"""Column expressions that turn landed text into typed values.

Landing records keep every value as text, with the literal ``None`` for a
missing value.  These helpers parse that text without ever raising, so one
bad value gives a null instead of failing a whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal integer: optional sign, then digits, and nothing else.  ``\z`` is
# the true end of input (``$`` would also accept a trailing newline).
DECIMAL_INTEGER = r"^[+-]?[0-9]+\z"

# Post and retweet times as the feed writes them, e.g. ``Sun Nov 01 00:00:20 +0000 2026``.
FEED_TIME_SHAPE = r"^[A-Z][a-z]{2} [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}\z"
# Spark refuses day-of-week letters when parsing, so the weekday is checked by
# the shape above and the rest is parsed with an explicit zone offset.
FEED_TIME_PATTERN = "MMM dd HH:mm:ss Z yyyy"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_integer(c: Column | str) -> Column:
    """True when the text is an optionally signed run of digits."""
    return _col(c).rlike(DECIMAL_INTEGER)


def decimal_long(c: Column | str) -> Column:
    """BIGINT of a decimal-integer string; null for anything else or out of range."""
    c = _col(c)
    return F.when(is_decimal_integer(c), c.try_cast("bigint"))


def decimal_int(c: Column | str) -> Column:
    """INT of a decimal-integer string; null for anything else or out of range."""
    c = _col(c)
    return F.when(is_decimal_integer(c), c.try_cast("int"))


def feed_timestamp(c: Column | str) -> Column:
    """Parse ``EEE MMM dd HH:mm:ss +0000 yyyy`` as UTC; null when it does not parse."""
    c = _col(c)
    return F.when(
        c.rlike(FEED_TIME_SHAPE),
        F.try_to_timestamp(F.substring(c, 5, 64), F.lit(FEED_TIME_PATTERN)),
    )


def none_to_null(c: Column | str) -> Column:
    """The landing layout spells a missing value ``None``; make it SQL null."""
    c = _col(c)
    return F.when(c != F.lit("None"), c)


def sentiment_label(c: Column | str) -> Column:
    """Landed sentiment text ``1``, ``0`` or ``-1`` as INT; anything else null."""
    c = _col(c)
    return F.when(c.isin("1", "0", "-1"), c.try_cast("int"))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to its UTC hour, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (truncated toward zero)."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return (diff / F.lit(1_000_000)).cast("bigint")
