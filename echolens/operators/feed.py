"""Raw feed to landing records: parse, classify, flatten, tag and score.

A message is decoded once with the declared message schema (a value of the
wrong type makes the record corrupt) and once as a variant, which tells an
absent key from a JSON null.  Each message then gets exactly one outcome:

* a reject reason - ``malformed_json``; for English messages ``not_retweet``,
  ``missing_field`` or ``non_ascii_profile`` (the first that applies);
* ``non_english`` - filtered silently (``lang`` is not exactly ``en``);
* ``no_term`` - acceptable but matching no campaign;
* ``landed`` - one landing record per matching campaign.

All steps are column expressions, but for campaign matching, which joins the
texts' words with the campaigns' terms.
The same functions run on a batch DataFrame and inside a stream's batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echolens.functions.parsing import decimal_long, utc_day
from echolens.functions.sentiment import score_texts
from echolens.functions.text import is_ascii, strip_non_ascii
from echolens.operators.topics import match_terms
from echolens.schemas import CORRUPT_FIELD, FLATTENED_PATHS, LANDING_COLUMNS, MESSAGE_SCHEMA_WITH_CORRUPT

MALFORMED = "malformed_json"
NOT_RETWEET = "not_retweet"
MISSING_FIELD = "missing_field"
NON_ASCII_PROFILE = "non_ascii_profile"
NON_ENGLISH = "non_english"
NO_TERM = "no_term"
LANDED = "landed"

# Read paths whose values must be JSON strings (or null).
TEXT_PATHS = (
    "lang", "created_at", "retweeted_status.created_at", "retweeted_status.text", "retweeted_status.user.name",
    "retweeted_status.user.screen_name", "retweeted_status.user.location", "retweeted_status.user.profile_image_url",
)


def whole_object(value: Column) -> Column:
    """The message as a variant if it is one complete JSON object and nothing else, or else null.

    The parser stops at the end of the first value, so the text is parsed as
    the first of two array elements: whatever follows the object then breaks
    the array, takes the place of the second element or adds a third one.
    """
    both = F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"end"]')))
    alone = F.try_variant_get(both, F.lit("$[1]"), "string") == F.lit("end")
    no_more = F.try_variant_get(both, F.lit("$[2]"), "variant").isNull()
    opens = value.rlike(r"^[ \t\r\n]*\{")
    return F.when(opens & alone & no_more, F.try_variant_get(both, F.lit("$[0]"), "variant"))


def _wrong_text(v: Column) -> Column:
    """True when a text path holds something other than a string or null."""
    wrong = F.lit(False)
    for path in TEXT_PATHS:
        kind = F.schema_of_variant(F.try_variant_get(v, F.lit(f"$.{path}"), "variant"))
        wrong = wrong | F.coalesce(~kind.isin("STRING", "VOID"), F.lit(False))
    return wrong


def parse_messages(feed: DataFrame) -> DataFrame:
    """Add ``m`` (declared-schema struct), ``malformed`` and ``v`` (the message as a variant).

    The declared-schema parse flags numbers, flags and objects of the wrong
    type.  It turns anything into text, stops at the end of the first object
    and reads an absent key like a JSON null; the variant tells these apart.
    """
    m = F.from_json(
        F.col("value"), MESSAGE_SCHEMA_WITH_CORRUPT,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD, "allowSingleQuotes": "false"},
    )
    out = feed.withColumn("m", m).withColumn("v", whole_object(F.col("value")))
    malformed = F.col("v").isNull() | F.col("m").isNull() | F.col(f"m.{CORRUPT_FIELD}").isNotNull() | _wrong_text(F.col("v"))
    return out.withColumn("malformed", malformed)


def _present(path: str) -> Column:
    """True when the key path exists in the message (its value may be JSON null)."""
    return F.try_variant_get(F.col("v"), F.lit(f"$.{path}"), "variant").isNotNull()


def classify(parsed: DataFrame, keep_unicode: bool = False) -> DataFrame:
    """Add ``reject_reason`` (null when not rejected) and ``is_english``.

    With ``keep_unicode``, authors' names and locations may hold any characters.
    """
    rt = F.col("m.retweeted_status")
    english = F.coalesce(F.col("m.lang") == F.lit("en"), F.lit(False))
    # a null leaf whose key is present is allowed, except the post text
    missing = F.col("m.retweeted_status.text").isNull()
    for path, _ in FLATTENED_PATHS:
        missing = missing | (F.col(f"m.{path}").isNull() & ~_present(path))
    non_ascii = ~F.coalesce(is_ascii(F.col("m.retweeted_status.user.name")), F.lit(True)) | ~F.coalesce(
        is_ascii(F.col("m.retweeted_status.user.location")), F.lit(True)
    )
    reason = (
        F.when(F.col("malformed"), F.lit(MALFORMED))
        .when(~english, F.lit(None))
        .when(rt.isNull(), F.lit(NOT_RETWEET))
        .when(missing, F.lit(MISSING_FIELD))
        .when(F.lit(False) if keep_unicode else non_ascii, F.lit(NON_ASCII_PROFILE))
    )
    return parsed.withColumn("reject_reason", reason).withColumn("is_english", english & ~F.col("malformed"))


def _text(c: Column) -> Column:
    """A value as the landing layout writes it: its text, or ``None``."""
    return F.coalesce(c.cast("string"), F.lit("None"))


def flatten(accepted: DataFrame, with_retweeter: bool = False) -> DataFrame:
    """The 19 landing fields of accepted messages (plus ``rt_text``, ``arrival_id``)."""
    cols = []
    for path, name in FLATTENED_PATHS:
        c = F.col(f"m.{path}")
        if name == "rt_status_text":
            cols.append(strip_non_ascii(c).alias(name))
        elif name == "rt_status_retweeted":
            cols.append(c.alias(name))
        elif name == "rt_status_favorited":
            cols.append(F.when(c, F.lit("True")).when(~c, F.lit("False")).otherwise(F.lit("None")).alias(name))
        else:
            cols.append(_text(c).alias(name))
    extra = []
    if with_retweeter:
        extra.append(decimal_long(F.get_json_object(F.col("m.user"), "$.id")).cast("string").alias("retweeter_id"))
    keep = [c for c in ("arrival_id", "received_at", "reject_reason", "is_english", "rejected") if c in accepted.columns]
    return accepted.select(*keep, *cols, *extra, F.col("m.retweeted_status.text").alias("rt_text"))


def tag_campaigns(flat: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One row per (message, matching campaign) with ``searched_names``; non-matching messages drop.

    Distinct texts are matched by joining their words with the campaigns'
    terms, so any number of campaigns is handled alike.
    """
    texts = flat.select(F.col("rt_text").alias("_text")).distinct()
    m = match_terms(texts, ["_text"], "_text", campaigns).select("_text", "campaign_id").distinct()
    tags = m.join(campaigns.select("campaign_id", F.col("topic").alias("searched_names")), "campaign_id").select("_text", "searched_names")
    return flat.join(tags, flat["rt_text"] == tags["_text"]).drop("_text")


def ingest(feed: DataFrame, campaigns: DataFrame, lexicon: DataFrame, with_retweeter: bool = False) -> tuple[DataFrame, DataFrame]:
    """Landing records and rejects of a batch of feed messages.

    Returns ``(landed, rejects)``; ``landed`` has the landing columns (plus
    ``arrival_id``, ``received_at`` and optionally ``retweeter_id``),
    ``rejects`` has ``arrival_id, reject_reason, value``.  Messages without an
    ``arrival_id`` column, such as text lines, give rows without one.
    """
    return split_messages(flat_messages(feed, with_retweeter), campaigns, lexicon)


def flat_messages(feed: DataFrame, with_retweeter: bool = False, keep_unicode: bool = False) -> DataFrame:
    """All messages as flat fields, with their ``reject_reason``, ``is_english`` and, if rejected, their text as ``rejected``.

    What isn't read of a message is left out, so these rows are small to keep.  None is filtered
    out here: Spark would move the filter in front of the parsing and so parse each message many times.
    """
    c = classify(parse_messages(feed), keep_unicode)
    return flatten(c.withColumn("rejected", F.when(F.col("reject_reason").isNotNull(), F.col("value"))), with_retweeter)


def split_messages(flat: DataFrame, campaigns: DataFrame, lexicon: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``ingest`` for messages that are flat already."""
    rejects = flat.where(F.col("reject_reason").isNotNull()).select(
        *[k for k in ("arrival_id",) if k in flat.columns], "reject_reason", F.col("rejected").alias("value"))
    accepted = flat.where(F.col("reject_reason").isNull() & F.col("is_english")).drop("reject_reason", "is_english", "rejected")
    tagged = tag_campaigns(accepted, campaigns)
    scored = score_texts(tagged, "rt_status_text", lexicon, keep=("label",)).withColumnRenamed("label", "sentiment")
    landed = scored.select(
        *[c for c in ("arrival_id", "received_at") if c in scored.columns],
        *[F.col(n) for n in LANDING_COLUMNS if n != "sentiment"],
        F.col("sentiment").cast("int").alias("sentiment"),
        *[c for c in ("retweeter_id",) if c in scored.columns],
    )
    return landed, rejects


def outcomes(feed: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Every message with exactly one outcome (reject reason, filtered or landed)."""
    c = classify(parse_messages(feed))
    ok = c.where(F.col("reject_reason").isNull() & F.col("is_english")).select(F.col("m.retweeted_status.text").alias("_text")).distinct()
    m = match_terms(ok, ["_text"], "_text", campaigns).select("_text").distinct().withColumn("_matched", F.lit(True))
    c = c.join(m, F.col("m.retweeted_status.text") == m["_text"], "left").drop("_text")
    outcome = (
        F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(~F.col("is_english"), F.lit(NON_ENGLISH))
        .when(F.coalesce(F.col("_matched"), F.lit(False)), F.lit(LANDED))
        .otherwise(F.lit(NO_TERM))
    )
    return c.withColumn("outcome", outcome).drop("_matched")


def reject_summary(feed: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Daily counts of every outcome; the counts sum to the feed's rows."""
    return (
        outcomes(feed, campaigns)
        .groupBy(utc_day("received_at").alias("day"), "outcome")
        .agg(F.count("*").alias("messages"))
    )


def language_mix(feed: DataFrame) -> DataFrame:
    """Messages and retweets per language code and day, malformed ones included."""
    feed = feed.withColumn("_v", whole_object(F.col("value")))
    v = F.col("_v")
    is_object = v.isNotNull()
    lang_v = F.try_variant_get(v, F.lit("$.lang"), "variant")
    lang = (
        F.when(~is_object, F.lit("<malformed>"))
        .when(lang_v.isNull(), F.lit("<absent>"))
        .when(F.is_variant_null(lang_v), F.lit("<null>"))
        .otherwise(F.try_variant_get(v, F.lit("$.lang"), "string"))
    )
    rt_v = F.try_variant_get(v, F.lit("$.retweeted_status"), "variant")
    is_retweet = is_object & rt_v.isNotNull() & ~F.coalesce(F.is_variant_null(rt_v), F.lit(True))
    return feed.groupBy(utc_day("received_at").alias("day"), lang.alias("lang")).agg(
        F.count("*").alias("messages"), F.count_if(is_retweet).alias("retweets")
    )


def key_paths(feed: DataFrame) -> DataFrame:
    """``(arrival_id, path)`` for every object key path of each JSON-object message.

    Paths are dot-separated; keys of objects inside arrays appear as
    ``parent[].key``.  The walk explodes one nesting level per round, so
    the number of rounds is the messages' nesting depth.
    """
    from echolens.session import cut_lineage

    spark = feed.sparkSession
    root = feed.select("arrival_id", whole_object(F.col("value")).alias("v")).where(F.col("v").isNotNull())
    frontier = root.select("arrival_id", F.lit("").alias("base"), "v")
    found = []
    while True:
        ex = frontier.lateralJoin(spark.tvf.variant_explode(F.col("v").outer()))
        child = F.when(F.col("key").isNull(), F.concat(F.col("base"), F.lit("[]"))).when(
            F.col("base") == "", F.col("key")
        ).otherwise(F.concat_ws(".", F.col("base"), F.col("key")))
        step = cut_lineage(ex.where(F.col("pos").isNotNull()).select(
            "arrival_id", child.alias("base"), F.col("value").alias("v"), F.col("key").isNotNull().alias("is_key")
        ))
        if step.limit(1).count() == 0:
            break
        found.append(step.where("is_key").select("arrival_id", F.col("base").alias("path")))
        frontier = step.select("arrival_id", "base", "v")
    if not found:
        return root.select("arrival_id", F.lit(None).cast("string").alias("path")).where(F.lit(False))
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def schema_drift(feed: DataFrame) -> DataFrame:
    """Every key path in the feed with the number of messages holding it, and
    whether the ingest reads it."""
    from echolens.schemas import READ_PATHS

    paths = key_paths(feed).distinct()
    return paths.groupBy("path").agg(F.count("*").alias("messages")).withColumn(
        "read", F.col("path").isin(*sorted(READ_PATHS))
    )
