"""A content-addressed archive of web pages in WARC records.

Payload bytes are stored once, under their SHA-256 digest.  Record headers are
stored apart from them, byte for byte.  A record is put together again by
joining its header with its payload, whose digest is verified on reading.
Both parts are Parquet tables, so any number of pages is written and read in
parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 digest as WARC headers write it: 32 characters that stand for 5 bits each."""
    digits, out = F.sha1(payload), []
    for i in range(0, 40, 5):  # 5 hexadecimal digits are 4 characters
        bits = F.conv(F.substring(digits, i + 1, 5), 16, 10).cast("int")
        out += [F.substring(F.lit(BASE32), F.shiftright(bits, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)]
    return F.concat(*out)


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
                  date: str = "1970-01-01T00:00:00Z", revisit_from_bytes: int = 0) -> None:
    """Write a WARC record for every row of ``pages`` under ``path``, a new folder.

    A null payload counts as empty.  Among equal payloads of at least
    ``revisit_from_bytes`` bytes, the page with the largest id becomes a
    response record and the others revisit records that refer to it; smaller
    ones are all responses.  Rows that repeat a page id and its payload get the
    same record.  A null url leaves out the target line.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("content_key", F.sha2("payload", 256))
    # A hot payload leaves each task once: max_by combines before the shuffle.
    order = F.coalesce("page_id", F.lit(-(2**63)))
    rows.groupBy("content_key").agg(F.max_by("payload", order).alias("payload"), F.max("page_id").alias("response_id")).write.parquet(f"{path}/payloads")

    kept = rows.sparkSession.read.parquet(f"{path}/payloads").select("content_key", "response_id")
    heads = rows.select("page_id", "url", "content_key", F.length("payload").alias("size"), sha1_base32(F.col("payload")).alias("digest")).join(kept, "content_key")
    revisits = (F.col("size") >= revisit_from_bytes) & ~F.col("page_id").eqNullSafe(F.col("response_id"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")), F.lit(">"))
    target = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    body = F.when(revisits, F.lit(0)).otherwise(F.col("size")) + len(HTTP_HEAD)
    lines = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisits, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name("page_id")), F.lit(f"WARC-Date: {date}"), F.concat(F.lit("WARC-Target-URI: "), target),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisits, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisits, F.concat(F.lit("WARC-Refers-To: "), name("response_id"))),
        F.lit("Content-Type: application/http;msgtype=response"), F.concat(F.lit("Content-Length: "), body.cast("string")))
    heads.select("page_id", "url", F.concat(lines, F.lit("\r\n\r\n" + HTTP_HEAD)).alias("header"), "content_key").write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archive with its payload.

    Returns ``page_id``, ``url``, ``header`` (all bytes before the payload, as
    text), ``record_type``, ``refers_to``, ``payload``, ``payload_bytes`` and
    ``payload_digest``; the last two are measured on the stored bytes.  Reading
    fails if a payload doesn't match the digest it is stored under.
    """
    found = F.sha2("payload", 256)
    stored = spark.read.parquet(f"{path}/payloads").select(
        F.when(found == F.col("content_key"), F.col("content_key")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "content_key"))).alias("content_key"),
        "payload", F.length("payload").cast("long").alias("payload_bytes"), sha1_base32(F.col("payload")).alias("payload_digest"))
    field = lambda pattern: F.nullif(F.regexp_extract("header", pattern, 1), F.lit(""))
    return spark.read.parquet(f"{path}/records").join(stored, "content_key").select(
        "page_id", "url", "header", field(r"\r\nWARC-Type: (\w+)").alias("record_type"),
        field(r"\r\nWARC-Refers-To: <urn:page:(-?\d+)>").cast("long").alias("refers_to"), "payload", "payload_bytes", "payload_digest")


def record_bytes() -> Column:
    """The whole WARC record of a row of ``read_archive``; a revisit record has no payload of its own."""
    body = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return F.concat(F.col("header").cast("binary"), body, F.lit(b"\r\n\r\n"))
