"""Each operator of this package applied to a stored table, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echolens.llm import bit_plane_clusters, encoding, fill_in_middle, host_rules, importance, language, main_text, near_duplicates, nearest, packing, secret_scan, web_archive
from echolens.session import shared_scratch
from echolens.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
MEASURED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def tokenizer_path() -> str:
    """The tokenizer in the folder that environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences, with a checksum of each piece's ids."""
    packed = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path(), END_ID)
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to a web archive, read it back and report each record."""
    path = shared_scratch(spark, "web-archive")
    web_archive.write_archive(read_table(spark, tables_dir, "pages"), path)
    return web_archive.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document, and whether its own rules and its host's verdict keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    judged = host_rules.judge_documents(docs)
    return judged.select(F.col("row.doc_id").alias("doc_id"), *MEASURED, "base_failed", "kept")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests of both."""
    ids = encoding.encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_path())
    both = encoding.decode_texts(ids, tokenizer_path())
    return both.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document by a model that has not seen a quarter of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    named = language.learned_languages(docs.select("doc_id", "text"), docs.where(~held_out))
    return named.select(F.col("row.doc_id").alias("doc_id"), "lang_pred", "score").select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn by how much they resemble those labelled as good and not as toxic."""
    wanted = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) != 1)
    labels = read_table(spark, tables_dir, "labels").select("doc_id", wanted.alias("wanted"))
    return importance.resample(read_table(spark, tables_dir, "documents"), labels)


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.duplicate_classes(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = main_text.extract_main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds credentials, and how many candidates were looked at."""
    found = secret_scan.scan(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "scan.candidates", "scan.secrets", F.sha2("scan.masked", 256).alias("masked_sha256"))


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their middle moved to the end; digests of the new texts and of those restored from them."""
    pieces = fill_in_middle.fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return fill_in_middle.text_digests(pieces)


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest of eight centroids of every embedding."""
    return bit_plane_clusters.cluster(read_table(spark, tables_dir, "embeddings"))
