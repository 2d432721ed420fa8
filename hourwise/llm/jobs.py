"""The corpus operators applied to the stored tables ``documents``, ``pages`` and ``benchmark``.

Each job takes ``(spark, folder)`` like those in ``hourwise.plans``. Vocabulary files
are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.llm import (bpe, decontaminate, interpolation, jaccard, licenses, line_dedup, quality,
                          secret_scan, shuffling, url_filter, warc)
from hourwise.plans.common import session
from hourwise.session import scratch_dir
from hourwise.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 8
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"),
             ("allow", "www.example.com", "/en/"), ("block", "net", "/es/"),
             ("block", "net", "/fr/")]


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a public vocabulary file; tasks get it by broadcast and read no local files."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices inside documents, with their SPDX identifier and place."""
    return licenses.scan_licenses(read_table(session(spark), folder, "documents"),
                                  "doc_id", "text", licenses.notices(spark))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; a seventh is held out from learning."""
    docs = read_table(session(spark), folder, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return interpolation.score_texts(docs.withColumn("training", fold != 2),
                                     "doc_id", "text", "training")


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and index the captures.

    Pages carry no capture time; a second per page id stands in for it.
    """
    pages = read_table(session(spark), folder, "pages")
    path = scratch_dir(spark, "archives")
    warc.write_archives(pages.withColumn("captured", F.timestamp_seconds(F.col("page_id"))),
                        path, "page_id", "url", "html", "captured")
    index = warc.merge_runs(warc.capture_runs(spark, path))
    return index.select(F.col("record").cast("bigint").alias("page_id"), "payload_bytes",
                        "payload_digest", "record_type",
                        F.col("refers_to").cast("bigint").alias("refers_to"),
                        "url_key", "time", "archive", "position")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document holds."""
    docs = read_table(session(spark), folder, "documents").select("doc_id", "text")
    kept = line_dedup.dedup_lines(docs, "doc_id", "text")
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(
        F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents repeat."""
    return decontaminate.find_items(
        read_table(session(spark), folder, "documents"), "doc_id", "text",
        read_table(spark, folder, "benchmark"), "item_id", "text")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    docs = read_table(session(spark), folder, "documents").select("doc_id", "text")
    vocabulary = tokenizer_file(WORD_VOCABULARY).decode("utf-8")
    ids = bpe.encode_texts(docs, "text", vocabulary).drop("text")
    both = bpe.decode_texts(ids, "token_ids", vocabulary)
    return both.select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256)
        .alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read_table(session(spark), folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, "url", URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "score")


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents in random order into shards whose counts differ by one at most."""
    docs = read_table(session(spark), folder, "documents")
    written = shuffling.write_shuffled(docs, "doc_id", "text", SHARDS,
                                       scratch_dir(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard",
        "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 hundredths."""
    return jaccard.near_duplicates(read_table(session(spark), folder, "documents"),
                                   "doc_id", "text", percent=85, size=4)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, with all measures."""
    return quality.judge_quality(read_table(session(spark), folder, "documents"),
                                 "doc_id", "text", "lang", tokenizer_file(PIECE_MODEL))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: how many of each basic kind, and all their places."""
    docs = read_table(session(spark), folder, "documents").select("doc_id", "text")
    found = F.col("secrets")
    basic = len(secret_scan.BASE_RULES)

    def places(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(rank):
        return F.size(F.filter(found, lambda s: s["rank"] == rank)).cast("bigint")

    counts = [count(n).alias(f"n_{rule.kind}") for n, rule in enumerate(secret_scan.BASE_RULES)]
    return secret_scan.scan_secrets(docs, "text").select(
        "doc_id", *counts,
        F.sha2(places(F.filter(found, lambda s: s["rank"] < basic)).cast("binary"), 256)
        .alias("base_sha256"), places(found).alias("spans"))
