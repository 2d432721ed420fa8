"""Clean and encode a document corpus in five stages.

Every stage reads what the one before it wrote and returns the columns of
``documents``; the last adds token ids. Run all stages with ``run``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.llm import bpe, decontaminate, jaccard, line_dedup, quality
from hourwise.llm.jobs import PIECE_MODEL, WORD_VOCABULARY, tokenizer_file
from hourwise.operators.sizing import small_side, stored
from hourwise.plans.common import session
from hourwise.sources.tables import read_table


def _numbered(docs: DataFrame) -> DataFrame:
    """Rows as ``row``, a number that only one row has, ``text``, ``lang`` and the whole ``doc``.

    The ids themselves serve as numbers when each is present and unique. Otherwise the rows
    are written once with new numbers, rows without an id last. Columns of ``docs`` travel
    inside ``doc``, so none can be mistaken for one that a stage adds.
    """
    rows = docs.select(F.col("doc_id").alias("row"), "text", "lang", F.struct("*").alias("doc"))
    ids = docs.groupBy("doc_id").count()
    if ids.where("doc_id is null or count > 1").count() == 0:
        return rows
    ordered = rows.orderBy(F.col("row").asc_nulls_last(), F.xxhash64("text"))
    return stored(ordered.withColumn("row", F.monotonically_increasing_id()), "numbered-rows")


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose row number is not in ``dropped``."""
    return rows.join(small_side(dropped.select("row").distinct()), "row", "left_anti").select("doc.*")


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules of their language."""
    rows = _numbered(docs)
    verdicts = quality.judge_quality(rows.select("row", "text", "lang"), "row", "text", "lang",
                                     tokenizer_file(PIECE_MODEL))
    return _without(rows, verdicts.where("not kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that an earlier document holds, and documents of which nothing is left."""
    rows = _numbered(docs)
    rows = rows.withColumn("doc", F.col("doc").dropFields("text"))
    kept = line_dedup.dedup_lines(rows.drop("lang"), "row", "text")
    return kept.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")).select(
        *(F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    rows = _numbered(docs)
    groups = jaccard.near_duplicates(rows.select("row", "text"), "row", "text")
    return _without(rows, groups.where("component_id != row"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat an item of the benchmark."""
    rows = _numbered(docs)
    items = read_table(spark, sf_dir, "benchmark")
    return _without(rows, decontaminate.find_items(rows.select("row", "text"), "row", "text", items, "item_id", "text"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text."""
    return bpe.encode_texts(docs, "text", tokenizer_file(WORD_VOCABULARY).decode("utf-8"))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next begins."""
    docs = read_table(session(spark), sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
