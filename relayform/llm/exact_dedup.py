"""Exact deduplication of whole texts that no popular text can slow down.

Copies are combined in three steps, each comparing the full normalised text
beside its digest:

1. every map task keeps one row for each text it holds (partial aggregation);
2. those rows are merged within salted digest groups, so a text found in
   every task still spreads over ``salts`` groups;
3. the salt winners, at most ``salts`` rows for a text, are combined.

Two texts are equal when they are identical after lower-casing A-Z.  A null
text counts as empty.  The row with the largest ``doc_id`` stays; null ids
lose to any other.  Where rows repeat both id and text, one of them stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayform.llm.text import lower_ascii


def _digested(docs: DataFrame, *columns) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", *columns, lower_ascii(text).alias("_norm")).withColumn(
        "text_sha256", F.sha2("_norm", 256)
    )


def duplicate_groups(docs: DataFrame, salts: int = 64) -> DataFrame:
    """One row for each different text: ``text_sha256``, ``keep_id``, ``group_size``."""
    salted = (
        _digested(docs)
        .withColumn("_salt", F.spark_partition_id() % salts)
        .groupBy("_salt", "text_sha256", "_norm")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return (
        salted.groupBy("text_sha256", "_norm")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .drop("_norm")
    )


def mark_duplicates(docs: DataFrame, salts: int = 64) -> DataFrame:
    """Every row of ``docs`` with the row that stands for its text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``; other columns of
    ``docs`` play no part.  An empty table gives an empty result.
    """
    rows = _digested(docs).groupBy("doc_id", "text_sha256").agg(F.count("*").alias("_copies"))
    marked = rows.join(duplicate_groups(docs, salts), "text_sha256")
    return marked.select(
        "doc_id", "keep_id", "group_size", "text_sha256",
        F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"),
    ).select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_copy") == 1)).alias("kept"),
        "text_sha256",
    )


def drop_duplicates(docs: DataFrame, salts: int = 64) -> DataFrame:
    """``docs`` with one whole row left for each different text, all columns as they were."""
    # Both sides carry the id as text, so that nulls join too and the rows are shuffled once for both steps.
    rows = _digested(docs, F.struct("*").alias("_row")).drop("_norm")
    key = ["_id", "text_sha256"]
    once = rows.select(_id_text("doc_id"), "text_sha256", "_row").dropDuplicates(key)
    stays = duplicate_groups(docs, salts).select(_id_text("keep_id"), "text_sha256")
    return once.join(stays, key, "left_semi").select("_row.*")


def _id_text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias("_id")
