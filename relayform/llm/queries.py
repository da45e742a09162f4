"""The corpus operators applied to whole stored tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relayform.llm import (
    byte_bpe, exact_dedup, line_dedup, neighbours, personal_data, pitman_yor, simhash, source_mix, token_counts, toxicity, whitening,
)
from relayform.llm.text import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(spark: SparkSession, tables: str, vocabulary: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """Byte-level BPE ids of every document, decoded again: token counts and digests of both."""
    tokens = byte_bpe.read_ranks(tokenizer_file(vocabulary))
    docs = read_table(spark, tables, "documents")
    encoded = docs.select("doc_id", byte_bpe.encoder(tokens)("text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(byte_bpe.ids_text(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decoder(tokens)("ids"), 256).alias("decoded_sha256"),
    )


def mix_by_source(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 1, 2 and 3 in turn."""
    return source_mix.mix_sources(read_table(spark, tables, "documents"))


def count_document_tokens(spark: SparkSession, tables: str, tokenizer: str = "word_bpe_49k.json", limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    with open(tokenizer_file(tokenizer), encoding="utf-8") as f:
        definition = f.read()
    counts = token_counts.count_tokens(read_table(spark, tables, "documents"), definition)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash fingerprint over three-word shingles and its near-duplicate component."""
    found = simhash.near_duplicates(read_table(spark, tables, "documents"), shingle=3, most_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside the held-out fifth, with offending sentences."""
    docs = read_table(spark, tables, "documents")
    labels = read_table(spark, tables, "labels").filter(toxicity.crc_fold(F.col("doc_id")) != 0)
    scored = docs.select("doc_id", toxicity.scorer(toxicity.train(docs, labels))("text").alias("found"))
    return scored.select(
        "doc_id",
        (toxicity.crc_fold(F.col("doc_id")) == 0).alias("held_out"),
        "found.score",
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        "found.offending",
    )


def mark_exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return exact_dedup.mark_duplicates(read_table(spark, tables, "documents"))


def find_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = read_table(spark, tables, "embeddings")
    return neighbours.nearest(vectors, F.col("vec_id") % 50 == 0, k=5)


def score_language(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probability of every document under a model learnt from four fifths of them."""
    docs = read_table(spark, tables, "documents")
    held_out = toxicity.crc_fold(F.col("doc_id")) == 1
    scores = pitman_yor.score_texts(docs, ~held_out)
    return scores.withColumn("held_out", held_out)


def remove_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that match an earlier line of any document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def _of_kind(kind: str):
    return lambda span: span["kind"] == kind


def _span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")


def find_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: what the plain patterns find, counted and digested, and all spans."""
    found = personal_data.finder(personal_data.train())
    spans = read_table(spark, tables, "documents").select("doc_id", found("text").alias("found"))
    plain = F.filter("found", lambda s: s["plain"])
    counts = [F.size(F.filter(plain, _of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return spans.select("doc_id", *counts, F.sha2(_span_text(plain), 256).alias("base_sha256"), _span_text(F.col("found")).alias("spans"))


def whiten_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable embedding on the 32 main components of all, scaled to unit variance."""
    return whitening.whiten(read_table(spark, tables, "embeddings"))
