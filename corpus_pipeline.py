"""From raw documents to token ids, in five stages.

Toxic documents go, then exact copies, then near copies; sources are mixed to
target weights; what is left is encoded.  Each stage is written as Parquet and read
again, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayform.llm import byte_bpe, exact_dedup, simhash, source_mix, toxicity
from relayform.llm.queries import tokenizer_file
from relayform.llm.text import read_table, staged


def remove_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that the classifier, trained on labelled ones, finds harmless."""
    labels = read_table(spark, tables, "labels").filter(toxicity.crc_fold(F.col("doc_id")) != 0)
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def remove_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document for each different text."""
    return exact_dedup.drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document for each component of fingerprints at most three bits apart."""
    return simhash.drop_near_duplicates(docs, shingle=3, most_bits=3)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents of a mix with weighted sources; one taken for several epochs repeats."""
    return source_mix.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document of the mix, and the digest of the text that they decode to."""
    tokens = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = docs.select("doc_id", "lang", "source", byte_bpe.checked_encoder(tokens)("text").alias("_coded"))
    return encoded.select("doc_id", "lang", "source", "_coded.*")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near dedup", remove_near_copies),
    ("source mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
