"""Text expressions and table access shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relayform.session import run_folder

#: A word is a run of characters other than the ASCII white space (matched without backtracking).
WORD = r"[^\x20\x09-\x0D]++"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder of the shared work area and read back.

    Cuts the lineage: an executor lost later costs a read, not the work before it.
    """
    folder = run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def lower_ascii(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; other scripts keep their case.

    ``lower`` does just that to pure ASCII text and is far cheaper than ``translate``.
    """
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
