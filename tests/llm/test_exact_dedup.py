import hashlib
import string
from collections import defaultdict

from corpus import documents, odd_documents
from pyspark.sql import functions as F

from relayform.llm import exact_dedup

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[(r.text or "").translate(LOWER)].append(r.doc_id)
    out = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        left = True
        for i in ids:
            out.append((i, keep, len(ids), i == keep and left, hashlib.sha256(text.encode()).hexdigest()))
            left = left and i != keep
    return sorted(out, key=repr)


def test_marks_equal_brute_force(spark):
    docs = odd_documents(spark).repartition(3).cache()
    got = exact_dedup.mark_duplicates(docs, salts=2)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected(docs.collect())


def test_one_whole_row_of_each_text_stays(spark):
    docs = odd_documents(spark).withColumn("keep_id", F.lit("mine")).withColumn("text_sha256", F.lit(1)).repartition(3).cache()
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    rows = left.collect()
    assert set(rows) <= set(docs.collect())
    texts = [(r.text or "").translate(LOWER) for r in rows]
    assert sorted(texts) == sorted({(r.text or "").translate(LOWER) for r in docs.collect()})


def test_a_third_of_all_rows_being_copies(spark):
    docs = spark.range(0, 3000, 1, 6).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "Copied").otherwise(F.concat(F.lit("t"), "id")).alias("text")
    )
    got = {r.doc_id: r for r in exact_dedup.mark_duplicates(docs).collect()}
    assert len(got) == 3000
    assert (got[0].keep_id, got[0].group_size) == (2997, 1000)
    assert sum(r.kept for r in got.values()) == 2001


def test_empty_table(spark):
    docs = documents(spark, [])
    assert exact_dedup.mark_duplicates(docs).count() == 0
    assert exact_dedup.drop_duplicates(docs).count() == 0
