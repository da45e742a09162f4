import re
from collections import defaultdict

import pytest
from corpus import documents, odd_documents
from pyspark.sql import functions as F

from relayform.llm import source_mix


def water_filled(sizes, weights=(1, 2, 3), most=3):
    """Targets by sharing out the excess again and again."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        shared = sum(w for s, w in weight.items() if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / shared for s in order}
        over = {s for s in order if target[s] > most * sizes[s] + 1e-9}
        if not over:
            return target
        full |= over


@pytest.fixture(scope="module")
def many(spark):
    """600 documents, half of them in one source; one source is tiny, one null."""
    source = F.when(F.col("id") % 2 == 0, "big").when(F.col("id") < 8, "tiny").when(F.col("id") % 3 == 0, None).otherwise(F.concat(F.lit("S"), F.col("id") % 5))
    text = F.repeat(F.lit("word\t"), (F.col("id") % 37 + 1).cast("int"))
    return spark.range(0, 600, 1, 4).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("en").alias("lang"), source.alias("source"), F.lit(1).alias("size")).cache()


def test_targets_and_taken_words(spark, many):
    rows = source_mix.mix_sources(many, rows_per_range=20).collect()
    texts = {r.doc_id: r for r in many.collect()}
    sizes, taken, targets, longest = defaultdict(int), defaultdict(int), {}, defaultdict(int)
    assert len(rows) == len(texts)
    for r in rows:
        assert r.source == texts[r.doc_id].source
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id].text))
        assert 0 <= r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
        longest[r.source] = max(longest[r.source], r.size)
    for source, target in water_filled(sizes).items():
        assert targets[source] == pytest.approx(target)
        assert abs(taken[source] - target) <= longest[source]
    assert {tuple(r) for r in source_mix.mix_sources(many.repartition(7), rows_per_range=20).collect()} == {tuple(r) for r in rows}


def test_epochs_come_before_samples(spark, many):
    by_source = defaultdict(set)
    for r in source_mix.mix_sources(many).collect():
        by_source[r.source].add(r.epochs)
    assert all(max(e) - min(e) <= 1 for e in by_source.values())


def test_better_documents_are_taken_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("w").alias("text"), F.when(F.col("id") % 4 == 0, "a").otherwise("b").alias("source"))
    mixed = source_mix.mix_sources(docs, weights=(3, 1), quality=lambda text, size: F.lit(1.0))
    assert mixed.filter("source = 'b'").agg(F.sum("taken")).first()[0] == 1000
    docs = docs.withColumn("text", F.when(F.col("doc_id") % 2 == 0, "good").otherwise("b"))
    taken = {r[0]: r[1] for r in source_mix.mix_sources(docs, weights=(3, 1)).join(docs.select("doc_id", "text"), "doc_id").filter("source = 'b'").groupBy("text").sum("taken").collect()}
    assert taken["good"] / 1000 > 1.5 * taken["b"] / 2000  # of 1000 and 2000 such documents


def test_mixed_rows_repeat_whole(spark):
    docs = odd_documents(spark).cache()
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert set(mixed.collect()) <= set(docs.collect())


def test_empty_and_wordless_tables(spark):
    assert source_mix.mix_sources(documents(spark, [])).count() == 0
    assert [r.taken for r in source_mix.mix_sources(documents(spark, [(1, None), (2, " ")])).collect()] == [0, 0]
