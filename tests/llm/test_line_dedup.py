import random

import numpy as np
import pytest
from corpus import documents, odd_documents
from pyspark.sql import functions as F

from relayform.llm import line_dedup


def words(line):
    return set("".join(c.lower() if c.isascii() else c for c in line).encode().split())


def expected(rows, similarity=0.8):
    """Texts after comparing every line with all earlier ones."""
    seen, out = [], {}
    for doc_id, text in sorted(rows):
        left = []
        for line in text.split("\n"):
            own = words(line)
            if not own or not any(len(own & s) >= similarity * len(own | s) for s in seen):
                left.append(line)
            seen += [own] if own else []
        out[doc_id] = "\n".join(left)
    return out


@pytest.mark.parametrize("similarity", [0.6, 0.8, 1.0])
def test_equals_brute_force(spark, similarity):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "é", "The", "the"]
    pool = [rng.choices(vocabulary, k=rng.randint(1, 25)) for _ in range(60)]
    rows = []
    for i in range(150):
        lines = []
        for _ in range(rng.randint(0, 5)):
            line = list(rng.choice(pool))
            for _ in range(rng.randint(0, 3)):
                line[rng.randrange(len(line))] = rng.choice(vocabulary)
            rng.shuffle(line)
            lines.append(" ".join(line))
        rows.append((i, "\n".join(lines)))
    docs = documents(spark, rows).repartition(4)
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs, similarity).collect()}
    assert got == expected(rows, similarity)


def test_odd_rows_and_columns(spark):
    docs = odd_documents(spark).withColumn("line", F.lit("mine")).cache()
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == [*docs.columns, "lines_removed"]
    assert got.count() == docs.count()
    assert got.filter("text is null").count() == docs.filter("text is null").count()


def test_empty_table(spark):
    assert line_dedup.drop_repeated_lines(documents(spark, [])).count() == 0


def test_words_are_hashed_alike_wherever_they_stand(monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK", 16)
    rng = random.Random(5)
    text = "".join(rng.choice(["ab", "BA", "Ab", "é", "É", "x" * 50, " ", "  ", "\n", "\t", "\x0b"]) for _ in range(3000)) + "\n"
    starts, hashes = line_dedup._Words()(np.frombuffer(text.encode(), np.uint8))
    found = text.encode().lower().split()
    assert len(found) == len(starts) == len(hashes)
    assert len(set(found)) == len(set(hashes.tolist())) == len(set(zip(found, hashes.tolist())))


@pytest.mark.parametrize("common", [1, 8, 255])
def test_common_words_find_the_same_lines(spark, monkeypatch, common):
    monkeypatch.setattr(line_dedup, "COMMON", common)
    rng = random.Random(6)
    lines = [" ".join(f"w{rng.randrange(40)}" for _ in range(12)) for _ in range(10)]
    vary = lambda line: " ".join(rng.choice(["other", w]) if rng.random() < 0.1 else w for w in line.split())
    rows = [(i, "\n".join(vary(rng.choice(lines)) for _ in range(3))) for i in range(60)]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(documents(spark, rows)).collect()}
    assert got == expected(rows)


def test_the_search_moves_narrow_rows(spark):
    texts = documents(spark, [(1, "a b c\na b c d")]).select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    found = line_dedup._entries(line_dedup._searched(texts, 0.8), common=False)
    assert len(found.columns) <= 6 and {kind for _, kind in found.dtypes} <= {"int", "bigint"}
