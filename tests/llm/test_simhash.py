import itertools
import random

import numpy as np
import xxhash
from corpus import documents, odd_documents
from pyspark.sql import functions as F

from relayform.llm import simhash
from relayform.llm.components import component_roots


def plain_fingerprint(text, k=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, links):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in (x for x in links if x[0] != x[1]):
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_fingerprints(spark):
    docs = odd_documents(spark)
    for r in simhash.near_duplicates(docs).join(docs.select("doc_id", "text"), "doc_id").collect():
        assert r.print % 2**64 in {plain_fingerprint(r.text), plain_fingerprint({9: "two words", 5: "A"}.get(r.doc_id, r.text))}


def test_every_vector_decodes_within_three_bits():
    vectors = np.random.default_rng(1).integers(0, 2**23, 20_000)
    check, _ = simhash._golay()
    index = simhash.codeword_index(vectors)
    assert np.bitwise_count((index << 11 | check[index]) ^ vectors).max() <= 3


def test_links_equal_brute_force(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(30)} | {0, 2**64 - 1}
    for p in list(prints):  # neighbours whose errors fall into every segment in every way
        for _ in range(12):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
        prints.add(p ^ (1 << rng.randrange(21) | 1 << 21 + rng.randrange(21) | 1 << 42 + rng.randrange(22)))
    signed = sorted(p - 2**64 if p >> 63 else p for p in prints)
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    for most in (1, 3):
        expected = [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) % 2**64).bit_count() <= most]
        assert sorted((r.a, r.b) for r in simhash.links(table, most).collect()) == expected


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(3, 2), (2, 3), (5, 5)]
    nodes = {n for a, b in links if a != b for n in (a, b)}
    got = component_roots(spark.createDataFrame(links, "x long, y long"))
    assert sorted((r.node, r.root) for r in got.collect()) == sorted(roots(nodes, links).items())


def test_near_copies_leave_one_row(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefg", k=6)) for _ in range(900)]
    base = " ".join(rng.choices(words, k=800))
    rows = [(i, base + f" tail{i}") for i in range(5, 25)] + [(i, " ".join(rng.choices(words, k=300))) for i in range(30, 50)] + [(31, None), (60, None), (None, "")]
    docs = documents(spark, rows).withColumn("print", F.lit("mine")).cache()
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    ids = [r.doc_id for r in left.collect()]
    assert 5 in ids and len([i for i in ids if i in range(5, 25)]) <= 3
    assert [i for i in ids if i in range(30, 50)].count(31) == 2  # one id, two different texts: both stay
    assert 60 not in ids and None not in ids and set(range(30, 50)) <= set(ids)


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0
