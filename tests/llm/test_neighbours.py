import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from relayform.llm import neighbours


def exact(rows, queries, k):
    """Brute force over usable rows: query -> [(id, cosine)]."""
    good = {i: np.array(v, float) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    out = {}
    for q in queries & good.keys():
        cos = [(-float(good[q] @ v / np.linalg.norm(good[q]) / np.linalg.norm(v)), i) for i, v in good.items() if i != q]
        out[q] = [(i, -c) for c, i in sorted((round(c, 12), i) for c, i in cos)[:k]]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_on_independent_dimensions(spark):
    x = np.random.default_rng(5).normal(size=(4000, 64)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    truth, got = exact(rows, set(range(0, 4000, 50)), 5), found(neighbours.nearest(df, F.col("vec_id") % 50 == 0))
    hits = sum(len({i for i, _ in truth[q]} & {i for i, _ in got[q]}) for q in truth)
    assert hits / (5 * len(truth)) >= 0.9
    for q, near in got.items():
        for i, score in near:
            a, b = x[q].astype(float), x[i].astype(float)
            assert score == pytest.approx(a @ b / np.linalg.norm(a) / np.linalg.norm(b), abs=1e-12)


def test_copies_and_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS_PER_WHOLE_BLOCK", 7)
    monkeypatch.setattr(neighbours, "ROWS_PER_BLOCK", 3)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 2)
    x = np.random.default_rng(6).normal(size=(40, 8)).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(i, x[3].tolist()) for i in range(40, 70)]
    rows += [(70, None), (71, [0.0] * 8), (72, [math.nan] + [1.0] * 7), (73, [None] + [1.0] * 7), (74, [math.inf] + [1.0] * 7), (None, x[3].tolist()), rows[0], rows[3]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("mine"))
    got = found(neighbours.nearest(df, F.col("vec_id") % 5 == 0, k=5, probes=64))
    truth = exact(rows, {i for i in range(75) if i % 5 == 0}, 5)
    assert {q: [i for i, _ in n] for q, n in got.items()} == {q: [i for i, _ in n] for q, n in truth.items()}


def test_few_rows_and_none(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(empty, F.lit(True)).count() == 0
    two = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.1])], "vec_id long, embedding array<float>")
    assert {q: [i for i, _ in n] for q, n in found(neighbours.nearest(two, F.lit(True), probes=2)).items()} == {1: [2], 2: [1]}


@pytest.mark.parametrize("n", [8, 500, 2_000])
def test_default_recall_on_small_tables(spark, n):
    x = np.random.default_rng(n).normal(size=(n, 64)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    step = max(n // 40, 1)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    truth, got = exact(rows, set(range(0, n, step)), 5), found(neighbours.nearest(df, F.col("vec_id") % step == 0))
    assert all(len(got[q]) == 5 for q in truth)
    hits = sum(len({i for i, _ in truth[q]} & {i for i, _ in got[q]}) for q in truth)
    assert hits / (5 * len(truth)) >= 0.9


def test_parallel_vectors_come_in_order_of_ids(spark):
    rows = [(i, [1.0 * i, 2.0 * i, -0.7 * i]) for i in range(1, 60)] + [(i, [1.0, -i / 10, 3.0]) for i in range(60, 90)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = found(neighbours.nearest(df, F.col("vec_id").isin(3, 40)))
    assert {q: [i for i, _ in n] for q, n in got.items()} == {3: [1, 2, 4, 5, 6], 40: [1, 2, 3, 4, 5]}


def test_large_tables_need_few_comparisons(spark):
    """Counts, by the buckets alone, the rows that queries meet among 50,000 independent vectors."""
    x = np.random.default_rng(8).normal(size=(50_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    q, probes, tables = x[:60], neighbours.PROBES, 32
    met = np.zeros((len(q), len(x)), bool)
    for table in range(tables):
        places = []
        for turn in (table, tables + table):
            axes = neighbours.nearest_axes(q, turn, probes, 7)
            same = axes[:, :, None] == neighbours.nearest_axes(x, turn, 1, 7)[:, 0]
            places.append(np.where(same.any(1), same.argmax(1) + 1, probes + 1))
        met |= places[0] * places[1] <= probes
    cosine = q @ x.T
    np.fill_diagonal(cosine, -1)
    top = np.argsort(-cosine, axis=1)[:, :5]
    assert met.mean() < 0.1
    assert np.take_along_axis(met, top, 1).mean() >= 0.9


def test_the_same_buckets_are_searched_at_every_size(spark, monkeypatch):
    looked, place = set(), neighbours._placed

    def placed(vectors, tables, probes, *rest, **options):
        looked.add((tables, probes))
        return place(vectors, tables, probes, *rest, **options)

    monkeypatch.setattr(neighbours, "_placed", placed)
    for n in (20, 1_500):
        x = np.random.default_rng(n).normal(size=(n, 16))
        df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
        assert neighbours.nearest(df, F.col("vec_id") == 0).count() == 5
    assert looked == {(32, neighbours.PROBES), (32, 1)}
