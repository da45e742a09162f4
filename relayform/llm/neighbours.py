"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (three rounds of random signs and a fast Hadamard
transform) turns a unit vector; the signed axis nearest to it is its hash.  Each table
joins two hashes into a bucket: rows are spread by the first and, where they meet the
queries, told apart by the second.  A query looks into several axes of either hash.  The
pairs (i-th nearest axis, j-th nearest axis) with ``i * j <= probes`` are its buckets, and
what it meets there is ranked by the exact cosine.

Equal vectors are searched once and expanded afterwards, and buckets are cut into
blocks of bounded size on either side, so a popular vector or a dense region
never gathers in one task.

Buckets find near vectors far more surely than distant ones.  A query whose ``k``-th
neighbour is too distant to be sure of, or that met fewer than ``k`` others, searches every
vector, also in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relayform.llm.text import staged

ROWS_PER_BLOCK = 20_000
QUERIES_PER_BLOCK = 2_000
#: Buckets that a query looks into, as the largest product of both places.
PROBES = 13
#: Rows of a block where all are searched.
ROWS_PER_WHOLE_BLOCK = 2_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """The orthonormal Hadamard transform of each row; row length is a power of two."""
    n, d = x.shape
    half = 1
    while half < d:
        pairs = x.reshape(n, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, d)
        half *= 2
    return x / math.sqrt(d)


def nearest_axes(units: np.ndarray, table: int, probes: int, seed: int) -> np.ndarray:
    """The ``probes`` signed axes nearest to each rotated vector, nearest first."""
    n, d = units.shape
    width = 1 << (d - 1).bit_length()
    x = np.zeros((n, width))
    x[:, :d] = units
    # Many short vectors are rotated faster by the matrix of the transform than step by step.
    many = n > width and width <= 512
    turned = np.eye(width) if many else x
    for s in np.random.default_rng([seed, table]).choice([-1.0, 1.0], (3, width)):
        turned = hadamard(turned * s)
    x = x @ turned if many else turned
    axes = np.abs(x).argmax(1)[:, None] if probes == 1 else np.argsort(-np.abs(x), axis=1, kind="stable")[:, :probes]
    return axes * 2 + (np.take_along_axis(x, axes, 1) > 0)


def sure_cosine(dimensions: int, tables: int, probes: int, seed: int, pairs: int = 300) -> float:
    """The least cosine at which nine in ten vectors stand in a bucket that the other's query looks into.

    Measured on random pairs, with the rotations of the search itself.
    """
    rng = np.random.default_rng(seed)
    x, aside = rng.normal(size=(2, pairs, dimensions))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside -= (aside * x).sum(1, keepdims=True) * x
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    looked = [nearest_axes(x, turn, probes, seed) for turn in range(2 * tables)]
    low, high = 0.0, 1.0
    while high - low > 0.01:
        cosine = (low + high) / 2
        near, apart = cosine * x + math.sqrt(1 - cosine * cosine) * aside, np.arange(pairs)
        for table in range(tables):
            same = [looked[turn][apart] == nearest_axes(near[apart], turn, 1, seed) for turn in (table, tables + table)]
            first, second = (np.where(s.any(1), s.argmax(1) + 1, probes + 1) for s in same)
            apart = apart[first * second > probes]
            if not len(apart):
                break
        low, high = (low, cosine) if len(apart) <= pairs / 10 else (cosine, high)
    return high


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors as rows, scaled to length 1."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < math.inf))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _placed(vectors: DataFrame, tables: int, probes: int, seed: int, blocks: dict[int, tuple[int, int]] | None = None, query: bool = False) -> DataFrame:
    """Each vector in its buckets; with ``blocks`` in the blocks where it meets the other side."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            units, ids = _matrix(batch["vector"]), batch["id"].to_numpy()
            for table in range(tables):
                found = nearest_axes(units, table, probes, seed) + table * 4 * units.shape[1]
                row, bucket = np.repeat(np.arange(len(ids)), found.shape[1]), found.ravel()
                order = np.tile(np.arange(1, found.shape[1] + 1), len(ids))
                if blocks is None:
                    buckets, counts = np.unique(bucket, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(buckets, pa.int32()), pa.array(counts, pa.int64())], ["bucket", "n"])
                    continue
                size = np.array([blocks.get(int(b), (0, 0)) for b in bucket])
                own, other = (size[:, 1], size[:, 0]) if query else (size[:, 0], size[:, 1])
                copies = np.where(own > 0, other, 0)
                at = np.repeat(np.arange(len(bucket)), copies)
                mine = ids[row[at]] % np.maximum(own[at], 1)
                theirs = np.arange(len(at)) - np.repeat(np.cumsum(copies) - copies, copies)
                sides = [theirs, mine] if query else [mine, theirs]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[at], pa.int32()), *(pa.array(s, pa.int32()) for s in sides), pa.array(order[at], pa.int32()), pa.array(ids[row[at]]), batch["vector"].take(pa.array(row[at]))],
                    ["bucket", "row_block", "query_block", "nth", "id", "vector"],
                )

    kind = vectors.schema["vector"].dataType.simpleString()
    schema = "bucket int, n long" if blocks is None else f"bucket int, row_block int, query_block int, nth int, id long, vector {kind}"
    return vectors.select("id", "vector").mapInArrow(place, schema)


def _in_grid(vectors: DataFrame, rows: int, queries: int, query: bool = False) -> DataFrame:
    """Each vector in one block of its side, once for every block of the other: all rows meet all queries."""
    own, other = F.pmod(F.xxhash64("id"), F.lit(queries if query else rows)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit((rows if query else queries) - 1)))
    names = ["query_block", "row_block"] if query else ["row_block", "query_block"]
    return vectors.select("id", "vector", own.alias(names[0]), other.alias(names[1]))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, tables: int = 32, probes: int = PROBES, seed: int = 7) -> DataFrame:
    """The ``k`` nearest rows found for each query row, by cosine in double precision.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the queries among its
    rows.  A row is no neighbour of itself.  Returns ``query_id, rank, vec_id, score``,
    nearest first, ties to the smaller id; scores are rounded to 12 decimals, so that parallel
    vectors tie.  At least nine in ten neighbours are found on average, in a table of any size.
    Rows with a null id, a null or zero vector or a null or non-finite component take no part; rows repeating id and vector count once.
    All vectors must have the same length.
    """
    usable = (
        vectors.filter(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
        .select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("query"))
        .withColumn("hash", F.struct(F.xxhash64("embedding"), F.xxhash64("embedding", F.lit(1))))
    )
    classes = staged(
        usable.groupBy("hash").agg(F.min("vec_id").alias("id"), F.first("embedding").alias("vector"), F.max("query").alias("query")),
        "vector-classes",
    )
    members = usable.select("vec_id", "query", "hash").distinct().join(classes.select("hash", "id"), "hash").drop("hash")
    searched = classes.filter("query")

    def rank(queries: pa.Table, rows: pa.Table) -> pa.Table:
        """The nearest rows of each query in a block; in a bucket, of those with a second hash it looks into."""
        owner, found, scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
        if queries.num_rows and rows.num_rows:
            q, x, row_ids, query_ids = _matrix(queries["vector"]), _matrix(rows["vector"]), rows["id"].to_numpy(), queries["id"].to_numpy()
            looked = None
            if "bucket" in queries.column_names:
                # The second hashes have rotations of their own, numbered after those of the first.
                table = tables + queries["bucket"][0].as_py() // (4 * q.shape[1])
                axes, second = nearest_axes(q, table, probes, seed), nearest_axes(x, table, 1, seed)[:, 0]
                looked = np.zeros((len(q), max(axes.max(), second.max()) + 1), bool)
                np.put_along_axis(looked, axes, np.arange(1, axes.shape[1] + 1) * queries["nth"].to_numpy()[:, None] <= probes, 1)
            for at in range(0, len(q), 128):
                part = q[at : at + 128]
                if looked is None:
                    cosine, most = part @ x.T, min(k + 1, len(x))
                    last = np.partition(cosine, len(x) - most, axis=1)[:, len(x) - most, None]
                    i, j = np.nonzero(cosine >= last - 1e-11)  # with all that may tie with the last one
                else:
                    i, j = np.nonzero(looked[at : at + 128, second])
                # Summed pair by pair: equal pairs of vectors get equal scores wherever they meet.
                exact = np.concatenate([np.empty(0), *((part[i[a : a + 16384]] * x[j[a : a + 16384]]).sum(1) for a in range(0, len(i), 16384))]).round(12)
                order = np.lexsort((row_ids[j], -exact, i))
                order = order[np.arange(len(i)) - np.searchsorted(i, i) <= k]  # i ascends, before and after ordering
                owner.append(query_ids[at + i[order]])
                found.append(row_ids[j[order]])
                scores.append(exact[order])
        return pa.table({"query": np.concatenate(owner), "id": np.concatenate(found), "score": np.concatenate(scores)})

    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")

    def ranked(met: DataFrame) -> DataFrame:
        return met.groupBy("query", "id").agg(F.max("score").alias("score")).withColumn("_n", F.row_number().over(best)).filter(F.col("_n") <= k + 1).drop("_n")

    def search_all(queries: DataFrame) -> DataFrame:
        rows, asked = -(-different // ROWS_PER_WHOLE_BLOCK), -(-queries.count() // QUERIES_PER_BLOCK)
        block = ["row_block", "query_block"]
        met = (
            _in_grid(queries, max(rows, 1), max(asked, 1), query=True).groupBy(*block)
            .cogroup(_in_grid(classes, max(rows, 1), max(asked, 1)).groupBy(*block))
            .applyInArrow(rank, "query long, id long, score double")
        )
        return ranked(met)

    def search_buckets() -> DataFrame:
        # One row for each bucket: tables times twice the dimension at most.
        stored = _placed(classes, tables, 1, seed).groupBy("bucket").agg(F.sum("n").alias("rows"))
        asked = _placed(searched, tables, probes, seed).groupBy("bucket").agg(F.sum("n").alias("queries"))
        blocks = {r.bucket: (-(-r.rows // ROWS_PER_BLOCK), -(-r.queries // QUERIES_PER_BLOCK)) for r in stored.join(asked, "bucket").collect()}
        block = ["bucket", "row_block", "query_block"]
        met = (
            _placed(searched, tables, probes, seed, blocks, query=True).groupBy(*block)
            .cogroup(_placed(classes, tables, 1, seed, blocks).groupBy(*block))
            .applyInArrow(rank, "query long, id long, score double")
        )
        return ranked(met)

    smallest = Window.partitionBy("id").orderBy("vec_id")
    few = members.select("id", "vec_id").withColumn("_n", F.row_number().over(smallest)).filter(F.col("_n") <= k + 1)
    different = classes.count()
    first = classes.select(F.size("vector")).first()
    sure = sure_cosine(first[0], tables, probes, seed) if first else 0.0
    near = staged(search_buckets(), "near-vectors")
    # A query meets itself, so it needs one more than k.
    enough = near.filter(F.col("score") >= sure).join(few, "id").groupBy("query").count().filter(F.col("count") > k).select(F.col("query").alias("id"))
    short = staged(searched.join(enough, "id", "left_anti"), "short-queries")
    if not short.isEmpty():
        near = near.join(short.select(F.col("id").alias("query")), "query", "left_anti").unionByName(search_all(short))
    asked = members.filter("query").select(F.col("vec_id").alias("query_id"), F.col("id").alias("query"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.join(near, "query").join(few.drop("_n"), "id")
        .filter("vec_id != query_id")
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
