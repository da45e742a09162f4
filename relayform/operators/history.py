"""Change histories: which document a key had, and when."""

from __future__ import annotations

import hashlib
import json
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relayform.operators.slices import SLICE, in_slices
from relayform.sources.topics import RECORD_ID


def _number(text: str) -> str:
    """One spelling for each number: digits without trailing zeros, and an exponent."""
    sign, digits, exponent = Decimal(text).as_tuple()
    whole = "".join(map(str, digits)).lstrip("0")
    kept = whole.rstrip("0")
    return f"{'-' * sign}{kept}e{exponent + len(whole) - len(kept)}" if kept else "0"


class _Number(float):
    """A number that prints in its one spelling."""

    def __new__(cls, text: str):
        made = super().__new__(cls, 0)
        made.text = _number(text)
        return made

    def __repr__(self):
        return self.text


def canonical(text: str) -> str:
    """A spelling that two JSON documents share exactly when they are structurally equal.

    Members are sorted and numbers compared by value, however they are written.
    """
    tree = json.loads(text, parse_float=_Number, parse_int=_Number)
    return _spell(tree)


def _spell(tree) -> str:
    """Compact text of a tree, written with a stack, so that depth doesn't matter."""
    out, todo = [], [tree]
    while todo:
        node = todo.pop()
        if isinstance(node, tuple):
            out.append(node[0])
        elif isinstance(node, dict):
            out.append("{")
            todo.append(("}",))
            for name in sorted(node, reverse=True):
                todo += [(",",), node[name], (json.dumps(name) + ":",)]
        elif isinstance(node, list):
            out.append("[")
            todo.append(("]",))
            for item in reversed(node):
                todo += [(",",), item]
        else:
            out.append(repr(node) if isinstance(node, _Number) else json.dumps(node))
    return "".join(out)


@F.arrow_udf(T.BinaryType())
def _digest_udf(documents: pa.Array) -> pa.Array:
    return pa.array([None if d is None else hashlib.blake2b(canonical(d).encode("utf-8", "surrogatepass"), digest_size=16).digest() for d in documents.to_pylist()], pa.binary())


def document_digest(document):
    """128 bits that structurally equal JSON documents share."""
    return _digest_udf.asNondeterministic()(document)


#: The order of a key's records.
ORDER = ["timestamp", *RECORD_ID]


def versions(records: DataFrame, group: list[str], folder: str) -> DataFrame:
    """The versions of each group's document, without the documents themselves.

    ``records`` has ``group``, ``timestamp``, ``topic``, ``partition``, ``offset`` and
    ``digest``, the document's digest; a null digest is a deletion.  Stored copies count
    once.  A version is a longest run of records with equal digests; a deletion ends it.
    Returns the group and record id of each version's first record, ``valid_from``,
    ``valid_to`` (the time of the record after the run; null if none) and ``records``.

    A key may hold a large share of all rows, so its records are sorted in slices; only
    the first and last run of a key in each slice are then compared across slices.
    """
    light = records.select(*dict.fromkeys([*group, *ORDER]), "digest").dropDuplicates(RECORD_ID)
    dealt = in_slices(light, [*group, *(c for c in ORDER if c not in group)], folder)
    here = Window.partitionBy(SLICE, *group)
    in_order = here.orderBy(*ORDER)
    changed = (F.row_number().over(in_order) == 1) | ~F.col("digest").eqNullSafe(F.lag("digest").over(in_order))
    numbered = dealt.withColumn("_new", changed.cast("long")).withColumn("_run", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy(SLICE, *group, "_run").agg(
        F.min(F.struct(*ORDER)).alias("first"), F.first("digest").alias("digest"), F.count(F.lit(1)).alias("records")
    )
    runs = runs.withColumn("next", F.lead("first.timestamp").over(here.orderBy("_run"))).withColumn("_last", F.max("_run").over(here))
    edge = (F.col("_run") == 1) | (F.col("_run") == F.col("_last"))

    # Across slices: two runs at most of each key in a slice.
    key = Window.partitionBy(*group).orderBy("first")
    joins = (F.lag(SLICE).over(key) != F.col(SLICE)) & F.col("digest").eqNullSafe(F.lag("digest").over(key))
    edges = runs.filter(edge).withColumn("_new", F.when(joins, 0).otherwise(1)).withColumn("next", F.coalesce("next", F.lead("first.timestamp").over(key)))
    edges = edges.withColumn("_run", F.sum("_new").over(key.rowsBetween(Window.unboundedPreceding, 0)))
    joined = edges.groupBy(*group, "_run").agg(
        F.min("first").alias("first"), F.first("digest").alias("digest"), F.sum("records").alias("records"), F.max_by("next", "first").alias("next")
    )
    columns = [*group, "first", "digest", "records", "next"]
    found = runs.filter(~edge).select(*columns).unionByName(joined.select(*columns)).filter(F.col("digest").isNotNull())
    return found.select(
        *(c for c in group if c not in RECORD_ID), *(F.col(f"first.{c}").alias(c) for c in RECORD_ID),
        F.col("first.timestamp").alias("valid_from"), F.col("next").alias("valid_to"), "records",
    )
