"""Column functions that look inside XML documents.

Each is an Arrow-batched UDF over one string column: Spark ships whole
record batches to a Python worker, the expat helper in ``xmlparse`` handles
each value, and a typed Arrow array goes back.  No row-at-a-time pickling,
no shuffle, and the call sits in an ordinary projection, so it runs where
the scan runs.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relayform.functions import xmlparse

CONVERTED = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("reason", T.StringType())]
)

ATTRIBUTE = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])
KID = T.StructType([T.StructField("name", T.StringType()), T.StructField("id", T.IntegerType())])
ELEMENT = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("parent", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("attrs", T.ArrayType(ATTRIBUTE)),
        T.StructField("text", T.StringType()),
        T.StructField("children", T.IntegerType()),
        T.StructField("kids", T.ArrayType(KID)),
    ]
)
ELEMENTS = T.StructType(
    [T.StructField("elements", T.ArrayType(ELEMENT)), T.StructField("error", T.StringType())]
)
SHAPE_FACT = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("is_array", T.BooleanType()),
        T.StructField("is_object", T.BooleanType()),
    ]
)



# Parsing is marked nondeterministic so that the optimizer never copies it: a filter on a
# result would otherwise be pushed below it, with a second parse.


@F.arrow_udf(CONVERTED)
def _xml_to_json_udf(values: pa.Array, trace_ids: pa.Array) -> pa.Array:
    jsons, errors = [], []
    for text, trace_id in zip(values.to_pylist(), trace_ids.to_pylist(), strict=True):
        j, e = xmlparse.convert(text, trace_id)
        jsons.append(j)
        errors.append(e)
    return pa.StructArray.from_arrays(
        [pa.array(jsons, pa.string()), pa.array(errors, pa.string())], names=["value", "reason"]
    )


def _lists(offsets: list[int], valid: list[bool], values: pa.Array) -> pa.Array:
    """A list array from flat child values, row offsets and row validity."""
    mask = pa.array([not v for v in valid], pa.bool_())
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=mask)


@F.arrow_udf(ELEMENTS)
def _xml_elements_udf(values: pa.Array) -> pa.Array:
    # Columns of all elements of the batch, laid end to end; offsets mark rows.
    ids, parents, names, texts, childs = [], [], [], [], []
    attr_names, attr_values, attr_offsets = [], [], [0]
    kid_names, kid_ids, kid_offsets = [], [], [0]
    offsets, valid, errors = [0], [], []
    for text in values.to_pylist():
        els, err = xmlparse.elements(text)
        errors.append(err)
        valid.append(els is not None)
        for i, p, n, attrs, t, c, kids in els or ():
            ids.append(i)
            parents.append(p)
            names.append(n)
            texts.append(t)
            childs.append(c)
            for an, av in attrs:
                attr_names.append(an)
                attr_values.append(av)
            attr_offsets.append(len(attr_names))
            for kn, ki in kids:
                kid_names.append(kn)
                kid_ids.append(ki)
            kid_offsets.append(len(kid_names))
        offsets.append(len(ids))
    attrs = pa.ListArray.from_arrays(
        pa.array(attr_offsets, pa.int32()),
        pa.StructArray.from_arrays([pa.array(attr_names, pa.string()), pa.array(attr_values, pa.string())],
                                   names=["name", "value"]),
    )
    kids = pa.ListArray.from_arrays(
        pa.array(kid_offsets, pa.int32()),
        pa.StructArray.from_arrays([pa.array(kid_names, pa.string()), pa.array(kid_ids, pa.int32())],
                                   names=["name", "id"]),
    )
    element = pa.StructArray.from_arrays(
        [pa.array(ids, pa.int32()), pa.array(parents, pa.int32()), pa.array(names, pa.string()), attrs,
         pa.array(texts, pa.string()), pa.array(childs, pa.int32()), kids],
        names=["id", "parent", "name", "attrs", "text", "children", "kids"],
    )
    return pa.StructArray.from_arrays(
        [_lists(offsets, valid, element), pa.array(errors, pa.string())], names=["elements", "error"]
    )


@F.arrow_udf(T.ArrayType(SHAPE_FACT))
def _xml_shape_udf(values: pa.Array) -> pa.Array:
    paths, arrays, objects = [], [], []
    offsets, valid = [0], []
    for text in values.to_pylist():
        facts = xmlparse.shape_facts(text)
        valid.append(facts is not None)
        for p, a, o in facts or ():
            paths.append(p)
            arrays.append(a)
            objects.append(o)
        offsets.append(len(paths))
    fact = pa.StructArray.from_arrays(
        [pa.array(paths, pa.string()), pa.array(arrays, pa.bool_()), pa.array(objects, pa.bool_())],
        names=["path", "is_array", "is_object"],
    )
    return _lists(offsets, valid, fact)


def xml_to_json(col: Column | str, trace_id: Column | None = None) -> Column:
    """struct<value, reason> for an XML string column.

    ``value`` is the document as JSON (root name as top key, every leaf a
    string); ``reason`` says why a malformed document was rejected.  A null
    input gives both fields null.  A ``trace_id`` becomes top-level ``traceId``.
    """
    trace_id = F.lit(None).cast("string") if trace_id is None else trace_id
    return _xml_to_json_udf.asNondeterministic()(F.col(col) if isinstance(col, str) else col, trace_id)


def xml_elements(col: Column | str) -> Column:
    """struct<elements, error>: every element of the document as a flat row.

    Element ``i`` sits at position ``i`` of the array and lists its child
    elements as (name, id), so a lookup by name is an ``element_at`` away.

    Typed extraction (payments, order lines) runs on this array with
    Spark's higher-order functions, keeping attributes and child elements
    apart, which the JSON form cannot.
    """
    return _xml_elements_udf.asNondeterministic()(F.col(col) if isinstance(col, str) else col)


def xml_shape(col: Column | str) -> Column:
    """array<struct<path, is_array, is_object>>: the distinct key paths of a document's JSON form."""
    return _xml_shape_udf.asNondeterministic()(F.col(col) if isinstance(col, str) else col)
