"""Message conversions as DataFrame operators.

A :class:`Conversion` is a named stage that, over a message frame (columns
``value`` and, where it needs them, ``headers``), adds the converted value
and the reason the record is bad.  A null value converts to null with no
reason.  Conversions run no action and change neither keys nor
partitioning, so the same conversion serves a batch table and a stream,
and the plan stays one narrow stage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayform.functions import deepjson as D
from relayform.functions import headers as H
from relayform.functions import json as J
from relayform.functions import xml as X
from relayform.functions.numbers import trim_space


@dataclass(frozen=True)
class Conversion:
    """A named value conversion.

    ``stages(df)`` returns ``df`` with two more columns, ``_value`` (the
    converted value) and ``_reason`` (why the record is bad, else null).
    Expensive intermediates (a parsed document, its normalised text) are
    added as columns of their own first, so each is computed once per row
    even when several later expressions read it.
    """

    stage: str
    stages: Callable[[DataFrame], DataFrame]


def _staged(df: DataFrame, *steps: tuple[str, Callable[[], Column]]) -> DataFrame:
    for name, make in steps:
        df = df.withColumn(name, make())
    return df


def _from_struct(df: DataFrame, result: Column) -> DataFrame:
    """Split a struct<value, reason> computed once (a UDF result) into ``_value`` and ``_reason``."""
    out = df.withColumn("_result", result)
    return out.withColumn("_value", F.col("_result.value")).withColumn("_reason", F.col("_result.reason")).drop("_result")


def _read_deep(any_depth: bool, result: Column) -> Column:
    """struct<value, reason> of the Python step for objects beyond Spark's parser, or nulls without that step."""
    return result if any_depth else F.lit(None).cast(X.CONVERTED)


def with_object(df: DataFrame, any_depth: bool = True) -> DataFrame:
    """Add ``_obj``, the JSON object in ``value`` as a variant; null where there is none.

    Of an object beyond the limits of Spark's parser, ``_obj`` holds the upper two levels;
    deeper objects and arrays are empty there.  Without ``any_depth`` it is null.
    """
    return _staged(
        df,
        ("_parsed", lambda: J.parse_object("value")),
        ("_upper", lambda: _read_deep(any_depth, D.deep_outline(J.beyond_parser("value", F.col("_parsed"))))),
        ("_obj", lambda: F.coalesce("_parsed", J.parse_object("_upper.value"))),
    ).drop("_parsed", "_upper")


def xml_to_json() -> Conversion:
    """XML of any shape to JSON; the root name is the top key, leaves stay strings."""
    return Conversion("xml_to_json", lambda df: _from_struct(df, X.xml_to_json(F.col("value"))))


def _json_to_xml_stages(df: DataFrame, outer: str | None, any_depth: bool) -> DataFrame:
    value = F.col("value")
    return _staged(
        df,
        ("_obj", lambda: J.parse_object(value)),
        ("_norm", lambda: F.to_json(F.col("_obj"))),
        ("_deep", lambda: _read_deep(any_depth, D.deep_to_xml(J.beyond_parser(value, F.col("_obj"))))),
        ("_reason", lambda: F.when(value.isNull() | F.col("_deep.value").isNotNull(), F.lit(None))
            .when(F.col("_obj").isNull(), F.coalesce("_deep.reason", F.lit(J.MALFORMED)))
            .otherwise(J.xml_unsafe_reason(F.col("_norm")))),
        ("_value", lambda: F.when(value.isNotNull() & F.col("_reason").isNull(),
                                  F.coalesce(J.in_outer(F.col("_deep.value"), outer), J.write_xml(F.col("_obj"), F.col("_norm"), outer)))),
    ).drop("_obj", "_norm", "_deep")


def json_to_xml(outer_node: str | None = None, any_depth: bool = False) -> Conversion:
    """JSON objects to XML; inside ``outer_node`` when it names an element.

    An absent, empty or blank outer node gives plain ``json_to_xml``; an
    invalid one raises here, before any record is read.  ``any_depth`` adds a Python step
    for objects beyond the limits of Spark's parser, which are bad records otherwise.
    """
    outer = J.check_outer_node(outer_node)
    stage = "json_to_xml" if outer is None else "json_to_xml_wrapped"
    return Conversion(stage, lambda df: _json_to_xml_stages(df, outer, any_depth))


def extract_field(name: str, any_depth: bool = False) -> Conversion:
    """The top-level string field ``name`` of JSON messages, read strictly; ``any_depth`` as in :func:`json_to_xml`."""

    def stages(df: DataFrame) -> DataFrame:
        value = F.col("value")
        return _staged(
            with_object(df, any_depth),
            ("_m", lambda: J.member(F.col("_obj"), name)),
            ("_t", lambda: J.json_type(F.col("_m"))),
            ("_reason", lambda: F.when(value.isNull(), F.lit(None))
                .when(F.col("_obj").isNull(), F.lit(J.MALFORMED))
                .when(F.col("_m").isNull(), F.lit(f"{name} missing"))
                .when(F.col("_t") == "VOID", F.lit(f"{name} is null"))
                .when(F.col("_t") != "STRING", F.lit(f"{name} is not a string"))),
            ("_value", lambda: F.when(value.isNotNull() & F.col("_reason").isNull(),
                                      F.try_variant_get(F.col("_m"), "$", "string"))),
        ).drop("_obj", "_m", "_t")

    return Conversion("extract_field", stages)


def append_trace_id(any_depth: bool = False) -> Conversion:
    """Set top-level ``traceId`` of JSON objects from the last ``b3`` header.

    Any present ``traceId`` is replaced; with no ``b3`` header it is removed.
    ``any_depth`` is as in :func:`json_to_xml`.
    """

    def stages(df: DataFrame) -> DataFrame:
        value = F.col("value")
        return _staged(
            df,
            ("_obj", lambda: J.parse_object(value)),
            ("_deep", lambda: _read_deep(any_depth, D.deep_with_top_field(J.beyond_parser(value, F.col("_obj")), "traceId", H.b3_trace_id("headers")))),
            ("_value", lambda: F.when(value.isNotNull(),
                                      F.coalesce("_deep.value", J.with_top_field(F.col("_obj"), "traceId", H.b3_trace_id("headers"))))),
            ("_reason", lambda: F.when(value.isNotNull() & F.col("_value").isNull(), F.lit(J.MALFORMED))),
        ).drop("_obj", "_deep")

    return Conversion("append_trace_id", stages)


# Reasons an envelope is rejected, in the order they are checked.
ENVELOPE_REASONS = [
    "envelope_malformed",
    "xml_missing",
    "xml_not_string",
    "trace_id_missing",
    "trace_id_not_string",
    "xml_malformed",
]

XML_FIELD = "XML"
TRACE_FIELD = "TRACEY_ID"


def envelope_to_json() -> Conversion:
    """Unwrap queue envelopes: convert the embedded XML, put TRACEY_ID beside its root.

    Every other envelope field is dropped; a root named ``traceId`` is replaced.
    """

    def stages(df: DataFrame) -> DataFrame:
        value = F.col("value")
        xml, trace = F.col("_xml"), F.col("_trace")
        xt, tt = J.json_type(xml), J.json_type(trace)
        staged = _staged(
            with_object(df),
            ("_xml", lambda: J.member(F.col("_obj"), XML_FIELD)),
            ("_trace", lambda: J.member(F.col("_obj"), TRACE_FIELD)),
            ("_early", lambda: F.when(value.isNull(), F.lit(None))
                .when(F.col("_obj").isNull(), F.lit("envelope_malformed"))
                .when(xml.isNull() | (xt == "VOID"), F.lit("xml_missing"))
                .when(xt != "STRING", F.lit("xml_not_string"))
                .when(trace.isNull() | (tt == "VOID"), F.lit("trace_id_missing"))
                .when(tt != "STRING", F.lit("trace_id_not_string"))),
            ("_inner", lambda: X.xml_to_json(F.when(value.isNotNull() & F.col("_early").isNull(),
                                                    F.try_variant_get(xml, "$", "string")),
                                             J.string_member(F.col("_obj"), TRACE_FIELD))),
        )
        staged = _staged(
            staged,
            ("_reason", lambda: F.coalesce(F.col("_early"),
                                           F.when(F.col("_inner.reason").isNotNull(), F.lit("xml_malformed")))),
            ("_value", lambda: F.when(value.isNotNull() & F.col("_reason").isNull(), F.col("_inner.value"))),
        )
        return staged.drop("_obj", "_xml", "_trace", "_early", "_inner")

    return Conversion("envelope_to_json", stages)


#: Declared fields of an order message's root.
ORDER_FIELDS = ("orderId", "randomValue")


def xml_to_json_declared(fields: tuple[str, ...], root: str) -> Conversion:
    """XML to JSON through a declared record: ``{root: {...}}``, whatever the root is called.

    Only direct children of the (first) root with exactly a declared name are read.  Each
    gives its trimmed text, the last one that has any if repeated; fields without text are
    omitted, other children and attributes dropped.
    """

    def text_of(name: str) -> Column:
        elements = F.col("_parsed.elements")
        top = F.try_element_at(F.filter(elements, lambda e: e["parent"] == 0), F.lit(1))
        kids = F.filter(top["kids"], lambda k: k["name"] == name)
        texts = F.transform(kids, lambda k: trim_space(F.try_element_at(elements, k["id"])["text"]))
        return F.try_element_at(F.filter(texts, lambda t: t != ""), F.lit(-1))

    def stages(df: DataFrame) -> DataFrame:
        value = F.col("value")
        return _staged(
            df,
            ("_parsed", lambda: X.xml_elements(value)),
            ("_reason", lambda: F.col("_parsed.error")),
            ("_value", lambda: F.when(value.isNotNull() & F.col("_reason").isNull(),
                                      F.to_json(F.struct(F.struct(*[text_of(f).alias(f) for f in fields]).alias(root))))),
        ).drop("_parsed")

    return Conversion("xml_to_json_declared_schema", stages)


def json_document() -> Conversion:
    """JSON objects as they are; anything else is bad."""

    def stages(df: DataFrame) -> DataFrame:
        value = F.col("value")
        bad = value.isNotNull() & F.col("_obj").isNull()
        return _staged(
            with_object(df),
            ("_reason", lambda: F.when(bad, F.lit(J.MALFORMED))),
            ("_value", lambda: F.when(F.col("_reason").isNull(), value)),
        ).drop("_obj")

    return Conversion("json_document", stages)


def then(first: Conversion, second: Conversion, stage: str) -> Conversion:
    """``second`` over what ``first`` gives; a record that either rejects is bad."""

    def stages(df: DataFrame) -> DataFrame:
        begun = first.stages(df).withColumnsRenamed({"value": "_original", "_value": "value", "_reason": "_early"})
        done = second.stages(begun).drop("value").withColumnRenamed("_original", "value")
        return done.withColumn("_reason", F.coalesce("_early", "_reason")).drop("_early")

    return Conversion(stage, stages)


def convert(df: DataFrame, conversion: Conversion, keep_original: bool = False) -> DataFrame:
    """Replace ``value`` by its conversion; add ``bad`` and ``reason`` (and ``original``).

    One row out per row in, every other column unchanged.
    """
    staged = conversion.stages(df)
    cols = []
    for c in df.columns:
        cols.append(F.col("_value").alias("value") if c == "value" else F.col(c))
    cols.append(F.col("_reason").isNotNull().alias("bad"))
    cols.append(F.col("_reason").alias("reason"))
    if keep_original:
        cols.append(F.col("value").alias("original"))
    return staged.select(*cols)


def map_values(df: DataFrame, fn: Callable[[Column], Column]) -> DataFrame:
    """Replace each value by ``fn(value)``: one row out per row in, key and metadata kept."""
    return df.withColumn("value", fn(F.col("value")))
