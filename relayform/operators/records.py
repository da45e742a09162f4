"""Typed records from XML and JSON messages.

XML documents arrive here as flat element rows (``xml_elements``): id,
parent, name, attributes, direct text, child count and the (name, id) of
each child, so a child is found by name without scanning the document.  Picking required
fields, checking that each occurs once and holds only text, and reading
numbers are all Spark higher-order functions over that array, so the
only Python step is the parse itself.  JSON payments are read straight
from the variant with strict JSON types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relayform.functions import json as J
from relayform.functions import numbers as N
from relayform.functions.xml import xml_elements
from relayform.operators.convert import with_object


def _el(els: Column, pos: Column) -> Column:
    """Element at ``pos`` (its id; ids number elements from 1 in document order)."""
    return F.try_element_at(els, pos)


def _kid_ids(el: Column, name: str) -> Column:
    """Ids of the child elements of ``el`` named ``name``, in document order."""
    return F.transform(F.filter(el["kids"], lambda k: k["name"] == F.lit(name)), lambda k: k["id"])


def _only_text(els: Column, ids: Column) -> Column:
    """Exactly one match, and it has no child element."""
    return (F.size(ids) == 1) & (_el(els, F.try_element_at(ids, F.lit(1)))["children"] == 0)


def _text_of(els: Column, ids: Column) -> Column:
    """Trimmed text of the single match (null unless exactly one text-only match)."""
    return F.when(_only_text(els, ids), N.trim_space(_el(els, F.try_element_at(ids, F.lit(1)))["text"]))


def _field_reason(els: Column, ids: Column, name: str) -> Column:
    return (
        F.when(F.size(ids) == 0, F.lit(f"{name} missing"))
        .when(F.size(ids) > 1, F.lit(f"{name} repeated"))
        .when(~_only_text(els, ids), F.lit(f"{name} holds elements"))
    )


def _root(els: Column) -> tuple[Column, Column]:
    """(number of root elements, the first root)."""
    roots = F.filter(els, lambda e: e["parent"] == 0)
    return F.size(roots), F.try_element_at(roots, F.lit(1))


def xml_payment_records(df: DataFrame) -> DataFrame:
    """Add ``id``, ``amount``, ``bad`` and ``reason`` to a frame of XML payment messages.

    The root (any name) must have exactly one child element ``id`` and one
    ``amount``, each holding only text; an ``id`` attribute does not count.
    ``amount`` must be a plain decimal number.
    """
    parsed = df.withColumn("_doc", xml_elements(F.col("value")))
    els = F.col("_doc.elements")
    n_roots, root = _root(els)
    ids = _kid_ids(root, "id")
    amounts = _kid_ids(root, "amount")
    amount = N.decimal_to_double(_text_of(els, amounts))
    reason = (
        F.when(F.col("value").isNull(), F.lit(None))
        .when(F.col("_doc.error").isNotNull(), F.col("_doc.error"))
        .when(n_roots != 1, F.lit("not a single root element"))
        .otherwise(F.coalesce(_field_reason(els, ids, "id"), _field_reason(els, amounts, "amount"),
                              F.when(amount.isNull(), F.lit("amount is not a decimal number"))))
    )
    ok = F.col("value").isNotNull() & F.col("reason").isNull()
    return (
        parsed.withColumn("reason", reason)
        .withColumn("id", F.when(ok, _text_of(els, ids)))
        .withColumn("amount", F.when(ok, amount))
        .withColumn("bad", F.col("reason").isNotNull())
        .drop("_doc")
    )


_NUMBER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"]


def _is_number(t: Column) -> Column:
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")


def json_payment_records(df: DataFrame) -> DataFrame:
    """Add ``id``, ``amount``, ``bad`` and ``reason`` to a frame of JSON payment messages.

    The message must be an object whose top-level ``Payment`` is an object
    with ``id`` a JSON string and ``amount`` a JSON number or a string
    holding a plain decimal number.  Converter output, where every leaf is
    a string, reads the same way.
    """
    value = F.col("value")
    staged = (
        with_object(df)
        .withColumn("_pay", J.member(F.col("_obj"), "Payment"))
        .withColumn("_pid", J.member(F.col("_pay"), "id"))
        .withColumn("_amt", J.member(F.col("_pay"), "amount"))
        .withColumn("_pay_t", J.json_type(F.col("_pay")))
        .withColumn("_id_t", J.json_type(F.col("_pid")))
        .withColumn("_amt_t", J.json_type(F.col("_amt")))
    )
    amt, amt_type = F.col("_amt"), F.col("_amt_t")
    staged = staged.withColumn(
        "_amount",
        F.when(_is_number(amt_type), F.try_variant_get(amt, "$", "double"))
        .when(amt_type == "STRING", N.decimal_to_double(F.try_variant_get(amt, "$", "string"))),
    )
    reason = (
        F.when(value.isNull(), F.lit(None))
        .when(F.col("_obj").isNull(), F.lit(J.MALFORMED))
        .when(~F.coalesce(F.col("_pay_t").startswith("OBJECT"), F.lit(False)), F.lit("no Payment object"))
        .when(F.col("_pid").isNull() | (F.col("_id_t") != "STRING"), F.lit("id missing or not a string"))
        .when(amt.isNull() | (amt_type == "VOID"), F.lit("amount missing"))
        .when(F.col("_amount").isNull(), F.lit("amount is not a number"))
    )
    ok = value.isNotNull() & F.col("reason").isNull()
    return (
        staged.withColumn("reason", reason)
        .withColumn("id", F.when(ok, F.try_variant_get(F.col("_pid"), "$", "string")))
        .withColumn("amount", F.when(ok, F.col("_amount")))
        .withColumn("bad", F.col("reason").isNotNull())
        .drop("_obj", "_pay", "_pid", "_amt", "_pay_t", "_id_t", "_amt_t", "_amount")
    )


#: Order lines as :func:`xml_order_records` gives them.
ORDER_LINES = T.ArrayType(T.StructType().add("sku", "string").add("qty", "integer").add("price", "double").add("currency", "string"))


def xml_order_records(df: DataFrame) -> DataFrame:
    """Add ``order_id``, ``lines``, ``bad`` and ``reason`` to a frame of XML order messages.

    The single root (any name) must have exactly one text-only ``orderId``
    child.  ``lines`` lists, in document order, every ``line`` element under
    the root or under a root child named ``lines``; per line ``sku``,
    ``qty`` (integer, leading zeros allowed), ``price`` (decimal) and the
    price's ``currency`` attribute, each null when absent, repeated or
    unreadable.
    """
    parsed = df.withColumn("_doc", xml_elements(F.col("value")))
    els = F.col("_doc.elements")
    n_roots, root = _root(els)
    order_ids = _kid_ids(root, "orderId")
    grouped = F.flatten(F.transform(_kid_ids(root, "lines"), lambda g: _kid_ids(_el(els, g), "line")))
    line_ids = F.array_sort(F.concat(_kid_ids(root, "line"), grouped))

    def one_line(pos: Column) -> Column:
        line = _el(els, pos)
        prices = _kid_ids(line, "price")
        price_attrs = _el(els, F.try_element_at(prices, F.lit(1)))["attrs"]
        currency = F.when(
            F.size(prices) == 1,
            F.try_element_at(F.filter(price_attrs, lambda a: a["name"] == F.lit("currency")), F.lit(1))["value"],
        )
        return F.struct(
            _text_of(els, _kid_ids(line, "sku")).alias("sku"),
            N.integer_to_int(_text_of(els, _kid_ids(line, "qty"))).alias("qty"),
            N.decimal_to_double(_text_of(els, prices)).alias("price"),
            currency.alias("currency"),
        )

    reason = (
        F.when(F.col("value").isNull(), F.lit(None))
        .when(F.col("_doc.error").isNotNull(), F.col("_doc.error"))
        .when(n_roots != 1, F.lit("not a single root element"))
        .otherwise(_field_reason(els, order_ids, "orderId"))
    )
    ok = F.col("value").isNotNull() & F.col("reason").isNull()
    return (
        parsed.withColumn("reason", reason)
        .withColumn("order_id", F.when(ok, _text_of(els, order_ids)))
        .withColumn("lines", F.when(ok, F.transform(line_ids, one_line)))
        .withColumn("bad", F.col("reason").isNotNull())
        .drop("_doc")
    )
