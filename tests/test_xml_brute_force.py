"""The XML helper against an independent DOM-based conversion, on every stored XML message."""

from __future__ import annotations

import json
import os
import re
import xml.dom.minidom
from xml.parsers.expat import ExpatError

import pyarrow.parquet as pq
import pytest

from relayform.functions import xmlparse

SPACE = " \t\r\n"
UNBOUND = "unbound prefix"


def _prolog_free(text):
    text = text[1:] if text.startswith("\ufeff") else text
    text = re.sub(r"\A\s*<\?xml[^>]*\?>", "", text)
    return re.sub(r"<!DOCTYPE\s+[^\[>]*>", "", text, count=1)


def _value(el):
    obj, grown, runs = {}, set(), []

    def add(k, v):
        if k not in obj:
            obj[k] = v
        elif k in grown:
            obj[k].append(v)
        else:
            obj[k] = [obj[k], v]
            grown.add(k)

    def flush():
        text = "".join(runs).strip(SPACE)
        runs.clear()
        if text:
            add("content", text)

    for i in range(el.attributes.length):
        a = el.attributes.item(i)
        add(a.name, a.value)
    for node in el.childNodes:
        if node.nodeType == node.TEXT_NODE:
            runs.append(node.data)
        elif node.nodeType == node.CDATA_SECTION_NODE:
            flush()
            if node.data:
                add("content", node.data)
        elif node.nodeType == node.ELEMENT_NODE:
            flush()
            add(node.tagName, _value(node))
        else:
            flush()
    flush()
    if not obj:
        return ""
    if len(obj) == 1 and "content" in obj:
        return obj["content"]
    return obj


def dom_convert(text):
    """JSON-ready dict, or None when the document is not well-formed."""
    if "<" not in text:
        return {}
    try:
        doc = xml.dom.minidom.parseString("<w>" + _prolog_free(text) + "</w>")
    except ExpatError as exc:
        # the DOM parser resolves namespaces, so an unbound prefix is an error only there
        return UNBOUND if "unbound prefix" in str(exc) else None
    root = doc.documentElement
    out = {}
    for node in root.childNodes:
        if node.nodeType == node.TEXT_NODE and node.data.strip(SPACE):
            return None
        if node.nodeType == node.CDATA_SECTION_NODE:
            return None
    wrapper = _value(root)
    if isinstance(wrapper, dict):
        out = wrapper
    return out


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_helper_matches_dom_conversion(data_root, scale):
    values = pq.read_table(os.path.join(data_root, scale, "xml_messages.parquet"), columns=["value"]).column("value")
    checked = 0
    for text in values.to_pylist():
        if text is None:
            continue
        mine, reason = xmlparse.convert(text)
        other = dom_convert(text)
        if other == UNBOUND:
            continue
        if other is None:
            assert reason is not None, text
            continue
        assert reason is None, (text, reason)
        assert json.loads(mine) == other, text
        checked += 1
    assert checked > 0


def _dom_root(text):
    if "<" not in text:
        return None, True
    try:
        doc = xml.dom.minidom.parseString("<w>" + _prolog_free(text) + "</w>")
    except ExpatError:
        return None, False
    roots = [n for n in doc.documentElement.childNodes if n.nodeType == n.ELEMENT_NODE]
    return (roots[0] if len(roots) == 1 else None), True


def _kids(el, name):
    return [n for n in el.childNodes if n.nodeType == n.ELEMENT_NODE and n.tagName == name]


def _text(els):
    if len(els) != 1 or any(n.nodeType == n.ELEMENT_NODE for n in els[0].childNodes):
        return None
    return "".join(n.data for n in els[0].childNodes
                   if n.nodeType in (n.TEXT_NODE, n.CDATA_SECTION_NODE)).strip(SPACE)


def _number(text, pattern, cast):
    return cast(text) if text is not None and re.fullmatch(pattern, text) else None


def dom_order(text):
    """(order_id, lines) of an order document, or None when it is not a readable order."""
    root, ok = _dom_root(text)
    if not ok or root is None:
        return None
    order_id = _text(_kids(root, "orderId"))
    if order_id is None:
        return None
    lines = _kids(root, "line") + [line for group in _kids(root, "lines") for line in _kids(group, "line")]
    order = {id(n): i for i, n in enumerate(root.getElementsByTagName("line"))}
    lines.sort(key=lambda n: order[id(n)])
    out = []
    for line in lines:
        prices = _kids(line, "price")
        qty = _number(_text(_kids(line, "qty")), r"[+-]?[0-9]+", int)
        out.append((
            _text(_kids(line, "sku")),
            qty if qty is not None and -2**31 <= qty < 2**31 else None,
            _number(_text(prices), r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?", float),
            prices[0].getAttribute("currency") if len(prices) == 1 and prices[0].hasAttribute("currency") else None,
        ))
    return order_id, out


def test_order_records_match_dom_extraction(spark, data_root):
    from relayform.plans.records import xml_orders_to_records

    folder = os.path.join(data_root, "sf0.01")
    stored = {(r["topic"], r["partition"], r["offset"]): r["value"]
              for r in pq.read_table(os.path.join(folder, "xml_messages.parquet")).to_pylist()}
    checked = 0
    for r in xml_orders_to_records(spark, folder).collect():
        text = stored[(r.topic, r.partition, r.offset)]
        if text is None:
            assert not r.bad and r.order_id is None
            continue
        expected = dom_order(text)
        if expected is None:
            assert r.bad, text
            continue
        assert not r.bad, text
        assert (r.order_id, [tuple(line) for line in r.lines]) == expected, text
        checked += 1
    assert checked > 1000


def dom_payment(text):
    """(id, amount) of a payment document, or None when it does not conform."""
    root, ok = _dom_root(text)
    if not ok or root is None:
        return None
    pid, amount_text = _text(_kids(root, "id")), _text(_kids(root, "amount"))
    amount = _number(amount_text, r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?", float)
    if pid is None or amount is None:
        return None
    return pid, amount


def test_payment_records_match_dom_extraction(spark, data_root):
    from relayform.plans.records import xml_to_records

    folder = os.path.join(data_root, "sf0.01")
    stored = {(r["topic"], r["partition"], r["offset"]): r["value"]
              for r in pq.read_table(os.path.join(folder, "payment_messages.parquet")).to_pylist()}
    checked = 0
    for r in xml_to_records(spark, folder).collect():
        text = stored[(r.topic, r.partition, r.offset)]
        if text is None:
            assert not r.bad and r.id is None
            continue
        expected = dom_payment(text)
        assert (None if r.bad else (r.id, r.amount)) == expected, text
        checked += 1
    assert checked > 500
