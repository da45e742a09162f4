"""JSON objects beyond the limits of Spark's parser.

Spark reads JSON with one stack frame a level, so a deep document would end the whole
job; it also refuses numbers of over 1,000 digits.  The few records concerned are read here
from token to token, without recursion.  The results equal those of ``json``: the same
texts are bad, and XML is written by the same rules.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from relayform.functions.names import is_xml_name
from relayform.functions.xml import CONVERTED

# Message of a JSON text rejected by the parser.
MALFORMED = "malformed JSON, not an object, or duplicate keys"

#: Why a well-formed object cannot become XML; the first that applies is reported.
XML_REASONS = ("control character not allowed in XML", "array directly inside an array", "key is not an XML name")

#: A string, a number or literal, or a structural character.
_TOKEN = re.compile(
    r'[ \t\r\n]*+(?:("(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+")'
    r"|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)"
    r"|([{}\[\],:]))"
)
_NOT_IN_XML = re.compile(r"[^\t\n\r\x20-\uFFFD\U00010000-\U0010FFFF]")


class BadJson(ValueError):
    """The text is not one JSON object with distinct keys."""


def _text(token: str) -> str:
    """The text of a JSON string; half a surrogate pair gives "?"."""
    return json.loads(token).encode("utf-8", "replace").decode()


def events(text: str) -> Iterator[tuple[str, str | None, str, int, int]]:
    """Values and closing brackets of a JSON object in document order.

    Each is (kind, key, token, start, end): kind is "{", "[", "}", "]", "string" or "plain";
    key is null for items of arrays and closing brackets.
    """
    at, key, wanted = 0, None, "value"
    open_: list[set[str] | None] = []  # the keys seen in each open object; null for an array
    while wanted != "end":
        found = _TOKEN.match(text, at)
        if found is None:
            raise BadJson(MALFORMED)
        string, plain, mark = found.groups()
        at = found.end()
        in_object = bool(open_) and open_[-1] is not None
        if string and wanted in ("key", "first key"):
            key = _text(string)
            if key in open_[-1]:
                raise BadJson(MALFORMED)
            open_[-1].add(key)
            wanted = "colon"
        elif mark == ":" and wanted == "colon":
            wanted = "value"
        elif mark == "," and wanted == "comma":
            wanted = "key" if in_object else "value"
        elif mark == ("}" if in_object else "]") and wanted in ("comma", "first key", "first value"):
            open_.pop()
            yield mark, None, mark, at - 1, at
            wanted = "comma" if open_ else "end"
        elif wanted in ("value", "first value") and (mark == "{" or open_ and (string or plain or mark == "[")):
            token = string or plain or mark
            yield mark or ("string" if string else "plain"), key if in_object else None, token, at - len(token), at
            if mark:
                open_.append(set() if mark == "{" else None)
            wanted = "comma" if not mark else "first key" if mark == "{" else "first value"
        else:
            raise BadJson(MALFORMED)
    if text[at:].strip(" \t\r\n"):
        raise BadJson(MALFORMED)


def to_xml(text: str) -> str:
    """A JSON object as XML, without an outer element; raises BadJson."""
    out, problems = [], set()
    open_: list[tuple[str, str | None]] = []  # the bracket and element name of each open value
    for kind, key, token, _, _ in events(text):
        if kind in "}]":
            bracket, name = open_.pop()
            if bracket == "{" and name is not None:
                out.append(f"</{name}>")
            continue
        name = open_[-1][1] if key is None and open_ else key
        if key is not None:
            problems |= {XML_REASONS[0]} if _NOT_IN_XML.search(key) else set() if is_xml_name(key) else {XML_REASONS[2]}
        if kind == "[":
            if open_[-1][0] == "[":
                problems.add(XML_REASONS[1])
            open_.append(("[", name))
        elif kind == "{":
            if name is not None:
                out.append(f"<{name}>")
            open_.append(("{", name))
        else:
            value = _text(token) if kind == "string" else token
            if _NOT_IN_XML.search(value):
                problems.add(XML_REASONS[0])
            value = value.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").replace("\r", "&#xd;")
            out.append(value if name == "content" else f"<{name}>{value}</{name}>")
    if problems:
        raise BadJson(min(problems, key=XML_REASONS.index))
    return "".join(out)


def outline(text: str, levels: int = 2) -> str:
    """The object with its upper ``levels`` whole and every object or array below them empty."""
    out: list[str] = []
    depth = 0
    for kind, key, token, _, _ in events(text):
        if kind in "}]":
            depth -= 1
            if depth <= levels:
                out.append(token)
            continue
        if depth <= levels:
            comma = "," if out and out[-1] not in ("{", "[") else ""
            out += [comma + ("" if key is None else json.dumps(key) + ":"), token]
        depth += kind in "{["
    return "".join(out)


def with_top_field(text: str, name: str, value: str | None) -> str:
    """The object with top-level ``name`` set to a string, or removed; other members as written."""
    members, depth, begun = [], 0, ("", 0)
    for kind, key, _, start, end in events(text):
        depth -= kind in "}]"
        if depth == 1:
            key, start = begun if kind in "}]" else (key, start)
            if kind in "{[":
                begun = key, start
            elif key != name:
                members.append(json.dumps(key) + ":" + text[start:end])
        depth += kind in "{["
    if value is not None:
        members.append(json.dumps(name) + ":" + json.dumps(value))
    return "{" + ",".join(members) + "}"


def _tried(read: Callable[..., str], *columns: pa.Array) -> pa.Array:
    values, reasons = [], []
    for text, *more in zip(*(c.to_pylist() for c in columns), strict=True):
        value = reason = None
        if text is not None:
            try:
                value = read(text, *more)
            except BadJson as bad:
                reason = str(bad)
        values.append(value)
        reasons.append(reason)
    return pa.StructArray.from_arrays([pa.array(values, pa.string()), pa.array(reasons, pa.string())], names=["value", "reason"])


# As with XML, these are marked nondeterministic so that the optimizer never copies them.


@F.arrow_udf(CONVERTED)
def _to_xml_udf(texts: pa.Array) -> pa.Array:
    return _tried(to_xml, texts)


@F.arrow_udf(CONVERTED)
def _outline_udf(texts: pa.Array) -> pa.Array:
    return _tried(outline, texts)


@F.arrow_udf(CONVERTED)
def _with_top_field_udf(texts: pa.Array, names: pa.Array, values: pa.Array) -> pa.Array:
    return _tried(with_top_field, texts, names, values)


def deep_to_xml(text: Column) -> Column:
    """struct<value, reason>: JSON objects as XML; null texts give nulls."""
    return _to_xml_udf.asNondeterministic()(text)


def deep_outline(text: Column) -> Column:
    """struct<value, reason>: the upper two levels of JSON objects; null texts give nulls."""
    return _outline_udf.asNondeterministic()(text)


def deep_with_top_field(text: Column, name: str, value: Column) -> Column:
    """struct<value, reason>: JSON objects with one top-level string set, or removed if null."""
    return _with_top_field_udf.asNondeterministic()(text, F.lit(name), value)
