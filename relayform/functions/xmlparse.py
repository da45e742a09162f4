"""Per-record XML helper used inside Arrow-batched pandas UDFs.

Spark's own ``from_xml`` cannot keep the conversion rules this library
promises without rewriting the caller's session (sibling names that differ
only in case are merged unless ``spark.sql.caseSensitive`` is on), and it
infers numbers (``007`` becomes ``7``), trims CDATA and turns empty elements
into null.  So the one step that must look inside an XML document runs
here, on the standard library's expat parser, one record at a time.
Everything around it (reading, routing, validation of JSON, aggregation,
writing) stays in Spark expressions.

The document model follows the usual XML-to-JSON mapping:

* the root name is the top key; several roots give several keys;
* attributes become plain keys, before children of the same name;
* text beside attributes or children goes under ``content``;
  several runs form an array;
* repeated sibling names form an array in document order;
* leaves stay strings, trimmed of XML white space, entities decoded;
* empty or blank elements give ``""``;
* CDATA is kept verbatim as its own text run;
* declaration, byte-order mark, comments, processing instructions and a
  simple DOCTYPE are dropped; input without any element gives ``{}``.
"""

from __future__ import annotations

import json
import re
import xml.parsers.expat

# XML white space, the only characters trimmed from text.
XML_SPACE = " \t\r\n"

# The element every document is wrapped in, so several roots parse.
_WRAPPER = "relayform-doc"

_DECLARATION = re.compile(r"\A[ \t\r\n]*<\?xml(?:[ \t\r\n][^>]*)?\?>")
_SIMPLE_DOCTYPE = re.compile(
    r"<!DOCTYPE[ \t\r\n]+[^\s\[>]+"
    r"(?:[ \t\r\n]+(?:SYSTEM|PUBLIC)(?:[ \t\r\n]+(?:\"[^\"]*\"|'[^']*'))+)?"
    r"[ \t\r\n]*>"
)
_LEADING_MISC = re.compile(r"\A(?:[ \t\r\n]+|<!--.*?-->|<\?(?!xml[ \t\r\n?]).*?\?>)", re.S)


class BadXml(ValueError):
    """Raised for a document that is not well-formed XML."""


def _strip_prolog(text: str) -> str:
    """Drop a leading BOM, the declaration and a simple DOCTYPE."""
    if text.startswith("\ufeff"):
        text = text[1:]
    m = _DECLARATION.match(text)
    if m:
        text = text[m.end():]
    # A DOCTYPE may follow comments, processing instructions and space.
    pos = 0
    while True:
        m = _LEADING_MISC.match(text, pos)
        if not m:
            break
        pos = m.end()
    if text.startswith("<!DOCTYPE", pos):
        m = _SIMPLE_DOCTYPE.match(text, pos)
        if not m:
            raise BadXml("unsupported DOCTYPE (internal subset)")
        text = text[:pos] + text[m.end():]
    return text


def xml_to_obj(text: str) -> dict:
    """Convert one XML document to a JSON-ready dict; raise BadXml if malformed.

    One pass: each element's value is settled when it closes, from its
    attributes, text runs and already settled children.
    """
    if "<" not in text:
        return {}
    body = _strip_prolog(text)
    # A frame per open element: [object, keys grown into arrays, pending text, in CDATA]
    root = [{}, set(), [], False]
    stack = []

    def add(frame, key, value):
        obj = frame[0]
        if key not in obj:
            obj[key] = value
        elif key in frame[1]:
            obj[key].append(value)
        else:
            obj[key] = [obj[key], value]
            frame[1].add(key)

    def flush(frame):
        chunk = "".join(frame[2])
        frame[2] = []
        if frame[3]:
            if chunk:
                add(frame, "content", chunk)
            return
        chunk = chunk.strip(XML_SPACE)
        if chunk:
            if frame is root:
                raise BadXml("text outside the root element")
            add(frame, "content", chunk)

    def start(name, attrs):
        if not stack:  # the wrapper element itself
            stack.append(root)
            return
        parent = stack[-1]
        if parent[2]:
            flush(parent)
        frame = [{}, set(), [], False]
        if attrs:
            for i in range(0, len(attrs), 2):
                add(frame, attrs[i], attrs[i + 1])
        stack.append(frame)

    def end(name):
        frame = stack.pop()
        obj = frame[0]
        if not obj and stack:  # most elements hold one run of text or nothing
            value = "".join(frame[2]).strip(XML_SPACE)
        else:
            if frame[2]:
                flush(frame)
            if not stack:
                return
            value = obj["content"] if len(obj) == 1 and "content" in obj else obj
        parent = stack[-1]
        if name in parent[0]:
            add(parent, name, value)
        else:
            parent[0][name] = value

    def chars(data):
        stack[-1][2].append(data)

    def cdata_start():
        frame = stack[-1]
        if frame[2]:
            flush(frame)
        if frame is root:
            raise BadXml("CDATA outside the root element")
        frame[3] = True

    def cdata_end():
        frame = stack[-1]
        flush(frame)
        frame[3] = False

    def boundary(*_):
        frame = stack[-1]
        if frame[2]:
            flush(frame)

    parser = xml.parsers.expat.ParserCreate()
    parser.ordered_attributes = True
    parser.buffer_text = True
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    parser.StartCdataSectionHandler = cdata_start
    parser.EndCdataSectionHandler = cdata_end
    parser.CommentHandler = boundary
    parser.ProcessingInstructionHandler = boundary
    try:
        parser.Parse("<" + _WRAPPER + ">" + body + "</" + _WRAPPER + ">", True)
    except xml.parsers.expat.ExpatError as exc:
        raise BadXml("malformed XML: " + xml.parsers.expat.ErrorString(exc.code)) from None
    return root[0]


# Made once, not for every message; documents are trees, so there are no cycles to look for.
_ENCODER = json.JSONEncoder(ensure_ascii=False, check_circular=False, separators=(",", ":"))


def dumps(obj) -> str:
    """Compact JSON text, non-ASCII kept as is, for objects nested to any depth."""
    try:
        return _ENCODER.encode(obj)
    except RecursionError:
        return "".join(_deep_json(obj))


def _deep_json(obj):
    """The same text in pieces, printed with a stack of what is still open."""
    quote = json.encoder.encode_basestring
    todo = [(obj, "")]  # a value (or None) and the text after it
    while todo:
        value, after = todo.pop()
        if isinstance(value, dict):
            yield "{"
            todo.append((None, "}" + after))
            items = list(value.items())
            for i in range(len(items) - 1, -1, -1):
                todo.append((items[i][1], "," if i < len(items) - 1 else ""))
                todo.append((None, quote(items[i][0]) + ":"))
        elif isinstance(value, list):
            yield "["
            todo.append((None, "]" + after))
            todo += [(value[i], "," if i < len(value) - 1 else "") for i in range(len(value) - 1, -1, -1)]
        else:
            yield (quote(value) if value is not None else "") + after


def convert(text, trace_id=None):
    """(json, error) for one value; (None, None) for a null value.

    A ``trace_id`` is set as top-level ``traceId``, replacing a root of that name.
    """
    if text is None:
        return None, None
    try:
        obj = xml_to_obj(text)
    except BadXml as exc:
        return None, str(exc)
    if trace_id is not None:
        obj["traceId"] = trace_id
    return dumps(obj), None


def elements(text):
    """(elements, error): every element as a flat record, in document order.

    Each record is (id, parent, name, attrs, text, children, kids): ids
    number elements from 1 in document order (so element ``i`` sits at
    position ``i`` of the list), ``parent`` is 0 for a root, ``attrs`` a list
    of (name, value) pairs, ``text`` all character data directly inside the
    element (untrimmed), ``children`` the number of child elements and
    ``kids`` their (name, id) pairs in order.  A document is accepted or
    rejected exactly as :func:`convert` does.
    """
    if text is None:
        return None, None
    if "<" not in text:
        return [], None
    out = []  # [id, parent, name, attrs, text chunks, children, kids]
    stack = []

    def start(name, attrs):
        if not stack:  # the wrapper element itself
            stack.append(0)
            return
        parent = stack[-1]
        nid = len(out) + 1
        if parent:
            rec = out[parent - 1]
            rec[5] += 1
            rec[6].append((name, nid))
        out.append([nid, parent, name, [(attrs[i], attrs[i + 1]) for i in range(0, len(attrs), 2)], [], 0, []])
        stack.append(nid)

    def end(name):
        stack.pop()

    def chars(data):
        top = stack[-1]
        if top:
            out[top - 1][4].append(data)
        elif not in_cdata[0] and data.strip(XML_SPACE):
            raise BadXml("text outside the root element")

    in_cdata = [False]

    def cdata_start():
        if stack[-1] == 0:
            raise BadXml("CDATA outside the root element")
        in_cdata[0] = True

    def cdata_end():
        in_cdata[0] = False

    try:
        body = _strip_prolog(text)
        parser = xml.parsers.expat.ParserCreate()
        parser.ordered_attributes = True
        parser.buffer_text = True
        parser.StartElementHandler = start
        parser.EndElementHandler = end
        parser.CharacterDataHandler = chars
        parser.StartCdataSectionHandler = cdata_start
        parser.EndCdataSectionHandler = cdata_end
        try:
            parser.Parse("<" + _WRAPPER + ">" + body + "</" + _WRAPPER + ">", True)
        except xml.parsers.expat.ExpatError as exc:
            raise BadXml("malformed XML: " + xml.parsers.expat.ErrorString(exc.code)) from None
    except BadXml as exc:
        return None, str(exc)
    for rec in out:
        rec[4] = "".join(rec[4])
    return [tuple(rec) for rec in out], None


def shape_facts(text):
    """Distinct (path, holds_array, holds_object) facts of one document's JSON form."""
    if text is None:
        return None
    try:
        obj = xml_to_obj(text)
    except BadXml:
        return None
    facts: dict = {}
    todo = [(obj, None)]
    while todo:
        value, path = todo.pop()
        if isinstance(value, dict):
            for key, child in value.items():
                p = key if path is None else path + "/" + key
                arr, ob = facts.get(p, (False, False))
                if isinstance(child, list):
                    arr = True
                    for item in child:
                        if isinstance(item, dict):
                            ob = True
                elif isinstance(child, dict):
                    ob = True
                facts[p] = (arr, ob)
                todo.append((child, p))
        elif isinstance(value, list):
            todo += [(item, path) for item in value]
    return [(p, a, o) for p, (a, o) in facts.items()]
