"""JSON column functions, built only from Spark's own expressions.

Every function here is a built-in Spark expression that runs in the JVM:
``try_parse_json`` gives a variant (and rejects duplicate keys, unquoted
keys and single quotes), ``try_variant_get`` and ``schema_of_variant`` read
top-level members strictly by JSON type, and ``to_xml`` writes XML.  Checks
that ``to_xml`` would otherwise abort a whole job on (keys that are not XML
names, control characters, arrays directly inside arrays) run first as
regular expressions over the variant's normalised compact JSON text.
Spark's XML writer rejects a key with an unbound namespace prefix, so the ":"
of such keys is replaced while the XML is written.

Spark reads and writes JSON with a stack frame a level.  Objects deeper than
``MOST_LEVELS`` are therefore never parsed here; ``deepjson`` reads them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from relayform.functions.deepjson import MALFORMED
from relayform.functions.names import XML_NAME_JAVA, is_blank, is_xml_name

# A JSON value that is an object starts with "{" after JSON white space.
_OBJECT_START = r"^[ \t\r\n]*\{"

# One JSON string token in compact JSON (unrolled loop: no deep regex recursion).
_STRING_TOKEN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'

# An escape for a character XML 1.0 cannot hold (C0 controls but tab, LF, CR;
# U+FFFE, U+FFFF), preceded by an even run of backslashes.
_BAD_CHAR_ESCAPE = (
    r"(?<!\\)(?:\\\\)*+\\(?:u00(?:0[0-8bBcCeEfF]|1[0-9a-fA-F])|[uU][fF]{3}[eEfF]|b|f)"
)
_BAD_CHAR = r"[\x{FFFE}\x{FFFF}]"

# Compact JSON whose keys are all XML names, read from token to token without backtracking.
_KEYS_ARE_NAMES = r'\A(?:[^"]++|"' + XML_NAME_JAVA[2:-2] + r'+":|' + _STRING_TOKEN + r"(?!:))*+\z"

# A ":" inside a key of compact JSON whose keys are all XML names, after what precedes it in the key.
# Only a string's first quote follows "{" or ","; a further colon continues where the last match ended.
_KEY_COLON = r'((?:[{,]"|\G)[^":\\]*+):(?=[^"\\]*+":)'

#: Objects nested deeper are left to ``deepjson``: from about 900 levels Spark runs out of stack.
MOST_LEVELS = 400
#: Every text that Spark's parser refuses for its limits has more characters.
_SHORTEST_BEYOND = 2 * MOST_LEVELS

# The marker that stands in as to_xml's attribute prefix: no key that passes
# the XML name check can start with it, so no key becomes an attribute.
_NO_ATTRIBUTE = "\ue000"

_ROW = "r"
_FIELD = "w"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_deep(c: Column) -> Column:
    """Whether JSON is nested deeper than ``MOST_LEVELS``; only texts with as many brackets are walked."""
    opened = F.octet_length(c) - F.octet_length(F.replace(F.replace(c, F.lit("{"), F.lit("")), F.lit("["), F.lit("")))
    brackets = F.regexp_replace(F.regexp_replace(c, _STRING_TOKEN, ""), r"[^\[\]{}]++", "")
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))

    def step(level: Column, bracket: Column) -> Column:
        now = level["now"] + F.when(bracket.isin("{", "["), 1).otherwise(-1)
        return F.struct(now.alias("now"), F.greatest(level["most"], now).alias("most"))

    walked = F.aggregate(F.split(brackets, ""), start, step, lambda level: level["most"])
    return F.when((F.octet_length(c) > MOST_LEVELS) & (opened > MOST_LEVELS), walked > MOST_LEVELS).otherwise(False)


def beyond_parser(col: Column | str, obj: Column) -> Column:
    """The text, where :func:`parse_object` gave no object but a limit may be the cause; else null."""
    c = _col(col)
    return F.when(obj.isNull() & (F.length(c) > _SHORTEST_BEYOND) & c.rlike(_OBJECT_START), c)


def parse_object(col: Column | str) -> Column:
    """Variant of a well-formed JSON object without duplicate keys, else null.

    Spark's parser stops after the first value.  So the text is parsed as the first of
    two items, the second being a mark no message can know: text after the object
    breaks that list.  Objects beyond the parser's limits give null too.
    """
    c = _col(col)
    mark = uuid.uuid4().hex
    pair = F.try_parse_json(F.when(c.rlike(_OBJECT_START) & ~_is_deep(c), F.concat(F.lit("["), c, F.lit(f',"{mark}"]'))))
    whole = lambda p: F.when(F.try_variant_get(p, "$[1]", "string") == mark, F.try_variant_get(p, "$[0]", "variant"))
    return F.transform(F.array(pair), whole)[0]


def _path(name: str) -> str:
    if "'" not in name:
        return "$['" + name + "']"
    if '"' not in name:
        return '$["' + name + '"]'
    raise ValueError(f"field name cannot hold both quote kinds: {name!r}")


def member(obj: Column, name: str) -> Column:
    """The top-level member ``name`` of a variant object, as a variant (null if absent)."""
    return F.try_variant_get(obj, _path(name), "variant")


def json_type(v: Column) -> Column:
    """Spark's type name of a variant value: STRING, BIGINT, DOUBLE, OBJECT<...>, VOID (null)..."""
    return F.schema_of_variant(v)


def string_member(obj: Column, name: str) -> Column:
    """Top-level member ``name`` when it is a JSON string (unescaped), else null."""
    m = member(obj, name)
    return F.when(json_type(m) == "STRING", F.try_variant_get(m, "$", "string"))


def with_top_field(obj: Column, name: str, value: Column) -> Column:
    """JSON text of variant object ``obj`` with top-level ``name`` set to string ``value``.

    An existing member of that name is replaced; a null ``value`` removes it.
    """
    members = F.try_variant_get(obj, "$", "map<string,variant>")
    kept = F.map_filter(members, lambda k, _: k != F.lit(name))
    added = F.when(value.isNotNull(), F.create_map(F.lit(name), value.cast("variant"))).otherwise(
        F.create_map().cast("map<string,variant>")
    )
    return F.to_json(F.map_concat(kept, added))


def xml_unsafe_reason(norm: Column) -> Column:
    """Why a normalised JSON object cannot become XML; null when it can."""
    no_strings = F.regexp_replace(norm, _STRING_TOKEN, '""')
    return (
        F.when((norm.contains("\\") & norm.rlike(_BAD_CHAR_ESCAPE)) | norm.rlike(_BAD_CHAR), F.lit("control character not allowed in XML"))
        .when(no_strings.rlike(r"\[\[|,\["), F.lit("array directly inside an array"))
        .when(~norm.rlike(_KEYS_ARE_NAMES), F.lit("key is not an XML name"))
    )


def check_outer_node(outer_node):
    """Settle the outer element once, when the plan is built.

    Returns None when JSON is written without an outer element (absent,
    empty or blank name) and the name itself otherwise; raises ValueError
    for a name that is not a valid XML name, before any record is read.
    """
    if is_blank(outer_node):
        return None
    if not is_xml_name(outer_node):
        raise ValueError(f"outer node {outer_node!r} is not a valid XML element name")
    return outer_node


def in_outer(xml: Column, outer: str | None) -> Column:
    """XML text inside the outer element, if there is one."""
    return xml if outer is None else F.concat(F.lit(f"<{outer}>"), xml, F.lit(f"</{outer}>"))


def write_xml(obj: Column, norm: Column, outer: str | None = None) -> Column:
    """XML text of a variant object already checked by :func:`xml_unsafe_reason`.

    ``norm`` is its compact JSON text.
    """
    colon = "x" + uuid.uuid4().hex  # stands for ":" in keys; no message can hold it
    unprefixed = F.try_parse_json(F.regexp_replace(norm, _KEY_COLON, "$1" + colon))
    obj = F.when(norm.rlike(_KEY_COLON), unprefixed).otherwise(obj)
    written = F.to_xml(
        F.struct(obj.alias(_FIELD)),
        {
            "rowTag": _ROW,
            "indent": "",
            "valueTag": "content",
            "nullValue": "null",
            "attributePrefix": _NO_ATTRIBUTE,
        },
    )
    inner = F.regexp_replace(written, r"\A<r><w/></r>\s*\z|\A<r><w>|</w></r>\s*\z", "")
    inner = F.replace(inner, F.lit(colon), F.lit(":"))
    return in_outer(inner, outer)
