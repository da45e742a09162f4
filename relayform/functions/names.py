"""XML element names.

The character classes are those of the XML 1.0 (fifth edition) ``Name``
production: NameStartChar, and NameChar, which adds "-", ".", digits,
U+00B7, U+0300-U+036F and U+203F-U+2040.
"""

from __future__ import annotations

import re

# NameStartChar ranges of XML 1.0, as (first, last) code points.
NAME_START_RANGES = [
    (0x3A, 0x3A), (0x41, 0x5A), (0x5F, 0x5F), (0x61, 0x7A),
    (0xC0, 0xD6), (0xD8, 0xF6), (0xF8, 0x2FF), (0x370, 0x37D),
    (0x37F, 0x1FFF), (0x200C, 0x200D), (0x2070, 0x218F), (0x2C00, 0x2FEF),
    (0x3001, 0xD7FF), (0xF900, 0xFDCF), (0xFDF0, 0xFFFD), (0x10000, 0xEFFFF),
]
# Extra NameChar ranges of XML 1.0, allowed after the first character.
NAME_EXTRA_RANGES = [
    (0x2D, 0x2E), (0x30, 0x39), (0xB7, 0xB7), (0x300, 0x36F), (0x203F, 0x2040),
]


def _java_class(ranges) -> str:
    parts = []
    for lo, hi in ranges:
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "".join(parts)


def _python_class(ranges) -> str:
    parts = []
    for lo, hi in ranges:
        parts.append(re.escape(chr(lo)) if lo == hi else f"{re.escape(chr(lo))}-{re.escape(chr(hi))}")
    return "".join(parts)


# Java regex (for Spark's rlike) matching a whole XML name.
XML_NAME_JAVA = (
    f"\\A[{_java_class(NAME_START_RANGES)}]"
    f"[{_java_class(NAME_START_RANGES + NAME_EXTRA_RANGES)}]*\\z"
)

# RE2 (DuckDB) pattern for a whole XML name, used with a full-match function.
XML_NAME_RE2 = (
    f"[{_java_class(NAME_START_RANGES)}]"
    f"[{_java_class(NAME_START_RANGES + NAME_EXTRA_RANGES)}]*"
)

_XML_NAME_PY = re.compile(
    f"[{_python_class(NAME_START_RANGES)}]"
    f"[{_python_class(NAME_START_RANGES + NAME_EXTRA_RANGES)}]*"
)


# White space around an element name in settings: every character up to U+0020.
_BLANK = "".join(chr(i) for i in range(0x21))


def is_blank(text) -> bool:
    """True when ``text`` names no element: null, empty or only white space."""
    return text is None or text.strip(_BLANK) == ""


def is_xml_name(name) -> bool:
    """True when ``name``, untrimmed, is a valid XML element name."""
    return isinstance(name, str) and _XML_NAME_PY.fullmatch(name) is not None
