"""Reading decimal numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional fraction, optional exponent, nothing else.
DECIMAL_TEXT = r"\A[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
# Base-10 integer, leading zeros allowed.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"

_SPACE_EDGES = r"\A[ \t\r\n]+|[ \t\r\n]+\z"


def trim_space(c: Column) -> Column:
    """Trim XML/JSON white space (space, tab, CR, LF) from both ends."""
    return F.regexp_replace(c, _SPACE_EDGES, "")


def decimal_to_double(text: Column) -> Column:
    """The trimmed text as a double when it is a plain decimal number, else null."""
    t = trim_space(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def integer_to_int(text: Column) -> Column:
    """The trimmed text as an int when it is a base-10 integer that fits, else null."""
    t = trim_space(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def bit_at(bits: Column, place: Column) -> Column:
    """The bit at ``place`` of a bitmap."""
    byte = F.conv(F.hex(F.substring(bits, F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.call_function("shiftright", byte, (place % 8).cast("int")).bitwiseAND(F.lit(1))
