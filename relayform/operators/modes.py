"""Converter job settings: which conversion a mode name selects.

Ignoring case but not white space, a mode starting with ``xml`` selects
XML to JSON; one starting with ``json`` selects JSON to XML, wrapped in
the outer node when that has a character other than white space; anything
else, empty and misspelt names included, selects the envelope conversion.
A null mode means the default ``xmlToJson``.  The choice is made once,
when a job's plan is built.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayform.functions.names import XML_NAME_JAVA, is_blank, is_xml_name
from relayform.operators import convert as C

DEFAULT_MODE = "xmlToJson"
XML_TO_JSON = "xml_to_json"
JSON_TO_XML = "json_to_xml"
JSON_TO_XML_WRAPPED = "json_to_xml_wrapped"
ENVELOPE_TO_JSON = "envelope_to_json"


@dataclass(frozen=True)
class Resolved:
    converter: str
    outer_node: str | None
    outer_node_valid: bool | None


def resolve(mode: str | None, outer_node: str | None) -> Resolved:
    """The conversion a mode name and outer node select."""
    name = (DEFAULT_MODE if mode is None else mode).lower()
    if name.startswith("xml"):
        return Resolved(XML_TO_JSON, None, None)
    if name.startswith("json"):
        if is_blank(outer_node):
            return Resolved(JSON_TO_XML, None, None)
        return Resolved(JSON_TO_XML_WRAPPED, outer_node, is_xml_name(outer_node))
    return Resolved(ENVELOPE_TO_JSON, None, None)


def is_fallback(mode: str | None) -> bool:
    """True when a mode selects the envelope conversion only because nothing else matched.

    Names starting with ``mq`` or ``active`` (ignoring case) ask for it on
    purpose; anything else reaching it is most likely misspelt.
    """
    name = (DEFAULT_MODE if mode is None else mode).lower()
    if name.startswith(("xml", "json", "mq", "active")):
        return False
    return True


def conversion_for(resolved: Resolved) -> C.Conversion:
    """The conversion stage for a resolved job; raises for an invalid outer node."""
    if resolved.converter == XML_TO_JSON:
        return C.xml_to_json()
    if resolved.converter == JSON_TO_XML:
        return C.json_to_xml(any_depth=True)
    if resolved.converter == JSON_TO_XML_WRAPPED:
        return C.json_to_xml(resolved.outer_node, any_depth=True)
    return C.envelope_to_json()


def resolve_modes(jobs: DataFrame) -> DataFrame:
    """Per converter job: its converter, effective outer node and whether that is a valid name."""
    name = F.lower(F.coalesce(F.col("mode"), F.lit(DEFAULT_MODE)))
    blank = F.coalesce(F.regexp_replace(F.col("xml_outer_node"), r"[\x00-\x20]", "") == "", F.lit(True))
    converter = (
        F.when(name.startswith("xml"), F.lit(XML_TO_JSON))
        .when(name.startswith("json") & blank, F.lit(JSON_TO_XML))
        .when(name.startswith("json"), F.lit(JSON_TO_XML_WRAPPED))
        .otherwise(F.lit(ENVELOPE_TO_JSON))
    )
    wrapped = converter == F.lit(JSON_TO_XML_WRAPPED)
    return jobs.select(
        "job_name",
        "mode",
        converter.alias("converter"),
        F.when(wrapped, F.col("xml_outer_node")).alias("outer_node"),
        F.when(wrapped, F.col("xml_outer_node").rlike(XML_NAME_JAVA)).alias("outer_node_valid"),
    )
