"""Structural XML comparison for tests: white space between tags and the
order of differently named siblings do not matter."""

from __future__ import annotations

import xml.etree.ElementTree as ET


def _canon(el):
    groups = {}
    for child in el:
        groups.setdefault(child.tag, []).append(_canon(child))
    text = "".join(t.strip() for t in [el.text or ""] + [c.tail or "" for c in el])
    return (el.tag, tuple(sorted(groups.items())), text)


def canon(fragment):
    """Canonical form of an XML fragment (several roots allowed)."""
    if fragment is None:
        return None
    return _canon(ET.fromstring("<fragment>" + fragment + "</fragment>"))
