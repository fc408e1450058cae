"""Identifier formats of the three systems and a whole-value check for each."""

from __future__ import annotations

from pyspark.sql import Column

# Whole-value patterns, case-sensitive: register number (GSN), WIAG person ID, graph item ID.
PATTERNS = {
    "gsn": "[0-9]{3}-[0-9]{5}-[0-9]{3}",
    "wiag": "[A-Za-z]+-Pers-[A-Za-z]+-[0-9]+-[0-9]{3}",
    "qid": "Q[0-9]+",
}


def well_formed(c: Column, kind: str) -> Column:
    """True when the whole value matches the kind's pattern ('' and surrounding blanks do not).

    ``\\z`` anchors at the very end, so a trailing line break is not forgiven as ``$`` would."""
    return c.rlike("^(?:" + PATTERNS[kind] + ")\\z")
