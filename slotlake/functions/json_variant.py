"""Parse JSON once into a ``VARIANT``, so that any path can be extracted without reparsing.

A variant cannot hold duplicate keys and reformats some numbers. The few inputs this would alter are
not parsed here; :mod:`slotlake.functions.json_text` parses any input losslessly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Generated randomly at startup, so it cannot collide with input data.
_END_SENTINEL = uuid.uuid4().hex

# Match numbers that a variant would reformat (trailing decimal zero, exponent, -0 or very long),
# and strings that start with a brace, which look like objects once unquoted.
_NON_CANONICAL_NUMBER = (
    r"(?:-?+\d++(?:\.\d++(?<=0)|(?:\.\d++)?+[eE][-+]?+\d++)|-0|-?+[\d.]{19,}+)"
)
_UNUSUAL = rf'[:,\[]\s*+(?:{_NON_CANONICAL_NUMBER}\s*+[,\]}}]|"(?:\{{|\\u007[bB]))'


def parse(text: Column) -> Column:
    """Parse ``text`` into a variant, or return null for unsupported input.

    This is the only expensive step; the other functions reuse its result. Spark ignores trailing
    content after the first value, so the text is wrapped in an array with a sentinel, and
    :func:`is_parsed` checks that the sentinel is the second element.
    """
    is_supported = text.rlike(r"\A\s*[\[{]") & ~text.rlike(_UNUSUAL)
    return F.when(
        is_supported,
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))),
    )


def is_parsed(parsed: Column) -> Column:
    """Return whether the text was a single supported array or object with no trailing content."""
    return F.try_variant_get(parsed, "$[1]", "string").eqNullSafe(_END_SENTINEL)


def part(parsed: Column, path: str, kind: str) -> Column:
    """Extract the value at ``path`` (e.g. ``.name``, or empty for the root) as SQL type ``kind``.

    Returns null if the value is missing or cannot be cast. When cast to ``string``, JSON strings
    are unquoted and other values are serialised as JSON with sorted keys.
    """
    return F.try_variant_get(parsed, f"$[0]{path}", kind)


def filter_objects(elements: Column) -> Column:
    """Keep only the JSON objects in an ``array<string>`` returned by :func:`part`."""
    return F.filter(elements, lambda element: element.startswith("{"))
