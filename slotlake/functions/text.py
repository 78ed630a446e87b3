"""Helpers for trimming, splitting and parsing numbers from scraped text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property. Spark's trim removes only plain spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def null_unless_matches(text: Column, pattern: str) -> Column:
    """Return ``text`` if it fully matches ``pattern``, otherwise null."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def pieces(text: Column, separator: str) -> Column:
    """Split ``text`` on a literal separator, keeping empty parts."""
    return F.split(text, re.escape(separator))


def get_split_part(text: Column, separator: str, index: int) -> Column:
    """Split ``text`` and return the part at zero-based ``index``; empty if it is out of range."""
    return F.split_part(text, F.lit(separator), F.lit(index + 1))


def parse_int(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer. Anything else yields null."""
    return null_unless_matches(text, "[+-]?[0-9]+").try_cast("int")


def parse_int_part(text: Column, separator: str, index: int) -> Column:
    """Split ``text`` and parse the trimmed part at ``index`` as an integer."""
    return parse_int(trim_whitespace(get_split_part(text, separator, index)))


def extract_first_number(text: Column) -> Column:
    """Extract the first one or two consecutive digits in ``text`` as an integer."""
    return F.regexp_substr(text, F.lit("[0-9]{1,2}")).cast("int")
