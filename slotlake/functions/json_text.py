"""Strict parsing of JSON text whose schema is not known in advance.

Fields and elements are returned as strings: JSON strings unquoted, other values as compact JSON.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT_SCHEMA = "map<string,string>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_BRACKET_IN_STRING = r'"(?:[\[{]|\\u00[57][bB])'

# The sentinel value is generated randomly at startup, so it cannot collide with input data.
_END_NAME = "end of text"
_END_VALUE = uuid.uuid4().hex
_END_SENTINEL = f'{{"{_END_NAME}":"{_END_VALUE}"}}'


@dataclass(frozen=True)
class StrictJsonParser:
    """Parser for strings that must contain exactly one valid JSON value of ``value_type``.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with a sentinel, and is valid only if the sentinel parses as the second element.
    """

    value_type: str = "string"

    @classmethod
    def object_with(cls, field_names: Iterable[str]) -> StrictJsonParser:
        """Create a parser for JSON objects that reads only the given fields."""
        escaped_names = (name.replace("`", "``") for name in (*field_names, _END_NAME))
        return cls(
            f"struct<{', '.join(f'`{name}`: string' for name in escaped_names)}>"
        )

    def parse(self, text: Column) -> Column:
        """Parse ``text``. This is the only expensive step; the other methods reuse its result."""
        wrapped = F.concat(F.lit("["), text, F.lit(f",{_END_SENTINEL}]"))
        return F.from_json(wrapped, f"array<{self.value_type}>", _STRICT_JSON_OPTIONS)

    def is_valid(self, parsed: Column) -> Column:
        """Return whether the text was a single ``value_type`` value with no trailing content."""
        second = F.get(parsed, 1)
        is_sentinel = (
            second == _END_SENTINEL
            if self.value_type == "string"
            else second[_END_NAME] == _END_VALUE
        )
        return is_sentinel.eqNullSafe(True)

    def value(self, parsed: Column) -> Column:
        """Return the parsed value, or null if the text was invalid."""
        first = F.get(parsed, 0)
        payload = (
            first.dropFields(f"`{_END_NAME}`")
            if self.value_type.startswith("struct")
            else first
        )
        return F.when(self.is_valid(parsed), payload)


def members(text: Column) -> Column:
    """Parse a JSON object into a map, preserving field order. Other values yield null."""
    return F.from_json(text, OBJECT_SCHEMA, _STRICT_JSON_OPTIONS)


def elements(text: Column) -> Column:
    """Parse a JSON array into an array of strings. Other values yield null."""
    return F.from_json(text, "array<string>", _STRICT_JSON_OPTIONS)


def mask_string_brackets(text: Column) -> Column:
    """Mask the leading bracket of any JSON string, leaving the structure unchanged.

    Once unquoted, a string that contains JSON looks like an array or object. After masking, the
    first character of a field or element reliably identifies real arrays and objects.
    """
    return F.regexp_replace(text, _BRACKET_IN_STRING, '" ')


def is_array_field(text: Column, name: str, field_value: Column) -> Column:
    """Return whether ``field_value``, read from object ``text``, is an array and not a string."""
    masked = F.when(
        text.rlike(_BRACKET_IN_STRING), members(mask_string_brackets(text))[name]
    ).otherwise(field_value)
    return F.when(field_value.startswith("["), masked.startswith("["))


def extract_object_elements(text: Column) -> Column:
    """Return the elements of a JSON array that are objects, preserving order."""
    return F.array_compact(
        F.zip_with(
            elements(text),
            elements(mask_string_brackets(text)),
            lambda element, masked: F.when(masked.startswith("{"), element),
        )
    )


def unescape_emoji(text: Column) -> Column:
    """Unescape the emoji that Spark escapes inside array-valued fields."""
    has_escapes = text.like(r"[%\\uD%")
    return F.coalesce(F.when(has_escapes, F.to_json(F.try_parse_json(text))), text)


def merge_objects(base: Column, overrides: Column) -> Column:
    """Merge two compact JSON objects. ``overrides`` must not be empty.

    The strings are concatenated, so every value keeps its type. A key present in both objects is
    written twice, and parsers use the last value.
    """
    head = F.left(base, F.length(base) - 1)
    tail = F.substr(overrides, F.lit(2))
    return F.when(base == "{}", overrides).otherwise(F.concat(head, F.lit(","), tail))
