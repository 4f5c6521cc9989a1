"""Decoding message bytes and JSON payloads with native Spark expressions.

Topic messages carry binary keys and values.  ``utf8_text`` reads them as UTF-8
and replaces invalid byte sequences with U+FFFD, so the text is always valid.

JSON payloads are read the way a topic consumer that wraps each value in
``[ ]`` sees them: a value holding two objects separated by a comma yields two
elements, an empty or blank value yields none, and a value that is already an
array nests one level deeper and therefore yields no object.  Parsing uses
Spark's strict JSON parser (``try_parse_json`` into a VARIANT), so invalid JSON
-- single quotes, a leading byte-order mark, trailing junk, truncated text --
yields no elements instead of a partial row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c: str | Column) -> Column:
    """Binary (or string) column as valid UTF-8 text; invalid sequences become U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def is_utf8_text(c: str | Column) -> Column:
    """True when the bytes of ``c`` are valid UTF-8; null for a null value."""
    return F.is_valid_utf8(_col(c).cast("string"))


def payload_elements(value: str | Column) -> Column:
    """ARRAY<VARIANT> of the elements of ``[value]``, or null when it is not valid JSON.

    Null values, values that are not valid UTF-8 and values whose bracketed text
    does not parse give null; an empty or blank value gives an empty array.
    """
    v = _col(value)
    text = v.cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    parsed = F.try_parse_json(wrapped)
    return F.when(F.is_valid_utf8(text), F.try_variant_get(parsed, "$", "array<variant>"))


def is_object(element: str | Column) -> Column:
    """True when a VARIANT element is a JSON object."""
    return F.coalesce(F.schema_of_variant(_col(element)).startswith("OBJECT"), F.lit(False))


def _field(element: str | Column, name: str) -> Column:
    """Field ``name`` as a VARIANT; names with quotes, dots or brackets are taken literally."""
    if "'" not in name:
        return F.try_variant_get(_col(element), f"$['{name}']", "variant")
    return F.try_variant_get(_col(element), "$", "map<string,variant>")[name]


def element_field(element: str | Column, name: str, data_type: str) -> Column:
    """Field ``name`` of a VARIANT object cast to ``data_type``; null when missing or not castable."""
    return F.try_variant_get(_field(element, name), "$", data_type)


def element_id(element: str | Column, name: str = "Id") -> Column:
    """A 64-bit integer id from a JSON field holding an integer or quoted digits.

    Any other value -- a fraction, a word, an out-of-range number -- gives null.
    """
    text = F.try_variant_get(_field(element, name), "$", "string")
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))
