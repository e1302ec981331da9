"""Decoding and validating raw payloads."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's JSON reader is lenient by default; these options enforce RFC 8259.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_INEXACT_NUMBER = r"-?\d+(?=[.eE])(?:\.\d+)?(?:[eE][+-]?\d+)?"
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# The well-formed UTF-8 sequences of two to four bytes (RFC 3629, section 4).
_MULTIBYTE = "|".join(
    [
        r"[\xC2-\xDF][\x80-\xBF]",
        r"\xE0[\xA0-\xBF][\x80-\xBF]",
        r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
        r"\xED[\x80-\x9F][\x80-\xBF]",
        r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
        r"[\xF1-\xF3][\x80-\xBF]{3}",
        r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
    ]
)


def decode_utf8(payload: Column) -> Column:
    """Decode a binary payload as UTF-8, dropping invalid bytes.

    Replacing invalid bytes with U+FFFD and then removing it would also remove any U+FFFD the producer
    actually sent, so malformed values are decoded as Latin-1 and filtered byte by byte.
    """
    text = payload.cast("string")
    valid_bytes = F.regexp_replace(
        F.decode(payload, "ISO-8859-1"), rf"({_MULTIBYTE})|[\x80-\xFF]", "$1"
    )
    return F.when(F.is_valid_utf8(text), text).otherwise(
        F.encode(valid_bytes, "ISO-8859-1").cast("string")
    )


def strip_whitespace(text: Column) -> Column:
    """Strip all leading and trailing whitespace; ``trim`` alone removes only spaces."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one strict JSON value (object, array or scalar).

    Spark's parsers ignore anything after the first value. To reject trailing content, the text must
    parse both as an object member and as the only element of an array.
    """
    as_member = F.from_json(
        F.concat(F.lit('{"value":'), text, F.lit(',"end":1}')), "end int", STRICT_JSON
    )
    array_length = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    return array_length.eqNullSafe(1) & as_member["end"].eqNullSafe(1)


def defect(text: Column) -> Column:
    """Return the rejection reason for a stripped payload (``blank`` or ``malformed``), or null if it is valid."""
    return F.when(text.isNull() | (text == ""), "blank").when(
        ~is_json(text), "malformed"
    )


def quote_json_numbers(text: Column, field_names: Iterable[str]) -> Column:
    """Quote numbers with a fraction or exponent in the given fields; null if no JSON field has such a number.

    Spark would otherwise parse them as doubles, turning ``1.50`` into ``1.5`` or losing precision.
    """
    quoted = F.regexp_replace(
        text, rf'("(?:{"|".join(field_names)})"\s*:\s*)({_INEXACT_NUMBER})', '$1"$2"'
    )
    return F.when(text.rlike(rf'"\s*:\s*{_INEXACT_NUMBER}'), quoted)


def extract_text_field(text: Column, field_name: str) -> Column:
    """Extract a top-level JSON field as a string, using the last value if the key is duplicated."""
    return F.from_json(text, f"`{field_name}` string", STRICT_JSON)[field_name]


def extract_id_field(text: Column, field_name: str) -> Column:
    """Extract a field like `extract_text_field`, preserving numbers exactly as written."""
    return extract_text_field(
        F.coalesce(quote_json_numbers(text, [field_name]), text), field_name
    )
