"""Schemaless JSON as Spark variants: strict parsing, typed access, canonical serialization and updates.

Canonical JSON has no whitespace, keys sorted at every depth, plain decimals without trailing zeros
and only the required escapes. Scientific notation is expanded, so ``1e2`` becomes ``100``. Only numbers
with an exponent below -99 or above 99 keep their original notation.

Duplicate keys require the setting applied by :func:`echopost.session.configure`.
"""

import json
import re
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    create_map,
    from_json,
    is_valid_utf8,
    is_variant_null,
    length,
    lit,
    map_concat,
    map_filter,
    octet_length,
    overlay,
    parse_json,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    schema_of_variant,
    sha2,
    to_json,
    to_variant_object,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    unhex,
    when,
)

# A JSON string token. Possessive quantifiers prevent a regex stack overflow on long strings.
STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'

# Spark's parser ignores anything after the first value. That is intended for objects and arrays, but a
# scalar must span the whole input, or "404 not found" would parse as a number.
_JSON_ROOT = (
    r"\A[ \t\r\n]*+(?:[\[{]|(?:"
    + STRING_TOKEN
    + r"|-?[\d.eE+-]++|true|false|null)[ \t\r\n]*+\z)"
)

# Losslessly tokenizes any text into strings, unquoted values and the delimiters between them.
_JSON_TOKEN = STRING_TOKEN + r'?|[-+.\w]++|[^-+.\w"]++'

_OBJECT_MAP_TYPE = "map<string,variant>"

# Spark's default parser is limited to this many nesting levels or digits. The configurable parser is slower,
# and its depth is bounded by the stack size.
_DEFAULT_PARSER_LIMIT = 1000
MAX_DEPTH = 2500
_STRICT_PARSER_OPTIONS = {
    "maxNestingDepth": MAX_DEPTH,
    "allowSingleQuotes": False,
    "allowNonNumericNumbers": False,
}

# Variants cannot represent lone surrogates or some numbers. These are encoded as text with random sentinels
# that no payload can predict: a number as a single-string array, and a surrogate as its hex digits.
_OPEN, _CLOSE, _ESCAPE = (f"\ud7ff{uuid.uuid4().hex}" for _ in range(3))
_DECIMAL = r"(-?)(0|[1-9]\d*+)(?:\.(\d++))?+"
_INEXACT_NUMBER = (
    r"\A(?=-?(?:\.?\d){39}|[-.\d]++[eE])" + _DECIMAL + r"(?:[eE][-+]?\d++)?+\z"
)
_LONE_SURROGATE = (
    r"(?!\\u[dD][89abAB]..\\u[dD][c-fC-F])\\u([dD][89a-fA-F]\p{XDigit}{2})"
)
_MAYBE_INEXACT = r"[:,\[][ \t\r\n]*+-?\d(?:[\d.]{38}|[\d.]*+[eE])"

# Expanding a longer exponent could multiply the payload size.
_SHORT_EXPONENT = r"\A" + _DECIMAL + r"(?:[eE]([-+]?0*\d{1,2}))?\z"
_ZEROS = "0" * 99


def parse_json_pointer(pointer: str) -> list[str]:
    """Split a JSON pointer (RFC 6901) into unescaped member names."""
    if not pointer.startswith("/") or re.search(r"~(?![01])", pointer):
        raise ValueError(f"not a JSON pointer to a member: {pointer!r}")
    return [
        segment.replace("~1", "/").replace("~0", "~")
        for segment in pointer.split("/")[1:]
    ]


def parse(raw: Column, faithful: bool = True) -> Column:
    """Parse bytes or text into a variant, returning null unless the input is valid UTF-8 and strict JSON.

    Also returns null if the input exceeds the parser's limits: ``MAX_DEPTH`` levels or 50,000 characters per key.

    Args:
        faithful: Whether every value must round-trip losslessly through :func:`to_canonical_json`. If false,
            a number may be rounded to the nearest double and a lone surrogate may become a question mark.
            Disabling this saves a scan of the text and does not affect validation.
    """
    text = raw.cast("string")
    looks_like_json = is_valid_utf8(text) & (
        text.startswith("{") | text.rlike(_JSON_ROOT)
    )
    escaped = when(_may_need_escaping(text), _escape_lossy_values(text)).otherwise(text)
    large_input_fallback = when(
        octet_length(text) > _DEFAULT_PARSER_LIMIT,
        from_json(escaped, "variant", _STRICT_PARSER_OPTIONS),
    )
    return when(
        looks_like_json,
        coalesce(try_parse_json(escaped if faithful else text), large_input_fallback),
    )


def to_canonical_json(document: Column) -> Column:
    """Serialize a variant to canonical JSON, so that equivalent values produce identical text."""
    text = to_json(document)
    for sentinel, replacement in (
        (f'["{_OPEN}', ""),
        (f'{_CLOSE}"]', ""),
        (_ESCAPE, "\\u"),
    ):
        text = replace(text, lit(sentinel), lit(replacement))
    return text


def with_canonical_json(
    df: DataFrame, raw_col: str, document_col: str, output_col: str
) -> DataFrame:
    """Reparse documents that may have been parsed lossily, and add a :func:`to_canonical_json` column.

    This is a third cheaper than parsing losslessly up front, because most texts need no scan. A value that a
    variant cannot represent serializes shorter than its input, and a non-canonical double is detected by its format.
    """
    raw_text = col(raw_col).cast("string")
    json_text = col(output_col)
    needs_reparse = col("_redo")
    may_have_double = json_text.contains(".") & (
        json_text.contains(".0") | json_text.contains("E")
    ) | json_text.contains("Infinity")
    may_have_changed = (
        octet_length(json_text) != octet_length(raw_text)
    ) | may_have_double
    return (
        df.withColumn(output_col, to_json(document_col))
        .withColumn("_redo", may_have_changed & _may_need_escaping(raw_text))
        .withColumn(
            document_col,
            coalesce(
                when(needs_reparse, try_parse_json(_escape_lossy_values(raw_text))),
                document_col,
            ),
        )
        .withColumn(
            output_col,
            when(needs_reparse, to_canonical_json(col(document_col))).otherwise(
                json_text
            ),
        )
        .drop("_redo")
    )


def content_key(canonical_text: Column) -> Column:
    """Return the lowercase hex SHA-256 of canonical JSON, used as the record key of the delayed copy."""
    return sha2(canonical_text, 256)


def fingerprint(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest, which can be shuffled instead of the full payload."""
    return unhex(sha2(text, 256))


def get_member(document: Column, *keys: str) -> Column:
    """Return the value at a path of nested object keys, or null if it does not exist."""
    if not keys:
        return document
    if all(re.fullmatch(r"\w+", key, re.ASCII) for key in keys):
        return try_variant_get(document, "$." + ".".join(keys), "variant")
    # Variant path syntax cannot express every key, so fall back to a map lookup.
    return get_member(
        try_element_at(document.try_cast(_OBJECT_MAP_TYPE), lit(keys[0])), *keys[1:]
    )


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object. Never null."""
    return value.try_cast("struct<>").isNotNull()


def as_array(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return value.try_cast("array<variant>")


def json_type(value: Column) -> Column:
    """Return the JSON type name: object, array, string, number, boolean or null."""
    variant_schema = schema_of_variant(value)
    return (
        when(is_object(value), "object")
        .when(as_array(value).isNotNull(), "array")
        .when(variant_schema == "STRING", "string")
        .when(variant_schema == "BOOLEAN", "boolean")
        .when(variant_schema == "VOID", "null")
        .when(value.isNotNull(), "number")
    )


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    # Any type can be cast to string, but only strings can be cast to binary.
    return value.try_cast("binary").cast("string")


def as_integer(value: Column) -> Column:
    """Return an integral JSON number that fits in 64 bits, otherwise null. Accepts ``1.0`` but not ``"1"``."""
    is_integral_double = (value.try_cast("double") % 1 == 0) & (
        schema_of_variant(value) == "DOUBLE"
    )
    integer_value = coalesce(
        value.try_cast("string").try_cast("bigint"),
        when(is_integral_double, value.try_cast("bigint")),
    )
    return when(as_string(value).isNull(), integer_value)


def has_path_conflict(document: Column, pointer: str) -> Column:
    """Check whether any ancestor of the pointer's target exists and is neither null nor an object."""
    path = parse_json_pointer(pointer)
    has_conflict = lit(False)
    for depth in range(1, len(path)):
        parent = get_member(document, *path[:depth])
        has_conflict |= ~(is_object(parent) | parent.isNull() | is_variant_null(parent))
    return has_conflict


def with_member(document: Column, pointer: str, value: Any) -> Column:
    """Set the member at ``pointer``, creating missing or null parents. Expects an object with no path conflict."""
    return _with_member(document, parse_json_pointer(pointer), _variant_literal(value))


def canonical_with_member(
    document: Column, canonical_text: Column, pointer: str, value: Any
) -> Column:
    """Return the result of :func:`with_member` as canonical JSON, reusing the document's existing canonical text.

    Serializing a variant costs four times as much as parsing it, so the fast path uses string replacement.
    This is safe when the member exists and its key occurs exactly once in ``canonical_text``.
    """
    path = parse_json_pointer(pointer)
    key_prefix = concat(to_json(_variant_literal(path[-1])), lit(":"))
    old_member = concat(key_prefix, to_canonical_json(get_member(document, *path)))
    new_member = concat(key_prefix, to_json(_variant_literal(value)))
    is_unambiguous = (
        position(key_prefix, canonical_text, position(key_prefix, canonical_text) + 1)
        == 0
    )
    updated_text = when(is_unambiguous, replace(canonical_text, old_member, new_member))
    return coalesce(
        updated_text, to_canonical_json(with_member(document, pointer, value))
    )


def _may_need_escaping(text: Column) -> Column:
    return (
        text.contains("\\u") & text.rlike(_LONE_SURROGATE)
        | text.rlike(_MAYBE_INEXACT)
        | ~text.contains('"')
    )


def _escape_lossy_values(text: Column) -> Column:
    """Use sentinels to escape the numbers and lone surrogates that a variant cannot represent.

    Each surrogate search resumes from the previous match and consumes whole escape sequences,
    so a match never starts in the middle of one.
    """
    before_surrogate = (
        rf"\G((?:[^\\]++|(?!{_LONE_SURROGATE})\\(?:u[dD][89abAB]..\\)?+.)*+)"
    )
    text = array_join(
        transform(regexp_extract_all(text, lit(_JSON_TOKEN), 0), _normalize_number), ""
    )
    return regexp_replace(text, before_surrogate + _LONE_SURROGATE, f"$1{_ESCAPE}$3")


def _normalize_number(piece: Column) -> Column:
    """Normalize a numeric token to a plain decimal, wrapped in sentinels if a variant cannot represent it.

    Other tokens are returned unchanged.
    """
    sign, integer_part, fraction, exponent = (
        regexp_extract(piece, _SHORT_EXPONENT, group) for group in range(1, 5)
    )
    decimal_pos = (
        length(integer_part)
        + coalesce(exponent.try_cast("int"), lit(0))
        + (len(_ZEROS) + 1)
    )
    padded = overlay(
        concat(lit(_ZEROS), integer_part, fraction, lit(_ZEROS)),
        lit("."),
        decimal_pos,
        0,
    )
    trimmed = rtrim(regexp_replace(btrim(padded, lit("0")), r"\A\.", "0."), lit("."))
    normalized = when(piece.rlike(_SHORT_EXPONENT), concat(sign, trimmed)).otherwise(
        piece
    )
    return regexp_replace(normalized, _INEXACT_NUMBER, f'["{_OPEN}$0{_CLOSE}"]')


def _variant_literal(value: Any) -> Column:
    return parse_json(lit(json.dumps(value, allow_nan=False)))


def _with_member(parent: Column, path: Sequence[str], value: Column) -> Column:
    name, *rest = path
    if rest:
        value = _with_member(get_member(parent, name), rest, value)
    members = coalesce(
        parent.try_cast(_OBJECT_MAP_TYPE), create_map().cast(_OBJECT_MAP_TYPE)
    )
    other_members = map_filter(members, lambda key, _: key != name)
    return to_variant_object(map_concat(other_members, create_map(lit(name), value)))
