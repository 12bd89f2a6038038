"""Validation and inspection of raw JSON strings beyond what Spark's lenient JSON functions offer."""

from __future__ import annotations

import re
import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    concat_ws,
    from_json,
    get,
    greatest,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substr,
    transform,
    translate,
    trim,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from trendlens.functions.arrays import let, scan_left

# These options disable all parser limits except the maximum key length.
UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)
MAX_KEY_LENGTH = 10_000

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **UNLIMITED_PARSER_OPTIONS,
}
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_STRING_MARKER = "'"

# In valid JSON, CR and LF appear only between tokens, and the other line breaks only in strings.
_LINE_BREAK_REPLACEMENTS = {
    "\r": " ",
    "\n": " ",
    "\N{NEXT LINE}": "\\u0085",
    "\N{LINE SEPARATOR}": "\\u2028",
    "\N{PARAGRAPH SEPARATOR}": "\\u2029",
}


def starts_with_tokens(text: Column, *tokens: str) -> Column:
    """Check whether ``text`` starts with the given patterns, allowing whitespace before each."""
    return text.rlike(r"\A" + "".join(rf"[ \t\r\n]*+{token}" for token in tokens))


def is_single_json_value(text: Column) -> Column:
    """Check whether ``text`` is exactly one standard JSON value.

    Spark's parsers ignore anything after the first value. To detect trailing content, the text is
    wrapped in an array ending with an unguessable sentinel, which is parsed as the second element
    only if the input is valid.
    """
    sentinel = f"end_{secrets.token_hex(16)}"

    def is_object(*parts: Column | str) -> Column:
        # Parsing with a schema that has none of the object's fields validates it without copying it.
        # No field may match, because the parser tolerates errors inside the fields it converts.
        wrapped = concat(*map(lit, ("[", *parts, f',{{"{sentinel}":true}}]')))
        schema = f"array<struct<{sentinel}:boolean>>"
        return get(from_json(wrapped, schema, _STRICT_JSON_OPTIONS), 1)[sentinel]

    # Only a single value is valid both after an object key and inside an array.
    sanitized = with_short_keys(text)
    is_value = is_object('{"":', sanitized, "}") & is_object('{"":[', sanitized, "]}")
    return (
        when(starts_with_tokens(text, r"\{"), is_object(sanitized))
        .otherwise(is_value)
        .eqNullSafe(True)
    )


def with_short_keys(text: Column) -> Column:
    """Replace well-formed keys too long for the parser with empty keys. Invalid JSON stays invalid."""
    char_pattern = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})'
    long_key_pattern = rf'"{char_pattern}{{{MAX_KEY_LENGTH},}}+"(?=\s*+:)'
    shortened = regexp_replace(
        text, rf"{_capture_until(long_key_pattern)}{long_key_pattern}", '$1""'
    )
    return when(octet_length(text) > MAX_KEY_LENGTH, shortened).otherwise(text)


def quote_numbers(json: Column, key: str) -> Column:
    """Quote the numeric values of ``key`` so the parser returns them without rounding."""
    prefix_pattern = rf"{_key_pattern(key)}(?=[0-9-])"
    number_pattern = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
    return regexp_replace(
        json,
        rf"{_capture_until(prefix_pattern)}({prefix_pattern})({number_pattern})",
        '$1$2"$3"',
    )


def may_have_non_string_value(json: Column, key: str) -> Column:
    """Cheaply check whether ``key`` might have a number, array or object value at any depth."""
    return json.rlike(rf"{_key_pattern(key)}[0-9\[{{-]")


def stringify_below_depth(json: Column, depth: int) -> Column:
    """Encode each array or object nested inside ``depth`` containers as a JSON string."""

    def depth_delta(token: Column) -> Column:
        return when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)

    def rewrite_token(token: Column, depth_before: Column) -> Column:
        depth_after = depth_before + depth_delta(token)
        escaped = regexp_replace(translate(token, "\t\r\n", "   "), r'["\\]', r"\\$0")
        open_quote = when(depth_before == depth, '"')
        close_quote = when(depth_after == depth, '"')
        quoted = concat_ws("", open_quote, escaped, close_quote)
        return when(greatest(depth_before, depth_after) > depth, quoted).otherwise(
            token
        )

    def rewrite_tokens(tokens: Column) -> Column:
        depths = scan_left(
            transform(tokens, depth_delta), lambda acc, delta: acc + delta
        )
        return array_join(zip_with(tokens, depths, rewrite_token), "")

    token_pattern = rf'(?s)[\[\]{{}}]|(?:[^"\[\]{{}}]++|"{_STRING_CONTENT}"?)++'
    return let(regexp_extract_all(json, lit(token_pattern), 0), rewrite_tokens)


def _capture_until(pattern: str) -> str:
    """Build a regex capturing from the previous match to the next JSON string where ``pattern`` matches."""
    return rf'\G((?:[^"]++|(?!{pattern})"{_STRING_CONTENT}")*+)'


def _key_pattern(key: str) -> str:
    char_patterns = (rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in key)
    return rf'"{"".join(char_patterns)}"\s*+:\s*+'


def to_single_line(json: Column) -> Column:
    """Rewrite valid JSON without line breaks, preserving all values."""
    for line_break, replacement in _LINE_BREAK_REPLACEMENTS.items():
        json = replace(json, lit(line_break), lit(replacement))
    return trim(json)


def mask_json_values(json: Column) -> Column:
    """Replace every number in valid JSON with ``0`` and every string value with ``"0"``."""
    structure_pattern = rf'(?:[^"0-9-]++|"{_STRING_CONTENT}"\s*+:)*+'
    value_pattern = rf'[0-9-][0-9.eE+-]*+|("){_STRING_CONTENT}"'
    return regexp_replace(
        json, rf"\G({structure_pattern})(?:{value_pattern})", r"$1$2\0$2"
    )


def array_elements(json: Column, field: str) -> Column:
    """Return the elements of an object's array ``field`` as strings; null if it is not an array."""
    schema = StructType([StructField(field, ArrayType(StringType()))])
    return from_json(json, schema, UNLIMITED_PARSER_OPTIONS)[field]


def mark_strings(json: Column) -> Column:
    """Prefix every key and string value with a marker character.

    Parsing a value as a string drops its quotes, making ``"41"`` indistinguishable from ``41``.
    After marking, the first character of the parsed string identifies its JSON type. Unlike the
    variant type, this also handles objects with duplicate keys.
    """
    return regexp_replace(json, f'"({_STRING_CONTENT})"', f'"{_STRING_MARKER}$1"')


def marked_array_elements(marked_json: Column, field: str) -> Column:
    """Like :func:`array_elements`, for :func:`mark_strings` output. Elements keep their markers."""
    return array_elements(marked_json, _STRING_MARKER + field)


def json_type(marked_value: Column) -> Column:
    """Return the JSON type name of a marked value that was parsed as a string."""
    return (
        when(marked_value.isNull(), "null")
        .when(marked_value.startswith(_STRING_MARKER), "string")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def field_types(marked_json: Column) -> Column:
    """Return an array of ``(field, json_type)`` structs, one per key of a marked object."""
    # Parse the object as an array of alternating keys and values to bypass the key length limit.
    object_body = btrim(
        btrim(stringify_below_depth(marked_json, 1), lit(" \t\r\n")), lit("{}")
    )
    array_body = regexp_replace(
        object_body, rf'\G((?:[^":]++|"{_STRING_CONTENT}")*+):', "$1,"
    )

    def build_entries(items: Column) -> Column:
        def build_entry(key: Column, index: Column) -> Column:
            field = substr(key, lit(len(_STRING_MARKER) + 1))
            return struct(
                field.alias("field"), json_type(items[2 * index + 1]).alias("json_type")
            )

        return transform(F.filter(items, lambda _, index: index % 2 == 0), build_entry)

    items = from_json(
        concat(lit("["), array_body, lit("]")),
        "array<string>",
        UNLIMITED_PARSER_OPTIONS,
    )
    return let(items, build_entries)
