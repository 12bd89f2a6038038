"""Canonical JSON serialization, and validation for the JSON Schema subset tool declarations use."""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Iterator, Mapping

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}

# Each limit applies to one type: to a number itself, or to the length of a string or array.
_LIMITS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", operator.ge),
    "maxLength": ("string", operator.le),
    "minItems": ("array", operator.ge),
    "maxItems": ("array", operator.le),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "anyOf",
    "items",
    "required",
    "properties",
}
_SUPPORTED_KEYWORDS = {
    *_LIMITS,
    *_STRUCTURAL_KEYWORDS,
    "additionalProperties",
    "title",
    "description",
    "default",
}


def parse_json(text: str) -> object:
    """Parse JSON that ``to_canonical_json`` can serialize. Whole numbers become integers."""

    def parse_number(literal: str) -> float:
        value = float(literal)
        return int(value) if value.is_integer() and abs(value) <= 2**53 else value

    value = json.loads(text, parse_float=parse_number)
    to_canonical_json(value)
    return value


def to_canonical_json(value: object) -> bytes:
    """Serialize with sorted keys, no whitespace and minimal escaping; raise on non-JSON values."""
    options = {"sort_keys": True, "ensure_ascii": False, "allow_nan": False}
    return json.dumps(value, separators=(",", ":"), **options).encode()


def check_schema(schema: Mapping | bool) -> None:
    """Raise ``ValueError`` if a schema uses a keyword that ``iter_violations`` does not support."""
    if isinstance(schema, bool):
        return
    if unknown := schema.keys() - _SUPPORTED_KEYWORDS:
        raise ValueError(f"Unsupported schema keywords: {sorted(unknown)}")
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in [
        *subschemas,
        *schema.get("anyOf", ()),
        *schema.get("properties", {}).values(),
    ]:
        check_schema(subschema)


def iter_violations(
    value: object, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield ``path:keyword`` for each schema violation in a value."""
    if isinstance(schema, bool):
        if not schema:
            yield f"{path}:unexpected"
        return
    yield from (
        f"{path}:{keyword}"
        for keyword in schema
        if not _satisfies_keyword(value, keyword, schema)
    )
    if isinstance(value, list):
        for index, element in enumerate(value):
            yield from iter_violations(
                element, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        required = schema.get("required", ())
        yield from (f"{path}.{key}:required" for key in required if key not in value)
        for key, member in value.items():
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from iter_violations(member, subschema, f"{path}.{key}")


def _satisfies_keyword(value: object, keyword: str, schema: Mapping) -> bool:
    constraint = schema[keyword]
    if keyword == "type":
        type_names = [constraint] if isinstance(constraint, str) else constraint
        return any(type(value) in _TYPES[name] for name in type_names)
    if keyword == "enum":
        return any(
            value == option and isinstance(value, bool) == isinstance(option, bool)
            for option in constraint
        )
    if keyword == "anyOf":
        return any(
            not any(iter_violations(value, subschema)) for subschema in constraint
        )
    if keyword == "pattern" and isinstance(value, str):
        return re.search(constraint, value) is not None
    if keyword in _LIMITS and type(value) in _TYPES[_LIMITS[keyword][0]]:
        type_name, compare = _LIMITS[keyword]
        return compare(value if type_name == "number" else len(value), constraint)
    return True
