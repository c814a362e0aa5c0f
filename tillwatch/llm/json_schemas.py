"""JSON Schema validation using built-in Spark functions.

Supports the keywords commonly used in tool definitions. Any other keyword raises an error instead of being ignored.
"""

import json
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

Schema = Mapping[str, Any]

_VALUE_KEYWORDS = {"type", "enum", "minimum", "maximum", "minLength", "maxLength"}
_NESTED_KEYWORDS = {"properties", "required", "additionalProperties", "items"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}

# Regex matching the Spark variant type names for each JSON type.
_VARIANT_TYPES = {
    "null": "VOID",
    "boolean": "BOOLEAN",
    "string": "STRING",
    "number": "BIGINT|DECIMAL|DOUBLE",
    "array": "ARRAY",
    "object": "OBJECT",
}


def find_violations(value: Column, schema: Schema, path: str = "$") -> Column:
    """What the variant ``value`` violates, as an array of texts like ``$.limit: maximum``."""
    if (
        unsupported := set(schema)
        - _VALUE_KEYWORDS
        - _NESTED_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(
            f"unsupported schema keywords at {path}: {sorted(unsupported)}"
        )
    violations = [
        _report(is_violated, path, keyword)
        for keyword, is_violated in _check_value_keywords(value, schema)
    ]
    violations += _check_nested_keywords(value, schema, path)
    return F.array_distinct(
        F.flatten(F.array_compact(F.array(*violations).cast("array<array<string>>")))
    )


def _report(is_violated: Column, path: str, keyword: str) -> Column:
    return F.when(is_violated, F.array(F.lit(f"{path}: {keyword}")))


def _is_json_type(value: Column, json_type: str) -> Column:
    if json_type == "integer":
        return F.coalesce(
            _cast_if_json_type(value, "number", "double") % 1 == 0, F.lit(False)
        )
    return F.coalesce(F.schema_of_variant(value), F.lit("VOID")).rlike(
        f"^({_VARIANT_TYPES[json_type]})"
    )


def _cast_if_json_type(value: Column, json_type: str, spark_type: str) -> Column:
    """Cast the value if it is of ``json_type``, else return null, since a keyword does not apply to other types."""
    return F.when(
        _is_json_type(value, json_type), F.try_variant_get(value, "$", spark_type)
    )


def _check_value_keywords(
    value: Column, schema: Schema
) -> Iterator[tuple[str, Column]]:
    if "type" in schema:
        json_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield "type", ~F.array_contains(
            F.array(*(_is_json_type(value, json_type) for json_type in json_types)),
            True,
        )
    if "enum" in schema:
        allowed_values = [
            F.to_json(F.parse_json(F.lit(json.dumps(option))))
            for option in schema["enum"]
        ]
        yield "enum", ~F.coalesce(F.to_json(value), F.lit("null")).isin(*allowed_values)
    number = _cast_if_json_type(value, "number", "double")
    length = F.length(_cast_if_json_type(value, "string", "string"))
    for actual, min_keyword, max_keyword in (
        (number, "minimum", "maximum"),
        (length, "minLength", "maxLength"),
    ):
        if min_keyword in schema:
            yield min_keyword, actual < schema[min_keyword]
        if max_keyword in schema:
            yield max_keyword, actual > schema[max_keyword]


def _check_nested_keywords(
    value: Column, schema: Schema, path: str
) -> Iterator[Column]:
    fields = _cast_if_json_type(value, "object", "map<string, variant>")
    properties = schema.get("properties", {})
    for name in schema.get("required", ()):
        yield _report(~F.map_contains_key(fields, name), f"{path}.{name}", "required")
    for name, subschema in properties.items():
        yield F.when(
            F.map_contains_key(fields, name),
            find_violations(fields[name], subschema, f"{path}.{name}"),
        )
    if (additional_schema := schema.get("additionalProperties", True)) is not True:
        additional_values = F.map_values(
            F.map_filter(fields, lambda name, _: ~name.isin(list(properties)))
        )
        if additional_schema is False:
            yield _report(F.size(additional_values) > 0, path, "additionalProperties")
        else:
            yield F.flatten(
                F.transform(
                    additional_values,
                    lambda x: find_violations(x, additional_schema, f"{path}.*"),
                )
            )
    if "items" in schema:
        items = _cast_if_json_type(value, "array", "array<variant>")
        yield F.flatten(
            F.transform(
                items, lambda item: find_violations(item, schema["items"], f"{path}[]")
            )
        )
