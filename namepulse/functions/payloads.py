"""Strict JSON parsing of potentially malformed payloads."""

from __future__ import annotations

import json
import secrets
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

_SENTINEL = secrets.token_urlsafe(12)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'


def string_struct_type(fields: Iterable[str]) -> str:
    """Return a DDL struct type that reads every field as a string, regardless of its JSON type."""
    return "struct<{}>".format(", ".join(f"`{field}`: string" for field in fields))


def decode_utf8(payload: Column | str) -> Column:
    """Decode a binary or string payload, returning null if it is not valid UTF-8."""
    column = F.col(payload) if isinstance(payload, str) else payload
    return F.try_validate_utf8(column.cast("string"))


def with_column_evaluated_once(
    rows: DataFrame, col_name: str, value: Column
) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate ``value`` only once per row.

    Catalyst inlines a projected expression into every filter that uses it, which would parse a
    payload several times. It does not inline the output of a generator.
    """
    return rows.withColumn(col_name, F.explode(F.array(value)))


def with_parsed_json(
    rows: DataFrame, col_name: str, document: Column, data_type: str
) -> DataFrame:
    """Add ``document`` parsed as ``data_type``; null unless it is exactly one value of that type.

    On its own, ``from_json`` ignores trailing garbage, wraps a single object in an array and turns
    a malformed object into a struct of nulls. Parsing the document as the first element of an
    array that ends with a sentinel detects all three cases. The sentinel is random, so a document
    cannot forge it.
    """
    sentinel_value, extract_sentinel = _build_sentinel(DataType.fromDDL(data_type))
    wrapped_json = F.concat(
        F.lit("["), document, F.lit(f",{json.dumps(sentinel_value)}]")
    )
    rows = with_column_evaluated_once(
        rows,
        col_name,
        F.from_json(wrapped_json, f"array<{data_type}>", _STRICT_JSON_OPTIONS),
    )
    parsed = F.col(col_name)
    is_valid = (F.size(parsed) == 2) & (extract_sentinel(F.get(parsed, 1)) == _SENTINEL)
    return rows.withColumn(col_name, F.when(is_valid, F.get(parsed, 0)))


def _build_sentinel(data_type: DataType) -> tuple[object, Callable[[Column], Column]]:
    """Return a ``data_type`` value whose first string is the sentinel, and a getter for it."""
    if isinstance(data_type, ArrayType):
        element, extract_sentinel = _build_sentinel(data_type.elementType)
        return [element], lambda value: extract_sentinel(F.get(value, 0))
    if isinstance(data_type, StructType):
        first_field = data_type.fields[0]
        field_value, extract_sentinel = _build_sentinel(first_field.dataType)
        return {first_field.name: field_value}, lambda value: extract_sentinel(
            value[first_field.name]
        )
    return _SENTINEL, lambda value: value


def parse_json_skeleton(document: Column, data_type: str) -> Column:
    """Parse well-formed JSON with its string values emptied, for use with ``get_json_type``."""
    key_or_value_pattern = (
        rf'("{_JSON_STRING_BODY_PATTERN}"\s*:)|("){_JSON_STRING_BODY_PATTERN}"'
    )
    return F.from_json(
        F.regexp_replace(document, key_or_value_pattern, "$1$2$2"), data_type
    )


def get_json_type(skeleton_value: Column) -> Column:
    """Return the JSON type of a value from ``parse_json_skeleton``, or ``"null"`` if missing."""
    return (
        F.when(skeleton_value.isNull(), "null")
        .when(skeleton_value == "", "string")
        .when(skeleton_value.startswith("{"), "object")
        .when(skeleton_value.startswith("["), "array")
        .when(skeleton_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def is_json_string(text: Column, document: Column, field: str) -> Column:
    """Check whether ``text``, the value read from ``field`` of ``document``, was a JSON string.

    The document is reparsed only in the rare case that the text looks like another JSON type.
    """
    is_ambiguous = text.rlike(r'\A(?:[\[{"]|(?:true|false|-?\d[\d.eE+-]*+)\z)')
    skeleton_value = parse_json_skeleton(document, string_struct_type([field]))[field]
    return F.when(is_ambiguous, skeleton_value == "").otherwise(text.isNotNull())


def to_json_line(*fields: Column | str) -> Column:
    """Serialize the fields, in order, as a single-line JSON object, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def whole_number(text: Column, data_type: str = "int") -> Column:
    """Parse ``text`` as an integer; null for fractional, non-numeric or out-of-range values."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text).try_cast(data_type)
