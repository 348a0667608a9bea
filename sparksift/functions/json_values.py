"""Strict JSON parsing into VARIANT values, which preserve JSON types and distinguish null from missing."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
)

from sparksift.functions.columns import ColumnLike, any_of, as_column, holds, let

PLAIN_NUMBER = r"-?\d+(?:\.\d+)?"


def parse_object(text: ColumnLike) -> Column:
    """Parse the text as a single JSON object; return null for any other input or for duplicate keys.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the text is parsed
    as the first element of an array whose second element must be the appended sentinel.
    """
    sentinel = F.hash(text)
    wrapped = F.try_parse_json(
        F.concat(
            F.lit("["), as_column(text), F.lit(","), sentinel.cast("string"), F.lit("]")
        )
    )
    return F.when(
        as_column(text).rlike(r"\A\s*\{"),
        let(
            wrapped,
            lambda parsed: F.when(
                F.try_variant_get(parsed, "$[1]", "int") == sentinel,
                F.try_variant_get(parsed, "$[0]", "variant"),
            ),
        ),
    )


def get_member(value: ColumnLike, *keys: str) -> Column:
    """Return the value at a path of literal keys: SQL null if missing, JSON null if explicitly null."""
    if all(re.fullmatch(r"[\w.-]+", key) for key in keys):
        return F.try_variant_get(
            value, "$" + "".join(f'["{key}"]' for key in keys), "variant"
        )
    # Spark's path syntax cannot express every key, so fall back to map lookups.
    return reduce(
        lambda parent, key: F.try_element_at(members(parent), F.lit(key)), keys, value
    )


def members(value: ColumnLike) -> Column:
    """Convert a JSON object to a map of VARIANT values; return null for other types."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def elements(value: ColumnLike) -> Column:
    """Convert a JSON array to an array of VARIANT values; return null for other types."""
    return F.try_variant_get(value, "$", "array<variant>")


def is_under_path(path: Column, roots: Sequence[str]) -> Column:
    """Check whether a dotted path equals or is nested under one of `roots`."""
    return any_of((path == root) | path.startswith(f"{root}.") for root in roots)


def has_value(value: Column) -> Column:
    """Check that the value is neither missing nor a JSON null."""
    return F.isnotnull(value) & ~F.is_variant_null(value)


def is_object(value: Column) -> Column:
    return holds(F.schema_of_variant(value).startswith("OBJECT"))


def string_value(value: Column) -> Column:
    """Return the text of a JSON string, or null for other types."""
    return F.when(
        F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")
    )


def typed_value(value: Column, data_type: DataType, coerce: bool = False) -> Column:
    """Cast a JSON value to `data_type`; return null if its JSON type differs or it is out of range.

    With `coerce`, plain decimal strings are accepted as numbers, fractions are truncated toward zero
    for integer types, and the strings 'true' and 'false' are accepted as booleans.
    """
    variant_schema = F.schema_of_variant(value)
    converted = F.try_variant_get(value, "$", data_type.simpleString())
    if isinstance(data_type, StringType):
        return string_value(value)
    if isinstance(data_type, BooleanType):
        is_boolean_string = (
            string_value(value).isin("true", "false") if coerce else F.lit(False)
        )
        return F.when((variant_schema == "BOOLEAN") | is_boolean_string, converted)
    if not isinstance(data_type, NumericType):
        return converted
    is_number = variant_schema.rlike("^(BIGINT|DECIMAL|DOUBLE)")
    if coerce:
        is_number |= string_value(value).rlike(rf"\A{PLAIN_NUMBER}\z")
    if not isinstance(data_type, IntegralType):
        return F.when(is_number & (F.abs(converted) < float("inf")), converted)
    if not coerce:
        return F.when(variant_schema == "BIGINT", converted)
    integer_part = F.substring_index(string_value(value), ".", 1).try_cast(data_type)
    return F.when(is_number, F.coalesce(integer_part, converted))
