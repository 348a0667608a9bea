"""Nesting the dotted keys of a VARIANT document, at any depth and inside arrays, with SQL functions only.

An expression cannot call itself. So the document is searched level by level, and each change walks down a path and
builds the values along it anew from the bottom. A path lists object keys, and array indexes as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparksift.functions.columns import (
    ColumnLike,
    as_column,
    inclusive_range,
    let,
    record,
)
from sparksift.functions.json_values import elements, members

_PATH_TYPE = "array<string>"
_SEARCH_STATE_TYPE = f"struct<level:array<struct<path:{_PATH_TYPE},value:variant>>,found:array<{_PATH_TYPE}>>"


def nest_dotted_keys(document: ColumnLike) -> Column:
    """Turn `{"a.b": 1}` into `{"a": {"b": 1}}`. Documents without such keys, and nulls, stay as they are.

    A value that meets another joins it in an array. A key whose way is blocked by anything but an object stays.
    """

    def nest_one(whole: Column, path: Column) -> Column:
        def changed(trail: Column) -> Column:
            return _set_at_path(
                trail, _parent_path(path), _nest_key(_last(trail), _last(path))
            )

        return let(_values_along_path(whole, _parent_path(path)), changed)

    def nested(text: Column) -> Column:
        paths = _find_dotted_paths(value, levels=F.regexp_count(text, F.lit(r"[{\[]")))
        return F.when(
            text.rlike(r'\.(?:[^".\\]++|\\.)*+":'), F.aggregate(paths, value, nest_one)
        ).otherwise(value)

    value = as_column(document)
    return let(F.to_json(value), nested)


def _find_dotted_paths(document: Column, levels: Column) -> Column:
    """The paths that end in a dotted key. The deepest come first, so nesting one leaves the later ones valid."""

    def below(node: Column) -> Column:
        entries = F.coalesce(F.map_entries(_children(node.value)), F.array())
        return F.transform(
            entries,
            lambda entry: record(
                path=F.array_append(node.path, entry.key), value=entry.value
            ),
        )

    def descend(search: Column, _: Column) -> Column:
        def reached(level: Column) -> Column:
            dotted = F.filter(level.path, lambda path: _last(path).contains("."))
            return record(level=level, found=F.concat(dotted, search.found)).cast(
                _SEARCH_STATE_TYPE
            )

        deeper = let(F.flatten(F.transform(search.level, below)), reached)
        return F.when(F.array_size(search.level) > 0, deeper).otherwise(search)

    top = record(
        level=F.array(record(path=F.array(), value=document)), found=F.array()
    ).cast(_SEARCH_STATE_TYPE)
    return F.aggregate(inclusive_range(1, levels), top, descend).found


def _nest_key(holder: Column, key: Column) -> Column:
    path = F.split(key, r"\.")
    value = _get_child(holder, key)

    def placed(trail: Column) -> Column:
        met = _get_child(_last(trail), _last(path))
        joined = F.when(met.isNull(), value).otherwise(
            F.to_variant_object(F.array(met, value))
        )
        is_open = F.forall(trail, lambda step: members(step).isNotNull())
        return F.when(is_open, _set_at_path(trail, path, joined)).otherwise(holder)

    return let(
        _values_along_path(
            F.to_variant_object(_members_except(holder, key)), _parent_path(path)
        ),
        placed,
    )


def _values_along_path(top: Column, path: Column) -> Column:
    """The values from `top` down along a path. Absent ones are empty objects."""

    def extended(trail: Column, name: Column) -> Column:
        return F.concat(
            trail,
            F.array(
                F.coalesce(_get_child(_last(trail), name), F.parse_json(F.lit("{}")))
            ),
        )

    return F.aggregate(path, F.array(top), extended)


def _set_at_path(trail: Column, path: Column, value: Column) -> Column:
    """The top of a trail with `value` at the end of the path."""
    upwards = F.reverse(inclusive_range(0, F.array_size(path) - 1))
    return F.aggregate(
        upwards,
        value,
        lambda inner, at: _with_child(F.get(trail, at), F.get(path, at), inner),
    )


def _with_child(holder: Column, name: Column, child: Column) -> Column:
    in_object = F.map_concat(_members_except(holder, name), F.create_map(name, child))
    in_array = F.transform(
        elements(holder),
        lambda old, at: F.when(at.cast("string") == name, child).otherwise(old),
    )
    return F.coalesce(F.to_variant_object(in_object), F.to_variant_object(in_array))


def _children(holder: Column) -> Column:
    numbered = F.transform(
        elements(holder),
        lambda element, at: record(key=at.cast("string"), value=element),
    )
    return F.coalesce(members(holder), F.map_from_entries(numbered))


def _get_child(holder: Column, name: Column) -> Column:
    return F.try_element_at(_children(holder), name)


def _members_except(holder: Column, name: Column) -> Column:
    return F.map_filter(members(holder), lambda key, _: key != name)


def _parent_path(path: Column) -> Column:
    return F.slice(path, 1, F.array_size(path) - 1)


def _last(values: Column) -> Column:
    return F.element_at(values, -1)
