"""Helpers for merging JSON payloads into stored documents. Objects merge field by field; arrays are replaced."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from sparksift.functions import json_values as js
from sparksift.functions.columns import alias_columns, any_of

VERSION = "doc_version"


@dataclass(frozen=True)
class Leaf:
    """A non-struct field, which a payload replaces rather than merges."""

    path: tuple[str, ...]
    kind: DataType

    @property
    def helper(self) -> str:
        """Name of the temporary column for this field."""
        return "_leaf_" + "__".join(self.path)

    @property
    def stored(self) -> Column:
        return F.col(".".join(self.path))

    def setting(self, payload: Column) -> Column:
        """Return the field's JSON value in the payload: JSON null if an ancestor is nulled, SQL NULL if absent."""
        null_ancestors = (
            F.when(F.is_variant_null(ancestor), ancestor)
            for ancestor in self._ancestors(payload)
        )
        return F.coalesce(js.get_member(payload, *self.path), *null_ancestors)

    def is_misplaced(self, payload: Column) -> Column:
        """Check whether any ancestor of the field holds a non-null value that is not an object."""
        return any_of(
            js.has_value(ancestor) & ~js.is_object(ancestor)
            for ancestor in self._ancestors(payload)
        )

    def _ancestors(self, payload: Column) -> list[Column]:
        return [
            js.get_member(payload, *self.path[:length])
            for length in range(1, len(self.path))
        ]


def get_leaf_fields(schema: StructType, fields: Sequence[str]) -> list[Leaf]:
    def walk(data_type: DataType, path: tuple[str, ...]) -> Iterator[Leaf]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from walk(field.dataType, (*path, field.name))
        else:
            yield Leaf(path, data_type)

    return [leaf for name in fields for leaf in walk(schema[name].dataType, (name,))]


def content_fields(schema: StructType, id_column: str) -> list[str]:
    return [name for name in schema.names if name not in (id_column, VERSION)]


def rebuild_columns(
    leaf_values: Mapping[Leaf, Column], condition: Column
) -> dict[str, Column]:
    """Rebuild top-level columns from leaf values in rows matching `condition`. All-null structs become null."""

    def build_children(prefix: tuple[str, ...]) -> dict[str, Column]:
        descendants = [
            leaf for leaf in leaf_values if leaf.path[: len(prefix)] == prefix
        ]
        return {
            leaf.path[len(prefix)]: build_column(leaf.path[: len(prefix) + 1], leaf)
            for leaf in descendants
        }

    def build_column(path: tuple[str, ...], leaf: Leaf) -> Column:
        if path == leaf.path:
            return leaf_values[leaf]
        children = build_children(path)
        return F.when(
            any_of(map(F.isnotnull, children.values())),
            F.struct(*alias_columns(children)),
        )

    return {
        name: F.when(condition, column).otherwise(F.col(name))
        for name, column in build_children(()).items()
    }
