"""Selecting, deriving and profiling the fields of nested documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from sparksift.functions.analysis import standard
from sparksift.functions.arrays import field_values, leaf_paths
from sparksift.functions.columns import alias_columns, record
from sparksift.functions.normalizers import Normalizer
from sparksift.plans.projection import union_with_labels

Path = tuple[str, ...]

# Maps Spark type names to field type names where they differ.
_TYPE_NAMES = {
    "string": "keyword",
    "timestamp": "date",
    "timestamp_ntz": "date",
    "map": "flattened",
}


def is_selected(
    path: Sequence[str], includes: Sequence[str], excludes: Sequence[str] = ()
) -> bool:
    """Return whether a leaf path or any ancestor matches `includes` and none of them matches `excludes`."""
    prefixes = [".".join(path[:length]) for length in range(1, len(path) + 1)]

    def matches_any(patterns: Sequence[str]) -> bool:
        return any(
            fnmatchcase(prefix, pattern) for prefix in prefixes for pattern in patterns
        )

    return matches_any(includes) and not matches_any(excludes)


def keep_fields(documents: DataFrame, predicate: Callable[[Path], bool]) -> DataFrame:
    """Keep the leaf fields that satisfy `predicate`, preserving nesting. Structs with no such field are dropped."""

    def prune_column(value: Column, data_type: DataType, path: Path) -> Column:
        if all(predicate(leaf) for leaf, _ in leaf_paths(data_type, path)):
            return value
        if isinstance(data_type, ArrayType):
            return F.transform(
                value,
                lambda element: prune_column(element, data_type.elementType, path),
            )
        return F.when(
            value.isNotNull(), F.struct(*prune_fields(value.getField, data_type, path))
        )

    def prune_fields(
        get_field: Callable[[str], Column], schema: StructType, path: Path
    ) -> list[Column]:
        return [
            prune_column(
                get_field(field.name), field.dataType, (*path, field.name)
            ).alias(field.name)
            for field in schema
            if any(
                predicate(leaf)
                for leaf, _ in leaf_paths(field.dataType, (*path, field.name))
            )
        ]

    return documents.select(*prune_fields(F.col, documents.schema, ()))


def select_fields(
    documents: DataFrame, includes: Sequence[str] = ("*",), excludes: Sequence[str] = ()
) -> DataFrame:
    """Select fields by dotted glob patterns such as 'dims.*'."""
    return keep_fields(documents, lambda path: is_selected(path, includes, excludes))


def derive_fields(
    documents: DataFrame,
    combined: Mapping[str, Sequence[str]] | None = None,
    normalized: Mapping[str, tuple[str, Normalizer]] | None = None,
    token_counts: Mapping[str, str] | None = None,
    hashes: Mapping[str, str] | None = None,
    sizes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add derived fields. Each argument maps new field names to their sources; `sizes` are computed last."""
    derived = {
        name: F.concat_ws(" ", *sources) for name, sources in (combined or {}).items()
    }
    derived |= {
        name: normalizer(F.col(source))
        for name, (source, normalizer) in (normalized or {}).items()
    }
    derived |= {
        name: F.array_size(standard(source))
        for name, source in (token_counts or {}).items()
    }
    derived |= {
        name: F.when(F.isnotnull(source), F.xxhash64(source))
        for name, source in (hashes or {}).items()
    }
    byte_sizes = {
        name: F.octet_length(source) for name, source in (sizes or {}).items()
    }
    return documents.withColumns(derived).withColumns(byte_sizes)


def field_caps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and leaf field with its type, non-null count and cross-table consistency flags."""
    types = {
        name: {
            ".".join(path): _TYPE_NAMES.get(dtype.typeName(), dtype.typeName())
            for path, dtype in leaf_paths(df.schema)
        }
        for name, df in tables.items()
    }

    def profile_field(df: DataFrame, field: str, field_type: str) -> Column:
        values, is_array = field_values(df.schema, field)
        types_across_tables = [
            fields[field] for fields in types.values() if field in fields
        ]
        return record(
            field=F.lit(field),
            field_type=F.lit(field_type),
            doc_count=F.count("*"),
            filled=F.count_if(
                F.exists(values, F.isnotnull) if is_array else values.isNotNull()
            ),
            in_all=F.lit(len(types_across_tables) == len(tables)),
            conflict=F.lit(len(set(types_across_tables)) > 1),
        )

    def profile_table(name: str) -> DataFrame:
        fields = F.array(
            *(
                profile_field(tables[name], field, field_type)
                for field, field_type in types[name].items()
            )
        )
        return (
            tables[name]
            .agg(*alias_columns({"_fields": fields}))
            .select(F.inline("_fields"))
        )

    return union_with_labels(
        "table_name", {name: profile_table(name) for name in tables}
    )
