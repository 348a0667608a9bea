"""Field mappings: load JSON documents with an explicit mapping, or infer a mapping from the documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

from sparksift.functions import json_values as js
from sparksift.functions.columns import (
    alias_columns,
    any_of,
    first_matching_label,
    holds,
    matching_labels,
    record,
)
from sparksift.functions.ip import is_ip_address
from sparksift.functions.times import parse_time
from sparksift.plans.joins import join_on, lookup_join
from sparksift.plans.projection import union_all, with_once
from sparksift.plans.scratch import materialize
from sparksift.sources.store import Store
from sparksift.sources.tables import read_json_lines

# The Spark type used to read each field type's JSON values. An 'object' is kept as text without validation.
_READ_TYPES = {
    "text": StringType(),
    "keyword": StringType(),
    "ip": StringType(),
    "date": StringType(),
    "boolean": BooleanType(),
    "byte": ByteType(),
    "short": ShortType(),
    "integer": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "object": None,
}
_WHOLE_SECONDS_UTC = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\dZ\z"
# Nesting levels expanded in the first pass, and in each later pass over the values that are still nested.
_FIRST_LEVELS, _FURTHER_LEVELS = 4, 16
_INFERRED_TYPES = ("boolean", "long", "float", "date", "text")
# Matches a JSON string (preserved) or a run of digits outside strings (truncated to the first nine).
_LONG_DIGITS = r'("(?:[^"\\]++|\\.)*+")|(\d{9})\d+'


@dataclass(frozen=True)
class Field:
    """The type and parsing options of one field.

    `coerce` accepts numeric strings. `null_value` replaces an explicit null. Strings longer than
    `ignore_above` become null. With `ignore_malformed`, an invalid value becomes null instead of causing
    the document to be rejected. A field with `is_list` accepts any number of values.
    """

    type: str
    coerce: bool = True
    null_value: object = None
    ignore_above: int | None = None
    ignore_malformed: bool = False
    is_list: bool = False

    def __post_init__(self):
        if self.type not in _READ_TYPES:
            raise ValueError(f"unknown field type '{self.type}'")

    def typed(self, value: Column) -> Column:
        """Cast a JSON value to this field's type, returning null if it is invalid."""
        if self.type == "object":
            return F.when(js.has_value(value), F.to_json(value))
        cast_value = js.typed_value(value, _READ_TYPES[self.type], self.coerce)
        if self.type == "date":
            return parse_time(cast_value, ["ISO8601"])
        return (
            F.when(is_ip_address(cast_value), cast_value)
            if self.type == "ip"
            else cast_value
        )

    def stored(self, value: Column, typed: Column) -> Column:
        if self.ignore_above is not None:
            typed = F.when(F.length(typed) <= self.ignore_above, typed)
        return (
            typed
            if self.null_value is None
            else F.when(F.is_variant_null(value), self.null_value).otherwise(typed)
        )


@dataclass(frozen=True)
class FieldMapping:
    """Field definitions keyed by dotted path. A `strict` mapping rejects documents with unknown top-level keys."""

    fields: Mapping[str, Field]
    strict: bool = False

    @classmethod
    def from_inferred(cls, inferred: DataFrame) -> FieldMapping:
        """Build a mapping from `infer_mapping` output, one column per path. Values of a conflicting type are ignored.

        For documents with arbitrary keys, filter the inferred rows first, or load everything with `load_dynamic`.
        """
        rows = inferred.filter("is_mapped").orderBy("path").collect()
        return cls(
            {
                row.path: Field(
                    row.field_type, ignore_malformed=True, is_list=row.is_list
                )
                for row in rows
            }
        )

    def columns(self, existing_columns: Sequence[str]) -> dict[str, str]:
        """Map each field path to a column name, prepending 'doc.' until the name is unique ignoring case."""
        used_names = {name.lower() for name in (*existing_columns, "result", "ignored")}
        names = {}
        for path in self.fields:
            names[path] = path
            while names[path].lower() in used_names:
                names[path] = f"doc.{names[path]}"
            used_names.add(names[path].lower())
        return names


def apply_mapping(df: DataFrame, json_column: str, mapping: FieldMapping) -> DataFrame:
    """Parse `json_column` and add the mapping's `columns`, the paths of `ignored` fields, and a `result`.

    `result` is 'malformed', 'unknown_field', 'bad_value' or 'loaded'. Fields are null unless the row is loaded.
    """
    names = mapping.columns(df.columns)
    document = F.col("_document")
    raw, typed, stored, cast_failures = {}, {}, {}, {}
    for index, (path, field) in enumerate(mapping.fields.items()):
        value, cast_value = F.col(f"_raw{index}"), F.col(f"_typed{index}")
        if field.is_list:
            raw[f"_raw{index}"] = _all_values(document, path.split("."))
            typed[f"_typed{index}"] = F.transform(value, field.typed)
            stored[path] = F.array_compact(F.zip_with(value, cast_value, field.stored))
            cast_failures[path] = F.array_contains(
                F.zip_with(value, cast_value, _is_cast_failure), True
            )
        else:
            raw[f"_raw{index}"] = _single_value(document, path.split("."))
            typed[f"_typed{index}"] = field.typed(value)
            stored[path], cast_failures[path] = field.stored(
                value, cast_value
            ), _is_cast_failure(value, cast_value)

    known_keys = {
        name for path in mapping.fields for name in (path, path.partition(".")[0])
    }
    has_unknown_key = F.exists(
        F.map_keys(js.members(document)), lambda key: ~key.isin(*known_keys)
    )
    ignored_failures = {
        path: failed
        for path, failed in cast_failures.items()
        if mapping.fields[path].ignore_malformed
    }
    reasons = {
        "malformed": document.isNull(),
        "unknown_field": has_unknown_key if mapping.strict else F.lit(False),
        "bad_value": any_of(
            failed
            for path, failed in cast_failures.items()
            if path not in ignored_failures
        ),
    }
    parsed = with_once(df, {"_document": js.parse_object(json_column)})
    validated = with_once(with_once(parsed, raw), typed).withColumn(
        "result", first_matching_label(reasons, "loaded")
    )
    outputs = {names[path]: value for path, value in stored.items()}
    outputs["ignored"] = matching_labels(ignored_failures).cast("array<string>")
    is_loaded = F.col("result") == "loaded"
    return validated.select(
        *df.columns,
        "result",
        *(F.when(is_loaded, value).alias(name) for name, value in outputs.items()),
    )


def _is_cast_failure(value: Column, typed: Column) -> Column:
    return js.has_value(value) & typed.isNull()


def _single_value(value: Column, path: Sequence[str]) -> Column:
    """Return the value at `path`, treating a dotted key as equivalent to its nested form."""
    dotted = js.get_member(value, ".".join(path))
    return (
        dotted
        if len(path) == 1
        else F.coalesce(_single_value(js.get_member(value, path[0]), path[1:]), dotted)
    )


def _all_values(value: Column, path: Sequence[str]) -> Column:
    def get_as_array(key: str) -> Column:
        return F.coalesce(
            js.elements(js.get_member(value, key)),
            F.array_compact(F.array(js.get_member(value, key))),
        )

    if len(path) == 1:
        return get_as_array(path[0])
    nested = F.flatten(
        F.transform(
            get_as_array(path[0]), lambda element: _all_values(element, path[1:])
        )
    )
    return F.concat(nested, get_as_array(".".join(path)))


def bulk_load(
    spark: SparkSession,
    folder: str,
    mapping: FieldMapping,
    destination: str,
    with_ids: bool = False,
    overwrite: bool = False,
) -> Store:
    """Load a directory of JSON Lines files (see `read_json_lines`), dropping duplicate lines.

    Writes `documents`, which retain their `source` text, and `quarantine`, which has the reason for each
    rejected line; `lines` is the union of both. Unless `overwrite` is set, lines are appended, skipping
    ids that are already loaded and lines that were previously rejected.
    """
    store = Store(spark, destination)
    raw = read_json_lines(spark, folder, with_ids).distinct()
    store.require_apart_from(folder)
    fields = {
        path: [field.type, field.is_list] for path, field in mapping.fields.items()
    }
    if "lines" in store and not overwrite:
        store.require_settings(fields=fields)
        raw = join_on(raw, store.read("documents").select("id"), ["id"], "left_anti")
        raw = join_on(
            raw,
            store.read("quarantine").select(*raw.columns),
            raw.columns,
            "left_anti",
            null_safe=True,
        )
    with store.commit(fields=fields) as commit:
        (commit.replace if overwrite else commit.append)(
            "lines", apply_mapping(raw, "source", mapping), ["result"]
        )
        document_columns = [
            *raw.columns,
            *mapping.columns(raw.columns).values(),
            "ignored",
        ]
        commit.name_part("documents", "lines", "result = 'loaded'", document_columns)
        commit.name_part(
            "quarantine", "lines", "result != 'loaded'", [*raw.columns, "result"]
        )
    return store


def infer_mapping(df: DataFrame, id_column: str, json_column: str) -> DataFrame:
    """Return one row per leaf `path` and `field_type` in the JSON objects, at any depth. Arrays are flattened.

    `docs` and `value_count` count the documents and values. If a path has several types, `is_mapped` marks the one
    from the document with the lowest id (`first_id`). `is_list` is true if the path ever occurs within an array.
    """
    # A number's type depends on its literal form, which the parser loses for very long numbers, so truncate them.
    truncated_json = F.regexp_replace(json_column, _LONG_DIGITS, "$1$2")
    types = (
        _extract_leaves(df, id_column, truncated_json, with_values=False)
        .groupBy("path", "field_type")
        .agg(
            F.count_distinct("_id").alias("docs"),
            F.count("*").alias("value_count"),
            F.min("_id").alias("first_id"),
            F.max("is_list").alias("is_list"),
        )
    )
    path_window = Window.partitionBy("path")
    is_mapped = F.row_number().over(path_window.orderBy("first_id", "field_type")) == 1
    return types.withColumns(
        {"is_mapped": is_mapped, "is_list": F.max("is_list").over(path_window)}
    )


def load_dynamic(
    df: DataFrame,
    id_column: str,
    json_column: str,
    destination: str,
    withheld: Sequence[str] = (),
) -> Store:
    """Load JSON objects with any number of arbitrary keys, using a mapping inferred from the data.

    Writes the `mapping` table and a `values` table with one row per leaf: the id, the `path`, and the value in the
    `<type>_value` column for the path's type. `documents` has each id's `result` ('loaded' or 'malformed') and the
    paths where invalid values were `ignored`. Nothing at or under a `withheld` path is stored.
    """
    df = materialize(
        df.select(F.col(id_column).alias("_id"), F.col(json_column).alias("_json"))
    )
    is_included = ~js.is_under_path(F.col("path"), withheld)
    store = Store(df.sparkSession, destination)
    typed = {
        f"{field_type}_value": F.when(
            F.col("field_type") == field_type, Field(field_type).typed(F.col("_value"))
        )
        for field_type in _INFERRED_TYPES
    }
    with store.commit() as commit:
        inferred = commit.replace(
            "mapping", infer_mapping(df, "_id", "_json").filter(is_included)
        )
        leaves = lookup_join(
            _extract_leaves(df, "_id", F.col("_json"), with_values=True)
            .filter(is_included)
            .drop("field_type"),
            inferred.filter("is_mapped").select("path", "field_type"),
            ["path"],
            spread_by="_id",
            counts=inferred.selectExpr("path", "value_count AS count"),
        )
        typed_df = leaves.select(
            F.col("_id").alias(id_column), "path", *alias_columns(typed)
        )
        written_df = commit.replace(
            "leaves",
            typed_df.withColumn("fits", any_of(map(F.isnotnull, typed))),
            ["fits"],
        )
        commit.name_part("values", "leaves", "fits", typed_df.columns)

        invalid_by_id = written_df.filter("NOT fits").groupBy(
            F.col(id_column).alias("_id")
        )
        is_object = js.parse_object("_json").isNotNull()
        results = df.join(
            invalid_by_id.agg(F.sort_array(F.collect_set("path")).alias("_paths")),
            "_id",
            "left",
        ).select(
            F.col("_id").alias(id_column),
            F.when(is_object, "loaded").otherwise("malformed").alias("result"),
            F.when(is_object, F.coalesce("_paths", F.array())).alias("ignored"),
        )
        commit.replace("documents", results)
    return store


def _extract_leaves(
    df: DataFrame, id_column: str, json_text: Column, with_values: bool
) -> DataFrame:
    """Return one row per scalar: its document's `_id`, its `path`, `is_list`, `field_type` and optionally `_value`."""
    pending = df.select(
        F.col(id_column).alias("_id"),
        F.lit(None).cast("string").alias("path"),
        F.lit(False).alias("is_list"),
        js.parse_object(json_text).alias("_value"),
    )
    leaves = []
    retained_value = F.when(
        F.isnull("field_type") | F.lit(with_values), F.col("_value")
    )
    while not leaves or not pending.isEmpty():
        for _ in range(_FURTHER_LEVELS if leaves else _FIRST_LEVELS):
            pending = _expand_one_level(pending)
        typed = with_once(pending, {"field_type": _leaf_type(F.col("_value"))}).filter(
            js.has_value(F.col("_value"))
        )
        expanded = materialize(typed.withColumn("_value", retained_value))
        leaves.append(expanded.filter("field_type IS NOT NULL"))
        pending = expanded.filter("field_type IS NULL").drop("field_type")
    return union_all(leaves)


def _expand_one_level(df: DataFrame) -> DataFrame:
    """Explode objects and arrays by one nesting level. Other values pass through unchanged."""

    def entry_to_struct(entry: Column) -> Column:
        return record(
            path=F.concat_ws(".", "path", entry["key"]),
            is_list="is_list",
            _value=entry["value"],
        )

    children = F.coalesce(
        F.transform(F.map_entries(js.members("_value")), entry_to_struct),
        F.transform(
            js.elements("_value"),
            lambda element: record(path="path", is_list=F.lit(True), _value=element),
        ),
        F.array(F.struct("path", "is_list", "_value")),
    )
    return df.select("_id", F.inline(children))


def _leaf_type(value: Column) -> Column:
    variant_type = F.schema_of_variant(value)
    text = js.string_value(value)
    return first_matching_label(
        {
            "boolean": variant_type == "BOOLEAN",
            "long": variant_type == "BIGINT",
            "float": variant_type.rlike("^(DECIMAL|DOUBLE)"),
            "date": holds(text.rlike(_WHOLE_SECONDS_UTC))
            & text.try_cast("timestamp").isNotNull(),
            "text": variant_type == "STRING",
        }
    )
