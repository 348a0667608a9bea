"""Built-in ingest processors. Steps that read a field fail on null unless `ignore_missing` is set."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparksift.functions import json_values as js
from sparksift.functions import parsing
from sparksift.functions.columns import ColumnLike, as_column, let, record
from sparksift.functions.dotted_keys import nest_dotted_keys
from sparksift.functions.html import strip_html
from sparksift.functions.normalizers import Normalizer, normalize
from sparksift.functions.times import Interval, local_date, parse_time
from sparksift.operators.ingest.steps import VALUE, Step


def set_fields(**values: ColumnLike) -> Step:
    """Set fields to arbitrary expressions, including pandas UDFs."""
    return Step("set", {name: as_column(value) for name, value in values.items()})


def set_defaults(**values) -> Step:
    """Set fields only where they are null."""
    return Step(
        "default",
        {name: F.coalesce(name, F.lit(value)) for name, value in values.items()},
    )


def rename(field: str, target: str) -> Step:
    return Step("rename", {target: F.col(field)}, removes=[field])


def remove(*fields: str) -> Step:
    return Step("remove", removes=fields)


def drop(condition: Column) -> Step:
    return Step("drop", drops=True, condition=condition)


def fail(condition: Column, reason: str) -> Step:
    return Step("fail", fails=condition, reason=reason)


def _conversion_step(
    tag: str,
    field: str,
    target: str | None,
    value: Column,
    reason: str,
    ignore_missing: bool,
) -> Step:
    has_failed = (
        F.isnull(VALUE) & F.isnotnull(field) if ignore_missing else F.isnull(VALUE)
    )
    return Step(
        f"{tag}:{field}", {target or field: F.col(VALUE)}, value, has_failed, reason
    )


def clean(
    field: str,
    *normalizers: Normalizer,
    target: str | None = None,
    ignore_missing: bool = False,
) -> Step:
    """Normalize a string with functions such as `F.lower`, `F.upper`, `F.trim` and `pattern_replace`."""
    return _conversion_step(
        "clean",
        field,
        target,
        normalize(field, normalizers),
        "missing_field",
        ignore_missing,
    )


def html_strip(
    field: str, target: str | None = None, ignore_missing: bool = False
) -> Step:
    return _conversion_step(
        "html_strip", field, target, strip_html(field), "missing_field", ignore_missing
    )


def url_decode(
    field: str, target: str | None = None, ignore_missing: bool = False
) -> Step:
    return _conversion_step(
        "url_decode",
        field,
        target,
        parsing.url_decoded(field),
        "bad_url",
        ignore_missing,
    )


def byte_size(field: str, target: str, ignore_missing: bool = False) -> Step:
    return _conversion_step(
        "byte_size", field, target, parsing.byte_size(field), "bad_size", ignore_missing
    )


def convert(
    field: str, data_type: str, target: str, ignore_missing: bool = False
) -> Step:
    """Cast text to a Spark type. The result goes to a new field because a column cannot hold mixed types."""
    return _conversion_step(
        "convert",
        field,
        target,
        parsing.strict_cast(field, data_type),
        "bad_value",
        ignore_missing,
    )


def date(
    field: str,
    formats: Sequence[str],
    target: str,
    timezone: str = "UTC",
    ignore_missing: bool = False,
) -> Step:
    return _conversion_step(
        "date",
        field,
        target,
        parse_time(field, formats, timezone),
        "bad_date",
        ignore_missing,
    )


def split(
    field: str,
    separator: str,
    target: str,
    preserve_trailing: bool = False,
    ignore_missing: bool = False,
) -> Step:
    parts = parsing.split_list(field, separator, preserve_trailing)
    return _conversion_step(
        "split", field, target, parts, "missing_field", ignore_missing
    )


def join(field: str, separator: str, target: str, ignore_missing: bool = False) -> Step:
    return _conversion_step(
        "join",
        field,
        target,
        F.array_join(field, separator),
        "missing_field",
        ignore_missing,
    )


def sort(field: str, descending: bool = False, ignore_missing: bool = False) -> Step:
    return _conversion_step(
        "sort",
        field,
        None,
        F.sort_array(field, not descending),
        "missing_field",
        ignore_missing,
    )


def append(field: str, *values) -> Step:
    return Step(
        f"append:{field}",
        {field: F.concat(F.coalesce(field, F.array()), F.lit(list(values)))},
    )


def for_each(
    field: str, function: Callable[[Column], Column], target: str | None = None
) -> Step:
    """Apply a function to each element of an array. The step fails if any result is null."""
    transformed = F.transform(field, lambda element: function(element))
    return Step(
        f"for_each:{field}",
        {target or field: F.col(VALUE)},
        transformed,
        F.exists(VALUE, F.isnull),
        "bad_value",
    )


def _extraction_step(
    tag: str, field: str, compiled_patterns: Sequence[tuple[str, Mapping[str, str]]]
) -> Step:
    field_types = {
        name: data_type
        for _, fields in compiled_patterns
        for name, data_type in fields.items()
    }

    def try_extract(pattern: str, fields: Mapping[str, str]) -> Column:
        indices = {name: index for index, name in enumerate(fields)}

        def to_struct(groups: Column) -> Column:
            return F.when(
                F.isnotnull(groups),
                record(
                    **{
                        name: F.get(groups, indices.get(name, -1))
                        for name in field_types
                    }
                ),
            )

        return let(parsing.extract_groups(field, pattern, len(fields)), to_struct)

    assignments = {
        name: F.col(f"{VALUE}.{name}").try_cast(data_type)
        for name, data_type in field_types.items()
    }
    return Step(
        f"{tag}:{field}",
        assignments,
        F.coalesce(*(try_extract(*compiled) for compiled in compiled_patterns)),
        F.isnull(VALUE),
        "no_match",
    )


def grok(
    field: str, *patterns: str, definitions: Mapping[str, str] | None = None
) -> Step:
    """Extract typed fields using the first grok pattern that matches the entire string."""
    return _extraction_step(
        "grok",
        field,
        [parsing.compile_grok_pattern(pattern, definitions) for pattern in patterns],
    )


def dissect(field: str, pattern: str) -> Step:
    """Extract the fields between literal delimiters, as in '[%{time}] %{text}'."""
    return _extraction_step(
        "dissect", field, [parsing.compile_dissect_pattern(pattern)]
    )


def csv(
    field: str, targets: Sequence[str], separator: str = ",", quote: str = '"'
) -> Step:
    assignments = {name: F.get(VALUE, index) for index, name in enumerate(targets)}
    return Step(
        f"csv:{field}",
        assignments,
        parsing.csv_fields(field, len(targets), separator, quote),
        F.isnull(VALUE),
        "bad_csv",
    )


def key_values(
    field: str,
    first: Mapping[str, str],
    every: Mapping[str, str] | None = None,
    field_split: str = " ",
    value_split: str = "=",
) -> Step:
    """Parse key=value pairs. `first` maps keys to fields for their first value, and `every` for all values."""
    pairs = F.col(VALUE)
    assignments = {
        target: F.get(parsing.values_for_key(pairs, key), 0)
        for key, target in first.items()
    }
    assignments |= {
        target: parsing.values_for_key(pairs, key)
        for key, target in (every or {}).items()
    }
    has_failed = (F.zeroifnull(F.array_size(pairs)) == 0) | F.exists(
        pairs["value"], F.isnull
    )
    return Step(
        f"key_values:{field}",
        assignments,
        parsing.key_values(field, field_split, value_split),
        has_failed,
        "bad_pairs",
    )


def parse_json(field: str, target: str) -> Step:
    """Parse a strict JSON object into a VARIANT. Use `functions.json_values` to access its members."""
    return _conversion_step(
        "json", field, target, js.parse_object(field), "bad_json", False
    )


def json_fields(field: str, schema: str) -> Step:
    """Extract the fields in `schema` from a strict JSON object as typed columns. Incompatible values become null."""
    assignments = {
        member.name: js.typed_value(js.get_member(VALUE, member.name), member.dataType)
        for member in StructType.fromDDL(schema)
    }
    return Step(
        f"json:{field}",
        assignments,
        js.parse_object(field),
        F.isnull(VALUE),
        "bad_json",
    )


def remove_keys(field: str, *keys: str) -> Step:
    """Remove top-level keys from a VARIANT object, including dotted keys under those paths."""
    remaining_members = F.map_filter(
        js.members(field), lambda key, _: ~js.is_under_path(key, keys)
    )
    return Step(f"remove_keys:{field}", {field: F.to_variant_object(remaining_members)})


def expand_dots(field: str) -> Step:
    """Expand the dotted keys of a VARIANT object into nested objects. See `nest_dotted_keys`."""
    return Step(f"expand_dots:{field}", {field: F.col(VALUE)}, nest_dotted_keys(field))


def dated_name(prefix: ColumnLike, ts: ColumnLike, interval: Interval) -> Column:
    """Build an `ingest` target name from the prefix and the start date of the interval containing `ts`."""
    return F.concat(
        as_column(prefix), local_date(interval.floor(ts), interval.zone).cast("string")
    )
