"""Helpers for arrays and multi-valued fields. Null, [] and [null] all represent a missing value."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from sparksift.functions.columns import ColumnLike, as_column, inclusive_range, let


def array_sum(values: ColumnLike) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def cumulative_sums(values: ColumnLike) -> Column:
    """Compute inclusive prefix sums. Doubling the stride takes log n passes, versus n for appending to an array."""

    def add_shifted_sums(sums: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(sums, lambda x, i: x + F.zeroifnull(F.get(sums, i - stride)))

    def compute_prefix_sums(array: Column) -> Column:
        return F.aggregate(
            inclusive_range(0, F.log2(F.array_size(array) - 0.5).cast("int")),
            array,
            add_shifted_sums,
        )

    return let(as_column(values), compute_prefix_sums)


def scatter_to_array(entries: ColumnLike) -> Column:
    """Build an array with each entry's `value` at index `pos`, filling gaps with nulls. Positions must be ascending."""

    def fill_gaps(sorted_entries: Column) -> Column:
        def pad_entry(entry: Column, i: Column) -> Column:
            gap = (
                entry["pos"]
                - F.coalesce(F.get(sorted_entries, i - 1)["pos"], F.lit(-1))
                - 1
            )
            return F.concat(F.array_repeat(F.lit(None), gap), F.array(entry["value"]))

        return F.flatten(F.transform(sorted_entries, pad_entry))

    return let(as_column(entries), fill_gaps)


def summarize(values: ColumnLike, mode: str) -> Column:
    """Return the min, max, sum, avg or median of an array's non-null values, or null if there are none."""
    if mode in ("min", "max"):
        return F.array_min(values) if mode == "min" else F.array_max(values)

    def median(sorted_values: Column) -> Column:
        middle = (F.array_size(sorted_values) - 1) / 2
        return (
            F.get(sorted_values, F.floor(middle).cast("int"))
            + F.get(sorted_values, F.ceil(middle).cast("int"))
        ) / 2

    agg_fn = {
        "sum": array_sum,
        "avg": lambda array: array_sum(array) / F.array_size(array),
        "median": median,
    }[mode]
    non_null_values = F.array_compact(values)
    return let(
        F.sort_array(non_null_values) if mode == "median" else non_null_values,
        lambda array: F.when(F.array_size(array) > 0, agg_fn(array)),
    )


def leaf_paths(
    data_type: DataType, prefix: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Yield the path and type of every leaf field in a schema. Arrays resolve to their element type."""
    if isinstance(data_type, ArrayType):
        yield from leaf_paths(data_type.elementType, prefix)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from leaf_paths(field.dataType, (*prefix, field.name))
    else:
        yield prefix, data_type


def extract_nested_value(
    value: Column, data_type: DataType, path: Sequence[str]
) -> tuple[Column, bool]:
    """Return the value at a path of struct fields or map keys, and whether the result is an array.

    Arrays along the path are flattened, which loses the association between fields of the same element.
    """
    if isinstance(data_type, ArrayType):
        if not path and not isinstance(data_type.elementType, ArrayType):
            return value, True
        extracted = F.transform(
            value,
            lambda element: extract_nested_value(element, data_type.elementType, path)[
                0
            ],
        )
        _, is_nested_array = extract_nested_value(value, data_type.elementType, path)
        return (
            F.flatten(F.array_compact(extracted)) if is_nested_array else extracted
        ), True
    if not path:
        return value, False
    if isinstance(data_type, MapType):
        return extract_nested_value(
            F.try_element_at(value, F.lit(".".join(path))), data_type.valueType, ()
        )
    return extract_nested_value(value[path[0]], data_type[path[0]].dataType, path[1:])


def field_values(schema: StructType, field: str) -> tuple[Column, bool]:
    """Resolve a dotted field name against a table schema using `extract_nested_value`."""
    column, *path = field.split(".")
    return extract_nested_value(F.col(column), schema[column].dataType, path)
