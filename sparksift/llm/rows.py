"""Helpers for row-wise transformations."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from sparksift.functions.columns import ColumnLike, as_column

# A word is a sequence of characters other than ASCII whitespace, consistent with `bytes.split`.
WORD = r"[^\x20\x09-\x0D]+"

_BATCH_SIZE = 256

BatchFunction = Callable[[list], Iterable[tuple]]


def sanitize_text(column: ColumnLike) -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(as_column(column), F.lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_computed_columns(
    df: DataFrame, source: Column, ddl: str, make_batch_fn: Callable[[], BatchFunction]
) -> DataFrame:
    """Add the columns declared in `ddl`, computed from `source` by an Arrow UDF without a shuffle.

    `make_batch_fn` runs once per task and returns a function that maps a list of source values to one tuple per
    value. Only `source` leaves the JVM, and only a few hundred of its values are held as Python objects at a time.
    """
    schema = StructType.fromDDL(ddl)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            for offset in range(0, len(batch), _BATCH_SIZE):
                yield pa.array(
                    list(batch_fn(batch.slice(offset, _BATCH_SIZE).to_pylist())),
                    arrow_type,
                )

    struct_col = unique_column_name(df, "_computed")
    # The explode blocks predicate pushdown, so a downstream filter cannot evaluate the UDF a second time.
    computed_df = df.withColumn(struct_col, F.explode(F.array(compute_columns(source))))
    return computed_df.withColumns(
        {name: F.col(struct_col)[name] for name in schema.names}
    ).drop(struct_col)


def each(function: Callable[..., tuple]) -> BatchFunction:
    return lambda values: map(function, values)


class BoundedCache(dict):
    """Memoizes `function`. The cache is cleared once the total length of its keys reaches `capacity`."""

    def __init__(self, function: Callable, capacity: int = 3_000_000):
        super().__init__()
        self._function = function
        self._capacity = capacity
        self._held = 0

    def __missing__(self, key):
        if self._held >= self._capacity:
            self.clear()
            self._held = 0
        self._held += len(key)
        value = self[key] = self._function(key)
        return value
