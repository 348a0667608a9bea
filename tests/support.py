"""Shared test helpers."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparksift.jobs.shop import SCHEMAS

# Disable broadcast joins and AQE partition coalescing so that small tables are planned like large ones.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def plain(value):
    """Normalize a value so that Spark and DuckDB results can be compared."""
    if isinstance(value, datetime):
        return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
    if isinstance(value, Decimal):
        return int(value) if value == int(value) else float(value)
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    return [plain(element) for element in value] if isinstance(value, list) else value


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted in ascending order with nulls first."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    return sorted(
        zip(
            *(
                [plain(value) for value in column.to_pylist()]
                for column in result.columns
            )
        ),
        key=_sort_key,
    )


def collect_values(df: DataFrame, column: str) -> list:
    return [row[0] for row in rows_of(df, column)]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Run a query and return its total uncompressed shuffle size in bytes."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(element) for element in value]
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def is_close(first, second) -> bool:
    if isinstance(first, (list, tuple)) and isinstance(second, (list, tuple)):
        return len(first) == len(second) and all(map(is_close, first, second))
    if (
        first is not None
        and second is not None
        and float in (type(first), type(second))
    ):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return first == second


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for actual_row, expected_row in zip(
        rows_of(actual.select(sort_columns)), rows_of(expected.select(sort_columns))
    ):
        assert is_close(
            actual_row, expected_row
        ), f"{sort_columns}: {actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def spy_on_row_counts(monkeypatch, module, function_name: str) -> list[int]:
    """Patch a module's function and return a list that records the row count of its first argument on each call."""
    row_counts = []
    original = getattr(module, function_name)

    def spy(rows: DataFrame, *args, **kwargs):
        row_counts.append(rows.count())
        return original(rows, *args, **kwargs)

    monkeypatch.setattr(module, function_name, spy)
    return row_counts


class FakeShop:
    """A directory of shop tables populated with test data. Columns omitted from a row default to null."""

    def __init__(self, folder: Path):
        self.folder, self._files = str(folder), 0

    def add(self, table_name: str, rows: list[dict]) -> str:
        """Append a Parquet file to a table, with a later mtime than all previous files, and return the data directory."""
        self._files += 1
        path = (
            Path(self.folder) / f"{table_name}.parquet" / f"{self._files:05d}.parquet"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        staging_path = path.with_name(f".{path.name}")
        pq.write_table(
            pa.Table.from_pylist(
                rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
            ),
            staging_path,
        )
        os.utime(staging_path, (1_700_000_000 + self._files,) * 2)
        staging_path.rename(path)
        return self.folder


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_frame(data_dir: str, table_name: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pandas()


def table(schema: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples, or from scalar values for a single-column schema."""
    struct = StructType.fromDDL(schema)
    records = [
        dict(zip(struct.names, row if isinstance(row, tuple) else (row,)))
        for row in rows
    ]
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def applied(
    function: Callable[[Column], Column], values: Iterable, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results."""
    result_df = table(f"value {data_type}", [(value,) for value in values]).select(
        function(F.col("value"))
    )
    return [plain(result) for result in result_df.toArrow()[0].to_pylist()]


def assert_maps(function: Callable[[Column], Column], cases: dict) -> None:
    """Assert that a column function maps each input string in `cases` to its expected value."""
    assert dict(zip(cases, applied(function, cases))) == cases
