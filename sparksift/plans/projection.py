"""Projections and unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparksift.functions.columns import NamedColumns, alias_columns


def with_once(df: DataFrame, columns: NamedColumns) -> DataFrame:
    """Like `withColumns`, but evaluate expensive expressions, such as tokenizing or parsing, once per row.

    Catalyst pushes a filter through a projection by inlining the projected expression at every
    reference. It cannot do so through a generator, so these columns are wrapped in one.
    Filters on the other columns are still pushed down to the scan.
    """
    if not columns:
        return df
    packed = df.select(
        "*", F.explode(F.array(F.struct(*alias_columns(columns)))).alias("_once")
    )
    return packed.withColumns(
        {name: F.col(f"_once.`{name}`") for name in columns}
    ).drop("_once")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_labels(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames, adding each one's mapping key as the leading column `label_col`."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )
