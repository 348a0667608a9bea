"""Joins that broadcast based on measured size and otherwise salt hot keys."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from sparksift.functions.columns import all_of, sum_of, total
from sparksift.plans.partitions import get_shuffle_partition_count
from sparksift.plans.scratch import checkpointed, materialize

_SLOT_BYTES = 8
_HOT_KEY_SAMPLE_FRACTION = 0.05
# Node types allowed in an optimized plan that only scans stored data.
_SCAN_NODES = {"Project", "Filter", "LogicalRelation", "LogicalRDD", "LocalRelation"}


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, or a negative value if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def fits_broadcast(df: DataFrame) -> bool:
    """Measure whether `df` fits the broadcast threshold. Spark's own estimate is far too low after an explode."""
    limit = broadcast_limit(df.sparkSession)
    if limit < 0:
        return False
    var_sizes = (
        _variable_length_bytes(F.col(f"`{field.name}`"), field.dataType)
        for field in df.schema
    )
    fixed_size = F.lit(_SLOT_BYTES * (len(df.columns) + 1))
    return (
        df.agg(
            total(
                sum_of([fixed_size, *(size for size in var_sizes if size is not None)])
            )
        ).first()[0]
        <= limit
    )


def _variable_length_bytes(value: Column, data_type: DataType) -> Column | None:
    if isinstance(data_type, (StringType, BinaryType)):
        return F.zeroifnull(F.octet_length(value))
    if isinstance(data_type, (ArrayType, MapType, StructType, VariantType)):
        # Each element takes at least three characters as a string, and its text plus one slot in the row format.
        return F.zeroifnull(F.octet_length(value.cast("string"))) * 3
    return None


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Equi-join on `keys`, keeping only the left side's key columns. With `null_safe`, null keys match each other."""
    right_keys = {key: f"_right_{key}" for key in keys}
    predicates = [
        F.expr(f"`{key}` {'<=>' if null_safe else '='} `{alias}`")
        for key, alias in right_keys.items()
    ]
    condition = all_of(predicates if where is None else [*predicates, where])
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    null_safe: bool = False,
    where: Column | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a `lookup` table with few rows per key.

    The lookup is broadcast if it fits the broadcast threshold. Otherwise this falls back to `salted_join`,
    which salts hot keys by their `spread_by` value. `how` must be inner, left, left_semi or left_anti.
    """
    lookup = checkpointed(lookup)
    if fits_broadcast(lookup):
        return join_on(
            df, F.broadcast(lookup), keys, how, null_safe=null_safe, where=where
        )
    return salted_join(
        df,
        lookup,
        keys,
        how,
        spread_by=spread_by,
        null_safe=null_safe,
        where=where,
        counts=counts,
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    null_safe: bool = False,
    where: Column | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of `df` and replicates their `lookup` rows for each salt.

    `df` is computed once. Hot keys come from `counts`, a table of the keys and their `count`, if provided.
    Otherwise the key columns are sampled, after materializing `df` unless it is already a plain scan.
    """
    if counts is None:
        df = df if _is_scan(df.select(*keys)) else materialize(df)
        counts = (
            df.select(*keys)
            .sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
            .withColumn("count", F.lit(1))
        )
    hot_keys = F.broadcast(_find_hot_keys(counts, keys))
    num_salts = F.coalesce("_shares", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            join_on(side, hot_keys, keys, "left", null_safe=True)
            .withColumn("_salt", salt)
            .drop("_shares")
        )

    salted = add_salt(df, F.pmod(F.xxhash64(spread_by), num_salts).cast("int"))
    replicated = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))).hint(
        "merge"
    )
    return join_on(
        salted, replicated, [*keys, "_salt"], how, null_safe=null_safe, where=where
    ).drop("_salt")


def _is_scan(df: DataFrame) -> bool:
    node = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in _SCAN_NODES:
        if node.children().isEmpty():
            return True
        node = node.children().head()
    return False


def _find_hot_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that would fill over a quarter of a partition (so at most four per partition) and their salt counts.

    Hot keys only affect how work is distributed. They are checkpointed so that both join sides see the same result.
    """
    max_hot_keys = 4 * get_shuffle_partition_count(counts.sparkSession)
    # The rollup adds a grand total row with a null key, so one pass yields both per-key and overall counts.
    totals = (
        counts.select(F.struct(*keys).alias("_key"), "count")
        .rollup("_key")
        .agg(F.sum("count").alias("count"))
    )
    top_keys = totals.orderBy(F.desc("count")).limit(max_hot_keys + 1)
    num_salts = F.ceil(
        F.col("count") / F.max("count").over(Window.partitionBy()) * max_hot_keys
    ).cast("int")
    hot_keys = top_keys.withColumn("_shares", num_salts).filter(
        "_key IS NOT NULL AND _shares > 1"
    )
    return checkpointed(hot_keys.select("_key.*", "_shares"))
