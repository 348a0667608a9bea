"""Tables hash-partitioned by key, so that key lookups read only the matching partitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksift.plans.joins import lookup_join
from sparksift.plans.partitions import estimate_size_bytes

SHARD = "shard"

_SOURCE_BYTES_PER_SHARD = 256 << 20
_MIN_SHARDS, _MAX_SHARDS = 8, 8192


def estimate_shard_count(source: DataFrame) -> int:
    """Return a shard count for a table derived from `source`, based on the source's estimated size."""
    return min(
        max(estimate_size_bytes(source) // _SOURCE_BYTES_PER_SHARD, _MIN_SHARDS),
        _MAX_SHARDS,
    )


@dataclass(frozen=True)
class Sharding:
    key: str
    shards: int

    @property
    def shard(self) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key).cast("string")), self.shards).cast(
            "int"
        )

    def laid_out(self, df: DataFrame, *order_by: str) -> DataFrame:
        """Prepare `df` for a write partitioned by `SHARD` and sorted by key. Skewed shards are split across tasks."""
        rebalanced = df.withColumn(SHARD, self.shard).hint("rebalance", SHARD)
        return rebalanced.sortWithinPartitions(SHARD, self.key, *order_by)

    def shards_of(self, keys: DataFrame) -> Column:
        """Return a partition filter for the shards that `keys` hash to. Only shard IDs are collected to the driver."""
        return F.col(SHARD).isin(
            [row[0] for row in keys.select(self.shard).distinct().collect()]
        )

    def rows_for(
        self, sharded_df: DataFrame, keys: DataFrame, spread_by: str
    ) -> DataFrame:
        """Return the rows of `sharded_df` that match `keys`."""
        pruned = sharded_df.filter(self.shards_of(keys)).drop(SHARD)
        return lookup_join(
            pruned,
            keys.select(self.key).distinct(),
            [self.key],
            "left_semi",
            spread_by=spread_by,
        )
