"""Change detection for incremental jobs: find the time buckets of a growing table that need reprocessing.

A high-water mark is not enough, because rows arrive late, early and in backfills. Comparing per-bucket row counts
handles these cases and reads only the time column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparksift.functions.times import Interval
from sparksift.plans.joins import join_on, lookup_join
from sparksift.plans.scratch import materialize
from sparksift.sources.store import Commit, Store

_BUCKET_COUNTS = "tallies"


@dataclass(frozen=True)
class BucketProgress:
    """Compares a source's row counts per time `bucket` with the counts recorded in a store."""

    store: Store
    source: DataFrame
    time: str
    interval: Interval

    def grown(self) -> DataFrame:
        """Return each `bucket` that is new or has more `rows` than recorded. Buckets shrunk by a purge are ignored."""
        counts = self.source.groupBy(
            self.interval.number(self.time).alias("bucket")
        ).agg(F.count("*").alias("rows"))
        if _BUCKET_COUNTS in self.store:
            recorded = self.store.read(_BUCKET_COUNTS).withColumnRenamed(
                "rows", "_known"
            )
            counts = join_on(
                counts,
                recorded,
                ["bucket"],
                "left_anti",
                null_safe=True,
                where=F.expr("rows <= _known"),
            )
        return materialize(counts)

    def rows_of(self, buckets: DataFrame) -> DataFrame:
        """Return the source rows in `buckets` with their `bucket`. The time range filter is pushed down to the scan."""
        bucketed = self.source.withColumn("bucket", self.interval.number(self.time))
        time_col = F.col(self.time)
        if _BUCKET_COUNTS not in self.store:
            return bucketed
        start_bucket, end_bucket = buckets.agg(
            F.min("bucket"), F.max("bucket") + 1
        ).first()
        start, end = (
            self.interval.start(F.lit(bucket).cast("long"))
            for bucket in (start_bucket, end_bucket)
        )
        df = bucketed.filter(time_col.isNull() | (time_col >= start) & (time_col < end))
        return lookup_join(
            df,
            buckets.select("bucket"),
            ["bucket"],
            "left_semi",
            spread_by=self.time,
            null_safe=True,
        )

    def record(self, commit: Commit, bucket_counts: DataFrame) -> None:
        commit.merge(_BUCKET_COUNTS, bucket_counts, ["bucket"])
