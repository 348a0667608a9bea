"""Detect late data that arrived after its time bucket was finalized."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparksift.functions.times import Interval, add_durations
from sparksift.sources.store import Store
from sparksift.streaming.windows import Timing


@dataclass(frozen=True)
class DelayCheck:
    """Checks for late data in buckets of length `span` that are finalized `delay` after they end."""

    store: Store
    timing: Timing
    span: str
    delay: str

    def finalize(self, df: DataFrame) -> DataFrame:
        """Save each bucket's row count at finalization time to the `finalized` table."""
        on_time = self._bucketed(df).filter(
            F.col(self.timing.arrival)
            <= add_durations("bucket_start", self.span, self.delay)
        )
        return self.store.save(
            "finalized",
            on_time.groupBy("bucket_start").agg(F.count("*").alias("finalized_count")),
        )

    def recount(self, df: DataFrame) -> DataFrame:
        """Save buckets with late rows to the `annotations` table, along with the delay needed to include them."""
        counts = (
            self._bucketed(df)
            .groupBy("bucket_start")
            .agg(
                F.count("*").alias("actual_count"),
                F.max(self.timing.arrival).alias("_latest"),
            )
        )
        joined = counts.join(
            self.store.read("finalized"), "bucket_start", "left"
        ).fillna({"finalized_count": 0})
        annotations = joined.withColumn(
            "bucket_end", add_durations("bucket_start", self.span)
        ).selectExpr(
            "bucket_start",
            "bucket_end",
            "finalized_count",
            "actual_count",
            "actual_count - finalized_count AS missed",
            "ceil((unix_micros(_latest) - unix_micros(bucket_end)) / 1e6) AS needed_delay_s",
            "format_string('%d rows were missed; a delay of %d s would have caught them', missed, needed_delay_s)"
            " AS annotation",
        )
        return self.store.save("annotations", annotations.filter("missed > 0"))

    def _bucketed(self, df: DataFrame) -> DataFrame:
        event_column = self.timing.event
        return df.dropna(subset=event_column).withColumn(
            "bucket_start", Interval(self.span).floor(event_column)
        )
