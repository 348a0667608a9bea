"""Throttled alerts for closed time buckets that meet a condition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparksift.functions.times import add_durations
from sparksift.plans.joins import join_on
from sparksift.plans.scratch import checkpointed
from sparksift.sources.store import Commit, Store
from sparksift.streaming.windows import Buckets


class Watch:
    """Evaluates `condition` on each bucket and fires at most once per `throttle` period for each `by` key.

    Every matching bucket is written to the store's `history` table with a `state` of 'fired' or 'throttled'.
    The fired rows are also exposed as the `alerts` view.
    """

    def __init__(
        self,
        buckets: Buckets,
        by: Sequence[str],
        condition: Column,
        throttle: str,
        destination: str,
    ):
        self._buckets = buckets
        self._by = list(by)
        self._condition = condition
        self._throttle = throttle
        self.store = Store(buckets.feed.spark, destination)

    def run(self) -> StreamingQuery:
        return self._buckets.feed.run_into(
            self.store, self._buckets.closing.filter(self._condition), self._record
        )

    def so_far(self) -> DataFrame:
        """Return the committed history plus the rows that the open buckets would add if they closed now."""
        pending = self._with_state(
            checkpointed(self._buckets.still_open().filter(self._condition))
        )
        return self.store.read_or_empty("history", pending.schema).unionByName(pending)

    def _record(self, df: DataFrame, commit: Commit) -> None:
        appended = commit.append(
            "history", self._with_state(checkpointed(df)), ["state"]
        )
        commit.name_part("alerts", "history", "state = 'fired'", df.columns)
        last_fired = (
            appended.filter("state = 'fired'")
            .groupBy(*self._by)
            .agg(F.max("window_start").alias("fired_at"))
        )
        commit.merge("last_fired", last_fired, self._by)

    def _with_state(self, df: DataFrame) -> DataFrame:
        """Add a `state` of 'fired' or 'throttled' to each matching bucket in `df`.

        A key has at most one row per bucket, so it has few enough rows to process sequentially in an array.
        """
        starts_by_key = df.groupBy(*self._by).agg(
            F.sort_array(F.collect_list("window_start")).alias("_starts")
        )
        last_fired = self.store.read_or_empty(
            "last_fired",
            df.select(*self._by, F.col("window_start").alias("fired_at")).schema,
        )

        def apply_throttle(acc: Column, start: Column) -> Column:
            fired_at = F.coalesce(F.try_element_at(acc, F.lit(-1)), "fired_at")
            return F.when(
                start < add_durations(fired_at, self._throttle), acc
            ).otherwise(F.array_append(acc, start))

        fired_starts = F.aggregate(
            "_starts", F.array().cast("array<timestamp>"), apply_throttle
        )
        fired = join_on(
            starts_by_key, last_fired, self._by, "left", null_safe=True
        ).select(
            *self._by,
            F.explode(fired_starts).alias("window_start"),
            F.lit("fired").alias("state"),
        )
        return join_on(
            df, fired, [*self._by, "window_start"], "left", null_safe=True
        ).fillna({"state": "throttled"})
