"""Streaming anomaly detection on finalized time buckets, with model state persisted across restarts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparksift.functions.times import Interval
from sparksift.operators.ml.baseline import (
    Baseline,
    score_series,
    bucket_results,
    learned_models,
)
from sparksift.plans.scratch import materialize
from sparksift.sources.store import Commit, Store
from sparksift.streaming.windows import Buckets


class AnomalyStream:
    """Scores `actual`, an expression over the bucket measures, for each `by` key.

    The scored `buckets` and the `models` tables are written in a single commit to keep them consistent.
    """

    def __init__(
        self,
        buckets: Buckets,
        by: Sequence[str],
        actual: Column,
        baseline: Baseline,
        destination: str,
    ):
        self._buckets = buckets
        self._by = list(by)
        self._actual = actual
        self._baseline = baseline
        self.store = Store(buckets.feed.spark, destination)

    def run(self) -> StreamingQuery:
        return self._buckets.feed.run_into(
            self.store, self._buckets.closing, self._record
        )

    def so_far(self) -> DataFrame:
        """Return the committed results plus provisional results for open buckets, scored as if they closed now."""
        pending_df = self._results(self._advance(self._buckets.still_open()))
        return self.store.read_or_empty("buckets", pending_df.schema).unionByName(
            pending_df
        )

    def _record(self, closed_df: DataFrame, commit: Commit) -> None:
        scored_df = materialize(self._advance(closed_df))
        if not scored_df.isEmpty():
            commit.append("buckets", self._results(scored_df))
            commit.merge("models", learned_models(scored_df, self._by), self._by)

    def _advance(self, buckets_df: DataFrame) -> DataFrame:
        bucket_index = Interval(self._baseline.bucket_span).number("window_start")
        series_df = buckets_df.withColumns(
            {
                "detector": F.lit("actual"),
                "bucket": bucket_index,
                "actual": self._actual,
                "samples": F.lit(1),
            }
        )
        models_df = self.store.read("models") if "models" in self.store else None
        return score_series(
            series_df.dropna(subset="actual"),
            self._by,
            {"actual": self._baseline},
            models_df,
        )

    def _results(self, scored_df: DataFrame) -> DataFrame:
        return bucket_results(scored_df, self._by, self._baseline.bucket_span).drop(
            "detector", "is_open"
        )
