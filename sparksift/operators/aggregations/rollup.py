"""Persisted time series rollups that serve coarser-grained queries without reading the raw rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, NumericType, StructType, TimestampType

from sparksift.functions.columns import alias_columns, total
from sparksift.functions.times import UNIT_MILLIS, Interval, epoch_millis, millis
from sparksift.operators.aggregations.buckets import aggregate
from sparksift.sources.progress import BucketProgress
from sparksift.sources.store import Store

# For each partial aggregate: the function applied to raw values, and the function that merges partial results.
_PARTIAL_AGGREGATES = {
    "min": (F.min, F.min),
    "max": (F.max, F.max),
    "sum": (total, F.sum),
    "count": (F.count, F.sum),
}


@dataclass(frozen=True)
class Rollup:
    """The dimensions and metrics stored in a rollup.

    Rows are grouped by a fixed `interval` of `time`, by `terms`, and by `histograms`, which maps each name to a
    field and a bucket width. `metrics` maps each name to a field whose min, max, sum and count are stored.
    """

    time: str
    interval: str
    terms: Sequence[str] = ()
    histograms: Mapping[str, tuple[str, float]] = field(default_factory=dict)
    metrics: Mapping[str, str] = field(default_factory=dict)

    def check(self, schema: StructType) -> None:
        millis(self.interval)
        numeric_cols = [
            *(source for source, _ in self.histograms.values()),
            *self.metrics.values(),
        ]
        required_types = [
            (self.time, TimestampType),
            *((name, AtomicType) for name in self.terms),
        ]
        for name, expected_type in required_types + [
            (name, NumericType) for name in numeric_cols
        ]:
            if name not in schema.names or not isinstance(
                schema[name].dataType, expected_type
            ):
                raise ValueError(
                    f"'{name}' cannot be rolled up: it has to be a column of {expected_type.__name__}"
                )
        if any(width <= 0 for _, width in self.histograms.values()):
            raise ValueError("histogram buckets must be wider than zero")

    def summarize(self, df: DataFrame) -> DataFrame:
        bins = {
            name: F.col(source) - F.pmod(source, width)
            for name, (source, width) in self.histograms.items()
        }
        keys = [
            Interval(self.interval).floor(self.time).alias("bucket_start"),
            *self.terms,
            *alias_columns(bins),
        ]
        partial_aggs = {
            f"{name}_{stat}": agg_fn(source)
            for name, source in self.metrics.items()
            for stat, (agg_fn, _) in _PARTIAL_AGGREGATES.items()
        }
        return aggregate(df.filter(F.isnotnull(self.time)), keys, partial_aggs)


def build_rollup(
    source: DataFrame,
    rollup: Rollup,
    destination: str,
    until: datetime | None = None,
    drop_copies: bool = False,
) -> Store:
    """Incrementally refresh the `summary` table, stopping at the last bucket that ends by `until` if it is set.

    Later runs recompute and overwrite every bucket that has new rows, regardless of its age. With `drop_copies`,
    identical rows are deduplicated; only rows in the recomputed buckets are shuffled.
    """
    rollup.check(source.schema)
    store = Store(source.sparkSession, destination)
    interval_ms = millis(rollup.interval)
    store.require_settings(rollup=asdict(rollup))
    cutoff_ms = epoch_millis(until or datetime.now(UTC)) // interval_ms * interval_ms
    if until is not None:
        source = source.filter(
            F.col(rollup.time) < F.timestamp_millis(F.lit(cutoff_ms))
        )
    progress = BucketProgress(store, source, rollup.time, Interval(rollup.interval))
    changed_buckets = progress.grown()
    changed_df = progress.rows_of(changed_buckets)
    with store.commit(rollup=asdict(rollup)) as commit:
        written = commit.merge(
            "summary",
            rollup.summarize(changed_df.distinct() if drop_copies else changed_df),
            ["bucket_start"],
        )
        progress.record(commit, changed_buckets)
        if until is None:
            started_buckets = written.filter(F.unix_millis("bucket_start") <= cutoff_ms)
            cutoff_ms = started_buckets.agg(
                F.unix_millis(F.max("bucket_start"))
            ).first()[0]
        watermarks = (store.notes.get("complete_until"), cutoff_ms)
        commit.notes["complete_until"] = max(
            (ts for ts in watermarks if ts is not None), default=None
        )
    return store


def rollup_search(
    store: Store,
    interval: Interval,
    by: Sequence[str] = (),
    metrics: Sequence[str] = (),
    where: Column | None = None,
    live: DataFrame | None = None,
) -> DataFrame:
    """Compute count, min, max, sum and avg per coarser bucket from the rollup and any `live` rows past its watermark.

    Raises ValueError if the rollup cannot answer the query exactly. `where` may only reference its term fields.
    """
    rollup = Rollup(**store.notes["rollup"])
    summary = store.read("summary")
    _validate_query(rollup, summary, interval, by, metrics, where)
    if live is not None and store.notes["complete_until"] is None:
        summary = rollup.summarize(live)
    elif live is not None:
        watermark = F.timestamp_millis(F.lit(store.notes["complete_until"]))
        summary = summary.filter(F.col("bucket_start") < watermark).unionByName(
            rollup.summarize(live.filter(F.col(rollup.time) >= watermark))
        )

    merge_aggs = {
        f"{name}_{stat}": merge_fn(f"{name}_{stat}")
        for name in metrics
        for stat, (_, merge_fn) in _PARTIAL_AGGREGATES.items()
    }
    means = {
        f"{name}_avg": F.try_divide(f"{name}_sum", f"{name}_count") for name in metrics
    }
    grouped = (summary if where is None else summary.filter(where)).groupBy(
        interval.floor("bucket_start").alias("bucket_start"), *by
    )
    return grouped.agg(
        F.sum("doc_count").alias("doc_count"), *alias_columns(merge_aggs)
    ).withColumns(means)


def _validate_query(
    rollup: Rollup,
    summary: DataFrame,
    interval: Interval,
    by: Sequence[str],
    metrics: Sequence[str],
    where: Column | None,
) -> None:
    # Across time zones, local midnight is only guaranteed to align with a 15-minute UTC boundary.
    calendar_grain = UNIT_MILLIS["d"] if interval.zone == "UTC" else millis("15m")
    durations_ms = (
        calendar_grain if interval.is_calendar else millis(interval.unit)
    ), millis(interval.offset or "0s")
    if any(duration % millis(rollup.interval) for duration in durations_ms):
        raise ValueError(
            f"buckets of {interval.unit} cannot be made from a summary by {rollup.interval}"
        )
    if missing_fields := sorted(
        set(by) - {*rollup.terms, *rollup.histograms}
        | set(metrics) - set(rollup.metrics)
    ):
        raise ValueError(f"the summary lacks {missing_fields}")
    if where is not None:
        try:
            summary.select(*rollup.terms).select(where)
        except AnalysisException as error:
            raise ValueError(
                f"the summary can only be filtered on {list(rollup.terms)}"
            ) from error
