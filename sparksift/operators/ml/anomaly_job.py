"""Anomaly jobs: aggregate a source into time buckets, score each series against its baseline, and store the results."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructType

from sparksift.functions.arrays import summarize
from sparksift.functions.columns import alias_columns, all_of, holds, record, total
from sparksift.functions.metrics import most_frequent
from sparksift.functions.times import Interval, add_durations
from sparksift.operators.ml.baseline import (
    Baseline,
    Rule,
    score_series,
    bucket_results,
    learned_models,
)
from sparksift.plans.joins import join_on, lookup_join
from sparksift.plans.projection import union_with_labels
from sparksift.plans.quantiles import exact_percentiles
from sparksift.plans.scratch import checkpointed, materialize
from sparksift.sources.progress import BucketProgress
from sparksift.sources.store import Commit, Store

# Detector function -> (bucket aggregate, noise scale, whether an empty bucket counts as 0).
_FUNCTIONS = {
    "count": (F.count, "count", True),
    "non_zero_count": (F.count, "count", False),
    "distinct_count": (
        lambda field: F.nullifzero(F.count_distinct(field)),
        "count",
        False,
    ),
    "mean": (F.avg, "ratio", False),
    "median": (None, "ratio", False),
    "min": (F.min, "ratio", False),
    "max": (F.max, "ratio", False),
    "sum": (total, "ratio", True),
    "non_null_sum": (F.sum, "ratio", False),
    "varp": (F.var_pop, "ratio", False),
}


@dataclass(frozen=True)
class Detector:
    """An aggregate function over a field. A 'high_' or 'low_' prefix makes it one-sided; 'max' and 'min' always are."""

    name: str
    field: str = "*"
    rules: Sequence[Rule] = ()

    @property
    def function(self) -> str:
        return self.name.removeprefix("high_").removeprefix("low_")

    @property
    def aggregate(self) -> Column:
        return _FUNCTIONS[self.function][0](self.field).cast("double")

    @property
    def side(self) -> str:
        return {"high": "high", "max": "high", "low": "low", "min": "low"}.get(
            self.name.partition("_")[0], "both"
        )

    def check(self, schema: StructType) -> None:
        if self.function not in _FUNCTIONS:
            raise ValueError(f"unknown detector function '{self.name}'")
        if self.function in ("count", "non_zero_count") and self.field == "*":
            return
        expected_type = DataType if self.function.endswith("count") else NumericType
        if self.field not in schema.names or not isinstance(
            schema[self.field].dataType, expected_type
        ):
            raise ValueError(
                f"the detector '{self.name}' cannot work on '{self.field}'"
            )


@dataclass(frozen=True)
class AnomalyJob:
    """Anomaly job configuration. Each detector is modelled separately for every combination of the `by` fields.

    A bucket closes once rows have arrived `latency` after its end. Set `arrival` to the ingestion time column if there
    is one; otherwise a single future-dated row from clock skew closes buckets early. `drop_copies` deduplicates
    identical rows. With `settling_buckets`, a series that first appears at least that many buckets after the job's
    first bucket is itself an anomaly.
    """

    time: str
    bucket_span: str
    detectors: Sequence[Detector]
    by: Sequence[str] = ()
    calendar: Sequence[tuple[datetime, datetime]] = ()
    record_threshold: float = 50
    arrival: str | None = None
    latency: str = "0s"
    drop_copies: bool = False
    settling_buckets: int | None = None

    def baseline(self, detector: Detector, first_bucket: int | None = None) -> Baseline:
        _, scale, empty_is_zero = _FUNCTIONS[detector.function]
        settling_end = (
            None
            if None in (first_bucket, self.settling_buckets)
            else first_bucket + self.settling_buckets
        )
        return Baseline(
            self.bucket_span,
            scale,
            detector.side,
            empty_is_zero,
            detector.rules,
            self.calendar,
            settling_end,
        )

    def check(self, schema: StructType) -> None:
        if missing := sorted(
            {self.time, self.arrival or self.time, *self.by} - set(schema.names)
        ):
            raise ValueError(f"the source lacks {missing}")
        if not self.detectors or len(
            {detector.name for detector in self.detectors}
        ) < len(self.detectors):
            raise ValueError("a job needs detectors with different names")
        for detector in self.detectors:
            detector.check(schema)
            self.baseline(detector)


def run_anomaly_job(
    source_df: DataFrame,
    job: AnomalyJob,
    destination: str,
    until: datetime | None = None,
) -> Store:
    """Process the data added since the last run. If `until` is set, stop at that time and close all earlier buckets.

    Writes all scored `buckets`, the anomalous ones as `records`, and the `models` to the store. Results marked `is_open`
    are provisional, and the next run replaces them. Closed results are immutable, so late-arriving rows for
    a closed bucket are counted as `missed` in the `intake` table. The store's notes hold the totals
    `processed_records`, `missed_records` and `invalid_time_records`.
    """
    job.check(source_df.schema)
    settings = {
        "bucket_span": job.bucket_span,
        "by": job.by,
        "detectors": {d.name: d.field for d in job.detectors},
    }
    store = Store(source_df.sparkSession, destination)
    interval = Interval(job.bucket_span)
    store.require_settings(**settings)
    if until is not None:
        source_df = source_df.filter(
            F.isnull(job.time) | (F.col(job.time) < interval.floor(F.lit(until)))
        )
    watermarks = _marks(source_df, job, store.notes, until)

    was_closed = holds(F.col("bucket") < F.lit(store.notes.get("first_open")))
    progress = BucketProgress(store, source_df, job.time, interval)
    changed_buckets_df = progress.grown()
    intake_df = store.read_or_empty(
        "intake", "bucket long, processed long, missed long"
    )
    batch_df = progress.rows_of(
        changed_buckets_df.select("bucket").union(
            intake_df.filter(~was_closed).select("bucket")
        )
    )
    batch_df = batch_df.distinct() if job.drop_copies else batch_df
    aggregates = {
        detector.name: detector.aggregate
        for detector in job.detectors
        if detector.function != "median"
    }
    if len(aggregates) < len(job.detectors):
        batch_df = materialize(batch_df)
    aggregated_df = materialize(
        batch_df.groupBy(*job.by, "bucket").agg(
            F.count("*").alias("_rows"), *alias_columns(aggregates)
        )
    )

    has_valid_keys = all_of(map(F.isnotnull, [*job.by, "bucket"]))
    values_df = (
        _bucket_values(batch_df, aggregated_df, job)
        .filter(has_valid_keys & ~was_closed)
        .dropna(subset="actual")
    )
    baselines = {
        detector.name: job.baseline(detector, watermarks["first_bucket"])
        for detector in job.detectors
    }
    models_df = store.read("models") if "models" in store else None
    first_open = (
        -math.inf if watermarks["first_open"] is None else watermarks["first_open"]
    )
    scored_df = materialize(
        score_series(values_df, job.by, baselines, models_df, first_open)
    )

    open_key_df = source_df.sparkSession.sql("SELECT true AS is_open")
    with store.commit(**settings, **watermarks) as commit:
        buckets_df = commit.merge(
            "buckets",
            bucket_results(scored_df, job.by, job.bucket_span),
            ["is_open"],
            open_key_df,
        )
        records_df = buckets_df.filter(F.col("score") >= job.record_threshold)
        commit.merge("records", records_df, ["is_open"], open_key_df, ["detector"])
        commit.merge("models", learned_models(scored_df, job.by), ["detector", *job.by])
        progress.record(commit, changed_buckets_df)
        _record_intake(
            commit,
            intake_df,
            aggregated_df.filter(has_valid_keys | F.isnull("bucket")),
            was_closed,
        )
    return store


def _marks(
    source_df: DataFrame, job: AnomalyJob, metadata: dict, until: datetime | None
) -> dict[str, int | None]:
    """Return the job's first bucket and its first open bucket. The latter is a watermark and never decreases."""
    interval = Interval(job.bucket_span)
    cutoff_time = (
        F.lit(until)
        if until
        else add_durations(F.max(job.arrival or job.time), f"-{job.latency}")
    )
    watermarks = {
        "first_bucket": F.coalesce(
            F.lit(metadata.get("first_bucket")), interval.number(F.min(job.time))
        ),
        "first_open": F.greatest(
            F.lit(metadata.get("first_open")), interval.number(cutoff_time)
        ),
    }
    return source_df.agg(*alias_columns(watermarks)).first().asDict()


def _record_intake(
    commit: Commit, intake_df: DataFrame, aggregated_df: DataFrame, was_closed: Column
) -> None:
    counts_df = aggregated_df.groupBy("bucket").agg(F.sum("_rows").alias("_now"))
    processed = F.when(was_closed, F.zeroifnull("processed")).otherwise(F.col("_now"))
    updates_df = join_on(counts_df, intake_df, ["bucket"], "left").select(
        "bucket",
        processed.alias("processed"),
        (F.col("_now") - processed).alias("missed"),
    )
    merged_df = commit.replace(
        "intake",
        join_on(intake_df, counts_df, ["bucket"], "left_anti", null_safe=True).union(
            updates_df
        ),
    )
    totals = {
        "processed_records": total(F.when(F.isnotnull("bucket"), F.col("processed"))),
        "missed_records": total("missed"),
        "invalid_time_records": total(F.when(F.isnull("bucket"), F.col("processed"))),
    }
    commit.notes.update(merged_df.agg(*alias_columns(totals)).first().asDict())


def _bucket_values(
    batch_df: DataFrame, aggregated_df: DataFrame, job: AnomalyJob
) -> DataFrame:
    """Return `actual` and `samples` per detector, series and bucket. Only medians rescan the raw rows."""
    keys = [*job.by, "bucket"]

    def get_detector_values(detector: Detector) -> DataFrame:
        if detector.function == "median":
            medians_df = exact_percentiles(
                batch_df, detector.field, {"actual": 50}, keys
            )
            return medians_df.withColumnRenamed("value_count", "samples")
        return aggregated_df.select(
            *keys, F.col(detector.name).alias("actual"), F.lit(1).alias("samples")
        )

    return union_with_labels(
        "detector",
        {detector.name: get_detector_values(detector) for detector in job.detectors},
    )


def overall_buckets(
    records_df: DataFrame, interval: Interval, entity_column: str, top_n: int = 1
) -> DataFrame:
    """Roll up anomaly records (`job`, entity, `bucket_start`, `score`) into coarser buckets.

    `job_scores` maps each job to its highest score, `overall_score` is the mean of the `top_n` job scores, and
    `top` is the highest-scoring record. Ties are broken by earliest bucket, then by entity in ascending order.
    """
    sort_key = record(
        lowness=-F.col("score"), bucket_start="bucket_start", entity=entity_column
    )
    job_scores_df = records_df.groupBy(
        interval.floor("bucket_start").alias("overall_start"), "job"
    ).agg(F.max("score").alias("score"), F.min(sort_key).alias("top"))
    return job_scores_df.groupBy("overall_start").agg(
        F.map_from_entries(F.collect_list(F.struct("job", "score"))).alias(
            "job_scores"
        ),
        summarize(
            F.slice(F.sort_array(F.collect_list("score"), asc=False), 1, top_n), "avg"
        ).alias("overall_score"),
        F.min("top").dropFields("lowness").alias("top"),
    )


def influencers(
    records_df: DataFrame, interval: Interval, entity_column: str, min_score: float
) -> DataFrame:
    """Return the maximum `score` per overall bucket for each entity that scores at least `min_score`."""
    high_scores_df = records_df.filter(F.col("score") >= min_score)
    return high_scores_df.groupBy(
        interval.floor("bucket_start").alias("overall_start"), entity_column
    ).agg(F.max("score").alias("score"))


def explain_overall_buckets(
    records_df: DataFrame,
    events_df: DataFrame,
    interval: Interval,
    entity_column: str,
    contributor_column: str,
    top_n: int = 1,
    min_influencer_score: float = 30,
) -> DataFrame:
    """Return `overall_buckets` with the `influencers` ranked by score and the top record's `top_contributor`.

    `events_df` holds the records' source rows, with the entity, `bucket_start` and contributor columns.
    """
    records_df = checkpointed(records_df)
    overall_df = checkpointed(
        overall_buckets(records_df, interval, entity_column, top_n)
    )
    ranked_entities = F.sort_array(
        F.collect_list(record(lowness=-F.col("score"), entity=entity_column))
    )["entity"]
    influencers_df = (
        influencers(records_df, interval, entity_column, min_influencer_score)
        .groupBy("overall_start")
        .agg(ranked_entities.alias("influencers"))
    )

    top_records_df = overall_df.select(
        "overall_start", "top.bucket_start", F.col("top.entity").alias(entity_column)
    )
    counts_df = (
        events_df.filter(F.isnotnull(contributor_column))
        .groupBy(entity_column, "bucket_start", contributor_column)
        .count()
    )
    contributors_df = lookup_join(
        counts_df,
        top_records_df,
        [entity_column, "bucket_start"],
        spread_by=contributor_column,
    )
    top_contributors_df = contributors_df.groupBy("overall_start").agg(
        most_frequent(contributor_column, "count").alias("top_contributor")
    )
    enriched_df = overall_df.join(influencers_df, "overall_start", "left").join(
        top_contributors_df, "overall_start", "left"
    )
    return enriched_df.withColumn("influencers", F.coalesce("influencers", F.array()))
