"""A lightweight online time series model, updated once per bucket, and the operator that runs one per series."""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparksift.functions.times import UNIT_MILLIS, Interval, epoch_millis, millis
from sparksift.plans.partitions import repartition_before_fan_out

WARM_UP_BUCKETS = 24
# Variance-stabilizing transforms, which make a series' noise roughly independent of its level.
# Each entry is (transform, inverse transform, minimum standard deviation).
SCALES = {
    "linear": (float, float, 1e-9),
    "count": (
        lambda value: math.sqrt(value + 0.375),
        lambda root: max(max(root, 0) ** 2 - 0.375, 0.0),
        0.5,
    ),
    "ratio": (math.asinh, math.sinh, 0.01),
}
_COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}
_LEVEL_RATE = 0.05
_SEASON_RATE = 0.15
_SPREAD_RATE = 0.01
# An error of this many standard deviations scores 50. Model updates clip errors to the same bound.
_SCORE_HALF_SATURATION = 3.0
_RECORD_WEIGHT = 1.5
_DEVIATION_PER_MEAN_ERROR = math.sqrt(math.pi / 2)
_NEW_SERIES_SCORE = 90.0
_RESULT_SCHEMA = "bucket long, actual double, skipped boolean, typical double, score double, is_open boolean, model string"
_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Rule:
    """An action taken when all conditions match: 'skip_result' zeroes the score, 'skip_model_update' prevents learning.

    A condition compares 'actual', 'typical' or 'diff_from_typical' with a threshold, e.g. ('actual', '<', 5).
    """

    conditions: Sequence[tuple[str, str, float]]
    action: str = "skip_result"

    def __post_init__(self):
        if (
            self.action not in ("skip_result", "skip_model_update")
            or not self.conditions
        ):
            raise ValueError(
                "a rule needs conditions and the action skip_result or skip_model_update"
            )
        for operand, op, _ in self.conditions:
            if (
                operand not in ("actual", "typical", "diff_from_typical")
                or op not in _COMPARISONS
            ):
                raise ValueError(f"unknown rule condition: {operand} {op}")

    def applies(self, actual: float, typical: float) -> bool:
        values = {
            "actual": actual,
            "typical": typical,
            "diff_from_typical": abs(actual - typical),
        }
        return all(
            _COMPARISONS[op](values[operand], threshold)
            for operand, op, threshold in self.conditions
        )


@dataclass
class Model:
    """Exponential smoothing state: a level, hour-of-day seasonal offsets and the mean absolute error."""

    last_bucket: int | None = None
    seen: int = 0
    level: float = 0.0
    spread: float = 0.0
    peak: float = 0.0
    seasons: list[float] = field(default_factory=lambda: [0.0] * 24)
    visits: list[int] = field(default_factory=lambda: [0] * 24)

    def expected(self, hour: int) -> float:
        return self.level + self.seasons[hour]

    def learn(
        self, hour: int, error: float, stddev: float, sqrt_samples: float
    ) -> None:
        self.seen += 1
        self.visits[hour] += 1
        if self.seen == 1:
            self.level = error
            return
        if self.seen > WARM_UP_BUCKETS and self.visits[hour] > 1 and self.spread > 0:
            error = max(
                -_SCORE_HALF_SATURATION * stddev,
                min(error, _SCORE_HALF_SATURATION * stddev),
            )
        self.spread += (abs(error) * sqrt_samples - self.spread) * max(
            2 / self.seen, _SPREAD_RATE
        )
        level_delta = error * _LEVEL_RATE if self.visits[hour] > 1 else 0.0
        self.level += level_delta
        self.seasons[hour] += (error - level_delta) * max(
            1 / self.visits[hour], _SEASON_RATE
        )


@dataclass(frozen=True)
class Baseline:
    """Settings for scoring a series of `bucket_span` buckets from 0 to 100.

    `side` is 'high', 'low' or 'both', and `scale` is one of `SCALES`. With `empty_is_zero`, empty buckets are
    scored too. Buckets that overlap a `calendar` event are excluded from scoring and model updates.

    A series is not scored during model warm-up. However, all normal series are assumed to have appeared by bucket
    `established`. From then on, a new series is an anomaly, as is a count that more than doubles its previous peak
    during warm-up.
    """

    bucket_span: str = "1h"
    scale: str = "linear"
    side: str = "both"
    empty_is_zero: bool = False
    rules: Sequence[Rule] = ()
    calendar: Sequence[tuple[datetime, datetime]] = ()
    established: int | None = None

    def __post_init__(self):
        if (
            self.scale not in SCALES
            or self.side not in ("high", "low", "both")
            or millis(self.bucket_span) <= 0
        ):
            raise ValueError(f"invalid baseline: {self}")
        if any(start >= end for start, end in self.calendar):
            raise ValueError("a calendar event must end after it starts")

    def advance(
        self, model: Model, points: Iterable[tuple[int, float, int]]
    ) -> Iterator[tuple]:
        """Score each new bucket and update the model in place, yielding (bucket, actual, skipped, typical, score).

        `points` are (bucket, value, sample count) tuples in ascending bucket order. The standard error scales with
        1 / sqrt(samples), so four times as many samples halves the expected error.
        """
        span_ms, (transform, inverse_transform, min_stddev) = (
            millis(self.bucket_span),
            SCALES[self.scale],
        )
        events = [
            (epoch_millis(start), epoch_millis(end)) for start, end in self.calendar
        ]
        for bucket, actual, samples in self._unseen(model, points):
            model.last_bucket, sqrt_samples = bucket, math.sqrt(samples)
            hour = bucket * span_ms // UNIT_MILLIS["h"] % 24
            skipped = any(
                start < (bucket + 1) * span_ms and bucket * span_ms < end
                for start, end in events
            )
            typical, error = inverse_transform(model.expected(hour)), transform(
                actual
            ) - model.expected(hour)
            stddev = max(
                model.spread * _DEVIATION_PER_MEAN_ERROR / sqrt_samples, min_stddev
            )
            actions = {
                rule.action for rule in self.rules if rule.applies(actual, typical)
            }
            if skipped or "skip_result" in actions:
                score = 0.0
            elif model.seen >= WARM_UP_BUCKETS:
                score = self._score(model, actual, typical, error / stddev)
            elif self.established is not None and bucket >= self.established:
                score = (
                    self._score(model, actual, typical, 0.0)
                    if model.seen
                    else _NEW_SERIES_SCORE
                )
            else:
                score = 0.0
            yield bucket, actual, skipped, typical if model.seen else None, score
            if not skipped and "skip_model_update" not in actions:
                model.learn(hour, error, stddev, sqrt_samples)
                model.peak = max(model.peak, actual)

    def _unseen(
        self, model: Model, points: Iterable[tuple[int, float, int]]
    ) -> Iterator[tuple[int, float, int]]:
        for point in points:
            if self.empty_is_zero and model.last_bucket is not None:
                yield from (
                    (empty_bucket, 0.0, 1)
                    for empty_bucket in range(model.last_bucket + 1, point[0])
                )
            if model.last_bucket is None or point[0] > model.last_bucket:
                yield point

    def _score(
        self, model: Model, actual: float, typical: float, z_score: float
    ) -> float:
        if (self.side == "high" and actual <= typical) or (
            self.side == "low" and actual >= typical
        ):
            return 0.0
        if self.scale == "count" and actual > 2 * model.peak:
            # Also test a count above twice its peak against Poisson noise, so high variance cannot mask the spike.
            transform, _, poisson_stddev = SCALES["count"]
            z_score = max(
                abs(z_score),
                _RECORD_WEIGHT
                * (transform(actual) - transform(model.peak))
                / poisson_stddev,
            )
        return 100 - 100 / (1 + (z_score / _SCORE_HALF_SATURATION) ** 2)


def score_series(
    buckets_df: DataFrame,
    by: Sequence[str],
    baselines: Mapping[str, Baseline],
    models_df: DataFrame | None = None,
    first_open: float = math.inf,
) -> DataFrame:
    """Score (`detector`, `bucket`, `actual`, `samples`) rows with each series' stored `model`, or a new one.

    `baselines` maps each detector to its settings. Buckets a model has already processed are ignored. Buckets from
    `first_open` on may still receive rows, so they are scored but do not affect the saved models. Each series is
    streamed through its task in order, so it need not fit in memory. Split the output with `bucket_results` and
    `learned_models`.
    """
    keys = ["detector", *by]
    input_df = buckets_df.select(
        *keys,
        "bucket",
        F.col("actual").cast("double"),
        "samples",
        F.lit("").alias("model"),
    )
    if models_df is not None:
        input_df = input_df.unionByName(
            models_df.select(*keys, "model"), allowMissingColumns=True
        )
    schema = StructType(
        [*input_df.schema[: len(keys)], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_rows = chain.from_iterable(
            zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
        )
        results = (
            (*key, *result)
            for key, series in groupby(sorted_rows, lambda row: row[: len(keys)])
            for result in _score_single_series(
                baselines[key[0]], (row[len(keys) :] for row in series), first_open
            )
        )
        while chunk := list(islice(results, _BATCH_SIZE)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=arrow_schema)

    return (
        repartition_before_fan_out(input_df, *keys)
        .sortWithinPartitions(*keys, "bucket")
        .mapInArrow(score_partition, schema)
    )


def _score_single_series(
    baseline: Baseline, rows: Iterable[tuple], first_open: float
) -> Iterator[tuple]:
    """Score one series. Rows must be ordered: the stored model if any, then closed buckets, then open buckets."""
    model = Model()
    for is_open, group in groupby(
        rows, lambda row: None if row[0] is None else row[0] >= first_open
    ):
        if is_open is None:
            model = Model(**json.loads(next(group)[-1]))
            continue
        yield from (
            (*result, is_open, None)
            for result in baseline.advance(model, (row[:-1] for row in group))
        )
        if not is_open:
            yield *[None] * 6, json.dumps(asdict(model))


def bucket_results(
    scored_df: DataFrame, by: Sequence[str], bucket_span: str
) -> DataFrame:
    """Return one row per series and bucket: `bucket_start`, `actual`, `skipped`, `typical`, `score` and `is_open`."""
    bucket_start = Interval(bucket_span).start("bucket").alias("bucket_start")
    buckets_df = scored_df.where("model IS NULL")
    return buckets_df.select(
        "detector",
        *by,
        bucket_start,
        "actual",
        "skipped",
        "typical",
        "score",
        "is_open",
    )


def learned_models(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the updated `model` for each series that had closed buckets to train on."""
    return scored_df.where("model IS NOT NULL").select("detector", *by, "model")
