"""Time windows and session windows finalized by an arrival-time watermark.

With an event-time watermark, one row with a bad timestamp could close every bucket, and lateness would depend
on micro-batch boundaries. Instead, the watermark tracks arrival time, each row carries its bucket's deadline,
and a row is late if and only if it arrived after that deadline. Files must be delivered in arrival order, within
the `slack` tolerance; `Feed.rows_out_of_order` counts the rows dropped for exceeding it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from sparksift.functions.columns import ColumnLike, alias_columns
from sparksift.functions.times import Interval, add_durations, millis
from sparksift.sources.files import Location
from sparksift.streaming.feed import Feed, drop_copies

# Parallel writers close their files at different times, so the arrival times in successive files overlap.
SLACK = "1 hour"
_AGGREGATE_NAMES = ("count", "sum", "min", "max")


@dataclass(frozen=True)
class Timing:
    """Names of the event-time and arrival-time columns, plus an optional `id` column for deduplication."""

    event: str
    arrival: str
    id: str | None = None
    slack: str = SLACK

    def watermarked(self, stream: DataFrame) -> DataFrame:
        valid_df = stream.filter(F.isnotnull(self.event))
        if self.id is None:
            return valid_df.withWatermark(self.arrival, self.slack)
        return drop_copies(
            valid_df, [self.id, self.arrival], (self.arrival, self.slack)
        )

    def due_by(self, watermarked_df: DataFrame, deadline: Column) -> DataFrame:
        """Keep rows that arrived by `deadline`, and move the watermark from the arrival column to `_deadline`."""
        watermark_metadata = watermarked_df.schema[self.arrival].metadata
        on_time = watermarked_df.select(
            "*", deadline.alias("_deadline", metadata=watermark_metadata)
        ).filter(F.col(self.arrival) <= F.col("_deadline"))
        return on_time.withMetadata(self.arrival, {})


@dataclass(frozen=True)
class Measures:
    """Per-bucket aggregates by output name. Each is a single mergeable value, so a mean needs a sum and a count."""

    counts: Mapping[str, ColumnLike] = field(default_factory=dict)
    sums: Mapping[str, ColumnLike] = field(default_factory=dict)
    minima: Mapping[str, ColumnLike] = field(default_factory=dict)
    maxima: Mapping[str, ColumnLike] = field(default_factory=dict)

    def aggregate(self, df: DataFrame, keys: Sequence[ColumnLike]) -> DataFrame:
        agg_specs = (
            (F.count, self.counts),
            (F.sum, self.sums),
            (F.min, self.minima),
            (F.max, self.maxima),
        )
        # Give each measure its own input column, or Spark would collapse identical aggregates into one state value.
        inputs = alias_columns(
            {
                f"_for_{name}": expr
                for _, exprs in agg_specs
                for name, expr in exprs.items()
            }
        )
        agg_exprs = [
            agg_fn(f"_for_{name}").alias(name)
            for agg_fn, exprs in agg_specs
            for name in exprs
        ]
        return df.select("*", *inputs).groupBy(*keys).agg(*agg_exprs)


@dataclass(frozen=True)
class Buckets:
    """A streaming aggregation that emits each bucket once, when it closes."""

    feed: Feed
    aggregated: DataFrame

    @property
    def closing(self) -> DataFrame:
        return self.aggregated.drop("_deadline", "session_window")

    def still_open(self) -> DataFrame:
        """Read the open buckets from the state store without modifying the checkpoint."""
        spark = self.feed.spark
        schema = self.closing.schema
        if not Location(spark, self.feed.checkpoint).last_match("commits/[0-9]*"):
            return spark.createDataFrame([], schema)
        state_df = spark.read.format("statestore").load(self.feed.checkpoint)
        keys = [
            name
            for name in state_df.schema["key"].dataType.names
            if name in schema.names
        ]
        measure_fields = [f for f in schema if f.name not in keys]
        values = _extract_measures_from_state(
            F.col("value"), state_df.schema["value"].dataType, measure_fields
        )
        return state_df.select(*(f"key.{name}" for name in keys), *values)

    def write_closed(self, destination: str) -> StreamingQuery:
        """Append each bucket to a Parquet table exactly once."""
        return self.feed.run(
            self.closing.writeStream.format("parquet").option("path", destination)
        )

    def so_far(self, destination: str) -> DataFrame:
        """Return the union of the buckets written by `write_closed` and the open buckets."""
        closed_df = self.feed.spark.read.schema(self.closing.schema).parquet(
            destination
        )
        return closed_df.unionByName(self.still_open())


def _extract_measures_from_state(
    state: Column, schema: StructType, measures: Sequence[StructField]
) -> list[Column]:
    """Extract measures by position from a bucket's state, whose fields are named after their aggregate functions.

    A decimal sum is followed by an `isEmpty` flag that distinguishes zero from null. Raises ValueError if the
    state schema does not match the measures.
    """
    indices = [i for i, name in enumerate(schema.names) if name in _AGGREGATE_NAMES][
        -len(measures) :
    ]
    if [schema[i].dataType.simpleString() for i in indices] != [
        f.dataType.simpleString() for f in measures
    ]:
        raise ValueError(
            f"the state {schema.simpleString()} does not hold {[f.name for f in measures]}"
        )
    indexed = state.cast(
        StructType([StructField(f"_{i}", f.dataType) for i, f in enumerate(schema)])
    )

    def extract_measure(i: int) -> Column:
        has_empty_flag = schema.names[i + 1 : i + 2] == ["isEmpty"]
        return (
            F.when(~indexed[f"_{i + 1}"], indexed[f"_{i}"])
            if has_empty_flag
            else indexed[f"_{i}"]
        )

    return [extract_measure(i).alias(f.name) for i, f in zip(indices, measures)]


def time_windows(
    feed: Feed,
    stream: DataFrame,
    timing: Timing,
    by: Sequence[str],
    measures: Measures,
    duration: str,
    slide: str | None = None,
    delay: str = "0s",
) -> Buckets:
    """Aggregate over tumbling or sliding windows, keyed by `window_start`, that close `delay` after they end."""
    slide_interval = Interval(slide or duration)
    windows_per_row = millis(duration) / millis(slide or duration)
    if not windows_per_row.is_integer():
        raise ValueError("a window's length must be a multiple of its slide")
    last_window_index = slide_interval.number(timing.event)
    exploded = timing.watermarked(stream).withColumn(
        "_number",
        F.explode(
            F.sequence(
                last_window_index - (int(windows_per_row) - 1), last_window_index
            )
        ),
    )
    on_time = timing.due_by(
        exploded.withColumn("window_start", slide_interval.start("_number")),
        add_durations("window_start", duration, delay),
    )
    return Buckets(
        feed, measures.aggregate(on_time, ["window_start", *by, "_deadline"])
    )


def sessions(
    feed: Feed,
    stream: DataFrame,
    timing: Timing,
    by: Sequence[str],
    measures: Measures,
    gap: str,
    delay: str,
) -> Buckets:
    """Sessionize events at most `gap` apart, adding `started_at` and `ended_at`. `delay` is the allowed lateness."""
    on_time = timing.due_by(
        timing.watermarked(stream), add_durations(timing.event, delay)
    )
    minima = {"started_at": timing.event, **measures.minima}
    maxima = {"ended_at": timing.event, **measures.maxima}
    session = F.session_window("_deadline", f"{millis(gap)} milliseconds")
    return Buckets(
        feed,
        Measures(measures.counts, measures.sums, minima, maxima).aggregate(
            on_time, [*by, session]
        ),
    )
