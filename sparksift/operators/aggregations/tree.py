"""Nested bucket aggregations of any type and in any order, with arbitrary metrics at each level.

Non-additive metrics such as medians and distinct counts cannot be rolled up from child buckets, so each level is
computed from the rows in its selected parent buckets. If all levels are terms and all metrics are sums,
`buckets.terms_tree` is cheaper.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksift.functions.columns import NamedColumns, as_column, matching_labels
from sparksift.functions.times import Interval
from sparksift.operators.aggregations.buckets import aggregate, explode_distinct
from sparksift.operators.aggregations.histograms import fill_gaps
from sparksift.plans.joins import lookup_join
from sparksift.plans.projection import union_with_labels
from sparksift.plans.quantiles import exact_percentiles
from sparksift.plans.ranking import top_rows
from sparksift.plans.scratch import materialize


@dataclass(frozen=True)
class Percentile:
    """An exact, interpolated percentile metric that scales to buckets of any size."""

    field: str
    percent: float


@dataclass(frozen=True, eq=False)
class Level(ABC):
    """The bucketing strategy for one level of the tree. Bucket keys are stored in the column `name`."""

    name: str
    metrics: Mapping[str, Column | Percentile] = field(
        default_factory=dict, kw_only=True
    )

    @abstractmethod
    def keyed(self, df: DataFrame) -> DataFrame:
        """Assign bucket keys, emitting each row once per bucket it belongs to."""

    @abstractmethod
    def kept(self, non_empty_buckets: DataFrame, parents: DataFrame) -> DataFrame:
        """Return the keys of the buckets to output under `parents`, given the non-empty buckets."""


@dataclass(frozen=True, eq=False)
class Terms(Level):
    """The top `size` values of the field `name`, ranked by count or by an `order` on the level's metrics."""

    size: int = 10
    order: Column | None = None

    def keyed(self, df: DataFrame) -> DataFrame:
        return explode_distinct(df, self.name, self.name)

    def kept(self, non_empty_buckets: DataFrame, parents: DataFrame) -> DataFrame:
        order = [F.desc("doc_count") if self.order is None else self.order, self.name]
        return top_rows(non_empty_buckets, order, self.size, parents.columns)


@dataclass(frozen=True, eq=False)
class Filters(Level):
    """One bucket per named condition, such as a range, including empty buckets. Conditions may overlap."""

    conditions: NamedColumns

    def keyed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.name, F.explode(matching_labels(self.conditions)))

    def kept(self, non_empty_buckets: DataFrame, parents: DataFrame) -> DataFrame:
        return parents.withColumn(self.name, F.explode(F.lit(list(self.conditions))))


@dataclass(frozen=True)
class NumericInterval:
    """Bins numbers into consecutively numbered fixed-width buckets; the numeric counterpart of `Interval`."""

    width: float

    def number(self, value: str) -> Column:
        # Round first so that floating-point error cannot put a bucket's lower bound in the previous bucket.
        return F.floor(F.round(F.col(value) / self.width, 9))

    def start(self, number: Column | str) -> Column:
        return as_column(number) * self.width


@dataclass(frozen=True, eq=False)
class Histogram(Level):
    """Time or numeric buckets keyed by lower bound, spanning each parent's first to last non-empty bucket."""

    field: str
    interval: Interval | NumericInterval

    def keyed(self, df: DataFrame) -> DataFrame:
        start = self.interval.start(self.interval.number(self.field))
        return df.filter(F.isnotnull(self.field)).withColumn(self.name, start)

    def kept(self, non_empty_buckets: DataFrame, parents: DataFrame) -> DataFrame:
        bucket_numbers = non_empty_buckets.select(
            *parents.columns, self.interval.number(self.name).alias("bucket")
        )
        return fill_gaps(bucket_numbers, parents.columns, {}).withColumn(
            self.name, self.interval.start("bucket")
        )


def bucket_tree(df: DataFrame, levels: Sequence[Level]) -> DataFrame:
    """Return one row per selected bucket with its 1-based `depth`, key path, `doc_count` and its level's metrics.

    A bucket aggregates all its rows, including those outside its selected children. An empty bucket gets the
    values that its metrics return for empty input.
    """
    df, parents, tree = (
        materialize(df),
        df.sparkSession.range(1, numPartitions=1).select(),
        {},
    )
    for depth, level in enumerate(levels, 1):
        keys = [*parents.columns, level.name]
        df = level.keyed(df)
        agg_exprs = {
            name: metric
            for name, metric in level.metrics.items()
            if isinstance(metric, Column)
        }
        non_empty_buckets = materialize(
            _with_percentiles(aggregate(df, keys, agg_exprs), df, keys, level)
        )
        empty_values, is_empty = aggregate(
            df.limit(0), [], agg_exprs
        ).first().asDict(), F.isnull("doc_count")
        defaults = {
            name: F.when(is_empty, value).otherwise(F.col(name))
            for name, value in empty_values.items()
        }
        selected_buckets = (
            level.kept(non_empty_buckets, parents)
            .select(*keys)
            .join(non_empty_buckets, keys, "left")
        )
        tree[depth] = materialize(
            selected_buckets.withColumns(defaults).select(
                *keys, "doc_count", *level.metrics
            )
        )
        parents = tree[depth].select(*keys)
        if isinstance(level, Terms) and depth < len(levels):
            counts = non_empty_buckets.select(*keys, F.col("doc_count").alias("count"))
            df = lookup_join(
                df, parents, keys, "left_semi", spread_by=df.columns[0], counts=counts
            )
    metrics = dict.fromkeys(name for level in levels for name in level.metrics)
    return union_with_labels("depth", tree).select(
        "depth", *parents.columns, "doc_count", *metrics
    )


def _with_percentiles(
    buckets: DataFrame, df: DataFrame, keys: Sequence[str], level: Level
) -> DataFrame:
    percents_by_field: dict[str, dict[str, float]] = {}
    for name, metric in level.metrics.items():
        if isinstance(metric, Percentile):
            percents_by_field.setdefault(metric.field, {})[name] = metric.percent
    for source, percents in percents_by_field.items():
        buckets = buckets.join(
            exact_percentiles(df, source, percents, keys).drop("value_count"),
            list(keys),
            "left",
        )
    return buckets
