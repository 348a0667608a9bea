"""Detect anomalies in magnitude, rarity, time, content and location, relative to peers or an entity's history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparksift.functions import geo
from sparksift.functions.columns import ColumnLike, holds, score_key
from sparksift.functions.metrics import most_frequent
from sparksift.functions.times import HOUR, Interval
from sparksift.operators.aggregations.statistics import (
    character_stats,
    exact_distribution,
)
from sparksift.plans.joins import lookup_join
from sparksift.plans.partitions import repartition_before_fan_out
from sparksift.plans.quantiles import exact_percentiles
from sparksift.plans.scratch import materialize


def detect_population_anomalies(
    df: DataFrame,
    time_column: str,
    entity_column: str,
    metric: Column,
    bucket_interval: Interval,
    population_interval: Interval,
    threshold: float,
) -> DataFrame:
    """Compare each entity's `actual` metric per bucket with all entities' buckets in the same `population_interval`.

    `typical` is the population median, and `deviation` is the distance from it in median absolute deviations (`mad`).
    Each (entity, bucket) pair counts once, so a high-volume entity does not dominate the baseline.
    """
    keys = [entity_column, bucket_interval.floor(time_column).alias("bucket_start")]
    aggregated_df = (
        df.dropna(subset=[time_column, entity_column])
        .groupBy(*keys)
        .agg(metric.alias("actual"))
        .dropna(subset="actual")
    )
    actuals_df = materialize(aggregated_df).withColumn(
        "_period", population_interval.number("bucket_start")
    )
    population_stats_df = exact_distribution(actuals_df, "actual", ["_period"])
    deviations_df = lookup_join(
        actuals_df, population_stats_df, ["_period"], spread_by=entity_column
    ).selectExpr(
        entity_column,
        "bucket_start",
        "actual",
        "median AS typical",
        "mad",
        "try_divide(actual - median, mad) AS deviation",
    )
    return deviations_df.withColumn(
        "is_anomaly", holds(score_key(F.abs("deviation")) > threshold * 1e6)
    )


def detect_rare_values(
    df: DataFrame,
    time_column: str,
    value_column: str,
    entity_column: str,
    partition_column: str,
    bucket_interval: Interval,
    rare_one_in: int,
) -> DataFrame:
    """Score the rarity of each value within its partition, across time buckets and across entities.

    Rarity is the log ratio of the partition's bucket or entity count to the value's. A value `is_rare` if it
    appears in at most one in `rare_one_in` buckets. `top_entity` is the entity with the most occurrences of it.
    """
    valid_df = df.dropna(
        subset=[time_column, value_column, entity_column, partition_column]
    )
    counts_df = materialize(
        valid_df.groupBy(
            partition_column,
            value_column,
            entity_column,
            bucket_interval.number(time_column).alias("_bucket"),
        ).count()
    )
    entity_counts_df = counts_df.groupBy(
        partition_column, value_column, entity_column
    ).agg(F.sum("count").alias("count"))
    entity_stats_df = entity_counts_df.groupBy(partition_column, value_column).agg(
        F.count("*").alias("entities"),
        most_frequent(entity_column, "count").alias("top_entity"),
        F.max("count").alias("top_count"),
    )
    bucket_counts_df = counts_df.groupBy(partition_column, value_column).agg(
        F.count_distinct("_bucket").alias("buckets")
    )
    value_stats_df = entity_stats_df.join(
        bucket_counts_df, [partition_column, value_column]
    )
    totals_df = counts_df.groupBy(partition_column).agg(
        F.count_distinct(entity_column).alias("_entities"),
        F.count_distinct("_bucket").alias("_buckets"),
    )
    return lookup_join(
        value_stats_df, totals_df, [partition_column], spread_by=value_column
    ).selectExpr(
        *value_stats_df.columns,
        "ln(_buckets / buckets) AS time_rarity",
        "ln(_entities / entities) AS population_rarity",
        f"buckets * {rare_one_in} <= _buckets AS is_rare",
    )


def detect_unusual_hours(
    df: DataFrame,
    time_column: str,
    entity_column: str,
    radius_hours: int = 2,
    min_history: int = 10,
) -> DataFrame:
    """Compare each of an entity's active hours with its active hours on other dates, which are counted in `others`.

    `near_day` and `near_week` count those within `radius_hours` (at most 5) by hour of day and hour of week,
    with wraparound. Sliding window counts avoid a pairwise comparison of all hours.
    """
    active_hours_df = (
        df.dropna(subset=[time_column, entity_column])
        .select(entity_column, HOUR.number(time_column).alias("_hour"))
        .distinct()
    )
    hour = F.col("_hour")
    date = F.floor(F.col("_hour") / 24)

    def count_hours(*partition_columns: ColumnLike) -> Column:
        return F.count("*").over(Window.partitionBy(entity_column, *partition_columns))

    def count_nearby_hours(period: int, *partition_columns: ColumnLike) -> Column:
        def count_with_offset(offset: int) -> Column:
            window = Window.partitionBy(entity_column, *partition_columns).orderBy(
                F.pmod(hour + offset, period)
            )
            return F.count("*").over(window.rangeBetween(-radius_hours, radius_hours))

        # Range frames do not wrap around, so shift by half a period near the period boundary.
        is_frame_in_bounds = F.pmod(hour, period).between(
            radius_hours, period - 1 - radius_hours
        )
        return F.when(is_frame_in_bounds, count_with_offset(0)).otherwise(
            count_with_offset(period // 2)
        )

    counts_df = (
        repartition_before_fan_out(active_hours_df, entity_column)
        .withColumn("_date", date)
        .select(
            entity_column,
            HOUR.start(hour).alias("bucket_start"),
            (count_hours() - count_hours("_date")).alias("others"),
            (count_nearby_hours(24) - count_nearby_hours(24, "_date")).alias(
                "near_day"
            ),
            (count_nearby_hours(168) - count_nearby_hours(168, "_date")).alias(
                "near_week"
            ),
        )
    )
    return counts_df.selectExpr(
        "*",
        "ln((others + 1) / (near_day + 1)) AS day_surprise",
        "ln((others + 1) / (near_week + 1)) AS week_surprise",
        f"others >= {min_history} AND near_day = 0 AS is_anomaly",
    )


def information_content(
    df: DataFrame,
    time_column: str,
    entity_column: str,
    text_column: ColumnLike,
    bucket_interval: Interval,
    factor: float,
) -> DataFrame:
    """Compute the text's `info_bits` per entity and bucket, and flag values above `factor` times the global median."""
    bucketed_df = df.dropna(subset=[time_column, entity_column]).withColumn(
        "bucket_start", bucket_interval.floor(time_column)
    )
    char_stats_df = character_stats(
        bucketed_df, text_column, [entity_column, "bucket_start"]
    ).drop("distinct_chars")
    info_bits_df = materialize(
        char_stats_df.withColumn("info_bits", F.col("chars") * F.col("entropy"))
    )
    median_row = exact_percentiles(info_bits_df, "info_bits", {"typical": 50}).first()
    typical = F.lit(median_row.typical if median_row else None).cast("double")
    return info_bits_df.withColumns(
        {"typical": typical, "is_anomaly": F.col("info_bits") > factor * typical}
    )


def detect_unusual_locations(
    df: DataFrame,
    id_column: str,
    entity_column: str,
    location_column: str,
    min_km: float = 500,
    factor: float = 3,
) -> DataFrame:
    """Compute each row's rounded `distance_km` from its entity's spherical centroid, and the entity's median `usual_km`.

    A row is anomalous if its distance exceeds both `min_km` and `factor` times the median.
    """
    locations_df = materialize(
        df.filter(F.isnotnull(entity_column) & geo.is_complete(location_column)).select(
            id_column, entity_column, location_column
        )
    )
    x, y, z = map(F.sum, geo.unit_vector(location_column))
    centroid = F.when(F.hypot(F.hypot(x, y), z) >= 1e-9, geo.vector_to_point(x, y, z))
    centroids_df = locations_df.groupBy(entity_column).agg(centroid.alias("_center"))
    distance_km = F.zeroifnull(
        F.floor(geo.distance_m(location_column, "_center") / 1000 + 0.5)
    ).cast("int")
    with_centroids_df = lookup_join(
        locations_df, centroids_df, [entity_column], spread_by=id_column
    )
    distances_df = materialize(
        with_centroids_df.select(
            id_column, entity_column, distance_km.alias("distance_km")
        )
    )
    # Memory is bounded: Spark's median keeps one count per distinct value, and rounded distances never exceed 20,015 km.
    medians_df = distances_df.groupBy(entity_column).agg(
        F.median("distance_km").alias("usual_km")
    )
    is_anomaly = F.col("distance_km") > F.greatest(
        F.lit(min_km), factor * F.col("usual_km")
    )
    return lookup_join(
        distances_df, medians_df, [entity_column], spread_by=id_column
    ).withColumn("is_anomaly", is_anomaly)
