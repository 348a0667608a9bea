"""Profiling untyped fields before they are loaded or modelled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparksift.functions import metrics
from sparksift.functions.columns import first_matching_label
from sparksift.functions.ip import is_ip_address
from sparksift.functions.patterns import fits


def profile_fields(
    rows: DataFrame, fields: Sequence[str], min_match_ratio: float = 0.95
) -> DataFrame:
    """Return one row per field with exact counts, the most frequent value, an inferred type and a feature type.

    Fields are cast to string. The inferred type is the first of long, ip and text that matches at least
    `min_match_ratio` of the non-null values, falling back to keyword. Values are aggregated first, so each
    distinct value is checked only once.
    """
    value = F.col("value")
    unpivoted = rows.select(*(F.col(name).cast("string") for name in fields)).unpivot(
        [], list(fields), "field", "value"
    )
    value_counts = unpivoted.dropna().groupBy("field", "value").count()
    parsed = value_counts.withColumn(
        "number", F.when(fits(value, r"-?\d{1,18}"), value).cast("long")
    )

    def meets_threshold(condition: Column) -> Column:
        return (
            F.sum(F.when(condition, F.col("count"))) / F.sum("count") >= min_match_ratio
        )

    is_long = meets_threshold(F.isnotnull("number"))
    inferred_type = first_matching_label(
        {
            "long": is_long,
            "ip": meets_threshold(is_ip_address(value)),
            "text": meets_threshold(value.contains(" ")),
        }
    )
    profiles = parsed.groupBy("field").agg(
        F.sum("count").alias("value_count"),
        F.count("*").alias("cardinality"),
        metrics.most_frequent(value, "count").alias("top_value"),
        F.max("count").alias("top_count"),
        inferred_type.alias("guessed_type"),
        F.when(is_long, F.min("number")).alias("min_value"),
        F.when(is_long, F.max("number")).alias("max_value"),
        F.when(is_long, metrics.weighted_avg("number", "count")).alias("mean_value"),
    )
    field_names = rows.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(fields))).alias("field")
    )
    all_profiles = field_names.join(profiles, "field", "left").fillna(
        {"value_count": 0, "cardinality": 0, "top_count": 0, "guessed_type": "keyword"}
    )
    feature_type_rules = {
        "excluded": F.col("cardinality") < 2,
        "numerical": F.col("guessed_type") == "long",
    }
    return all_profiles.withColumn(
        "feature_type", first_matching_label(feature_type_rules, "categorical")
    )
