"""Tests that skew-safe plans match their plain equivalents and distribute hot keys across partitions."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sparksift.plans.joins import fits_broadcast, join_on, lookup_join
from sparksift.plans.quantiles import exact_percentiles
from sparksift.plans.ranking import with_preceding_aggregates, top_rows, with_rank
from sparksift.plans.scratch import materialize
from tests.support import assert_same_rows, rows_of, settings, table

pytestmark = pytest.mark.usefixtures("like_large_tables")


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, "a", "b"]
    rows = [
        (n, rng.choice([*keys, f"cold{n}"]), rng.choice([None, *range(-40, 40)]))
        for n in range(4000)
    ]
    return table("id long, key string, value long", rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_lookup_matches_plain_join(skewed, how, null_safe):
    lookup = table(
        "key string, label int",
        [("hot", 1), ("hot", 2), (None, 3), ("a", 4), ("unused", 5)],
    )
    joined = lookup_join(
        skewed, lookup, ["key"], how, spread_by="id", null_safe=null_safe
    )
    assert_same_rows(joined, join_on(skewed, lookup, ["key"], how, null_safe=null_safe))


def test_salted_lookup_distributes_hot_key_across_partitions(skewed):
    joined = lookup_join(skewed, table("key string", ["hot"]), ["key"], spread_by="id")
    partition_sizes = [
        row["count"]
        for row in joined.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert max(partition_sizes) < 0.4 * sum(partition_sizes)


@pytest.mark.parametrize("with_counts", [False, True])
def test_salted_lookup_evaluates_input_once(spark, skewed, with_counts):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    df = skewed.mapInArrow(count_rows, skewed.schema)
    counts = skewed.groupBy("key").count() if with_counts else None
    joined = lookup_join(
        df, table("key string", ["hot"]), ["key"], "left", spread_by="id", counts=counts
    )
    assert len(joined.collect()) == rows_evaluated.value == 4000


def test_broadcast_size_is_measured_after_explode(spark):
    one_row = spark.range(1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        assert fits_broadcast(one_row)
        assert not fits_broadcast(one_row.selectExpr("explode(sequence(1, 10000))"))
        assert not fits_broadcast(one_row.selectExpr("array(repeat('x', 100000))"))


def test_rank_is_global_across_range_partitions(skewed):
    order = [F.desc("value"), "id"]
    assert_same_rows(
        with_rank(skewed, order),
        skewed.withColumn("rank", F.row_number().over(Window.orderBy(*order))),
    )
    assert with_rank(skewed.filter("id < 0"), order).count() == 0


@pytest.mark.parametrize("k", [3, 1500])
def test_top_rows_per_group(skewed, k):
    ranked = skewed.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    )
    assert_same_rows(
        top_rows(skewed, ["value", "id"], k, ["key"]), ranked.filter(F.col("rank") <= k)
    )


def test_running_aggregates_carry_across_range_partitions(skewed):
    preceding = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = skewed.withColumns(
        {
            "so_far": F.zeroifnull(F.sum("value").over(preceding)),
            "record": F.max("value").over(preceding),
        }
    )
    assert_same_rows(
        with_preceding_aggregates(
            skewed,
            ["key"],
            ["id"],
            {"so_far": F.col("value")},
            {"record": F.col("value")},
        ),
        expected,
    )


@pytest.mark.parametrize(
    "interpolate, method", [(True, "linear"), (False, "inverted_cdf")]
)
def test_exact_percentiles(skewed, interpolate, method):
    percents = {"p0": 0, "p25": 25, "p50": 50, "p100": 100}
    df = skewed.withColumn("value", F.col("value") * (F.col("id") % 50))
    actual = {
        row.key: row
        for row in exact_percentiles(
            df, "value", percents, ["key"], interpolate=interpolate
        ).collect()
    }
    groups = {
        key: values
        for key, values in rows_of(df.groupBy("key").agg(F.collect_list("value")))
        if values
    }
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        assert actual[key][1:] == pytest.approx(
            (
                len(values),
                *np.percentile(values, list(percents.values()), method=method),
            )
        )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    path_fragment = spark.conf.get("spark.checkpoint.dir", None) or "sparksift-"
    assert all(
        path_fragment in file for file in materialize(spark.range(5)).inputFiles()
    )
