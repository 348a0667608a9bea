"""Outlier scoring by k-nearest-neighbour distance (Ramaswamy, Rastogi and Shim 2000).

Points are deduplicated, then sorted along several randomly rotated and shifted Z-order curves. Each point is
compared with the points in its block on each curve (Zhang, Li and Jestes 2012). Blocks have a fixed size, so
the cost grows linearly and dense regions do not cause task skew. Distances are always measured to actual
points, so they are never underestimated, and they are exact when all distinct points fit in one block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from sparksift.functions.arrays import summarize
from sparksift.functions.columns import all_of, inclusive_range
from sparksift.plans.joins import lookup_join
from sparksift.plans.partitions import repartition_before_fan_out
from sparksift.plans.ranking import with_preceding_aggregates, with_rank
from sparksift.plans.scratch import materialize
from sparksift.sources.store import Store

BLOCK_SIZE = 1024
NUM_CURVES = 6
# The aggregation that each scoring method applies to the ascending nearest-neighbour distances.
METHODS = {"distance_kth_nn": "max", "distance_knn": "avg"}


def with_knn_distance(
    rows: DataFrame,
    id_column: str,
    fields: Sequence[str],
    k: int = 5,
    method: str = "distance_kth_nn",
    standardize: bool = True,
    curves: int = NUM_CURVES,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add `knn_distance`: the distance to the k-th nearest other row, or the mean over all k for 'distance_knn'.

    The distance is null if any of `fields` is null. More `curves` improve recall on high-dimensional data.
    """
    for name in fields:
        if name not in rows.columns or not isinstance(
            rows.schema[name].dataType, NumericType
        ):
            raise ValueError(f"'{name}' is not a numeric column")
    vector = F.when(
        all_of(map(F.isnotnull, fields)), F.array(*fields).cast("array<double>")
    )
    vectorized = rows.withColumn("_point", vector)
    points = materialize(
        vectorized.dropna(subset="_point")
        .groupBy("_point")
        .agg(F.min(id_column).alias("_id"), F.count("*").alias("_rows"))
    )
    coords = [F.get("_point", axis) for axis in range(len(fields))]
    summary = vectorized.agg(
        *(F.array(*map(agg_fn, coords)) for agg_fn in (F.min, F.max, F.stddev_pop))
    ).first()
    mins, maxs, stddevs = (
        np.nan_to_num(np.array(values, dtype=float)) for values in summary
    )
    scales = (
        np.where(stddevs > 0, stddevs, 1.0) if standardize else np.ones(len(fields))
    )

    blocks = _assign_blocks(
        points, _make_curve_key_udf(mins, maxs, scales), curves, block_size
    )
    distances = _compute_knn_distances(blocks, scales, k).join(points, "_id")
    scored = distances.select(
        "_point",
        F.zeroifnull(summarize("_distances", METHODS[method])).alias("knn_distance"),
    )
    return lookup_join(
        vectorized, scored, ["_point"], "left", spread_by=id_column
    ).drop("_point")


def _assign_blocks(
    points: DataFrame, key_udf, curves: int, block_size: int
) -> DataFrame:
    """Replicate each point once per curve and assign its `_block`, splitting each curve into equal-sized blocks."""
    keyed = points.withColumn(
        "_curve", F.explode(inclusive_range(0, curves - 1))
    ).withColumn("_key", key_udf("_point", "_curve"))
    num_points = max(points.count(), 1)
    num_blocks = math.ceil(num_points / block_size)
    block_id = (
        F.floor((F.col("_rank") - 1) % num_points * (num_blocks / num_points))
        + F.col("_curve").cast("long") * num_blocks
    )
    ranked = with_rank(keyed, ["_curve", "_key", "_point"], "_rank")
    return ranked.select("_id", "_rows", "_point", block_id.alias("_block"))


def _compute_knn_distances(blocks: DataFrame, scales: np.ndarray, k: int) -> DataFrame:
    """Compute each point's `_distances` to the k nearest other rows across all of its blocks."""
    id_type = blocks.schema["_id"].dataType.simpleString()
    schema = f"_id {id_type}, distance array<double>, neighbour array<{id_type}>, copies array<long>"
    grouped = repartition_before_fan_out(blocks, "_block").groupBy("_block")
    candidates = grouped.applyInArrow(
        lambda block: _find_neighbours_in_block(block, scales, k), schema
    )
    neighbours = F.sort_array(
        F.array_distinct(
            F.flatten(F.collect_list(F.arrays_zip("distance", "neighbour", "copies")))
        )
    )
    row_distances = F.transform(
        neighbours,
        lambda point: F.array_repeat(point["distance"], point["copies"].cast("int")),
    )
    return candidates.groupBy("_id").agg(
        F.slice(F.flatten(row_distances), 1, k).alias("_distances")
    )


def _make_curve_key_udf(mins: np.ndarray, maxs: np.ndarray, scales: np.ndarray):
    """Build a UDF that encodes a point's position on a given Z-order curve as a binary sort key."""
    center = (mins + maxs) / 2
    diameter = np.linalg.norm((maxs - mins) / scales) or 1.0

    @F.arrow_udf("binary")
    def compute_z_order_key(points: pa.Array, curves: pa.Array) -> pa.Array:
        coords = (
            (points.flatten().to_numpy().reshape(-1, len(scales)) - center)
            / scales
            / diameter
        )
        curve_ids = curves.to_numpy()
        for curve_id in np.unique(curve_ids):
            rng = np.random.default_rng(int(curve_id))
            rotation, _ = np.linalg.qr(rng.normal(size=(len(scales), len(scales))))
            coords[curve_ids == curve_id] = (
                np.einsum("ij,jk->ik", coords[curve_ids == curve_id], rotation)
                + 0.5
                + rng.random(len(scales))
            )
        quantized = np.ascontiguousarray(
            np.clip(coords * 2**31, 0, 2**32 - 1).astype(">u4")
        )
        bits = np.unpackbits(
            quantized.view(np.uint8).reshape(len(coords), len(scales), 4), axis=2
        )
        interleaved = np.packbits(
            bits.transpose(0, 2, 1).reshape(len(coords), -1), axis=1
        )
        return pa.array([row.tobytes() for row in interleaved], pa.binary())

    return compute_z_order_key


def _find_neighbours_in_block(block: pa.Table, scales: np.ndarray, k: int) -> pa.Table:
    """Find each point's nearest neighbours in the block, including the point itself.

    `copies` is the number of other rows at each neighbouring point, capped at k.
    """
    coords = (
        block["_point"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    )
    squared_distances = np.zeros((len(block), len(block)))
    # A pair must get exactly the same distance in every block, or it would later count as two neighbours.
    for axis_values in (coords / scales).T:
        diffs = np.subtract.outer(axis_values, axis_values)
        squared_distances += np.square(diffs, out=diffs)
    num_neighbours = min(k + 1, len(block))
    nearest = np.argpartition(squared_distances, num_neighbours - 1, axis=1)[
        :, :num_neighbours
    ]
    is_self = nearest == np.arange(len(block))[:, None]

    def to_list_array(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(len(block) + 1, dtype=np.int32) * num_neighbours, values
        )

    return pa.table(
        {
            "_id": block["_id"],
            "distance": to_list_array(
                pa.array(
                    np.sqrt(
                        np.take_along_axis(squared_distances, nearest, axis=1)
                    ).ravel()
                )
            ),
            "neighbour": to_list_array(
                block["_id"].take(nearest.ravel()).combine_chunks()
            ),
            "copies": to_list_array(
                pa.array(
                    np.minimum(block["_rows"].to_numpy()[nearest] - is_self, k).ravel()
                )
            ),
        }
    )


def with_fraction_below(
    rows: DataFrame, id_column: str, value_column: str, output_column: str
) -> DataFrame:
    """Add `output_column`: the fraction of non-null values that are strictly less than the row's value."""
    counts = rows.dropna(subset=value_column).groupBy(value_column).count()
    non_null_count: Column = rows.agg(F.count(value_column)).scalar()
    fractions = with_preceding_aggregates(
        counts, [], [value_column], sums={"_below": F.col("count")}
    ).select(value_column, (F.col("_below") / non_null_count).alias(output_column))
    return lookup_join(rows, fractions, [value_column], "left", spread_by=id_column)


def detect_outliers(
    source: DataFrame,
    id_column: str,
    fields: Sequence[str],
    destination: str,
    **knn_options,
) -> DataFrame:
    """Add `knn_distance` and `outlier_score` (0 to 1) to the source rows, save them as `scored` and return them.

    `knn_options` are passed to `with_knn_distance`.
    """
    distances = materialize(with_knn_distance(source, id_column, fields, **knn_options))
    scored = with_fraction_below(distances, id_column, "knn_distance", "outlier_score")
    return Store(source.sparkSession, destination).save(
        "scored", scored, fields=list(fields)
    )
