"""Filtering, parsing and aggregation of geospatial points and shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksift.functions import geo, shapes
from sparksift.jobs.shop import Shop
from sparksift.operators.aggregations.buckets import filter_buckets, geo_grid, in_span
from sparksift.operators.search.spatial import relate_shapes
from sparksift.plans.projection import union_with_labels, with_once


def geo_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests inside a bounding box crossing the antimeridian, a circle or a concave polygon."""
    region = [(4, 46), (16, 44), (15, 53), (11, 48.2), (5, 52)]
    requests = Shop(spark, data_dir).requests("geo").filter(geo.is_complete("geo"))
    predicates = {
        "in_box": geo.in_box("geo", top=-10, left=179, bottom=-20, right=-177.5),
        "in_circle": geo.within_distance("geo", geo.point(48, 11), 75_000),
        "in_polygon": shapes.in_literal_polygon("geo", region),
    }
    # Only simple comparisons are pushed down to the scan, so filter on the three bounding boxes separately.
    bbox_filter = (
        predicates["in_box"]
        | geo.in_circle_bounding_box("geo", 48, 11, 75_000)
        | shapes.in_polygon_bounds("geo", region)
    )
    matches = with_once(requests.filter(bbox_filter), predicates).filter(
        "in_box OR in_circle OR in_polygon"
    )
    return matches.select(
        "request_id",
        *predicates,
        geo.distance_m("geo", geo.point(48, 11)).alias("distance_m"),
    )


def shape_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spatial relation between each product's shipping area and a concave sales region."""
    region = [(2, 44), (18, 42), (17, 55), (11, 50), (3, 54)]
    areas = (
        Shop(spark, data_dir).on_all_cores("products").select("product_id", "ship_area")
    )
    return relate_shapes(areas, "ship_area", region).drop("ship_area")


def parse_geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse customer home locations in any supported format and flag malformed values."""
    return with_once(
        Shop(spark, data_dir).on_all_cores("accounts"),
        {"home": geo.parse_point("home")},
    ).select("account_id", "home.*")


def geo_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per geohash cell and per map tile, for heat maps."""
    requests = Shop(spark, data_dir).requests("geo")
    grids = {"geohash": geo.Geohash(3), "geotile": geo.MapTiles(8)}
    return union_with_labels(
        "grid",
        {
            name: geo_grid(requests, "geo", grid, geo.centroid("geo"))
            for name, grid in grids.items()
        },
    )


def geo_distance_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request counts and bounding boxes per distance ring around a point near the antimeridian."""
    radii_km = [0, 100, 1000, 5000, 12_000]
    with_distance = (
        Shop(spark, data_dir)
        .requests("geo")
        .withColumn("km", geo.distance_m("geo", geo.point(-17, 179.8)) / 1000)
    )
    rings = {
        start: in_span(F.col("km"), start, end)
        for start, end in zip(radii_km, [*radii_km[1:], None])
    }
    return filter_buckets(with_distance, rings, geo.bounds("geo")).withColumnRenamed(
        "key", "from_km"
    )
