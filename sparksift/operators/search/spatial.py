"""Spatial queries on stored shapes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparksift.functions import shapes
from sparksift.plans.projection import with_once


def relate_shapes(
    documents: DataFrame, field: str, vertices: Sequence[tuple[float, float]]
) -> DataFrame:
    """Return documents whose `field` is a ring, with its spatial relations to a polygon of (lon, lat) vertices.

    Filter the result on `intersects`, `is_disjoint`, `is_within` or `contains_query`. Edges are compared only when
    the bounding boxes intersect.
    """
    query_edges = shapes.literal_polygon_edges(vertices)
    bbox_overlaps = shapes.envelopes_intersect(
        shapes.envelope(field), shapes.envelope(shapes.ring(vertices))
    )
    with_edges = with_once(
        documents.filter(shapes.is_ring(field)),
        {"_outline": F.when(bbox_overlaps, shapes.outline(field))},
    )
    flagged = with_once(
        with_edges,
        {
            "intersects": F.isnotnull("_outline")
            & shapes.intersects("_outline", query_edges)
        },
    )
    intersects = F.col("intersects")
    relations = {
        "is_disjoint": ~intersects,
        "is_within": intersects & shapes.within("_outline", query_edges),
        "contains_query": intersects & shapes.within(query_edges, "_outline"),
    }
    return flagged.withColumns(relations).drop("_outline")
