"""Polygons with straight edges in the longitude-latitude plane. A polygon includes its boundary.

An outline is an array of edges, each a struct of its start point `x`, `y`, its deltas `dx`, `dy`, and `end_y`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparksift.functions.columns import (
    ColumnLike,
    any_of,
    as_column,
    count_true,
    inclusive_range,
    holds,
    let,
    record,
)
from sparksift.functions.geo import coordinates, in_box, is_complete, point

# Points within this many degrees (about 0.1 micrometres) of an edge are treated as lying on it.
_TOLERANCE = 1e-12
# Unroll up to this many edges: Spark generates code for plain arithmetic but interprets higher-order functions.
_MAX_UNROLLED_EDGES = 12


def ring(corners: Sequence[tuple[float, float]]) -> Column:
    """Build a ring of points from (lon, lat) pairs."""
    return F.array(*(point(lat, lon) for lon, lat in corners))


def is_ring(corners: ColumnLike) -> Column:
    return holds((F.array_size(corners) >= 4) & F.forall(corners, is_complete))


def outline(corners: ColumnLike) -> Column:
    """Return the edges of a ring of points, closing the ring if it is open."""
    corners = as_column(corners)
    next_corners = F.concat(
        F.slice(corners, 2, F.array_size(corners)), F.slice(corners, 1, 1)
    )

    def build_edge(start: Column, end: Column) -> Column:
        (y, x), (end_y, end_x) = coordinates(start), coordinates(end)
        return record(x=x, y=y, dx=end_x - x, dy=end_y - y, end_y=end_y)

    return F.zip_with(corners, next_corners, build_edge)


def _vertex_pairs(corners: Sequence[tuple[float, float]]):
    return zip(corners, [*corners[1:], corners[0]])


def literal_polygon_edges(corners: Sequence[tuple[float, float]]) -> Column:
    """Build a literal array of polygon edges from (lon, lat) pairs."""
    edges = (
        f"struct({x}D AS x, {y}D AS y, {end_x - x}D AS dx, {end_y - y}D AS dy, {end_y}D AS end_y)"
        for (x, y), (end_x, end_y) in _vertex_pairs(corners)
    )
    return F.expr(f"array({', '.join(edges)})")


def envelope(corners: ColumnLike) -> Column:
    lats, lons = coordinates(corners)
    return record(
        left=F.array_min(lons),
        right=F.array_max(lons),
        bottom=F.array_min(lats),
        top=F.array_max(lats),
    )


def envelopes_intersect(first: Column, second: Column) -> Column:
    overlaps_in_x = (first["left"] <= second["right"]) & (
        second["left"] <= first["right"]
    )
    return (
        overlaps_in_x
        & (first["bottom"] <= second["top"])
        & (second["bottom"] <= first["top"])
    )


def _orientation(edge: Column, x: Column, y: Column) -> Column:
    """Return the cross product: positive if the point is left of the edge, negative if it is to the right."""
    return edge["dx"] * (y - edge["y"]) - edge["dy"] * (x - edge["x"])


def _is_on_edge(edge: Column, x: Column, y: Column) -> Column:
    dx = edge["dx"]
    dy = edge["dy"]
    offset_x = x - edge["x"]
    offset_y = y - edge["y"]
    is_collinear = F.abs(dx * offset_y - dy * offset_x) <= _TOLERANCE * F.hypot(dx, dy)
    return (offset_x * (offset_x - dx) + offset_y * (offset_y - dy) <= 0) & is_collinear


def _ray_crosses_edge(edge: Column, x: Column, y: Column) -> Column:
    """Check whether a ray cast east from the point crosses the edge. Interior points have an odd crossing count."""
    is_below_end = y < edge["end_y"]
    return ((y < edge["y"]) != is_below_end) & (
        (_orientation(edge, x, y) > 0) == is_below_end
    )


def _is_on_boundary(edges: ColumnLike, x: Column, y: Column) -> Column:
    return F.exists(edges, lambda edge: _is_on_edge(edge, x, y))


def _is_inside_ring(edges: ColumnLike, x: Column, y: Column) -> Column:
    return (
        F.array_size(F.filter(edges, lambda edge: _ray_crosses_edge(edge, x, y))) % 2
        == 1
    )


def _covers(edges: ColumnLike, x: Column, y: Column) -> Column:
    return _is_inside_ring(edges, x, y) | _is_on_boundary(edges, x, y)


def in_polygon(
    location: ColumnLike, edges: ColumnLike, holes: ColumnLike | None = None
) -> Column:
    """Check that a point is inside or on the outline, and not strictly inside any outline in the array `holes`."""
    y, x = coordinates(location)
    if holes is None:
        return _covers(edges, x, y)
    return _covers(edges, x, y) & ~F.exists(
        holes, lambda hole: _is_inside_ring(hole, x, y) & ~_is_on_boundary(hole, x, y)
    )


def in_polygon_bounds(
    location: ColumnLike, corners: Sequence[tuple[float, float]]
) -> Column:
    """Check whether a point is within the bounding box of the (lon, lat) pairs."""
    lons, lats = zip(*corners)
    return in_box(location, max(lats), min(lons), min(lats), max(lons))


def in_literal_polygon(
    location: ColumnLike, corners: Sequence[tuple[float, float]]
) -> Column:
    """Like `in_polygon`, but for (lon, lat) pairs. The bounding box prefilter is pushed down to the scan."""
    in_bounds = in_polygon_bounds(location, corners)
    if len(corners) > _MAX_UNROLLED_EDGES:
        return in_bounds & in_polygon(location, literal_polygon_edges(corners))
    (y, x), crossing_checks, boundary_checks = coordinates(location), [], []
    for (x1, y1), (x2, y2) in _vertex_pairs(corners):
        if y1 == y2:
            boundary_checks.append((y == y1) & x.between(min(x1, x2), max(x1, x2)))
        else:
            offset_x = x - (y - y1) * ((x2 - x1) / (y2 - y1)) - x1
            crossing_checks.append(((y < y1) != (y < y2)) & (offset_x < 0))
            boundary_checks.append(
                y.between(min(y1, y2), max(y1, y2)) & (F.abs(offset_x) <= _TOLERANCE)
            )
    return in_bounds & (
        (count_true(crossing_checks) % 2 == 1) | any_of(boundary_checks)
    )


def _intersection_fractions(edge: Column, other_edges: ColumnLike) -> Column:
    """Return the fractions along `edge`, from 0 to 1, at which other edges cross or touch it."""

    def find_intersection(other: Column) -> Column:
        determinant = edge["dx"] * other["dy"] - edge["dy"] * other["dx"]
        fraction = F.try_divide(_orientation(other, edge["x"], edge["y"]), determinant)
        other_fraction = F.try_divide(
            -_orientation(edge, other["x"], other["y"]), determinant
        )
        return F.when(
            (F.abs(other_fraction - 0.5) <= 0.5 + _TOLERANCE)
            & (F.abs(fraction - 0.5) <= 0.5),
            fraction,
        )

    return F.array_compact(F.transform(other_edges, find_intersection))


def intersects(first: ColumnLike, second: ColumnLike) -> Column:
    """Check whether two polygons intersect: one covers a vertex of the other, or their edges intersect."""

    def covers_first_vertex(outer: ColumnLike, inner: ColumnLike) -> Column:
        return F.exists(
            F.slice(inner, 1, 1), lambda edge: _covers(outer, edge["x"], edge["y"])
        )

    edges_intersect = F.exists(
        first, lambda edge: F.array_size(_intersection_fractions(edge, second)) > 0
    )
    return (
        covers_first_vertex(first, second)
        | covers_first_vertex(second, first)
        | edges_intersect
    )


def within(inner: ColumnLike, outer: ColumnLike) -> Column:
    """Check whether every point of `inner` is in `outer`.

    Testing vertices is not enough for concave polygons, so each edge is split where it intersects the outer
    boundary. Each segment is then entirely inside or entirely outside, and only its midpoint needs testing.
    """

    def is_edge_covered(edge: Column) -> Column:
        def get_midpoint_fractions(splits: Column) -> Column:
            end_indices = inclusive_range(1, F.array_size(splits) - 1)
            return F.transform(
                end_indices,
                lambda end: (F.get(splits, end - 1) + F.get(splits, end)) / 2,
            )

        fractions = let(
            F.sort_array(
                F.concat(F.lit([0.0, 1.0]), _intersection_fractions(edge, outer))
            ),
            get_midpoint_fractions,
        )
        midpoints = F.transform(
            fractions,
            lambda t: record(
                lat=edge["y"] + t * edge["dy"], lon=edge["x"] + t * edge["dx"]
            ),
        )
        return F.forall(midpoints, lambda midpoint: in_polygon(midpoint, outer))

    return F.forall(inner, is_edge_covered)
