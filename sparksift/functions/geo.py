"""Geospatial functions. A point is a struct of `lat` and `lon` in degrees."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparksift.functions.columns import (
    ColumnLike,
    as_column,
    inclusive_range,
    first_matching_label,
    let,
    record,
)
from sparksift.functions.json_values import PLAIN_NUMBER

EARTH_RADIUS_M = 6_371_008.7714
# The geohash base32 alphabet, ordered by value.
_GEOHASH_DIGITS = "0123456789bcdefghjkmnpqrstuvwxyz"

_NUMBER = f"({PLAIN_NUMBER})"
# Supported point formats: the regex and its capture groups for latitude, longitude and elevation.
_POINT_FORMATS = {
    "lat_lon": (rf"\A *{_NUMBER} *, *{_NUMBER}() *\z", (1, 2, 3)),
    "array": (rf"\A *\[ *{_NUMBER} *, *{_NUMBER}() *\] *\z", (2, 1, 3)),
    "wkt": (
        rf"(?i)\A *POINT *\( *{_NUMBER} +{_NUMBER}(?: +{_NUMBER})? *\) *\z",
        (2, 1, 3),
    ),
}


def point(lat: float, lon: float) -> Column:
    return record(lat=F.lit(float(lat)), lon=F.lit(float(lon)))


def coordinates(place: ColumnLike) -> tuple[Column, Column]:
    place = as_column(place)
    return place["lat"], place["lon"]


def is_complete(place: ColumnLike) -> Column:
    lat, lon = coordinates(place)
    return lat.isNotNull() & lon.isNotNull()


def has_valid_coordinates(place: ColumnLike) -> Column:
    lat, lon = coordinates(place)
    return lat.between(-90, 90) & lon.between(-180, 180)


def distance_m(first: ColumnLike, second: ColumnLike) -> Column:
    """Compute the great-circle distance in meters using the haversine formula."""
    (lat1, lon1), (lat2, lon2) = coordinates(first), coordinates(second)
    lat_term, lon_term = (
        F.pow(F.sin(F.radians(delta) / 2), 2) for delta in (lat2 - lat1, lon2 - lon1)
    )
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    return 2 * EARTH_RADIUS_M * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))


def planar_distance_m(first: ColumnLike, second: ColumnLike) -> Column:
    """Compute the equirectangular distance in meters. Cheaper than haversine and accurate over short distances."""
    (lat1, lon1), (lat2, lon2) = coordinates(first), coordinates(second)
    scaled_lon_delta = (F.pmod(lon2 - lon1 + 180, 360) - 180) * F.cos(
        F.radians(lat1 + lat2) / 2
    )
    return EARTH_RADIUS_M * F.radians(F.hypot(lat2 - lat1, scaled_lon_delta))


def within_distance(place: ColumnLike, origin: Column, radius_m: float) -> Column:
    """Check whether a point is within `radius_m` of `origin`.

    The latitude prefilter is pushed down to the scan and avoids most of the trigonometry.
    """
    lat_delta = math.degrees(radius_m / EARTH_RADIUS_M) + 1e-9
    in_lat_range = coordinates(place)[0].between(
        origin["lat"] - lat_delta, origin["lat"] + lat_delta
    )
    return in_lat_range & (distance_m(place, origin) <= radius_m)


def in_box(
    place: ColumnLike, top: float, left: float, bottom: float, right: float
) -> Column:
    """Check whether a point is in a bounding box (inclusive). The box crosses the antimeridian if `left > right`."""
    lat, lon = coordinates(place)
    in_lon_range = (
        lon.between(left, right) if left <= right else (lon >= left) | (lon <= right)
    )
    return lat.between(bottom, top) & in_lon_range


def in_circle_bounding_box(
    place: ColumnLike, lat: float, lon: float, radius_m: float
) -> Column:
    """Check whether a point is in the bounding box of a circle."""
    angular_radius = radius_m / EARTH_RADIUS_M + 1e-9
    lat_delta = math.degrees(angular_radius)
    if abs(lat) + lat_delta >= 90:
        return in_box(place, lat + lat_delta, -180, lat - lat_delta, 180)
    lon_delta = math.degrees(
        math.asin(math.sin(angular_radius) / math.cos(math.radians(lat)))
    )
    return in_box(
        place,
        lat + lat_delta,
        (lon - lon_delta + 180) % 360 - 180,
        lat - lat_delta,
        (lon + lon_delta + 180) % 360 - 180,
    )


def unit_vector(place: ColumnLike) -> list[Column]:
    lat, lon = map(F.radians, coordinates(place))
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def vector_to_point(x: Column, y: Column, z: Column) -> Column:
    """Convert a Cartesian direction vector to a point."""
    return record(
        lat=F.degrees(F.atan2(z, F.hypot(x, y))), lon=F.degrees(F.atan2(y, x))
    )


def centroid(place: ColumnLike) -> dict[str, Column]:
    """Return aggregate expressions for the arithmetic mean of each coordinate."""
    lat, lon = coordinates(place)
    return {"centroid_lat": F.avg(lat), "centroid_lon": F.avg(lon)}


def bounds(place: ColumnLike, wrap_longitude: bool = True) -> dict[str, Column]:
    """Return bounding box aggregates. With `wrap_longitude`, the box crosses the antimeridian if that is narrower."""
    lat, lon = coordinates(place)
    min_east_lon = F.min(F.when(lon >= 0, lon))
    max_west_lon = F.max(F.when(lon < 0, lon))
    should_wrap = (360 + max_west_lon - min_east_lon < F.max(lon) - F.min(lon)) & F.lit(
        wrap_longitude
    )
    return {
        "top_lat": F.max(lat),
        "bottom_lat": F.min(lat),
        "left_lon": F.when(should_wrap, min_east_lon).otherwise(F.min(lon)),
        "right_lon": F.when(should_wrap, max_west_lon).otherwise(F.max(lon)),
    }


def _clamp_cell(cell: Column, num_cells: int) -> Column:
    return F.least(F.greatest(cell, F.lit(0)), F.lit(num_cells - 1))


@dataclass(frozen=True)
class Geohash:
    """A grid of geohashes with `precision` characters."""

    precision: int

    @property
    def shape(self) -> tuple[int, int]:
        """The grid dimensions as (columns, rows)."""
        return 1 << (5 * self.precision + 1) // 2, 1 << 5 * self.precision // 2

    def cell(self, place: ColumnLike) -> tuple[Column, Column]:
        (lat, lon), (num_cols, num_rows) = coordinates(place), self.shape
        return (
            _clamp_cell(F.floor(lon / (360 / num_cols)) + num_cols // 2, num_cols),
            _clamp_cell(F.floor(lat / (180 / num_rows)) + num_rows // 2, num_rows),
        )

    def number(self, place: ColumnLike) -> Column:
        """Return the row-major integer ID of the cell containing a point."""
        x, y = self.cell(place)
        return y * self.shape[0] + x

    def neighbourhood(self, place: ColumnLike) -> Column:
        """Return the `cell` IDs of the 3x3 block around a point, with its own cell flagged by `is_own`.

        The block wraps across the antimeridian but not the poles.
        """
        (x, y), (num_cols, num_rows) = self.cell(place), self.shape

        def get_neighbour(dx: int, dy: int) -> Column:
            cell = record(
                cell=(y + dy) * num_cols + F.pmod(x + dx, num_cols),
                is_own=F.lit(dx == dy == 0),
            )
            return F.when((y + dy).between(0, num_rows - 1), cell)

        return F.array_compact(
            F.array(*(get_neighbour(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)))
        )

    def name(self, x: Column, y: Column) -> Column:
        num_bits = 5 * self.precision

        def append_bit(code: Column, i: Column) -> Column:
            axis = F.when(i % 2 == 0, x).otherwise(y)
            return code * 2 + F.getbit(axis, F.shiftright(num_bits - 1 - i, 1))

        code = F.aggregate(
            inclusive_range(0, num_bits - 1), F.lit(0).cast("long"), append_bit
        )
        base32 = F.lpad(F.conv(code.cast("string"), 10, 32), self.precision, "0")
        return F.translate(base32, "0123456789ABCDEFGHIJKLMNOPQRSTUV", _GEOHASH_DIGITS)


@dataclass(frozen=True)
class MapTiles:
    """A grid of Web Mercator tiles at one zoom level. Polar points are clamped to the outermost tiles."""

    zoom: int

    def cell(self, place: ColumnLike) -> tuple[Column, Column]:
        lat, lon = coordinates(place)
        tiles_per_axis = 1 << self.zoom
        return (
            _clamp_cell(F.floor((lon + 180) / 360 * tiles_per_axis), tiles_per_axis),
            _clamp_cell(
                F.floor(
                    (1 - F.asinh(F.tan(F.radians(lat))) / math.pi)
                    * (tiles_per_axis / 2)
                ),
                tiles_per_axis,
            ),
        )

    def name(self, x: Column, y: Column) -> Column:
        return F.concat_ws("/", F.lit(self.zoom), x, y)


def parse_point(text: ColumnLike) -> Column:
    """Parse a point from 'lat,lon', '[lon,lat]' or 'POINT (lon lat [z])'.

    Return a struct with `state` (ok, missing, malformed or out_of_range), `notation` and, for valid points, `lat`,
    `lon`, `z` and `wkt`. The `wkt` field preserves the original number formatting.
    """
    text = as_column(text)

    def parse_format(notation: str, pattern: str, groups: tuple[int, ...]) -> Column:
        lat, lon, z = (F.regexp_extract(text, pattern, group) for group in groups)
        wkt = F.format_string("POINT (%s %s)", lon, lat)
        coords = {
            "lat": lat.cast("double"),
            "lon": lon.cast("double"),
            "z": z.try_cast("double"),
        }
        return F.when(
            text.rlike(pattern), record(notation=F.lit(notation), **coords, wkt=wkt)
        )

    def validate_point(parsed: Column) -> Column:
        is_valid = has_valid_coordinates(parsed)
        state = first_matching_label(
            {"missing": F.isnull(text), "malformed": F.isnull(parsed), "ok": is_valid},
            "out_of_range",
        )
        values = {
            name: F.when(is_valid, parsed[name]) for name in ("lat", "lon", "z", "wkt")
        }
        return record(state=state, notation=parsed["notation"], **values)

    return let(
        F.coalesce(
            *(parse_format(name, *spec) for name, spec in _POINT_FORMATS.items())
        ),
        validate_point,
    )
