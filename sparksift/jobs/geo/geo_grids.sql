WITH points AS (
    SELECT DISTINCT request_id, geo.lat AS lat, geo.lon AS lon,
        least(floor((lon + 180) / 360 * 256), 255)::INT AS x, least(floor((lat + 90) / 180 * 128), 127)::INT AS y,
        greatest(least(floor((1 - asinh(tan(radians(lat))) / pi()) * 128), 255), 0)::INT AS tile_y
    FROM web_requests WHERE abs(geo.lat) <= 90 AND abs(geo.lon) <= 180
), woven AS (
    SELECT *, list_sum([(((x >> b) & 1) << (2 * b)) + (((y >> b) & 1) << (2 * b + 1)) FOR b IN range(8)])::INT AS code
    FROM points
), cells AS (
    SELECT 'geotile' AS grid, concat_ws('/', 8, x, tile_y) AS cell, lat, lon FROM points
    UNION ALL
    SELECT 'geohash', array_to_string([
        substr('0123456789bcdefghjkmnpqrstuvwxyz', ((code >> b) & 31) + 1, 1) FOR b IN [10, 5, 0]
    ], ''), lat, lon
    FROM woven
)
SELECT grid, cell, count(*) AS doc_count, avg(lat) AS centroid_lat, avg(lon) AS centroid_lon FROM cells GROUP BY 1, 2
