WITH points AS (
    SELECT DISTINCT request_id, geo.lat AS lat, geo.lon AS lon, 2 * 6371.0087714 * asin(sqrt(
        sin(radians(lat + 17) / 2) ^ 2 + cos(radians(lat)) * cos(radians(17)) * sin(radians(lon - 179.8) / 2) ^ 2
    )) AS km
    FROM web_requests
), rings AS (
    SELECT from_km, count(km) AS doc_count, max(lat) AS top_lat, min(lat) AS bottom_lat, min(lon) AS low,
        max(lon) AS high,
        min(lon) FILTER (lon >= 0) AS east, max(lon) FILTER (lon < 0) AS west, 360 + west - east < high - low AS wraps
    FROM (VALUES (0, 100), (100, 1000), (1000, 5000), (5000, 12000), (12000, 99999)) AS limits(from_km, to_km)
    LEFT JOIN points ON km >= from_km AND km < to_km GROUP BY from_km
)
SELECT from_km, doc_count, top_lat, bottom_lat, if(wraps, east, low) AS left_lon, if(wraps, west, high) AS right_lon
FROM rings
