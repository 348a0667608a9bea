WITH edges(x1, y1, x2, y2) AS (
    VALUES (4, 46, 16, 44), (16, 44, 15, 53), (15, 53, 11, 48.2), (11, 48.2, 5, 52), (5, 52, 4, 46)
), points AS (
    SELECT DISTINCT request_id, geo.lat AS lat, geo.lon AS lon, 2 * 6371008.7714 * asin(sqrt(
        sin(radians(lat - 48) / 2) ^ 2 + cos(radians(lat)) * cos(radians(48)) * sin(radians(lon - 11) / 2) ^ 2
    )) AS distance_m
    FROM web_requests WHERE geo.lat + geo.lon IS NOT NULL
), tested AS (
    SELECT request_id, lat BETWEEN -20 AND -10 AND (lon >= 179 OR lon <= -177.5) AS in_box,
        distance_m <= 75000 AS in_circle,
        (SELECT count(*) FROM edges WHERE (y1 > lat) <> (y2 > lat)
            AND lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1
            AS in_polygon,
        distance_m
    FROM points
)
SELECT * FROM tested WHERE in_box OR in_circle OR in_polygon
