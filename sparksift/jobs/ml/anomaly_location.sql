WITH vectors AS (
    SELECT DISTINCT request_id, email, cos(radians(geo.lat)) * cos(radians(geo.lon)) AS x,
        cos(radians(geo.lat)) * sin(radians(geo.lon)) AS y, sin(radians(geo.lat)) AS z
    FROM web_requests WHERE email IS NOT NULL AND geo.lat + geo.lon IS NOT NULL
), centers AS (
    SELECT email, sum(x) AS sx, sum(y) AS sy, sum(z) AS sz, sqrt(sx ^ 2 + sy ^ 2 + sz ^ 2) AS size FROM vectors
        GROUP BY email
), distances AS (
    SELECT request_id, email, if(size < 1e-9, 0, round(
        2 * 6371.0087714 * asin(least(list_distance([x, y, z], [sx / size, sy / size, sz / size]) / 2, 1))
    ))::INT AS distance_km
    FROM vectors JOIN centers USING (email)
)
SELECT *, median(distance_km) OVER (PARTITION BY email) AS usual_km,
    distance_km > 500 AND distance_km > 3 * usual_km AS is_anomaly
FROM distances
