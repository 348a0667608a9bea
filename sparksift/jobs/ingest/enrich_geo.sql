WITH places AS (
    SELECT DISTINCT geo.lat AS lat, geo.lon AS lon FROM web_requests
), edges AS (
    SELECT zone_id, ring_number, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM (
        SELECT zone_id, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_number FROM zones
        WHERE kind = 'polygon' AND list_bool_and([corner.lat + corner.lon IS NOT NULL FOR corner IN flatten(rings)])
    )
), encircled AS (
    SELECT lat, lon, zone_id, ring_number FROM places JOIN edges ON lat >= least(a.lat, b.lat)
        AND lat < greatest(a.lat, b.lat)
    WHERE lon < a.lon + (lat - a.lat) * (b.lon - a.lon) / (b.lat - a.lat) GROUP BY ALL HAVING count(*) % 2 = 1
), inside AS (
    SELECT lat, lon, zone_id FROM encircled GROUP BY ALL HAVING max(ring_number) = 1
    UNION ALL
    SELECT lat, lon, zone_id FROM places, zones
    WHERE kind = 'circle' AND radius_m >= 2 * 6371008.7714 * asin(sqrt(
        sin(radians(lat - center.lat) / 2) ^ 2
        + cos(radians(lat)) * cos(radians(center.lat)) * sin(radians(lon - center.lon) / 2) ^ 2))
), found AS (
    SELECT lat, lon, count(*) AS containing, min(zone_id) AS zone_id FROM inside GROUP BY lat, lon
)
SELECT request_id, coalesce(containing, 0)::INT AS zone_count, zone_id, zone_name
FROM (SELECT DISTINCT * FROM web_requests)
LEFT JOIN found ON lat = geo.lat AND lon = geo.lon LEFT JOIN zones USING (zone_id)
