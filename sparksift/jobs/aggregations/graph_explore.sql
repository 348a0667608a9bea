WITH held AS (
    SELECT * FROM (SELECT DISTINCT product_id, unnest(tags) AS tag FROM products) WHERE tag <> ''
), sets AS (
    SELECT *, count(*) OVER (PARTITION BY source_tag) AS size
    FROM (
        SELECT product_id, tag AS source_tag FROM held
        UNION ALL SELECT product_id, '' FROM products WHERE starts_with(category, '/home/lamp')
    )
), links AS (
    SELECT source_tag, tag AS target_tag, doc_count, doc_count / size AS p,
        holders / n AS q, (p - q) * p / q AS weight, (-round(weight, 6), tag) AS place
    FROM (SELECT source_tag, size, tag, count(*) AS doc_count FROM sets JOIN held USING (product_id) GROUP BY ALL)
    JOIN (SELECT tag, count(*) AS holders FROM held GROUP BY tag) USING (tag), (SELECT count(*) AS n FROM products)
    WHERE doc_count >= 3 AND p > q
), upto0 AS (
    SELECT 0 AS hop, * FROM links WHERE source_tag = '' QUALIFY row_number() OVER (ORDER BY place) <= 5
), upto1 AS (
    FROM upto0 UNION ALL SELECT 1, * FROM links
    WHERE source_tag IN (SELECT target_tag FROM upto0) AND target_tag NOT IN (SELECT target_tag FROM upto0)
    QUALIFY row_number() OVER (PARTITION BY source_tag ORDER BY place) <= 5
), upto2 AS (
    FROM upto1 UNION ALL SELECT 2, * FROM links
    WHERE source_tag IN (SELECT target_tag FROM upto1 WHERE hop = 1)
        AND target_tag NOT IN (SELECT target_tag FROM upto1)
    QUALIFY row_number() OVER (PARTITION BY source_tag ORDER BY place) <= 5
), upto3 AS (
    FROM upto2 UNION ALL SELECT 3, * FROM links
    WHERE source_tag IN (SELECT target_tag FROM upto2 WHERE hop = 2)
        AND target_tag NOT IN (SELECT target_tag FROM upto2)
    QUALIFY row_number() OVER (PARTITION BY source_tag ORDER BY place) <= 5
)
SELECT hop, source_tag, target_tag, doc_count, weight FROM upto3
