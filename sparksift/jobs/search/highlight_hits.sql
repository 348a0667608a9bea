WITH tokens AS (
    SELECT review_id, pos, regexp_extract(piece, '^[^\p{L}\p{N}]*') AS gap,
        regexp_extract(piece, '[\p{L}\p{N}]+') AS word,
        lower(word) IN ('broken', 'refund', 'battery', 'life') AS is_match,
        if(is_match, '<em>' || word || '</em>', word) AS shown,
        min(pos) FILTER (is_match) OVER (PARTITION BY review_id) AS first_match
    FROM (
        SELECT review_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS pos
        FROM (SELECT review_id, regexp_extract_all(body, '[^\p{L}\p{N}]*[\p{L}\p{N}]*') AS pieces FROM reviews)
    )
)
SELECT review_id, (count(*) FILTER (is_match))::INT AS matches,
    string_agg(gap || shown, '' ORDER BY pos) AS highlighted,
    string_agg(if(pos = greatest(first_match - 5, 1), shown, gap || shown), '' ORDER BY pos)
        FILTER (abs(pos - first_match) <= 5 AND word <> '') AS snippet
FROM tokens WHERE first_match IS NOT NULL GROUP BY review_id
