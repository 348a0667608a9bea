WITH texts AS (
    SELECT review_id, stars <= 2 AS bad, regexp_extract_all(lower(body), '[\p{L}\p{N}]+') AS terms FROM reviews
), tokens AS (
    SELECT review_id, bad, unnest(terms) AS term, generate_subscripts(terms, 1) AS pos FROM texts
), repeats AS (
    SELECT review_id, pos FROM texts, unnest(range(1, len(terms) - 4)) AS starts(pos) WHERE bad
    QUALIFY review_id > min(review_id) OVER (PARTITION BY terms[pos:pos + 5])
), foreground AS (
    SELECT false AS deduplicated, review_id, term FROM tokens WHERE bad
    UNION
    SELECT true, review_id, term
    FROM tokens ANTI JOIN (SELECT review_id, unnest(range(pos, pos + 6)) AS pos FROM repeats) USING (review_id, pos)
    WHERE bad
), shares AS (
    SELECT *, doc_count / f AS p, bg_count / n AS q, (p - q) * p / q AS score
    FROM (SELECT deduplicated, term, count(*) AS doc_count FROM foreground GROUP BY ALL)
    JOIN (SELECT term, count(DISTINCT review_id) AS bg_count FROM tokens GROUP BY term) USING (term),
        (SELECT count(*) FILTER (bad) AS f, count(*) AS n FROM texts)
)
SELECT deduplicated, (row_number() OVER (PARTITION BY deduplicated ORDER BY round(score, 6) DESC, term))::INT AS rank,
    term, doc_count, bg_count, score
FROM shares WHERE doc_count >= 3 AND p > q QUALIFY rank <= 20
