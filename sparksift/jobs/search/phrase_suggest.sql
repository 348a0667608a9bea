WITH titles AS (
    SELECT regexp_extract_all(lower(title), '[\p{L}\p{N}]+') AS terms FROM products
), pairs AS (
    SELECT v, w, count(*) AS together FROM (SELECT unnest(terms) AS v, unnest(terms[2:]) AS w FROM titles) GROUP BY v, w
), vocabulary AS (
    SELECT v AS term, sum(together) AS seen FROM pairs GROUP BY v
), typed AS (
    SELECT search_id, regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+') AS words FROM searches WHERE len(words) > 0
), candidates AS (
    SELECT search_id, words, false AS changed FROM typed
    UNION ALL
    SELECT search_id, words[:pos - 1] || [term] || words[pos + 1:], true
    FROM (SELECT *, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM typed), vocabulary
    WHERE length(word) >= 4 AND abs(length(word) - length(term)) <= 1
        -- DuckDB counts edits in bytes, so each character is first mapped to an ASCII one.
        AND damerau_levenshtein(
            translate(word, word || term, (SELECT string_agg(chr(code::INT), '') FROM range(1, 128) AS codes(code))),
            translate(term, word || term, (SELECT string_agg(chr(code::INT), '') FROM range(1, 128) AS codes(code)))
        ) = 1
), steps AS (
    SELECT search_id, array_to_string(words, ' ') AS suggestion, changed, unnest(words) AS w,
        unnest([NULL] || array_pop_back(words)) AS v
    FROM candidates
), counted AS (
    SELECT steps.*, coalesce(together, 0) AS c_vw, coalesce(a.seen, 0) AS c_v, distinct_terms,
        (coalesce(b.seen, 0) + 1) / (all_tokens + distinct_terms) AS u
    FROM steps LEFT JOIN pairs USING (v, w) LEFT JOIN vocabulary AS a ON a.term = v LEFT JOIN vocabulary AS b
        ON b.term = w,
        (SELECT sum(seen) AS all_tokens, count(*) AS distinct_terms FROM vocabulary)
)
SELECT search_id, smoothing, suggestion, sum(ln(CASE WHEN v IS NULL THEN u
        WHEN smoothing = 'stupid_backoff' THEN if(c_vw > 0, c_vw / c_v, 0.4 * u)
        WHEN smoothing = 'laplace' THEN (c_vw + 1) / (c_v + distinct_terms)
        ELSE 0.7 * c_vw / (c_v + 0.5) + 0.3 * u END)) AS score, changed
FROM counted, (VALUES ('stupid_backoff'), ('laplace'), ('linear')) AS smoothings(smoothing)
GROUP BY search_id, smoothing, suggestion, changed
QUALIFY row_number() OVER (PARTITION BY search_id, smoothing ORDER BY round(score, 6) DESC, suggestion) = 1
