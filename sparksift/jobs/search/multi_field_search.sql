WITH texts AS (
    SELECT product_id, boost, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS terms, len(terms) AS dl,
        count(*) OVER (PARTITION BY boost) AS n, avg(dl) OVER (PARTITION BY boost) AS avgdl
    FROM (SELECT product_id, unnest([2, 1]) AS boost, unnest([title, description]) AS text FROM products) WHERE dl > 0
), postings AS (
    SELECT product_id, boost, dl, n, avgdl, term, count(*) AS tf, count(*) OVER (PARTITION BY boost, term) AS df
    FROM (SELECT * EXCLUDE (terms), unnest(terms) AS term FROM texts)
    WHERE term IN ('oak', 'table', 'lamp') GROUP BY product_id, boost, dl, n, avgdl, term
), per_term AS (
    SELECT product_id, sum(if(boost = 2, 2 * score, 0)) AS in_title, sum(if(boost = 1, score, 0)) AS in_text
    FROM (SELECT *, ln(1 + (n - df + 0.5) / (df + 0.5)) * tf / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS score
        FROM postings)
    GROUP BY product_id, term
)
SELECT product_id, greatest(sum(in_title), sum(in_text)) + 0.3 * least(sum(in_title), sum(in_text)) AS best_fields,
    sum(in_title + in_text) AS most_fields, sum(greatest(in_title, in_text)) AS per_term_best
FROM per_term GROUP BY product_id
