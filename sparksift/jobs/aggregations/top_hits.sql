WITH tagged AS (
    SELECT department, product_id, popularity,
        unnest(if(list_count(tags) > 0, list_distinct(tags), ['untagged'])) AS tag
    FROM products WHERE department IS NOT NULL
), top_tags AS (
    SELECT department, (row_number() OVER (PARTITION BY department ORDER BY count(*) DESC, tag))::INT AS rank, tag,
        count(*) AS doc_count
    FROM tagged GROUP BY department, tag QUALIFY rank <= 5
)
SELECT top_tags.*,
    (row_number() OVER (PARTITION BY department, tag ORDER BY popularity DESC NULLS LAST, product_id))::INT AS hit_rank,
    product_id, popularity
FROM top_tags JOIN tagged USING (department, tag) QUALIFY hit_rank <= 3
