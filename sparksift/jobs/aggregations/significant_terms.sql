WITH held AS (
    SELECT DISTINCT product_id, department, unnest(tags) AS tag FROM products
), counts AS (
    SELECT department, tag, count(*) AS doc_count, (sum(count(*)) OVER (PARTITION BY tag))::BIGINT AS bg_count
    FROM held WHERE tag IS NOT NULL GROUP BY department, tag
), cells AS (
    SELECT *, doc_count::DOUBLE AS a, bg_count - a AS b, size - a AS c,
        n - a - b - c AS d
    FROM counts JOIN (SELECT department, count(*) AS size FROM products GROUP BY department) USING (department),
        (SELECT count(*) AS n FROM products)
), scored AS (
    SELECT *, n * (a * d - b * c) ^ 2 / ((a + b) * (c + d) * (a + c) * (b + d)) AS chi_square,
        list_sum([
            cell[1] / n * log2(n * cell[1] / (cell[2] * cell[3]))
            FOR cell IN [[a, a + b, a + c], [b, a + b, b + d], [c, c + d, a + c], [d, c + d, b + d]] IF cell[1] > 0
        ]) AS mutual_information
    FROM cells WHERE a >= 3 AND a * d > b * c
)
SELECT department, (row_number() OVER (PARTITION BY department ORDER BY round(chi_square, 6) DESC, tag))::INT AS rank,
    tag, doc_count, bg_count, chi_square, mutual_information
FROM scored QUALIFY rank <= 10
