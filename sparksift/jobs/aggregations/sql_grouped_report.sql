WITH report AS (
    SELECT department, year(listed_at)::INT AS listed_year, floor(price / 50) * 50 AS price_band, count(*) AS doc_count,
        count(DISTINCT brand) AS brands, avg(price) AS avg_price, sum(stock)::BIGINT AS total_stock
    FROM products WHERE stock > 0 GROUP BY 1, 2, 3 HAVING count(*) >= 2
)
SELECT (row_number() OVER ranking)::INT AS rank, * FROM report
WINDOW ranking AS (ORDER BY total_stock DESC, department NULLS LAST, listed_year DESC NULLS FIRST,
    price_band NULLS LAST)
