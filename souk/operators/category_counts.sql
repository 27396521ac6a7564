-- Reference SQL (DuckDB): product rows per category, dashboard naming.
SELECT category, count(*) AS count
FROM clean_products
GROUP BY category
ORDER BY count DESC, category
