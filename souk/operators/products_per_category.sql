-- Reference SQL (DuckDB): product rows per category.
SELECT category, count(*) AS product_count
FROM clean_products
GROUP BY category
ORDER BY product_count DESC, category
