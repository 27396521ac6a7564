-- Reference SQL (DuckDB): distinct orders with an item in each category.
SELECT p.category, count(DISTINCT i.order_id) AS order_count
FROM raw_order_items i JOIN clean_products p ON p.id = i.product_id
GROUP BY p.category
ORDER BY order_count DESC, p.category
