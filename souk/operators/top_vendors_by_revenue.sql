-- Reference SQL (DuckDB): the ten vendor ids with the most revenue.
SELECT vendor_id, CAST(sum(CAST(total_amount AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS total_revenue
FROM clean_orders
WHERE vendor_id IS NOT NULL
GROUP BY vendor_id
ORDER BY total_revenue DESC, vendor_id
LIMIT 10
