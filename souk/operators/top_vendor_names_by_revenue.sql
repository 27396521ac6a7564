-- Reference SQL (DuckDB): the ten vendor names with the most revenue in the window.
SELECT v.name AS vendor, CAST(sum(CAST(o.total_amount AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS revenue
FROM clean_orders o JOIN clean_vendors v ON v.id = o.vendor_id
WHERE o.order_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-06-30 00:00:00'
  AND v.name IS NOT NULL
GROUP BY v.name
ORDER BY revenue DESC, vendor
LIMIT 10
