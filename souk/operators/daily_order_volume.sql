-- Reference SQL (DuckDB): orders per day of vendor 7 in the window.
SELECT CAST(order_date AS DATE) AS order_day, count(*) AS orders
FROM clean_orders
WHERE order_date BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-06-30 00:00:00'
  AND vendor_id = 7
GROUP BY 1
ORDER BY 1
