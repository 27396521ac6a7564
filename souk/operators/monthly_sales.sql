-- Reference SQL (DuckDB): orders and revenue per calendar month.
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
    count(*) AS total_orders,
    CAST(sum(CAST(total_amount AS DECIMAL(12,2))) AS DECIMAL(22,2)) AS total_revenue
FROM clean_orders
WHERE order_date IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2
