-- Reference SQL (DuckDB): monthly sales over clean and streamed orders.
WITH o AS (
    SELECT order_date, CAST(total_amount AS DECIMAL(12,2)) AS amount FROM clean_orders
    UNION ALL SELECT order_date, total_amount FROM judged_events WHERE reason IS NULL
)
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
    count(*) AS total_orders, CAST(sum(amount) AS DECIMAL(22,2)) AS total_revenue
FROM o WHERE order_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
