-- Reference SQL (DuckDB): recency, frequency and revenue of customers, scored by rank.
WITH p AS (
    SELECT customer_id, max(order_date) AS last_order, count(*) AS orders, sum(CAST(round_even(total_amount * 100, 0) AS DECIMAL(22,0))) / 100 AS revenue
    FROM clean_orders WHERE order_date IS NOT NULL AND customer_id IN (SELECT id FROM clean_customers) GROUP BY 1
)
SELECT customer_id, last_order, orders, revenue,
    1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS recency_score,
    1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
    1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS revenue_score
FROM p
